"""Split CSV text into records and fields, and cast the fields.

Fields are delimited by commas and records by line feeds. A quoted field may contain both, as well as
doubled quotes. Backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgebook.functions.dates import ISO_FORMAT, parse_date_strict

DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD = r'(?:"[^"]*+"?+)*+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(file_text: Column | str) -> Column:
    """Split a file's contents into an array of records, including the header and skipping blank lines."""
    return F.regexp_extract_all(file_text, F.lit(_RECORD), 0)


def extract_header(file_text: Column | str) -> Column:
    """Return a file's header line, or an empty string if it has no records."""
    return F.regexp_extract(file_text, _RECORD, 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into an array of unquoted fields."""
    return F.transform(_split_raw_fields(record), _unquote)


def split_well_formed_fields(record: Column | str) -> Column:
    """Split a record like `split_fields`, assuming quotes only enclose fields or are doubled inside them."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(_split_raw_fields(record), unquote)


def _split_raw_fields(record: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    """Unquote a field with Spark's CSV parser, so malformed fields are handled as they are in a file read."""
    return F.when(
        field.startswith('"'), F.from_csv(field, "value string", DIALECT).value
    ).otherwise(field)


def cast_field(text: Column, sql_type: str) -> Column:
    """Cast a field to a string, date or integer type. Return null if it is empty or invalid."""
    if sql_type == "string":
        return F.when(text != "", text)
    if sql_type == "date":
        return parse_date_strict(text, ISO_FORMAT)
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast(sql_type))
