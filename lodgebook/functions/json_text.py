"""Parse JSON text into typed schema fields and convert them back to the source format."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgebook.functions.dates import parse_date_strict
from lodgebook.schemas import Field

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_PLAIN_NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
# Spark's parser stops after the first value. Forcing it to read up to this sentinel detects trailing content.
_END_SENTINEL = "end of text"

# Spark's parser rounds numbers with a fraction or exponent to doubles, so they are encoded as strings prefixed with
# this marker before parsing. Its first character is a Unicode noncharacter, reserved for internal use.
_NUMBER_MARKER = "\ufdd0number:"
_MAY_HOLD_FRACTION = r"[:,\[]\s*+-?[0-9]++[.eE]"
_UP_TO_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
# Extract a number's integer part after applying its exponent, capped at 20 digits.
_SIGNIFICANT_DIGITS = (
    "trim(LEADING '0' FROM translate(substring_index(number, 'e', 1), '-.', ''))"
)
_INTEGER_DIGIT_COUNT = f"""length({_SIGNIFICANT_DIGITS}) - length(regexp_extract(number, '[.]([0-9]+)'))
              + zeroifnull(try_cast(regexp_extract(number, 'e(.*)') AS double))"""
_INTEGER_PART = f"""number -> IF(startswith(number, '-'), '-0', '0')
                              || rpad({_SIGNIFICANT_DIGITS}, int(greatest(least({_INTEGER_DIGIT_COUNT}, 20), 0)), '0')"""


def _parse_with_sentinel(text: Column, sentinel: str, value_type: str) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f", {sentinel}]")),
        f"array<{value_type}>",
        STRICT_JSON_OPTIONS,
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object. Return false for null."""
    objects = _parse_with_sentinel(
        text, f'{{"{_END_SENTINEL}": true}}', f"struct<`{_END_SENTINEL}` boolean>"
    )
    return objects.eqNullSafe(F.expr("array(struct(boolean(NULL)), struct(true))"))


def preserve_number_precision(text: Column) -> Column:
    """Encode JSON numbers that could lose precision as marked strings, which `coerce` and `as_sent` decode."""
    encoded = F.regexp_replace(text, _UP_TO_NEXT_FRACTION, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(text.rlike(_MAY_HOLD_FRACTION), encoded).otherwise(text)


def as_sent(text: Column) -> Column:
    """Restore the original number literals in a string parsed from `preserve_number_precision` output."""
    restored = F.regexp_replace(text, f'"?{_NUMBER_MARKER}([-+.0-9eE]++)"?', "$1")
    return F.when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array, decoding string elements and keeping other elements as JSON text.

    Return null unless `text` is exactly one well-formed JSON array.
    """

    def extract_if_valid(arrays: Column) -> Column:
        return F.when(
            F.slice(arrays, 2, 2) == F.lit([[_END_SENTINEL]]),
            F.transform(arrays[0], as_sent),
        )

    return _evaluate_once(
        _parse_with_sentinel(
            preserve_number_precision(text), f'["{_END_SENTINEL}"]', "array<string>"
        ),
        extract_if_valid,
    )


def is_json_string(value: Column) -> Column:
    """Check whether a variant was a string in the source JSON. Return false for null."""
    return F.schema_of_variant(value).eqNullSafe("STRING") & ~value.cast(
        "string"
    ).startswith(_NUMBER_MARKER)


def truncate_to_integer(text: Column, sql_type: str) -> Column:
    """Truncate an encoded JSON number or plain decimal string to an integer. Return null if invalid or out of range."""
    digits = F.when(text.rlike(_PLAIN_NUMBER), F.substring_index(text, ".", 1))
    number = F.array(F.lower(F.substring_index(text, ":", -1)))
    integer_part = F.call_function("transform", number, F.expr(_INTEGER_PART))[0]
    return digits.when(text.startswith(_NUMBER_MARKER), integer_part).try_cast(sql_type)


def mask_json_values(text: Column) -> Column:
    """Mask well-formed JSON by replacing string values with empty strings and numbers with 0. Keys are preserved."""
    string_body = r'(?:[^"\\]++|\\.)*+'
    masked = F.regexp_replace(
        text, rf'"(?:({string_body})(?="\s*+:)|{string_body})"', '"$1"'
    )
    return F.regexp_replace(
        masked,
        rf'\G(?<before>(?:"{string_body}"|[^"0-9-]++)*+)[-+.eE0-9]++',
        "${before}0",
    )


def build_lenient_schema(fields: tuple[Field, ...]) -> str:
    """Build a lenient DDL schema that preserves invalid values during parsing so they can be reported."""

    def get_lenient_type(field: Field) -> str:
        if field.members:
            return build_lenient_schema(field.members)
        return "variant" if field.type == "array<string>" else "string"

    return f"struct<{', '.join(f'`{field.name}` {get_lenient_type(field)}' for field in fields)}>"


def coerce(value: Column, field: Field, raw_text: Column | None = None) -> Column:
    """Cast a parsed value to its declared type, returning null where it is malformed.

    `value` must be parsed from `preserve_number_precision` output using `build_lenient_schema`. Array fields also
    need the same value as `raw_text`, which is only parsed if the array contains an encoded number or an object,
    whose keys a variant would sort.
    """
    if field.members:
        return F.when(
            value.isNotNull(),
            F.struct(
                *(coerce(value[m.name], m).alias(m.column) for m in field.members)
            ),
        )
    if field.type == "date":
        return parse_date_strict(value, field.layout)
    if field.type == "array<string>":

        def reparse_if_needed(items: Column) -> Column:
            needs_reparse = F.array_join(items, "").rlike(r"\{|" + _NUMBER_MARKER)
            return F.when(needs_reparse, parse_json_array(raw_text)).otherwise(items)

        singleton_array = F.when(is_json_string(value), F.array(value.cast("string")))
        return F.coalesce(
            _evaluate_once(value.try_cast(field.type), reparse_if_needed),
            singleton_array,
        )
    return (
        as_sent(value)
        if field.type == "string"
        else truncate_to_integer(value, field.type)
    )


def to_source_format(value: Column, field: Field) -> Column:
    """Convert a typed value back to the source document's field names and date formats. Inverse of `coerce`."""
    if field.members:
        members = [
            to_source_format(value[member.column], member).alias(member.name)
            for member in field.members
        ]
        return F.when(value.isNotNull(), F.struct(*members))
    return F.date_format(value, field.layout) if field.type == "date" else value
