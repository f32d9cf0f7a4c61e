"""Tests for reading and writing CSV exports. The malformed CSV text is synthetic."""

from random import Random

import pytest

from lodgebook.sources.csv_export import CsvArchive, CsvFolders, write_csv
from lodgebook.sources.tables import MissingTableError
from tests.support.rows import assert_rows_equal, day, make_df

FILES = [
    'id,когда,что\n1,2020-02-29,"а, ""б""\n\nв\\"\n\n2,,\n3\n',
    "id,когда,что\n",
    "id,когда,что\n9223372036854775807,2021-01-01, г ,лишнее",
]


@pytest.fixture(params=["folders", "archive"])
def export_of(request, spark, tmp_path):
    def make_export(texts):
        if request.param == "archive":
            return CsvArchive(
                make_df(
                    spark,
                    "csv_files",
                    [(n, "notes", text) for n, text in enumerate(texts)],
                )
            )
        (tmp_path / "notes").mkdir()
        for n, text in enumerate(texts):
            (tmp_path / "notes" / f"{n}.csv").write_bytes(text.encode())
        return CsvFolders(spark, str(tmp_path))

    return make_export


def test_types_are_inferred_from_all_records(export_of):
    df = export_of(FILES).table("notes")
    assert df.dtypes == [("id", "bigint"), ("когда", "date"), ("что", "string")]
    assert_rows_equal(
        df,
        [
            (1, day("2020-02-29"), 'а, "б"\n\nв\\'),
            (2, None, None),
            (3, None, None),
            (2**63 - 1, day("2021-01-01"), " г "),
        ],
    )


def test_column_with_one_invalid_value_falls_back_to_string_unless_type_is_declared(
    export_of,
):
    export = export_of([*FILES, "id,когда,что\n9223372036854775808,2021-02-29,\n"])
    assert set(export.infer_schema("notes").values()) == {"string"}
    assert (
        export.table("notes", {"id": "bigint", "day": "date"})
        .filter("id IS NULL AND day IS NULL")
        .count()
        == 1
    )


def test_arbitrary_text_round_trips(spark, export_of, tmp_path):
    rng = Random(1)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "я",
        "N",
        "🛏",
        "\N{BYTE ORDER MARK}",
    ]
    texts = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)
    } | {"я,\n" * 100_000}
    rows = list(enumerate(texts))
    write_csv(make_df(spark, "id bigint, text string", rows), str(tmp_path / "written"))
    export = export_of(
        [path.read_bytes().decode() for path in (tmp_path / "written").glob("*.csv")]
    )
    assert_rows_equal(export.table("notes", {"id": "bigint", "text": "string"}), rows)


def test_missing_directory_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="stayed"):
        CsvFolders(spark, str(tmp_path)).table("stayed")


def test_both_readers_parse_malformed_quotes_consistently(export_of):
    export = export_of(['text,n\n"x" ,6\n"x"y,7\nx"y",8\n"",9\n"cut off'])
    expected = [("x", 6), ('"x"y', 7), ('x"y"', 8), (None, 9), ("cut off", None)]
    assert_rows_equal(
        export.table("notes", {"text": "string", "n": "bigint"}), expected
    )
