from lodgebook.sources.csv_export import CsvFolders, write_csv


def test_long_records_increase_file_count_not_file_size(spark, tmp_path):
    write_csv(
        spark.range(0, 8_000, 1, 1).selectExpr("id", "rpad(id, 10000, 'x') AS text"),
        str(tmp_path / "notes"),
    )
    sizes = [path.stat().st_size for path in (tmp_path / "notes").glob("*.csv")]
    assert len(sizes) == 2 and max(sizes) < 68_000_000
    assert (
        CsvFolders(spark, str(tmp_path))
        .table("notes", {"id": "bigint", "text": "string"})
        .count()
        == 8_000
    )
