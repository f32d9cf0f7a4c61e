from lodgebook.operators.joins import filter_by_keys
from lodgebook.streaming.live_table import (
    MergeOnReadTable,
    aggregate_per_key,
    keep_latest_per_key,
)
from tests.support.rows import assert_rows_equal, make_df

SCHEMA = "key string, total bigint"


def test_commit_is_idempotent_before_and_after_compaction(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, aggregate_per_key(["key"], total="sum"), fan_in=2
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3, 3, 4, 5, 6):
        table.commit(batch_id, make_df(spark, SCHEMA, [("a", 10**batch_id)]))

    assert_rows_equal(table.read(), [("a", 1_111_111)])
    assert_rows_equal(table.read(up_to=2), [("a", 111)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0-3",
        "4-5",
        "6-6",
    }


def test_batches_are_ordered_numerically_not_lexicographically(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, keep_latest_per_key("key"))
    table.commit(9, make_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    table.commit(10, make_df(spark, SCHEMA, [("a", None)]))
    assert_rows_equal(table.read(), [("a", None), ("b", 2)])


def test_key_lookup_skips_parquet_pages_after_many_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = MergeOnReadTable(
        session,
        str(tmp_path),
        SCHEMA,
        aggregate_per_key(["key"], total="sum"),
        sorted_by=["key"],
    )
    for batch_id in range(20):
        table.commit(
            batch_id,
            session.range(0, 20_000, 1, 1).selectExpr(
                "md5(string(id)) AS key", "1 AS total"
            ),
        )

    keys_df = session.range(3).selectExpr("md5(string(id)) AS key")
    result_df = table.read(only=lambda df: filter_by_keys(df, keys_df))
    assert [row.total for row in result_df.collect()] == [20, 20, 20]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    max_scanned_rows = (
        100 * 3 * len(result_df.inputFiles())
    )  # One page per key per file
    assert scan.metrics().apply("numOutputRows").value() <= max_scanned_rows < 20_000
