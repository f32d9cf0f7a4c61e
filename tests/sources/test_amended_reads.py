from lodgebook.operators import joins
from lodgebook.sources.versioned import KeyedTable, Ledger
from tests.support.costs import shuffled
from tests.support.rows import assert_rows_equal


def test_shuffles_only_candidate_rows_for_updated_or_requested_keys(
    cluster, tmp_path, monkeypatch
):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    ledger = Ledger(cluster, str(tmp_path / "changes"))
    table = KeyedTable(
        cluster, str(tmp_path / "table"), "id bigint, turn int", ["id"], ledger
    )
    table.replace(cluster.range(50_000).selectExpr("id", "0 AS turn"))
    updates_df = cluster.range(1_000).selectExpr("id", "1 AS turn")
    with ledger.change() as transaction:
        table.amend(transaction, updates_df, updates_df)
    lookup_keys = cluster.range(500, 2_000)
    expected = [(n, int(n < 1_000)) for n in range(500, 2_000)]

    with shuffled(cluster) as shuffle_metrics:
        assert_rows_equal(joins.filter_by_keys(table.read(), lookup_keys), expected)
    assert shuffle_metrics.rows < 20_000

    # Shrink the bitmap to force hash collisions; the exact joins must still remove the false positives.
    monkeypatch.setattr(joins, "BITMAP_WORDS", 16)
    assert_rows_equal(joins.filter_by_keys(table.read(), lookup_keys), expected)
    assert table.read().count() == 50_000
