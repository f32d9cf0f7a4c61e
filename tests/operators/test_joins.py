import pytest
from pyspark.sql import functions as F

from lodgebook.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_lookup,
    join_narrow_lookup,
)
from tests.support.rows import assert_rows_equal, get_executed_plan, make_df

JOIN_TYPES = ["inner", "left", "semi", "anti"]


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_lookup_matches_plain_join(spark, how):
    df = make_df(
        spark,
        "key int, part int, id int",
        [(1, 1, 10), (1, None, 11), (None, None, 12), (2, 1, 13)],
    )
    lookup_df = make_df(
        spark,
        "key int, part int, value int",
        [(1, 1, 20), (1, 1, 21), (1, None, 22), (None, None, 23)],
    )
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key", "part"], how),
        df.join(lookup_df, ["key", "part"], how),
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_applies_between_aggregations_on_join_key(cluster, how):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = cluster.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id % 5000) AS key"
    )
    lookup_df = (
        cluster.range(8000)
        .groupBy((F.col("id") % 4000).alias("key"))
        .agg(F.min("id").alias("value"))
    )
    assert "skew=true" in get_executed_plan(
        join_lookup(skewed_df, lookup_df, "key", how).groupBy("key").sum()
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    ("at_most", "is_broadcast"),
    [(MAX_BROADCAST_ROWS, True), (MAX_BROADCAST_ROWS + 1, False)],
)
def test_narrow_lookup_is_broadcast_only_within_row_limit(
    cluster, how, at_most, is_broadcast
):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    df = make_df(cluster, "id int, key int", [(10, 1), (11, None), (12, 2)])
    lookup_df = make_df(cluster, "value int, key int", [(20, 1), (21, None)])
    joined_df = join_narrow_lookup(df, lookup_df, "key", at_most, how)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
    assert_rows_equal(joined_df, join_lookup(df, lookup_df, "key", how))
