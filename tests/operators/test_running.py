from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgebook.operators import running
from lodgebook.operators.running import (
    as_of_join,
    with_row_number,
    with_running_aggregates,
)
from lodgebook.scratch import materialize
from tests.support.rows import assert_rows_equal, make_df


@pytest.fixture
def skewed(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "12")
    rng = Random(1)
    rows = [
        (rng.choice([5, 5, None, rng.randrange(40)]), n, rng.choice([None, -3, n % 17]))
        for n in range(600)
    ]
    return make_df(cluster, "key int, n int, value bigint", rng.sample(rows, len(rows)))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    value_col = F.col("value")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        F.count("*").over(preceding_window),
        F.zeroifnull(F.sum(value_col).over(preceding_window)),
        F.min(value_col).over(preceding_window),
        F.max(value_col).over(preceding_window),
        F.zeroifnull(F.bit_xor(value_col).over(preceding_window)),
    )
    actual_df = with_running_aggregates(
        skewed,
        keys,
        [F.desc("n")],
        count=running.running_count(),
        total=running.running_sum(value_col),
        least=running.running_min(value_col),
        greatest=running.running_max(value_col),
        mixed=running.running_xor(value_col),
    )
    assert_rows_equal(actual_df, expected_df)


def test_hot_key_is_distributed_evenly_across_slices(skewed, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        running,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    with_running_aggregates(skewed, ["key"], ["n"], count=running.running_count())
    assert (
        materialized_dfs[0].groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 100
    )


@pytest.mark.parametrize("size", [3, 600])
def test_row_numbers_are_consecutive_with_fewer_or_more_rows_than_slices(skewed, size):
    df = skewed.filter(F.col("n") < size).select("n")
    assert_rows_equal(
        with_row_number(df, ["n"], "id", start=1), [(n, n + 1) for n in range(size)]
    )


def test_as_of_join_matches_latest_event_at_or_before_row_time(cluster):
    df = make_df(
        cluster,
        "key int, time int, id int",
        [(1, 4, 0), (1, 5, 1), (1, 5, 2), (1, 8, 3), (2, 9, 4), (None, 9, 5)],
    )
    events_df = make_df(
        cluster,
        "key int, time int, rank int, price int",
        [(1, 5, 2, 20), (1, 5, 1, 99), (1, 7, 0, None), (None, 1, 0, 1)],
    )
    assert_rows_equal(
        as_of_join(df, events_df, "key", "time", "id", ["rank"], "event").select(
            "id", "event.time", "event.price"
        ),
        [
            (0, None, None),
            (1, 5, 20),
            (2, 5, 20),
            (3, 7, None),
            (4, None, None),
            (5, None, None),
        ],
    )
