"""Running aggregates over groups of any size, up to the whole table.

A window function sends each group to a single task. Here the rows are instead range-partitioned evenly,
regardless of group boundaries, and the window runs within each partition. Only a partition's first group can
start in an earlier partition, so one prefix aggregate row per partition is enough to complete the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value`. `combine` merges two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of `value`, which is 0 when there are no preceding rows."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_count() -> RunningAggregate:
    """Return a running row count."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum. For a struct starting with the sort columns, this is the previous row's value."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum. For a struct starting with the sort columns, this is the first row's value."""
    return RunningAggregate(value, F.min, F.least)


def running_xor(value: Column) -> RunningAggregate:
    """Return a running bitwise XOR of `value`, which is 0 when there are no preceding rows."""
    return RunningAggregate(
        value, F.bit_xor, lambda a, b: F.zeroifnull(a).bitwiseXOR(F.zeroifnull(b))
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate, computed over the strictly preceding rows with the same key.

    `order_by` should be unique within a key, since tied rows cannot be split across partitions.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumns(
        {
            "_slice": F.spark_partition_id(),
            "_group": F.struct(*keys) if keys else F.lit(0),
        }
    )
    partition_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_columns = {
        name: agg.aggregate(agg.value).over(preceding_window)
        for name, agg in aggregates.items()
    }
    # Range boundaries are sampled, so materialize to ensure both consumers below see the same partitions.
    partials = materialize(
        partitioned.withColumns(
            {
                **partial_columns,
                "_is_last": F.lead(F.lit(False), 1, True).over(partition_window),
            }
        )
    )

    prefixes = F.broadcast(_compute_partition_prefixes(partials, aggregates))
    final_columns = {
        name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        partials.join(prefixes, ["_slice", "_group"], "left")
        .withColumns(final_columns)
        .select(*rows.columns, *aggregates)
    )


def _compute_partition_prefixes(
    partials: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate each partition's first group over earlier partitions, giving at most one row per shuffle partition."""
    totals = [
        agg.combine(F.col(name), agg.value).alias(name)
        for name, agg in aggregates.items()
    ]
    boundary_groups = (
        partials.filter("_is_last")
        .groupBy("_slice")
        .agg(
            F.min(F.struct("_group", *totals)).alias("head"),
            F.max(F.struct("_group", *totals)).alias("tail"),
        )
        .select("_slice", F.posexplode(F.array("head", "tail")).alias("is_tail", "end"))
    )
    group_window = Window.partitionBy("end._group").orderBy("_slice", "is_tail")
    prefix_columns = [
        agg.aggregate(F.expr(f"IF(is_tail = 1, end.{name}, NULL)"))
        .over(group_window)
        .alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    return (
        boundary_groups.select("_slice", "end._group", "is_tail", *prefix_columns)
        .filter("is_tail = 0")
        .drop("is_tail")
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add a global, consecutive bigint row number, ordered by `order_by`.

    The rows need no window and only one shuffle: after a sort, the low 33 bits of `monotonically_increasing_id`
    give each row's index within its partition. The offsets table has one row per shuffle partition.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumns({"_slice": F.spark_partition_id(), name: local_index})
    )
    preceding_count = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets = (
        indexed.groupBy("_slice")
        .count()
        .select("_slice", (preceding_count + start).alias("_offset"))
    )
    numbered = indexed.join(F.broadcast(offsets), "_slice").withColumn(
        name, F.col(name) + F.col("_offset")
    )
    return numbered.select(*rows.columns, name)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_column: str,
    row_id: str,
    tie_breakers: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before its time, as the struct column `name`.

    Ties on time are resolved by the highest `tie_breakers` values. The struct is null if no event matches.
    """
    payload_columns = [
        column
        for column in events.columns
        if column not in (key, time_column, *tie_breakers)
    ]
    event_structs = events.dropna(subset=[key, time_column]).select(
        key,
        time_column,
        F.struct(time_column, *tie_breakers, *payload_columns).alias("_event"),
    )
    order_by = [time_column, F.asc_nulls_last("_event"), row_id]
    timeline = with_running_aggregates(
        union_by_name(rows, event_structs),
        [key],
        order_by,
        **{name: running_max(F.col("_event"))},
    )
    return timeline.filter("_event IS NULL").drop("_event")
