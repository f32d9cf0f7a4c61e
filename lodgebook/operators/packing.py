"""Fitting half-open periods `[check_in, check_out)` onto resources so that none is used twice for a night.

Both steps are greedy, so each decision depends on the ones before it, which no built-in operator
expresses. Spark cuts the work into pieces of bounded size, and a short loop decides within each.
"""

import heapq
import math
import sys
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.periods import (
    EXPLODE_NIGHTS_EXPR,
    PERIOD_COLUMNS,
    split_by_month,
)
from lodgebook.operators.ranking import first_per_key
from lodgebook.scratch import delete_materialized, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POOL_ROWS = 50_000
_MAX_EPOCH_DAY = 2**31 - 1
_EPOCH_DAY_EXPRS = ["unix_date(check_in) AS start", "unix_date(check_out) AS end"]
# A row is a pending claim if `resource` is null, a free gap if `claim` is null, and an assignment if both are set.
_ALLOCATION_SCHEMA = "claim string, resource bigint, start int, end int"


def resolve_conflicts_by_priority(claims: DataFrame) -> DataFrame:
    """Of the rows `(claim, resource, priority, check_in, check_out)`, those that keep their resource.

    Taken by ascending priority, a claim is kept unless it shares a night with one already kept. A claim that comes
    first on all its nights is sure to be kept, and those that clash with it sure to go. The rest are walked through
    in order, each gap between sure claims on its own, so a busy resource is spread over many tasks.
    """
    top_claims = materialize(_find_top_priority_claims(claims))
    unresolved = (
        _find_unresolved_claims(claims, top_claims)
        .selectExpr("*", *_EPOCH_DAY_EXPRS)
        .repartition("resource", "gap_start")
    )
    accepted = unresolved.sortWithinPartitions(
        "resource", "priority", "claim"
    ).mapInArrow(_filter_non_overlapping, unresolved.schema)
    return union_by_name(top_claims, accepted).select(*claims.columns)


def _find_top_priority_claims(claims: DataFrame) -> DataFrame:
    segments = split_by_month(
        claims.withColumn("first", F.struct("priority", "claim", *PERIOD_COLUMNS))
    )
    top_claim = F.min("first").alias("first")
    nights = (
        segments.groupBy("resource", *PERIOD_COLUMNS)
        .agg(top_claim)
        .selectExpr("resource", "first", EXPLODE_NIGHTS_EXPR)
    )
    top_night_counts = (
        nights.groupBy("resource", "night")
        .agg(top_claim)
        .groupBy("resource", "first")
        .count()
    )
    return top_night_counts.filter(
        "count = datediff(first.check_out, first.check_in)"
    ).select("resource", "first.*")


def _find_unresolved_claims(claims: DataFrame, top_claims: DataFrame) -> DataFrame:
    """Return the first-ranked claim for each period in a gap between `top_claims`. Windows see one row per day."""
    days = union_by_name(
        claims.select("resource", "check_in"),
        top_claims.select("resource", *PERIOD_COLUMNS),
    )
    days = days.groupBy("resource", "check_in").agg(
        F.max("check_out").alias("sure_until")
    )
    asc_window, desc_window = (
        Window.partitionBy("resource").orderBy(order("check_in"))
        for order in (F.asc, F.desc)
    )
    gaps = days.select(
        "resource",
        "check_in",
        F.max("sure_until").over(asc_window).alias("gap_start"),
        F.min(F.expr("IF(sure_until IS NULL, NULL, check_in)"))
        .over(desc_window)
        .alias("gap_end"),
    )
    claims_in_gaps = join_lookup(
        claims,
        gaps.filter("gap_start IS NULL OR gap_start <= check_in"),
        ["resource", "check_in"],
    )
    claims_in_gaps = claims_in_gaps.filter(
        "gap_end IS NULL OR check_out <= gap_end"
    ).drop("gap_end")
    return first_per_key(
        claims_in_gaps, ["resource", *PERIOD_COLUMNS], ["priority", "claim"]
    )


def _filter_non_overlapping(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_resource, starts, ends = None, [], []
    for batch in batches:
        mask = []
        for resource, start, end in zip(
            *(batch[name].to_pylist() for name in ("resource", "start", "end"))
        ):
            if resource != current_resource:
                current_resource, starts, ends = resource, [], []
            index = bisect_right(ends, start)
            mask.append(index == len(starts) or end <= starts[index])
            if mask[-1]:
                starts.insert(index, start)
                ends.insert(index, end)
        yield batch.filter(pa.array(mask, pa.bool_()))


def assign_to_free_gaps(
    pending: DataFrame,
    occupied: DataFrame,
    resources: DataFrame,
    pool_rows: int = POOL_ROWS,
) -> DataFrame:
    """Assign each `pending` claim a resource that is free for its whole period, and return `(claim, resource)`.

    `occupied` holds the periods already in use, which must not overlap on a resource. Claims and free gaps are
    hash-partitioned into pools that are scheduled independently. Rows that could still match across pools are
    rehashed with a new salt, so a claim stays unassigned only if no resource is free for it in the end.
    """
    unmatched = materialize(
        union_by_name(
            pending.selectExpr("claim", *_EPOCH_DAY_EXPRS),
            _free_gaps(occupied, resources),
        )
    )
    num_pools = max(
        math.ceil(unmatched.count() / pool_rows),
        pending.sparkSession.sparkContext.defaultParallelism,
    )
    assignments = []
    for salt in count():
        pool = F.expr(f"pmod(xxhash64({salt}, claim, resource, start), {num_pools})")
        allocations = materialize(
            unmatched.withColumn("pool", pool)
            .groupBy("pool")
            .applyInArrow(_assign_pool, _ALLOCATION_SCHEMA)
        )
        delete_materialized(unmatched)
        assignments.append(allocations.select("claim", "resource").dropna())
        unmatched = materialize(
            _filter_matchable(allocations.filter("claim IS NULL OR resource IS NULL"))
        )
        num_pools = math.ceil(unmatched.count() / pool_rows)
        if num_pools == 0:
            break
    return union_by_name(*assignments)


def _free_gaps(occupied: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the free gap before each occupied period and the open-ended gap after each resource's last period."""
    sentinels = resources.selectExpr("resource", f"{_MAX_EPOCH_DAY} AS start")
    periods = union_by_name(
        occupied.selectExpr("resource", *_EPOCH_DAY_EXPRS), sentinels
    )
    previous_end = F.lag("end", 1, -_MAX_EPOCH_DAY).over(
        Window.partitionBy("resource").orderBy("start")
    )
    return (
        periods.select("resource", previous_end.alias("freed"), "start")
        .toDF("resource", "start", "end")
        .filter("start < end")
    )


def _filter_matchable(unmatched: DataFrame) -> DataFrame:
    """Keep claims that fit some gap and gaps that fit some claim. The windows see one row per calendar day."""
    days = unmatched.groupBy("start").agg(
        F.expr("max(IF(claim IS NULL, end, NULL)) AS gap_end"),
        F.expr("min(IF(claim IS NULL, NULL, end)) AS claim_end"),
    )
    bounds = days.select(
        "start",
        F.max("gap_end").over(Window.orderBy("start")).alias("free_until"),
        F.min("claim_end").over(Window.orderBy(F.desc("start"))).alias("needed_until"),
    )
    matchable = join_lookup(unmatched, bounds, "start").filter(
        "IF(claim IS NULL, needed_until <= end, end <= free_until)"
    )
    return matchable.select(*unmatched.columns)


def _assign_pool(pool: pa.Table) -> pa.Table:
    """Process claims in start order, assigning each to the earliest-ending gap that contains it."""
    unmatched = pool.select(["claim", "resource", "start", "end"])
    rows = list(zip(*(column.to_pylist() for column in unmatched.columns)))
    claims = sorted(
        (start, end, claim) for claim, _, start, end in rows if claim is not None
    )
    upcoming_gaps = sorted(
        (start, end, resource) for claim, resource, start, end in rows if claim is None
    )

    active_gaps, result = [], []
    for start, end, claim in claims:
        while upcoming_gaps and upcoming_gaps[0][0] <= start:
            gap_start, gap_end, resource = heapq.heappop(upcoming_gaps)
            insort(active_gaps, (gap_end, gap_start, resource))
        index = bisect_left(active_gaps, (end,))
        if index == len(active_gaps):
            result.append((claim, None, start, end))
            continue
        gap_end, gap_start, resource = active_gaps.pop(index)
        result += [(claim, resource, start, end), (None, resource, gap_start, start)]
        heapq.heappush(upcoming_gaps, (end, gap_end, resource))

    result += [(None, resource, start, end) for start, end, resource in upcoming_gaps]
    result += [(None, resource, start, end) for end, start, resource in active_gaps]
    return pa.table(
        list(zip(*(row for row in result if row[2] < row[3]))), schema=unmatched.schema
    )
