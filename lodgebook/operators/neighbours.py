"""Exact nearest neighbours by shared owners, without a full self-join of a large owner's items.

Pairing each owner's items is quadratic, which is infeasible for an owner with a million items. But when finding
an item's top `k` neighbours, most of a large owner's items are interchangeable. Sort owners by descending item
count, and group each owner's items into equivalence classes by their set of *larger* owners. If that owner is the
smallest one that an item shares with a neighbour, then every item in the neighbour's class shares at least
as many owners with it. Ties are broken by ascending id, so only the `k + 1` lowest ids in a class, its
*representatives*, can reach the top `k`. The largest owner has one class and the next at most two, regardless of size.

With many large owners of unrelated items there are as many classes as items, and the work remains quadratic. The join
is split into equal-sized tiles because adaptive query execution sees only a join's input size, not its output size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.operators.columns import repartition_for_parallelism
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.ranking import top_n
from lodgebook.operators.running import with_running_aggregates, running_xor
from lodgebook.scratch import materialize

# Each tile joins about this many of an owner's items with the same number of representatives.
TILE_SIDE = 256


def nearest_by_shared_owners(
    ownership: DataFrame, item_col: str, owner_col: str, k: int
) -> DataFrame:
    """For each item, find the `k` items that share the most owners with it, breaking ties by ascending id.

    Returns `(item, rank, partner, shared, jaccard)`. Items that share no owner are omitted.
    """
    edges = materialize(
        ownership.selectExpr(f"{item_col} AS item", f"{owner_col} AS owner").distinct()
    )
    classified_edges = _with_owner_digest(edges)
    representatives = top_n(
        classified_edges, k + 1, ["item"], "place", ["owner", "class_high", "class_low"]
    )
    representatives = materialize(
        representatives.selectExpr("owner", "item AS partner")
    )
    shared_edges = classified_edges.select("item", "owner")

    candidates = (
        tiled_pairs(shared_edges, representatives)
        .filter("item != partner")
        .groupBy("item", "partner")
        .count()
    )
    # A candidate's count does not yet include shared owners for which it is not a representative.
    skipped_edges = shared_edges.withColumnRenamed("item", "partner").join(
        representatives, ["owner", "partner"], "anti"
    )
    candidates = materialize(_prune_by_upper_bound(candidates, skipped_edges, k))
    uncounted = join_lookup(
        join_lookup(candidates, skipped_edges, "partner"),
        edges,
        ["item", "owner"],
        "semi",
    )
    partial_counts = candidates.unionByName(
        uncounted.select("item", "partner", F.lit(1).alias("count"))
    )
    shared_counts = partial_counts.groupBy("item", "partner").agg(
        F.sum("count").alias("shared")
    )
    nearest = top_n(shared_counts, k, [F.desc("shared"), "partner"], "rank", ["item"])

    owner_counts = edges.groupBy("item").agg(F.count("*").alias("owners"))
    with_counts = join_lookup(
        nearest.join(owner_counts, "item"),
        owner_counts.toDF("partner", "partner_owners"),
        "partner",
    )
    return with_counts.selectExpr(
        "item",
        "rank",
        "partner",
        "shared",
        "shared / (owners + partner_owners - shared) AS jaccard",
    )


def tiled_pairs(
    items: DataFrame, partners: DataFrame, side: int = TILE_SIDE
) -> DataFrame:
    """Join `(owner, item)` with `(owner, partner)` in tiles to balance output rows across tasks."""

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("owner").agg(F.ceil(F.count("*") / side).alias(count_col))

    def assign_tiles(
        df: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        tile_exprs = (
            f"pmod(xxhash64({id_col}), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replicate_axis}s - 1)) AS {replicate_axis}",
        )
        return repartition_for_parallelism(
            join_lookup(df, grid, "owner").selectExpr("owner", id_col, *tile_exprs),
            *tile_keys,
        )

    grid = count_blocks(items, "rows").join(count_blocks(partners, "columns"), "owner")
    tile_keys = ["owner", "row", "column"]
    pairs = assign_tiles(items, "item", "row", "column").join(
        assign_tiles(partners, "partner", "column", "row"), tile_keys
    )
    return pairs.select("owner", "item", "partner")


def _prune_by_upper_bound(
    candidates: DataFrame, skipped_edges: DataFrame, k: int
) -> DataFrame:
    """Keep candidates that would reach the item's `k`-th highest count if all their skipped owners were shared."""
    thresholds = (
        top_n(candidates, k, [F.desc("count")], "place", ["item"])
        .groupBy("item")
        .agg(F.min("count").alias("floor"))
    )
    skipped_counts = skipped_edges.groupBy("partner").agg(F.count("*").alias("slack"))
    with_bounds = join_lookup(
        join_lookup(candidates, thresholds, "item"), skipped_counts, "partner", "left"
    )
    return with_bounds.filter("count + coalesce(slack, 0) >= floor").select(
        *candidates.columns
    )


def _with_owner_digest(edges: DataFrame) -> DataFrame:
    """Keep the edges of owners with multiple items and add a 128-bit digest of each item's larger owners."""
    owner_sizes = (
        edges.groupBy("owner").agg(F.count("*").alias("width")).filter("width > 1")
    )
    return with_running_aggregates(
        join_lookup(edges, owner_sizes, "owner"),
        ["item"],
        [F.desc("width"), "owner"],
        class_high=running_xor(F.xxhash64(F.lit("high"), "owner")),
        class_low=running_xor(F.xxhash64(F.lit("low"), "owner")),
    )
