"""Algorithms on a bipartite graph, represented as an edge table with one id column per side.

Each step is a skew-tolerant join that can split a high-degree vertex, followed by an aggregation with map-side combine.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.operators.joins import join_lookup
from lodgebook.scratch import delete_materialized, materialize, create_scratch_dir

# Iterations in the same query plan reuse one shuffle of the edges, but a long plan is slow to optimize.
_STEPS_PER_PLAN = 10


def page_rank(
    edges: DataFrame,
    side_col: str,
    other_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each vertex in `side_col` (Brin and Page, 1998).

    Edges are undirected, parallel edges count separately, and all scores start at 1. A side's scores depend only
    on the other side's previous scores, so each iteration updates just the side that the final result depends on.
    """
    weighted_edges = materialize(
        edges.groupBy(side_col, other_col).agg(F.count("*").alias("weight"))
    )
    degrees = weighted_edges.groupBy(side_col).agg(F.sum("weight").alias("degree"))
    transitions = materialize(
        _build_transition_weights(weighted_edges, degrees, side_col, other_col)
    )
    to_side = transitions.selectExpr(
        "pool AS source", f"{side_col} AS target", "inward AS share", "1 AS members"
    )
    to_other = transitions.selectExpr(
        f"{side_col} AS source", "pool AS target", "outward AS share", "members"
    )

    initial_edges = to_other if iterations % 2 else to_side
    scores = initial_edges.groupBy(F.col("target").alias("source")).agg(
        F.expr("double(max(members)) AS score")
    )
    for steps_left in range(iterations, 0, -1):
        contributions = join_lookup(
            to_side if steps_left % 2 else to_other, scores, "source"
        )
        score = (1 - damping) * F.max("members") + damping * F.expr(
            "sum(score * share)"
        )
        scores = (
            contributions.groupBy("target")
            .agg(score.alias("score"))
            .withColumnRenamed("target", "source")
        )
        if steps_left % _STEPS_PER_PLAN == 1:
            scores = materialize(scores)
    return degrees.join(scores.withColumnRenamed("source", side_col), side_col)


def _build_transition_weights(
    weighted_edges: DataFrame, degrees: DataFrame, side_col: str, other_col: str
) -> DataFrame:
    """Compute the fraction of a vertex's score that is propagated along each edge, in both directions.

    The update is linear, so a vertex's leaves can be merged into a single vertex with their total score and
    minimum id. This removes most edges when the other side consists mostly of leaves.
    """
    other_degrees = weighted_edges.groupBy(other_col).agg(
        F.expr("count(*) = 1 AS is_leaf"), F.sum("weight").alias("other_degree")
    )
    merged_edges = (
        join_lookup(weighted_edges, other_degrees, other_col)
        .groupBy(side_col, F.expr(f"IF(is_leaf, NULL, {other_col}) AS single"))
        .agg(
            F.min(other_col).alias("pool"),
            F.count("*").alias("members"),
            F.sum("weight").alias("weight"),
            F.sum("other_degree").alias("pool_degree"),
        )
    )
    return join_lookup(merged_edges, degrees, side_col).selectExpr(
        side_col,
        "pool",
        "members",
        "weight / pool_degree AS inward",
        "weight / degree AS outward",
    )


def breadth_first_search(
    edges: DataFrame, sources: DataFrame, side_col: str, other_col: str
) -> DataFrame:
    """Return every vertex reachable from the `sources` in `side_col`, as `(vertex_id, via_id, hops)`.

    Vertices with even `hops` are on the sources' side. `via_id` is the lowest-id neighbour in the previous level.
    Traversed edges are dropped, so each level processes fewer edges and no vertex is revisited.
    """
    spark = edges.sparkSession
    levels_dir = create_scratch_dir(spark, "levels")
    reader = spark.read.schema("vertex_id bigint, via_id bigint")
    remaining_edges = edges.select(side_col, other_col).distinct()
    stale_dfs = []

    level = sources.select(
        F.col(side_col).alias("vertex_id"), F.lit(None).cast("bigint").alias("via_id")
    )
    for hops in count():
        level.write.parquet(f"{levels_dir}/hops={hops}")
        frontier = reader.parquet(f"{levels_dir}/hops={hops}")
        if frontier.isEmpty():
            break
        src_col, dst_col = (other_col, side_col) if hops % 2 else (side_col, other_col)
        flagged_edges = materialize(
            join_lookup(
                remaining_edges,
                frontier.selectExpr(f"vertex_id AS {src_col}", "true AS taken"),
                src_col,
                "left",
            )
        )
        delete_materialized(*stale_dfs)
        stale_dfs = [flagged_edges]
        level = (
            flagged_edges.filter("taken")
            .groupBy(F.col(dst_col).alias("vertex_id"))
            .agg(F.min(src_col).alias("via_id"))
        )
        remaining_edges = flagged_edges.filter("taken IS NULL").drop("taken")
    return spark.read.schema("vertex_id bigint, via_id bigint, hops int").parquet(
        levels_dir
    )
