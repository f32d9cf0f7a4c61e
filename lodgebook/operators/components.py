"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every vertex with its representative: the minimum-hash vertex known to be connected
to it. This shrinks any graph by a constant factor in expectation, so a path graph needs a logarithmic number
of iterations. Each task first contracts the edges in its own partition, like a map-side combiner. No step
collects all edges of a vertex, so the cost of a high-degree vertex is proportional to its edge count.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.operators.joins import join_lookup
from lodgebook.scratch import delete_materialized, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `vertex` of the undirected bigint edges `(a, b)` with its `component`, the id of one member."""
    remaining = materialize(_normalize_edges(edges))
    mappings = []
    while (num_edges := remaining.count()) or not mappings:
        # Larger partitions contract more edges locally. A task with all remaining edges needs no further iteration.
        num_tasks = max(math.ceil(num_edges / links_in_memory), 1)
        mappings.append(
            materialize(
                _choose_representatives(
                    remaining.coalesce(num_tasks), len(mappings), links_in_memory
                )
            )
        )
        if num_tasks == 1:
            break
        contracted = materialize(
            _normalize_edges(
                _relabel_vertices(
                    _relabel_vertices(remaining, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
        delete_materialized(remaining)
        remaining = contracted
    delete_materialized(remaining)

    # Compose the mappings starting from the last and smallest to keep the total work linear.
    resolved = mappings.pop()
    while mappings:
        resolved = materialize(_relabel_vertices(mappings.pop(), "leader", resolved))
    return resolved.withColumnRenamed("leader", "component")


def build_star_edges(
    members: DataFrame, group_cols: list[str], member_col: str
) -> DataFrame:
    """Connect each member to the lowest member of its group, avoiding all-pairs edges."""
    centres = members.groupBy(*group_cols).agg(
        F.min(member_col).alias("b"), F.max(member_col).alias("highest")
    )
    return join_lookup(members, centres.filter("b < highest"), group_cols).select(
        F.col(member_col).alias("a"), "b"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_vertices(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        df,
        mapping.selectExpr(f"vertex AS {column}", "leader AS new_name"),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _choose_representatives(
    edges: DataFrame, seed: int, links_in_memory: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= links_in_memory:
                yield _find_local_representatives(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield _find_local_representatives(pa.Table.from_batches(buffer))

    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    candidates = hashed.mapInArrow(contract_partition, "vertex bigint, leader bigint")
    return candidates.groupBy("vertex").agg(
        F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _find_local_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each vertex to the minimum-hash vertex reachable through the given edges."""
    a, b, hash_a, hash_b = (column.to_numpy() for column in edges.columns)
    vertices, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
    vertices = vertices[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

    root = np.arange(len(vertices))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"vertex": vertices, "leader": vertices[root]})
