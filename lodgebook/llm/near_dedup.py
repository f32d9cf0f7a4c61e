"""Near-duplicate document clustering using LSH banding of DartMinHash signatures and exact verification.

1. Identical texts collapse into one node, so exact duplicates cost no more than a single document.
2. Nodes that share a band form a bucket. Buckets with the same minimum node (the pivot) form a candidate group.
3. Each group is hash-partitioned into tiles of bounded size, with the pivot replicated to every tile. A task clusters
   a tile exactly and emits one edge per node rather than all pairs. This fully resolves single-tile groups and
   connects almost all of a large group of near duplicates.
4. If a multi-tile group still has several components, its tiles are compared pairwise so that no edge is missed. This
   skips pairs within the largest component, and nodes that share too few shingles with other components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgebook.llm.arrays import (
    combine_hashes,
    is_new,
    to_list_array,
    mix64,
    counts_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    value_counts,
)
from lodgebook.llm.batches import ROW_BITS, add_columns, iter_slices, sanitize_text
from lodgebook.llm.copies import row_key, split_hot_key_duplicates, text_digest
from lodgebook.llm.darts import WeightedSets, dart_signatures
from lodgebook.llm.words import split_words
from lodgebook.operators.components import connected_components
from lodgebook.operators.joins import join_lookup
from lodgebook.scratch import materialize

# Target number of shingles per tile. A task compares at most two tiles, each about 1.3 MB of text.
TILE_WEIGHT = 200_000
# Approximate cap on members per tile for short texts, since comparison costs up to O(members * shingles).
TILE_MEMBERS = 400

_ELEMENT_BITS = 64 - ROW_BITS
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Similarity:
    """Weighted Jaccard similarity over lowercased word shingles, weighted by occurrence count.

    A text that is empty or shorter than a shingle counts as one shingle. With the default bands, the false negative
    rate is 0.00007 at the threshold and less than one in a billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def shingles(self, texts: pa.StringArray) -> WeightedSets:
        """Return the weighted shingle sets for one slice of texts."""
        words = split_words(pc.utf8_lower(texts))
        starts, counts = words.windows(self.shingle_words)
        short_rows = np.flatnonzero(counts == 0)
        lengths = words.counts[short_rows]
        positional_hashes = mix64(
            words.hashes[concat_ranges(words.offsets[short_rows], lengths)]
            + concat_ranges(0, lengths).view(np.uint64)
        )
        short_text_hashes = row_sums(
            positional_hashes.view(np.int64), counts_to_offsets(lengths)
        ).view(np.uint64)

        rows = np.concatenate([owners(counts), short_rows]).view(np.uint64)
        hashes = np.concatenate(
            [words.rolling_hashes(self.shingle_words)[starts], short_text_hashes]
        )
        keys, weights = value_counts(rows << _ELEMENT_BITS | hashes >> ROW_BITS)
        offsets = np.searchsorted(
            keys >> _ELEMENT_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
        )
        return WeightedSets(keys & (1 << _ELEMENT_BITS) - 1, weights, offsets)

    def sign(self, texts: pa.StringArray) -> dict:
        """Compute the total shingle weight and LSH band keys of each text."""
        sets = self.shingles(texts)
        signatures = dart_signatures(sets, self.bands * self.band_rows)
        keys = combine_hashes(signatures.reshape(-1, self.band_rows).T).view(np.int64)
        return {
            "weight": sets.totals,
            "bands": to_list_array(np.arange(len(texts) + 1) * self.bands, keys),
        }

    def occurrences(self, texts: pa.StringArray) -> dict:
        """Expand each text into an unweighted set with one element per shingle occurrence, preserving similarity."""
        expanded = self.shingles(texts).strips()
        return {
            "elements": to_list_array(
                expanded.offsets, expanded.elements.view(np.int64)
            )
        }

    def links(self, cell: pa.Table) -> pa.Table:
        """Return the edges `(a, b)` of a spanning forest that connects the similar nodes in a cell."""
        sets = pa.concat_arrays(
            [
                self.occurrences(batch)["elements"]
                for batch in iter_slices(cell["text"].combine_chunks())
            ]
        )
        edges = _find_spanning_edges(
            sets.values.to_numpy(), np.diff(sets.offsets), self.threshold - _TOLERANCE
        )
        endpoints = cell["node"].to_numpy()[
            np.array(list(edges), np.int64).reshape(-1, 2)
        ]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _find_spanning_edges(
    elements: np.ndarray, sizes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield `(root, member)` edges one component at a time, comparing each new member with all unassigned sets."""
    order = np.argsort(elements)
    element_ids = np.empty(len(elements), np.int64)
    element_ids[order] = np.cumsum(is_new(elements[order])) - 1
    is_shared = np.bincount(element_ids)[element_ids] > 1
    shared = element_ids[is_shared]
    counts = row_sums(is_shared, counts_to_offsets(sizes))
    offsets = counts_to_offsets(counts)

    in_member = np.zeros(len(elements), bool)
    unassigned = np.flatnonzero(counts >= threshold * sizes)
    while len(unassigned) > 1:
        root, stack, unassigned = unassigned[0], [unassigned[0]], unassigned[1:]
        while stack and len(unassigned):
            member = stack.pop()
            member_elements = shared[offsets[member] : offsets[member + 1]]
            in_member[member_elements] = True
            overlap = row_sums(
                in_member[
                    shared[concat_ranges(offsets[unassigned], counts[unassigned])]
                ],
                counts_to_offsets(counts[unassigned]),
            )
            in_member[member_elements] = False
            is_similar = overlap >= threshold * (
                sizes[member] + sizes[unassigned] - overlap
            )
            yield from ((root, neighbor) for neighbor in unassigned[is_similar])
            stack.extend(unassigned[is_similar])
            unassigned = unassigned[~is_similar]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id` and `class_size` for each row of `docs`.

    A cluster is a connected component of the similarity graph, and its `class_id` is its minimum `doc_id`.
    Null, empty and blank texts are duplicates of each other. Duplicate rows are retained and count towards the size.
    `class_id` is null only if every id in the cluster is null. Other columns are ignored, and empty input produces
    empty output.
    """
    signatures, keyed_rows = _build_signatures_and_keyed_rows(
        docs.select("doc_id", "text"), similarity, tile_weight
    )
    clustered = _assign_clusters(signatures, keyed_rows, similarity, tile_weight)
    return clustered.selectExpr("doc_id", "first.doc_id AS class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum `doc_id`, per cluster (see `cluster_near_duplicates`)."""
    signatures, keyed_rows = _build_signatures_and_keyed_rows(
        docs, similarity, tile_weight
    )
    clustered = _assign_clusters(signatures, keyed_rows, similarity, tile_weight)
    duplicate_keys = (
        clustered.filter("row_key != first.row_key").select("row_key").distinct()
    )
    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        keyed_rows.join(duplicate_keys, "row_key", "anti")
        .withColumn("turn", row_num)
        .filter("turn = 1")
        .select("row.*")
    )


def _build_signatures_and_keyed_rows(
    docs: DataFrame, similarity: Similarity, tile_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's signature and the full rows by key, deduplicated where duplicates exceed `tile_weight`."""
    keyed = docs.select(
        "doc_id", "text", text_digest().alias("digest"), row_key().alias("row_key")
    )
    signatures = materialize(
        add_columns(
            keyed, "text", "weight bigint, bands array<bigint>", similarity.sign
        ).drop("text")
    )
    key_counts = signatures.groupBy("row_key", "weight").count()
    hot_keys = materialize(
        key_counts.filter(f"(count - 1) * weight > {tile_weight}").select("row_key")
    )
    keyed_rows, _ = split_hot_key_duplicates(
        docs.select(row_key().alias("row_key"), F.struct("*").alias("row")), hot_keys
    )
    return signatures, keyed_rows


def _assign_clusters(
    signatures: DataFrame,
    keyed_rows: DataFrame,
    similarity: Similarity,
    tile_weight: int,
) -> DataFrame:
    """Return each row's `doc_id` and `row_key` with its cluster's representative (`first`) and `class_size`."""
    distinct_texts = signatures.groupBy("digest").agg(
        F.min(
            F.struct(F.col("doc_id").isNull().alias("is_last"), "doc_id", "row_key")
        ).alias("first"),
        F.count("*").alias("class_size"),
        *(F.any_value(name).alias(name) for name in ("weight", "bands")),
    )
    nodes = materialize(
        distinct_texts.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    members = materialize(
        _build_candidate_groups(nodes, least_weight=tile_weight // TILE_MEMBERS)
    )
    candidates = nodes.select("node", "first.row_key").join(
        members.select("node").distinct(), "node"
    )
    texts = (
        keyed_rows.select("row_key", "row.text")
        .join(candidates, "row_key")
        .withColumn("text", sanitize_text("text"))
    )
    texts = materialize(texts.dropDuplicates(["row_key"]).drop("row_key"))
    components = _find_components(members, texts, similarity, tile_weight)

    matched = nodes.join(components, "node").select(
        "digest", "component", "first", "class_size"
    )
    clusters = matched.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("class_size").alias("class_size")
    )
    singletons = nodes.join(components, "node", "anti").select(
        "digest", "first", "class_size"
    )
    clusters_by_digest = (
        join_lookup(matched.select("digest", "component"), clusters, "component")
        .drop("component")
        .union(singletons)
    )
    return join_lookup(
        signatures.select("doc_id", "row_key", "digest"), clusters_by_digest, "digest"
    )


def _build_candidate_groups(nodes: DataFrame, least_weight: int) -> DataFrame:
    """Return distinct `(pivot, node, weight)` rows for multi-node LSH buckets. Each group includes its own pivot."""
    entries = nodes.selectExpr(
        "node", f"greatest(weight, {least_weight}) AS weight", "explode(bands) AS band"
    )
    buckets = entries.groupBy("band").agg(
        F.min("node").alias("pivot"), F.max("node").alias("highest")
    )
    return (
        join_lookup(entries, buckets.filter("pivot < highest"), "band")
        .select("pivot", "node", "weight")
        .distinct()
    )


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity, tile_weight: int
) -> DataFrame:
    """Return the connected `component` of each `node` that has a match in any of its candidate groups."""

    def find_edges(cells: DataFrame) -> DataFrame:
        with_text = join_lookup(cells.select("pivot", "cell", "node"), texts, "node")
        return with_text.groupBy("pivot", "cell").applyInArrow(
            lambda cell: similarity.links(cell), "a bigint, b bigint"
        )

    def label_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges).withColumnRenamed("vertex", "node")

    tile_counts = members.groupBy("pivot").agg(
        F.expr(f"least(ceil(sum(weight) / {tile_weight}), count(*) - 1) AS tiles")
    )
    tiled = materialize(join_lookup(members, tile_counts, "pivot"))
    cell = F.expr(
        "explode(IF(node = pivot, sequence(0L, tiles - 1), array(pmod(xxhash64(node), tiles))))"
    )
    components = label_components(find_edges(tiled.withColumn("cell", cell)))

    multi_tile = join_lookup(tiled.filter("tiles > 1"), components, "node", "left")
    unresolved = _filter_unresolved_groups(
        multi_tile.selectExpr(
            "pivot", "node", "weight", "coalesce(component, node) AS component"
        )
    )
    if not unresolved.isEmpty():
        unresolved = _filter_unresolved_groups(
            join_lookup(
                unresolved,
                _prune_by_shingle_overlap(unresolved, texts, similarity),
                "node",
                "semi",
            )
        )
    if unresolved.isEmpty():
        return components
    return label_components(
        find_edges(_build_cross_component_cells(unresolved, tile_weight)).union(
            components
        )
    )


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of groups that contain more than one component."""
    members = materialize(members)
    unresolved_groups = (
        members.groupBy("pivot")
        .agg(F.expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    return materialize(join_lookup(members, unresolved_groups, "pivot", "semi"))


def _prune_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the nodes that share enough shingles with all other components combined to reach the threshold.

    This prunes, in linear time, documents that collide only because they share a passage.
    """
    nodes = texts.join(members.select("node", "component").distinct(), "node")
    shingled = add_columns(
        nodes, "text", "elements array<bigint>", similarity.occurrences
    )
    elements = shingled.withColumn("weight", F.size("elements")).withColumn(
        "element", F.explode("elements")
    )
    shared = (
        elements.groupBy("element")
        .agg(F.expr("min(component) < max(component) AS crosses"))
        .filter("crosses")
    )
    overlap_counts = (
        join_lookup(elements, shared, "element", "semi")
        .groupBy("node", "weight")
        .count()
    )
    return overlap_counts.filter(
        F.col("count") >= (similarity.threshold - _TOLERANCE) * F.col("weight")
    ).select("node")


def _build_cross_component_cells(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign members to cells (tile pairs) covering every pair in a group, except within its largest component.

    The first `minor` tiles hold the smaller components, and the next `major` tiles hold the largest.
    """
    weights = members.groupBy("pivot", "component").agg(F.sum("weight").alias("weight"))
    layout = weights.groupBy("pivot").agg(
        F.expr("max_by(component, (weight, component)) AS largest"),
        F.expr(f"ceil(max(weight) / {tile_weight}) AS major"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {tile_weight}) AS minor"),
    )
    tile = F.expr(
        "IF(component = largest, minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor))"
    )
    other_tile = F.expr(
        "explode(sequence(0L, minor - 1 + IF(component = largest, 0, major)))"
    )
    tile_pairs = (
        join_lookup(members, layout, "pivot")
        .withColumn("tile", tile)
        .withColumn("partner", other_tile)
    )
    return tile_pairs.withColumn(
        "cell", F.expr("least(tile, partner) + minor * greatest(tile, partner)")
    )
