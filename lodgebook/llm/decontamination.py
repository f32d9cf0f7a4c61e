"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search (Wu and Manber, 1994).

The patterns are sent to every task, so the corpus is scanned without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.arrays import (
    intervals_to_mask,
    combine_hashes,
    to_list_array,
    counts_to_offsets,
    owners,
    concat_ranges,
    row_counts,
    value_counts,
)
from lodgebook.llm.batches import add_columns, digest, temp_column_name, sanitize_text
from lodgebook.llm.words import NORMALIZED_BYTE_MAP, SPANS_TYPE, Words, split_words
from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup
from lodgebook.scratch import materialize

WINDOW_WORDS = 10
# Maximum size of benchmark text collected and sent to the tasks at once. Its search tables are about 20 times as large.
SHARD_BYTES = 2 << 20

_BLOCK_WORDS = 2
# The text is split into lanes of this many words that are searched in lockstep, so that each step is vectorized.
_LANE_WORDS = 128

# Merges overlapping or adjacent spans from multiple shards. Requires `hit_spans` to be sorted.
_MERGED_SPANS_SQL = """aggregate(hit_spans, slice(hit_spans, 1, 0), (done, span) -> IF(
    span.start <= try_element_at(done, -1).end,
    array_append(slice(done, 1, size(done) - 1), named_struct(
        'start', try_element_at(done, -1).start, 'end', greatest(span.end, try_element_at(done, -1).end))),
    array_append(done, span)))"""


class _PatternIndex:
    """Wu-Manber search tables for the distinct patterns of one length."""

    def __init__(self, items: Words, starts: np.ndarray, length: int):
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.bits = len(starts).bit_length() + 4
        keys = self._keys(items.hashes, starts)
        starts = starts[np.argsort(keys)]
        encoded = items.phrases(starts, length).dictionary_encode()
        pattern_ids = encoded.indices.to_numpy().astype(np.int64)
        self.texts = encoded.dictionary
        self.keys = np.sort(keys)[np.unique(pattern_ids, return_index=True)[1]]

        pattern_item_pairs, _ = value_counts(pattern_ids << 32 | items.rows_of(starts))
        self.items = pattern_item_pairs.astype(np.int32)
        self.item_offsets = counts_to_offsets(np.bincount(pattern_item_pairs >> 32))

        # Shift table: the minimum distance from a block to the end of a pattern. Later blocks write smaller shifts.
        self.shifts = np.full(
            1 << self.bits, min(length - self.block + 1, 255), np.uint8
        )
        for end in range(self.block, length + 1):
            self.shifts[self._slots(items.hashes, starts + end)] = min(
                length - end, 255
            )

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return combine_hashes(
            hashes[ends - offset] for offset in range(1, self.block + 1)
        ) >> (64 - self.bits)

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket (high bits) and pattern hash (low bits), so large buckets can be binary searched."""
        pattern_hashes = combine_hashes(
            hashes[starts + offset] for offset in range(self.length)
        )
        return (
            self._slots(hashes, starts + self.length) << (64 - self.bits)
            | pattern_hashes >> self.bits
        )

    def possible_starts(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate starts that the shift table cannot skip: their last block hashes to a pattern suffix."""
        ends = np.arange(self.length, len(hashes) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(hashes) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._slots(hashes, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidate_ends) - self.length

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, verified by exact string comparison."""
        starts = self.possible_starts(words.hashes)
        starts = starts[
            starts + self.length <= words.offsets[words.rows_of(starts) + 1]
        ]
        keys = self._keys(words.hashes, starts)
        first = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first
        starts = np.repeat(starts, counts)
        patterns = concat_ranges(first, counts)
        is_match = pc.equal(
            words.phrases(starts, self.length), self.texts.take(patterns)
        ).to_numpy(zero_copy_only=False)
        return starts[is_match], patterns[is_match]

    def items_by_row(self, rows: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Return packed `row << 32 | item` pairs for the benchmark items containing each row's matched patterns."""
        pairs, _ = value_counts(rows << 32 | patterns)
        patterns = pairs.astype(np.int32)
        counts = self.item_offsets[patterns + 1] - self.item_offsets[patterns]
        return (
            np.repeat(pairs >> 32 << 32, counts)
            | self.items[concat_ranges(self.item_offsets[patterns], counts)]
        )


@dataclass(frozen=True)
class _ShardMatcher:
    """Matcher for one benchmark shard. Each pattern length has its own index, so short items do not limit shifts."""

    item_ids: pa.Array
    tables: list[_PatternIndex]

    def __call__(self, texts: pa.StringArray) -> dict:
        words = split_words(texts, NORMALIZED_BYTE_MAP)
        hit_mask = np.zeros(len(words), bool)
        pairs = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, patterns = table.occurrences(words)
            hit_mask |= intervals_to_mask(len(words), starts, starts + table.length)
            pairs.append(table.items_by_row(words.rows_of(starts), patterns))
        pairs = value_counts(np.concatenate(pairs))[0]
        row_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return {
            "n_words": words.counts,
            "n_hit": row_counts(hit_mask, words.offsets),
            "item_ids": to_list_array(
                row_offsets, self.item_ids.take(pairs.astype(np.int32))
            ),
            "hit_spans": words.spans(hit_mask),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each row of `docs` with the overlap between its `text` and the `benchmark` items (`item_id`, `text`).

    Matching ignores ASCII case and punctuation. A pattern is any `window` consecutive words of an item, or the whole
    item if it is shorter. Adds `n_words`, `n_hit` (number of words covered by a match), `item_ids` (distinct and
    sorted) and `hit_spans`, replacing existing columns with those names.

    Null and empty texts have no words and never match. Items sharing an id are reported as one item; items with a null
    id produce hits but are omitted from `item_ids`. Duplicate rows are preserved. An empty benchmark produces no hits.
    A benchmark larger than `shard_bytes` is split into shards of about that size, and `docs` is scanned once per shard.
    """
    items = (
        benchmark.select("item_id", sanitize_text("text").alias("text"))
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = math.ceil(total_bytes / shard_bytes)
    if num_shards <= 1:
        annotated = _search(docs, items, window)
    else:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        annotated = _search_shards(
            docs,
            [items.filter(shard_id == shard) for shard in range(num_shards)],
            window,
        )
    return annotated.withColumn(
        "item_ids", F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` reports no hits, with all columns unchanged."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return annotated.filter("n_hit = 0").select("row.*")


def _search(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    shard = items.toArrow()
    words = split_words(
        shard["text"].combine_chunks().cast(pa.string()), NORMALIZED_BYTE_MAP
    )
    lengths = np.minimum(words.counts, window)
    pattern_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts, lengths = (
        concat_ranges(words.offsets[:-1], pattern_counts),
        lengths[owners(pattern_counts)],
    )
    tables = [
        _PatternIndex(words, starts[lengths == length], length)
        for length in value_counts(lengths)[0].tolist()
    ]

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"n_words bigint, n_hit bigint, item_ids array<{id_type}>, hit_spans {SPANS_TYPE}"
    return add_columns(
        docs, "text", schema, _ShardMatcher(shard["item_id"].combine_chunks(), tables)
    )


def _search_shards(docs: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    """Aggregate hits from all but the last shard by text digest, then merge them into the last shard's results."""
    join_key = temp_column_name()
    prior_col = temp_column_name()
    keyed_docs = docs.withColumn(join_key, digest(sanitize_text("text")))
    columns = ("item_ids", "hit_spans")
    hits = [
        materialize(
            _search(keyed_docs, shard, window)
            .filter("n_hit > 0")
            .select(join_key, *columns)
            .distinct()
        )
        for shard in shards[:-1]
    ]
    hits_agg = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in columns)
    ).alias(prior_col)
    joined = join_lookup(
        _search(keyed_docs, shards[-1], window),
        union_by_name(*hits).groupBy(join_key).agg(hits_agg),
        join_key,
        "left",
    )
    merged_cols = {
        name: F.array_sort(F.coalesce(F.concat(name, F.col(prior_col)[name]), name))
        for name in columns
    }
    return (
        joined.withColumns(merged_cols)
        .withColumn("hit_spans", F.expr(_MERGED_SPANS_SQL))
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .drop(join_key, prior_col)
    )
