"""Substring deduplication: remove passages that occur earlier in the corpus, using fixed-block anchors.

Every window of at least `2 * block - 1` words contains one of its document's non-overlapping blocks. The steps are:

1. Index those blocks by fingerprint. The earliest block with a given fingerprint is its anchor.
2. Probe the index with every rolling window of `block` words.
3. Send the words around each matched anchor to the probing chunk, and extend the hit word by word to the left
   and right. The extensions of successive anchors chain into maximal duplicate spans.
4. An anchor shadows later blocks with the same fingerprint, which may continue differently. Those blocks are hits
   themselves, so a duplicate of one and its first occurrence are both among the windows around hits that no
   extension covered. Group these few undecided windows by a 128-bit digest of their words.

No step compares the occurrences of a block pairwise, and a fingerprint collision costs only a failed extension.
Documents are partitioned into chunks of bounded size, each of which emits a given fingerprint or request only once.
A row duplicated often enough to overflow a chunk (a hot key) is searched once; its copies are stripped directly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgebook.llm.arrays import (
    HashIndex,
    intervals_to_mask,
    mask_to_intervals,
    is_new,
    to_list_array,
    concat_ranges,
    row_counts,
    value_counts,
)
from lodgebook.llm.batches import add_columns, digest, sanitize_text
from lodgebook.llm.copies import row_key, split_hot_key_duplicates
from lodgebook.llm.words import SPANS_TYPE, Words, split_words
from lodgebook.operators.joins import join_lookup
from lodgebook.scratch import materialize

WINDOW_WORDS = 20
CHUNK_BYTES = 4 << 20

_MIN_CHUNK_BYTES = 128 << 10
_ROW_BYTES = 64
_MAX_ID = 2**63 - 1

_FINGERPRINTS_SCHEMA = "bucket int, chunk int, probes array<int>, blocks array<int>, ids array<bigint>, places array<int>"
_HITS_SCHEMA = "chunk int NOT NULL, source int NOT NULL, source_id bigint NOT NULL, place int NOT NULL"
_PASSAGES_SCHEMA = "source int, first int, last int, lead int, passage string"
_MATCHES_SCHEMA = "chunk int, id bigint, start int, end int, undecided string"
_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
)


class _Chunk:
    """The documents of one chunk, sorted in corpus order.

    A word's `place` is its word index plus its row index, so blocks from different documents are never adjacent.
    Across the corpus, words are ordered by (document id, chunk, place).
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("id", "ascending"), ("tie_break", "ascending")])
        self.ids = self.rows["id"].to_numpy()
        self.texts = self.rows["text"].combine_chunks().cast(pa.string())
        self.words = split_words(self.texts)

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(
                self.words.offsets + np.arange(len(self.ids) + 1), places, "right"
            )
            - 1
        )


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps, each of which processes one chunk or one index bucket."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _keys(self, words: Words) -> np.ndarray:
        """Return `bucket << 32 | fingerprint` for the block starting at each word."""
        hashes = words.rolling_hashes(self.block)
        return ((hashes >> 32) * self.buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def fingerprint(self, key: tuple, rows: pa.Table) -> pa.Table:
        """Return the chunk's earliest block per fingerprint and the fingerprints of all other windows, by bucket."""
        chunk = _Chunk(rows)
        keys = self._keys(chunk.words)
        blocks, _ = chunk.words.windows(self.block, self.block)
        blocks = blocks[np.argsort(keys[blocks], kind="stable")]
        blocks = blocks[is_new(keys[blocks])]
        is_probe = np.zeros(len(keys), bool)
        is_probe[chunk.words.windows(self.block)[0]] = True
        is_probe[blocks] = False
        probes, _ = value_counts(keys[is_probe])

        buckets, _ = value_counts(
            (np.concatenate([probes, keys[blocks]]) >> 32).astype(np.int32)
        )
        bounds = np.append(buckets, self.buckets).astype(np.int64) << 32
        bucket_offsets = np.searchsorted(keys[blocks], bounds)
        block_rows = chunk.words.rows_of(blocks)
        return pa.table(
            {
                "bucket": buckets,
                "chunk": pa.repeat(key[0], len(buckets)),
                "probes": to_list_array(
                    np.searchsorted(probes, bounds), probes.astype(np.int32)
                ),
                "blocks": to_list_array(bucket_offsets, keys[blocks].astype(np.int32)),
                "ids": to_list_array(bucket_offsets, chunk.ids[block_rows]),
                "places": to_list_array(
                    bucket_offsets, (blocks + block_rows).astype(np.int32)
                ),
            }
        )

    def probe(self, bucket: pa.Table) -> pa.Table:
        """Return the anchors matched by each chunk's windows, excluding self-matches."""
        probes, blocks, ids, places = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("probes", "blocks", "ids", "places")
        )
        probe_chunks, block_chunks = (
            np.repeat(bucket["chunk"].to_numpy(), pc.list_value_length(bucket[name]))
            for name in ("probes", "blocks")
        )
        order = np.lexsort((block_chunks, ids, blocks))
        is_anchor = is_new(blocks[order])
        anchors = order[is_anchor]
        shadowed = order[~is_anchor]
        probe_idx, anchor_idx = HashIndex(blocks[anchors]).matches(
            np.concatenate([probes, blocks[shadowed]])
        )
        chunks = np.concatenate([probe_chunks, block_chunks[shadowed]])[probe_idx]
        pairs, _ = value_counts(anchors[anchor_idx] << 32 | chunks)
        hit = pairs >> 32
        return pa.table(
            {
                "chunk": pairs.astype(np.int32),
                "source": block_chunks[hit],
                "source_id": ids[hit],
                "place": places[hit],
            }
        )

    def quote(self, runs: pa.Table, rows: pa.Table) -> pa.Table:
        """Extract each anchor run with the context a window can cover. `lead` counts the words of left context."""
        chunk = _Chunk(rows)
        first = runs["first"].to_numpy()
        last = runs["last"].to_numpy()
        row = chunk.rows_at(first)
        starts = np.maximum(first - row - self.block + 1, chunk.words.offsets[row])
        ends = np.minimum(last - row + self.window, chunk.words.offsets[row + 1])
        runs_with_lead = runs.append_column(
            "lead", pa.array(first - row - starts, pa.int32())
        )
        return runs_with_lead.append_column(
            "passage", chunk.words.phrases(starts, ends - starts)
        )

    def extend(self, key: tuple, passages: pa.Table, rows: pa.Table) -> pa.Table:
        """Return the chunk's maximal duplicate spans and the first occurrence of each undecided window around a hit."""
        chunk = _Chunk(rows)
        words = chunk.words
        is_duplicate, contains_hit = np.zeros((2, len(words)), bool)
        for batch in _batch_passages(passages):
            hits, left, right = self._extended_hits(chunk, key[0].as_py(), batch)
            contains_hit |= intervals_to_mask(
                len(words), np.maximum(hits - self.block + 1, 0), hits + 1
            )
            is_match = left + right >= self.window
            is_duplicate |= intervals_to_mask(
                len(words),
                (hits - left)[is_match],
                (hits + right)[is_match] - self.window + 1,
            )

        windows, _ = words.windows(self.window)
        undecided = windows[(contains_hit & ~is_duplicate)[windows]]
        encoded = words.phrases(undecided, self.window).dictionary_encode()
        first_occurrences = undecided[np.unique(encoded.indices, return_index=True)[1]]
        is_duplicate[undecided] = True
        is_duplicate[first_occurrences] = False

        starts, ends = mask_to_intervals(is_duplicate, words.offsets)
        all_starts = np.concatenate([starts, first_occurrences])
        return pa.table(
            {
                "chunk": pa.repeat(key[0], len(all_starts)),
                "id": chunk.ids[words.rows_of(all_starts)],
                "start": all_starts.astype(np.int32),
                "end": (
                    np.concatenate([ends - 1, first_occurrences]) + self.window
                ).astype(np.int32),
                "undecided": pa.concat_arrays(
                    [pa.nulls(len(starts), pa.string()), encoded.dictionary]
                ),
            }
        )

    def _extended_hits(
        self, chunk: _Chunk, chunk_id: int, passages: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the positions that hit an earlier anchor, and how many words match before each and from it onward."""
        words = chunk.words
        source_words = split_words(
            passages["passage"].combine_chunks().cast(pa.string())
        )
        source_id, source, first, last, lead = (
            passages[name].to_numpy()
            for name in ("source_id", "source", "first", "last", "lead")
        )
        run_starts = source_words.offsets[:-1] + lead
        anchors = concat_ranges(
            run_starts, (last - first) // self.block + 1, self.block
        )
        windows, _ = words.windows(self.block)
        probe_idx, anchor_idx = HashIndex(self._keys(source_words)[anchors]).matches(
            self._keys(words)[windows]
        )
        hits, anchors = windows[probe_idx], anchors[anchor_idx]

        row = words.rows_of(hits)
        passage = source_words.rows_of(anchors)
        anchor_pos = (
            source[passage].astype(np.int64) << 32
            | first[passage] + anchors - run_starts[passage]
        )
        same_id = source_id[passage] == chunk.ids[row]
        is_earlier = np.where(
            same_id,
            anchor_pos < (chunk_id << 32 | hits + row),
            source_id[passage] < chunk.ids[row],
        )
        hits, anchors, row, passage = (
            hits[is_earlier],
            anchors[is_earlier],
            row[is_earlier],
            passage[is_earlier],
        )

        max_left = np.minimum(
            hits - words.offsets[row], anchors - source_words.offsets[passage]
        ).clip(max=self.block - 1)
        max_right = np.minimum(
            words.offsets[row + 1] - hits, source_words.offsets[passage + 1] - anchors
        )
        max_right = max_right.clip(max=self.window)
        reachable = np.flatnonzero(
            intervals_to_mask(len(words), hits - max_left, hits + max_right)
        )
        combined_words = pa.concat_arrays(
            [
                source_words.strings(np.arange(len(source_words))),
                words.strings(reachable),
            ]
        )
        source_codes = combined_words.dictionary_encode().indices.to_numpy()
        chunk_codes = np.zeros(len(words), source_codes.dtype)
        chunk_codes[reachable] = source_codes[len(source_words) :]

        def count_matching_words(shifts: range, max_lengths: np.ndarray) -> np.ndarray:
            lengths = np.zeros(len(hits), np.int64)
            active = np.arange(len(hits))
            for length, shift in enumerate(shifts, 1):
                active = active[max_lengths[active] >= length]
                active = active[
                    chunk_codes[hits[active] + shift]
                    == source_codes[anchors[active] + shift]
                ]
                lengths[active] = length
            return lengths

        return (
            hits,
            count_matching_words(range(-1, -self.block, -1), max_left),
            count_matching_words(range(self.window), max_right),
        )

    def cut(self, duplicate_spans: pa.Table, rows: pa.Table) -> pa.Table:
        """Remove the words in `duplicate_spans` from the chunk's documents."""
        chunk = _Chunk(rows)
        removed = intervals_to_mask(
            len(chunk.words),
            duplicate_spans["start"].to_numpy(),
            duplicate_spans["end"].to_numpy(),
        )
        return pa.table(
            {
                "row": chunk.rows["row"],
                **_build_result_columns(chunk.texts, chunk.words, removed),
            }
        )

    def cut_copies(self, texts: pa.StringArray) -> dict:
        """Remove all words from known duplicate texts, except texts shorter than one window."""
        words = split_words(texts)
        return _build_result_columns(
            texts, words, np.repeat(words.counts >= self.window, words.counts)
        )


def _build_result_columns(
    texts: pa.StringArray, words: Words, removed: np.ndarray
) -> dict:
    return {
        "text": _remove_words(texts, words, removed),
        "n_words": words.counts,
        "n_removed": row_counts(removed, words.offsets),
        "removed_spans": words.spans(removed),
    }


def _batch_passages(passages: pa.Table) -> Iterator[pa.Table]:
    """Yield batches of about `CHUNK_BYTES`, since a chunk of boilerplate can receive up to one passage per window."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(passages["passage"]).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(is_new(cumulative_bytes // CHUNK_BYTES))
    for start, end in zip(starts, [*starts[1:], len(cumulative_bytes)]):
        yield passages[start:end]


def _remove_words(
    texts: pa.StringArray, words: Words, removed: np.ndarray
) -> pa.StringArray:
    """Delete each span of `removed` words with its trailing whitespace, or leading whitespace if it ends the text."""
    starts, ends = mask_to_intervals(removed, words.offsets)
    row = words.rows_of(starts)
    text_start = words.byte_offsets[row] + 1
    text_end = words.byte_offsets[row + 1]
    edges = np.append(words.edges, 0)
    is_prefix = starts == words.offsets[row]
    is_suffix = ends == words.offsets[row + 1]
    cut_from = (
        np.where(
            is_suffix,
            np.where(is_prefix, text_start, edges[2 * starts - 1]),
            edges[2 * starts],
        )
        - text_start
    )
    cut_to = np.where(is_suffix, text_end, edges[2 * ends]) - text_start

    cleaned = texts.cast(pa.binary()).to_pylist()
    bounds = np.append(np.flatnonzero(is_new(row)), len(row))
    for low, high in zip(bounds, bounds[1:]):
        text = cleaned[row[low]]
        cleaned[row[low]] = b"".join(
            text[a:b]
            for a, b in zip([0, *cut_to[low:high]], [*cut_from[low:high], None])
        )
    return pa.array(cleaned, pa.string())


def find_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return every row of `docs`, removing from `text` each sequence of `window` words that also starts earlier.

    Words are split on ASCII whitespace and compared exactly. Earlier means a lower `doc_id`, or a lower position in
    the same text. Windows are matched against the original input, and the remaining text keeps its formatting. The
    added columns `n_words`, `n_removed` and `removed_spans` count input words and replace columns of the same name.

    A null text has no words and stays null. Null ids sort last. Rows that share an id are ordered by a hash of
    their text, so exactly one of a set of duplicate rows keeps its words. Empty input produces empty output.
    """
    deduped = _deduplicate_substrings(docs, window, chunk_bytes)
    added_cols = StructType.fromDDL(_RESULT_SCHEMA).names[1:]
    return deduped.select(
        F.col("row").dropFields(*added_cols).alias("row"), *added_cols
    ).select("row.*", *added_cols)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate `text` like `find_duplicate_substrings`, but add no columns and drop rows that lose every word."""
    return (
        _deduplicate_substrings(docs, window, CHUNK_BYTES)
        .where("n_removed = 0 OR n_removed < n_words")
        .select("row.*")
    )


def _deduplicate_substrings(
    docs: DataFrame, window: int, chunk_bytes: int
) -> DataFrame:
    total_bytes, hot_keys = _measure_size_and_hot_keys(docs, chunk_bytes)
    max_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max_partitions, math.ceil(total_bytes / min(chunk_bytes, _MIN_CHUNK_BYTES))
    )
    num_chunks = num_partitions * math.ceil(total_bytes / chunk_bytes / num_partitions)
    tasks = _DedupTasks(window, buckets=num_chunks)

    def repartition_and_group(rows: DataFrame, partition_col: str) -> GroupedData:
        return rows.repartitionById(num_partitions, partition_col).groupBy(
            partition_col
        )

    keyed_docs = docs.select(
        row_key().alias("row_key"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("tie_break"),
        sanitize_text("text").alias("text"),
        F.struct("*").withField("text", F.left("text", F.lit(0))).alias("row"),
    )
    docs_to_search, copies = split_hot_key_duplicates(keyed_docs, hot_keys)
    # Chunks are ranges of the tie-breaking hash, so row order does not depend on the number of chunks.
    # All four steps that read the chunks reuse this single shuffle of the texts.
    chunk_id = F.expr(f"int((tie_break >> 32) * {num_chunks} >> 31)")
    chunks = repartition_and_group(
        docs_to_search.drop("row_key").withColumn("chunk", chunk_id), "chunk"
    )

    fingerprints = chunks.applyInArrow(
        lambda key, rows: tasks.fingerprint(key, rows), _FINGERPRINTS_SCHEMA
    )
    runs = _runs(
        repartition_and_group(fingerprints, "bucket").applyInArrow(
            lambda rows: tasks.probe(rows), _HITS_SCHEMA
        ),
        tasks.block,
    )
    # Extract each run once, however many chunks request it; the join distributes copies of a hot run across tasks.
    run_key = ["source", "first", "last"]
    distinct_runs = repartition_and_group(runs.select(run_key).distinct(), "source")
    run_passages = distinct_runs.cogroup(chunks).applyInArrow(
        lambda requests, rows: tasks.quote(requests, rows), _PASSAGES_SCHEMA
    )
    passages = repartition_and_group(join_lookup(runs, run_passages, run_key), "chunk")
    matches = passages.cogroup(chunks).applyInArrow(
        lambda key, chunk_passages, rows: tasks.extend(key, chunk_passages, rows),
        _MATCHES_SCHEMA,
    )

    schema = StructType(
        [keyed_docs.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    ).toNullable()
    duplicate_spans = repartition_and_group(_resolve_duplicate_spans(matches), "chunk")
    arrow_schema = to_arrow_schema(schema)
    result = duplicate_spans.cogroup(chunks).applyInArrow(
        lambda spans, rows: tasks.cut(spans, rows).cast(arrow_schema), schema
    )
    result = result.unionByName(
        add_columns(
            copies.select("row", "text"), "text", _RESULT_SCHEMA, tasks.cut_copies
        )
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return result.withColumn("row", F.col("row").withField("text", text)).drop("text")


def _measure_size_and_hot_keys(
    docs: DataFrame, chunk_bytes: int
) -> tuple[int, DataFrame]:
    """Return the total bytes to partition, and each `row_key` whose duplicates alone would overflow a chunk."""
    row_sizes = docs.select(
        row_key().alias("row_key"),
        (F.zeroifnull(F.octet_length("text")) + _ROW_BYTES).alias("size"),
    )
    is_hot_key = (F.col("count") - 1) * F.col("size") > chunk_bytes
    bytes_to_partition = F.sum(
        F.when(is_hot_key, 1).otherwise(F.col("count")) * F.col("size")
    ).alias("size")
    key_counts = row_sizes.groupBy("row_key", "size").count()
    sizes = materialize(
        key_counts.groupBy(F.when(is_hot_key, F.col("row_key")).alias("row_key")).agg(
            bytes_to_partition
        )
    )
    return sizes.agg(F.sum("size")).first()[0] or 1, sizes.select("row_key").dropna()


def _runs(hits: DataFrame, block_size: int) -> DataFrame:
    """Merge each chunk's hits on consecutive anchors into runs, bounded by the `first` and `last` anchor `place`."""
    window_spec = Window.partitionBy("chunk", "source").orderBy("place")
    hits_with_run = hits.withColumn(
        "run", F.col("place") - block_size * F.row_number().over(window_spec)
    )
    bounds = F.min("place").alias("first"), F.max("place").alias("last")
    return (
        hits_with_run.groupBy("chunk", "source", "source_id", "run")
        .agg(*bounds)
        .drop("run")
    )


def _resolve_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Return the extended matches and all but the earliest of each undecided window (at most one row per chunk)."""
    salt = F.when(F.col("undecided").isNull(), F.struct("chunk", "start"))
    row_number = F.row_number().over(
        Window.partitionBy("undecided", salt).orderBy("id", "chunk")
    )
    hashed = matches.withColumn("undecided", digest(F.col("undecided")))
    return (
        hashed.withColumn("turn", row_number)
        .where("undecided IS NULL OR turn > 1")
        .select("chunk", "start", "end")
    )
