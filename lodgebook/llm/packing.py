"""Best-fit decreasing bin packing of documents into training sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, so planning needs only a length histogram. The plan's size depends on the
sequence capacity, not the corpus size, and the result is identical to running best-fit piece by piece on all the data.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.llm.arrays import to_list_array, counts_to_offsets, owners, concat_ranges
from lodgebook.llm.batches import add_columns
from lodgebook.llm.tokens import BATCH_BYTES, Encoder
from lodgebook.scratch import materialize

CAPACITY = 1024
EOS_TOKEN_ID = 2

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
_GROUPS_PER_PARTITION = 16


class SlotRange(NamedTuple):
    """Slots for `count` pieces of the same length, starting at rank `first_rank`.

    The slots span consecutive sequences from `first_sequence`. Each sequence holds `per_sequence` contiguous slots
    starting at `first_offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A run of `count` consecutive sequences, each with a remaining capacity of `room` tokens."""

    room: int
    first: int
    count: int


def plan_best_fit(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> Iterator[SlotRange]:
    """Yield slots for the pieces in `histogram`, longest first, placing each in the fullest sequence that fits it."""
    open_ranges: list[_SequenceRange] = []
    num_sequences = 0
    for length in sorted(histogram, reverse=True):
        num_placed = 0
        while remaining := histogram[length] - num_placed:
            best_index = bisect_left(open_ranges, (length,))
            if best_index < len(open_ranges):
                free_space, first, count = open_ranges.pop(best_index)
            else:
                free_space = capacity
                first = num_sequences
                count = max(remaining // (capacity // length), 1)
                num_sequences += count
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            yield SlotRange(
                length,
                num_placed,
                num_filled * per_sequence,
                first,
                per_sequence,
                capacity - free_space,
            )
            num_placed += num_filled * per_sequence
            insort(
                open_ranges,
                _SequenceRange(free_space - per_sequence * length, first, num_filled),
            )
            if num_filled < count:
                insort(
                    open_ranges,
                    _SequenceRange(free_space, first + num_filled, count - num_filled),
                )


@dataclass(frozen=True)
class _TokenSplitter:
    encoder: Encoder
    capacity: int
    end_id: int

    def __call__(self, texts: pa.StringArray) -> dict:
        encoded = self.encoder.encode(texts)
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets[1:], self.end_id
        ).astype("<i4", copy=False)
        token_counts = np.diff(encoded.offsets).astype(np.int64) + 1
        piece_counts = -(-token_counts // self.capacity)
        piece_index = concat_ranges(0, piece_counts)
        ends = (token_counts - (piece_counts - 1) * self.capacity)[
            owners(piece_counts)
        ] + piece_index * self.capacity
        starts = np.maximum(ends - self.capacity, 0)
        byte_offsets = pa.py_buffer(ids.itemsize * counts_to_offsets(ends - starts))
        id_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(piece_index), [None, byte_offsets, pa.py_buffer(ids)]
        )
        pieces = pa.StructArray.from_arrays(
            [piece_index, starts, ends - starts, id_bytes],
            ["piece", "start", "length", "ids"],
        )
        return {"pieces": to_list_array(counts_to_offsets(piece_counts), pieces)}


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split the tokens into pieces that fit in a sequence.

    Only documents longer than `capacity` are split, and only the first piece can be shorter than `capacity`. Returns
    `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian int32).
    A null or empty text produces only `eos_token_id`. Null ids and duplicate rows are processed normally, other
    columns are ignored, and empty input produces empty output.
    """
    splitter = _TokenSplitter(Encoder.from_file(tokenizer_file), capacity, eos_token_id)
    tokenized = add_columns(
        docs.select("doc_id", "text"), "text", _PIECES_SCHEMA, splitter, BATCH_BYTES
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each row's zero-based `sequence_id` and its `offset` in that sequence, replacing any such columns.

    Packing depends only on `length`, which must be between 1 and `capacity`. Pieces of equal length are assigned to
    slots in order of a hash of all their columns, which interleaves the sources. Duplicate rows each get a slot, and
    heavily duplicated rows are salted by input position to spread them out. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    hashed = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.col("length").cast("bigint"),
            F.xxhash64("*").alias("turn"),
            F.monotonically_increasing_id().alias("number"),
            F.struct("*").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = _create_broadcast_table(
        spark, list(plan_best_fit(histogram, capacity)), SlotRange._fields
    )
    candidates = (
        _rank_within_length(hashed, histogram)
        .join(slots, "length")
        .withColumn("slot", F.expr("rank - first_rank"))
    )
    return candidates.filter("slot >= 0 AND slot < count").selectExpr(
        "row.*",
        "first_sequence + slot DIV per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` rows by sequence into `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces).withColumn("ids", ids)
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each row's `rank` among rows of the same length, ordered by the row hash (`turn`).

    To avoid skew, frequent lengths are split into hash ranges that are ranked independently. The number of ranges is
    at most the number of lengths plus a fixed number per shuffle partition.
    """
    spark = df.sparkSession
    num_groups = _GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    total = sum(histogram.values())
    splits = [
        (length, math.ceil(num_groups * count / total))
        for length, count in histogram.items()
    ]
    bucketed = _salt_hot_keys(df, math.ceil(total / num_groups)).join(
        _create_broadcast_table(spark, splits, ("length", "parts")), "length"
    )
    bucketed = bucketed.withColumn(
        "part", F.expr("((turn >> 32) + 2147483648) * parts >> 32")
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    rank_offsets = (
        bucketed.groupBy("length", "part")
        .count()
        .select("length", "part", preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("turn")
    )
    with_offsets = bucketed.join(F.broadcast(rank_offsets), ["length", "part"])
    return with_offsets.select(
        "length", "row", (F.col("before") + local_rank - 1).alias("rank")
    )


def _salt_hot_keys(df: DataFrame, rows_per_range: int) -> DataFrame:
    """Salt the row hash (`turn`) with the row id wherever more than `rows_per_range` rows share it.

    Each hot key fills a whole range, so the broadcast table has fewer rows than there are ranges.
    """
    hot_keys = df.groupBy("turn").count().filter(F.col("count") > rows_per_range)
    salted_hash = F.when(F.col("count").isNull(), F.col("turn")).otherwise(
        F.xxhash64("turn", "number")
    )
    return df.join(F.broadcast(hot_keys), "turn", "left").select(
        "length", salted_hash.alias("turn"), "row"
    )


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple], columns: tuple[str, ...]
) -> DataFrame:
    values = np.array(rows, np.int64).reshape(-1, len(columns))
    return F.broadcast(spark.createDataFrame(pa.table(dict(zip(columns, values.T)))))
