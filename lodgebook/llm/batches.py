"""Computing columns from whole texts in Arrow batches, without a shuffle and in bounded memory."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgebook.llm.arrays import counts_to_offsets

# Working arrays take some dozen bytes for each byte of text, and are fastest while they fit a processor's cache.
SLICE_BYTES = 1 << 19
# A row's number in its slice fits this many bits, so that it can share one integer with a hash.
ROW_BITS = 10


def sanitize_text(column: str) -> Column:
    """A text column as every operator reads it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def digest(text: Column) -> Column:
    """128 bits of a text's SHA-256, which stand in for it in shuffles."""
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without copying them, and the offsets at which the texts start."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, cuts: np.ndarray) -> pa.StringArray:
    """The strings between consecutive cuts of UTF-8 bytes, without copying them."""
    return pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)
    )


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Consecutive parts of at most `max_bytes`, in which a row counts as `SLICE_BYTES >> ROW_BITS` bytes at least.

    A longer text is a part of its own; no text is ever cut. Without texts there is one empty part.
    """
    offsets = counts_to_offsets(
        np.maximum(pc.binary_length(texts).to_numpy(), SLICE_BYTES >> ROW_BITS)
    )
    start = 0
    while start < max(len(texts), 1):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield texts[start:end].cast(pa.string())
        start = end


def add_columns(
    rows: DataFrame,
    text: str,
    schema: str,
    compute: Callable[[pa.StringArray], Mapping],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """`rows` with the columns of `schema`, which `compute` returns by name for a slice of the column `text`.

    Only the text goes to Python. Other columns stay as they are, unless a new one has the same name and replaces them.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def per_batch(texts: pa.Array) -> pa.Array:
        parts = [
            pa.RecordBatch.from_pydict(compute(part), arrow_schema)
            for part in iter_slices(texts, max_bytes)
        ]
        return pa.concat_batches(parts).to_struct_array()

    # The mark keeps Catalyst from copying the call into a later filter, which would compute everything twice.
    call = F.arrow_udf(per_batch, fields).asNondeterministic()
    result = temp_column_name()
    computed = rows.withColumn(result, call(sanitize_text(text)))
    return computed.withColumns(
        {name: F.col(result)[name] for name in fields.names}
    ).drop(result)


def temp_column_name() -> str:
    """A name for a working column that no column of the caller's can have."""
    return f"_{uuid.uuid4().hex}"
