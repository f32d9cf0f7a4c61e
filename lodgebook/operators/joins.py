"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a table with a few fixed-width columns: a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000
# Maximum number of keys pushed down to a scan as an IN list.
MAX_PUSHDOWN_KEYS = 1_000
# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**20


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def join_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti `rows.join(table, on, how)` where `rows` may have skewed keys.

    Spark broadcasts `table` only if its size is under the broadcast threshold. Otherwise the join
    shuffles, and adaptive query execution (AQE) splits a skewed partition across tasks. AQE skips this
    when a side comes directly from an aggregation on the same key, or when the next operator reuses the
    join's partitioning, and nearly every lookup meets one of these conditions. A null-safe comparison is
    planned on derived join keys, which avoids both cases. Null keys still never match.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    key_aliases = {key: f"_{key}_found" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    candidates = rows.filter(keys_not_null) if how in ("inner", "semi") else rows
    return candidates.join(
        table.filter(keys_not_null).withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def join_narrow_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    max_table_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Like `join_lookup`, for a table with a few fixed-width columns and at most `max_table_rows` rows.

    Spark estimates the table's size from its source files, including long text columns, and would shuffle `rows`
    unnecessarily. The row count is a tighter bound. Nothing is broadcast if the session disables broadcast joins.
    """
    if _is_broadcast_enabled(rows) and max_table_rows <= MAX_BROADCAST_ROWS:
        joined = rows.join(F.broadcast(table), on, how)
        return joined.select(*rows.columns, *joined.columns[len(rows.columns) :])
    return join_lookup(rows, table, on, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on all columns of `keys`, without shuffling `rows`.

    Each key's hash sets one bit in a bitmap of bounded size. Collisions cause false positives, so the first DataFrame
    still needs an exact join. It contains all rows if the session disables broadcast joins.
    """
    if (
        not _is_broadcast_enabled(rows)
        or rows.select(*keys.columns).dtypes != keys.dtypes
    ):
        return rows, rows.limit(0)
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * BITMAP_WORDS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.expr("1L"), (bit_index % 64).cast("int"))
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all of its columns.

    Small key sets are pushed down to the scan as predicates, so Parquet can skip non-matching pages.
    For large key sets, a Bloom filter drops most non-matching rows before the join's shuffle.
    """
    distinct_keys = keys.distinct()
    collected_keys = distinct_keys.take(MAX_PUSHDOWN_KEYS + 1)
    if len(collected_keys) <= MAX_PUSHDOWN_KEYS:
        for column in keys.columns:
            rows = rows.filter(
                F.col(column).isin(list({key[column] for key in collected_keys}))
            )
        if len(keys.columns) == 1:
            return rows
    else:
        rows, _ = split_by_bloom_filter(rows, keys)
    return join_lookup(rows, distinct_keys, keys.columns, "semi")
