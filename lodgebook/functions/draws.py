"""Deterministic pseudorandom column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate pseudorandom values that depend only on a seed, a row key and a label.

    Unlike `rand(seed)`, the results are stable across repartitioning and task retries.
    Values generated with different labels are independent.
    """

    seed: int
    key: str

    def _hash(self, label: str, *extra_cols: Column) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}:{label}"), self.key, *extra_cols)

    def integer(self, label: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniformly distributed bigint between `low` and `high`, inclusive."""
        return F.pmod(self._hash(label), F.lit(high - low + 1)) + low

    def day(self, label: str, start: Column, end: Column) -> Column:
        """Return a uniformly distributed date between `start` and `end`, inclusive."""
        return F.date_add(
            start, self.integer(label, 0, F.datediff(end, start)).cast("int")
        )

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Choose one of `values` with equal probability."""
        return F.get(
            F.lit(list(values)), self.integer(label, 0, len(values) - 1).cast("int")
        )

    def sample(self, label: str, values: Sequence[str], size: Column) -> Column:
        """Sample `size` elements of `values` without replacement, in random order."""
        hashed = F.transform(
            F.lit(list(values)),
            lambda v: F.struct(self._hash(label, v), v.alias("value")),
        )
        return F.slice(F.sort_array(hashed)["value"], 1, size.cast("int"))

    def hex_key(self, label: str) -> Column:
        """Return a 32-digit hexadecimal key."""
        return F.md5(F.concat_ws(":", F.lit(f"{self.seed}:{label}"), self.key))
