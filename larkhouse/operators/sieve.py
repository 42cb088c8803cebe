"""Pre-filter a large table against a large key set without shuffling the table.

The keys are broadcast as a Bloom filter, at about two bytes per key. There are no false negatives and roughly 1% false
positives, so an exact check must follow, but only for the rows that matched.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs
from larkhouse.operators.lookups import is_small
from larkhouse.sources.scratch import materialize

VALUES_PER_WORD = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the key expressions ``values``. Rows with null-safe equal keys always get the same result."""

    values: Sequence[str]
    words: DataFrame
    size: int

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the filter, including false positives."""
        return self._join(rows, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter, the exact complement of ``caught``."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.values, self.size)
        return rows.join(
            F.broadcast(self.words),
            exprs(f"_word = {word_index} AND (_bits & {mask}) = {mask}"),
            how,
        )


def build_bloom_filter(
    keys_df: DataFrame, key_exprs: Sequence[str], key_cols: Sequence[str] | None = None
) -> BloomFilter | None:
    """Build a Bloom filter on ``key_exprs``, or return None if it is too large to broadcast.

    ``keys_df`` should be materialized. ``key_cols`` names its columns that hold precomputed key values, if any.
    """
    size = keys_df.count() // VALUES_PER_WORD + 1
    word_index, mask = _bloom_word_and_mask(key_cols or key_exprs, size)
    words = materialize(
        keys_df.groupBy(*exprs(f"{word_index} AS _word")).agg(
            *exprs(f"bit_or({mask}) AS _bits")
        )
    )
    return BloomFilter(key_exprs, words, size) if is_small(words) else None


def _bloom_word_and_mask(key_exprs: Sequence[str], size: int) -> tuple[str, str]:
    hash_expr = f"xxhash64({', '.join(key_exprs)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    return f"pmod(shiftright({hash_expr}, 24), {size})", f"({mask})"
