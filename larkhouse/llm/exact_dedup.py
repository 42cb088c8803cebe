"""Exact deduplication using composable polynomial fingerprints.

A text's hash is the sum of ``byte * HASH_BASE ** position`` modulo a prime. A chunk's hash multiplied by
``HASH_BASE ** offset`` is a partial sum, so the chunks of a large text can be hashed in parallel and added in any
order. Matching fingerprints only identify candidate duplicates, which are then verified by comparing their chunks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs, quote
from larkhouse.llm.row_keys import ROW_KEY, fetch_texts, select_retained_docs
from larkhouse.llm.texts import TEXT_BYTES
from larkhouse.llm.working_names import (
    alias,
    restore_column_names,
    prefix_reserved_columns,
)
from larkhouse.operators.frames import with_column, with_columns
from larkhouse.operators.skew import join_salted
from larkhouse.sources.scratch import materialize

HASH_BASE = 0x13C6EF372FE94F83

_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "fingerprint", "row_key")
# Number of salt buckets used to pre-aggregate a skewed group's chunks before the final aggregation in one task.
_COMPARISON_LANES = 32


@dataclass(frozen=True)
class FingerprintConfig:
    """Text comparison settings. ``fold_case`` lowercases A-Z first. The other settings do not affect the grouping."""

    fold_case: bool = False
    chunk_bytes: int = 1 << 16
    modulus: int = (1 << 61) - 1

    def __post_init__(self) -> None:
        if not (0 < self.chunk_bytes <= 1 << 23 and 1 < self.modulus < 1 << 62):
            raise ValueError(
                "chunks of up to 8 MiB and a modulus below 2 ** 62 keep the sums within 64 bits"
            )

    def shifted_hash(self, chunk: str, offset: str) -> Column:
        """Return a chunk's contribution to its text's hash, or 0 for a null chunk."""

        @F.arrow_udf("bigint")
        def hash_chunks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            powers = accumulate(
                repeat(HASH_BASE, self.chunk_bytes - 1),
                lambda acc, x: acc * x % self.modulus,
                initial=1,
            )
            # Split the powers into 31-bit halves so the dot product over a full chunk cannot overflow.
            power_halves = np.array(np.divmod(np.fromiter(powers, np.int64), 1 << 31))

            def compute_partial_hash(data: bytes, byte_offset: int) -> int:
                high, low = (
                    power_halves[:, : len(data)]
                    @ np.frombuffer(self._folded(data), np.uint8)
                ).tolist()
                return (
                    ((high << 31) + low)
                    * pow(HASH_BASE, byte_offset, self.modulus)
                    % self.modulus
                )

            for chunks, offsets in batches:
                pairs = zip(chunks.to_pylist(), offsets.to_pylist(), strict=True)
                yield pa.array(
                    [
                        compute_partial_hash(data, byte_offset) if data else 0
                        for data, byte_offset in pairs
                    ],
                    pa.int64(),
                )

        return hash_chunks(F.expr(chunk), F.expr(offset))

    def comparable(self, chunk: str) -> Column:
        """Return a chunk's bytes for comparison, lowercased if ``fold_case`` is set."""

        @F.arrow_udf("binary")
        def lowercase_chunks(chunks: pa.Array) -> pa.Array:
            return pa.array(map(self._folded, chunks.to_pylist()), pa.binary())

        return lowercase_chunks(chunk) if self.fold_case else F.col(chunk)

    def chunks(self) -> str:
        """Return SQL that explodes ``_bytes`` into ``_offset`` and ``_chunk`` rows. Empty text yields one chunk."""
        offsets = f"sequence(0, greatest(length(_bytes) - 1, 0), {self.chunk_bytes})"
        chunk = f"substring(_bytes, at + 1, {self.chunk_bytes})"
        return f"inline(transform({offsets}, at -> struct(at AS _offset, {chunk} AS _chunk)))"

    def _folded(self, data: bytes) -> bytes:
        return data.lower() if self.fold_case else data


def fingerprint_texts(
    docs: DataFrame,
    how: FingerprintConfig = FingerprintConfig(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``row_key``, unique ``_serial``, ``fingerprint`` (``bytes``, ``hash``) and ``carry`` columns.

    Each text's first chunk is hashed map-side. Only the remaining chunks are shuffled, to be hashed in parallel.
    """
    passthrough_columns = [quote(name) for name in carry]
    texts = docs.selectExpr(
        f"{ROW_KEY} AS row_key", f"{TEXT_BYTES} AS _bytes", *passthrough_columns
    )
    chunks = texts.selectExpr("*", "length(_bytes) AS _length").selectExpr(
        "* EXCEPT (_bytes)", how.chunks()
    )
    head_expr = "IF(_offset = 0, _chunk, NULL)"
    tail_expr = "IF(_offset > 0, _chunk, NULL)"
    partially_hashed = chunks.withColumns(
        {"_hash": how.shifted_hash(head_expr, "_offset"), "_chunk": F.expr(tail_expr)}
    )
    hashed = partially_hashed.hint("rebalance").withColumn(
        "_hash", F.col("_hash") + how.shifted_hash("_chunk", "_offset")
    )
    hashed = materialize(
        hashed.drop("_chunk").withColumn("_serial", F.monotonically_increasing_id())
    )

    partial_hashes = (
        hashed.filter("_offset > 0").select("row_key", "_offset", "_hash").distinct()
    )
    tail_hashes = partial_hashes.groupBy("row_key").agg(
        F.expr(f"bigint(sum(_hash :: DECIMAL(20)) % {how.modulus}) AS _rest")
    )
    head_hashes = hashed.filter("_offset = 0")
    is_multi_chunk = F.col("_length") > how.chunk_bytes
    doc_hashes = join_salted(
        head_hashes.filter(is_multi_chunk), tail_hashes, "row_key", "_serial"
    ).unionByName(head_hashes.filter(~is_multi_chunk), True)
    fingerprint_expr = f"struct(_length AS bytes, (_hash + coalesce(_rest, 0)) % {how.modulus} AS hash) AS fingerprint"
    return materialize(
        doc_hashes.selectExpr(
            "row_key", "_serial", fingerprint_expr, *passthrough_columns
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    how: FingerprintConfig = FingerprintConfig(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Group identical texts and mark the row with the largest ID in each group as kept.

    Returns each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``fingerprint``, ``row_key`` and the columns
    named in ``carry``. Null and empty texts are equal. Null IDs sort lowest. Exactly one row per group is kept, even
    if the largest ID is duplicated. Hash collisions never merge distinct texts, regardless of length. Empty input
    produces empty output. Other columns are ignored, as are ``carry`` columns that share a name with an output column.
    """
    carry = [alias(name) for name in carry if name.lower() not in _RESULT_COLUMNS]
    fingerprints = fingerprint_texts(prefix_reserved_columns(docs), how, carry)
    grouped = _with_duplicate_groups(with_column(fingerprints, "_group", "fingerprint"))
    candidates = materialize(
        grouped.filter("group_size > 1").select("row_key", "fingerprint").distinct()
    )
    texts = with_column(fetch_texts(docs, candidates), "_bytes", TEXT_BYTES)
    chunks = texts.selectExpr("row_key", "fingerprint", how.chunks()).withColumn(
        "_chunk", how.comparable("_chunk")
    )
    differing_offsets = materialize(_find_differing_offsets(chunks))
    if not differing_offsets.isEmpty():
        resolved = join_salted(
            fingerprints,
            materialize(_resolve_hash_collisions(chunks, differing_offsets)),
            "row_key",
            "_serial",
        )
        grouped = _with_duplicate_groups(
            with_column(resolved, "_group", "struct(fingerprint, _variant)")
        )
    result_exprs = {
        "doc_id": "row_key.doc_id",
        "keep_id": "_best.row_key.doc_id",
        "kept": "_best._serial = _serial",
    }
    return restore_column_names(
        with_columns(grouped, **result_exprs).select(
            *_RESULT_COLUMNS, *map(quote, carry)
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, how: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all of their columns."""
    return select_retained_docs(docs, find_exact_duplicates(docs, how))


def _with_duplicate_groups(df: DataFrame) -> DataFrame:
    groups = df.groupBy("_group").agg(
        *exprs("count(*) AS group_size", "max(struct(row_key, _serial)) AS _best")
    )
    return materialize(join_salted(df, groups, "_group", "_serial"))


def _find_differing_offsets(chunks: DataFrame) -> DataFrame:
    """Return the chunk offsets at which texts with the same fingerprint differ.

    Uses a running min and max, so each task holds and shuffles only two chunks per group and offset.
    """
    salt = F.expr(f"spark_partition_id() % {_COMPARISON_LANES} AS _lane")
    partial_bounds = chunks.groupBy("fingerprint", "_offset", salt).agg(
        *exprs("min(_chunk) AS _low", "max(_chunk) AS _high")
    )
    comparisons = partial_bounds.groupBy("fingerprint", "_offset").agg(
        F.expr("min(_low) != max(_high) AS _differs")
    )
    return comparisons.filter("_differs").drop("_differs")


def _resolve_hash_collisions(
    chunks: DataFrame, differing_offsets: DataFrame
) -> DataFrame:
    """Assign each colliding text a ``_variant`` key that identifies its chunk at every differing offset."""
    differing_chunks = chunks.join(differing_offsets, ["fingerprint", "_offset"])
    differing_chunks = differing_chunks.selectExpr(
        "row_key", "struct(fingerprint, _offset, _chunk) AS _content"
    ).distinct()
    row_number_expr = "row_number() OVER (PARTITION BY _content.fingerprint, _content._offset ORDER BY _content._chunk)"
    differing_chunks = materialize(differing_chunks)
    numbered_chunks = with_column(
        differing_chunks.select("_content").distinct(), "_number", row_number_expr
    )
    variant = F.expr(
        "sort_array(collect_list(struct(_content._offset, _number))) AS _variant"
    )
    return (
        join_salted(differing_chunks, numbered_chunks, "_content", "row_key")
        .groupBy("row_key")
        .agg(variant)
    )
