"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions the rows into buckets by a seeded hash. The second loads one bucket at a time, permutes it
with Fisher-Yates and writes it. The concatenated buckets form a uniform permutation of all rows (Sanders, "Random
permutations on distributed, external and hierarchical memory", 1998), which is split into shards of equal length.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs
from larkhouse.llm.row_keys import serialize_metadata
from larkhouse.llm.texts import TEXT
from larkhouse.llm.working_names import restore_column_names, prefix_reserved_columns
from larkhouse.operators.frames import with_column, with_columns
from larkhouse.operators.lookups import broadcast_if_small
from larkhouse.operators.ranking import number_rows
from larkhouse.sources.scratch import materialize

# Estimated size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 256
# Spark tracks a shuffle block for every pair of map and reduce tasks, so a shuffle cannot have millions of tasks.
MAX_TASKS = 1 << 16


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 42,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet to the new directory ``path``, and read it back.

    Each shard is a partition directory ``shard=N``, whose files contain runs of consecutive slots.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    shuffled.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 42, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Return all rows in random order with a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. The order depends only on the rows and the arguments, not on the input
    partitioning, so task retries are deterministic. Rows with nulls, duplicate texts and duplicate rows are treated
    like any other. A task holds about ``bucket_bytes`` of text in memory at a time, or a single larger row.
    With fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    docs = prefix_reserved_columns(docs.drop("shard", "slot"))
    keyed_docs, key_stats = _with_shuffle_keys(docs, seed, bucket_bytes)
    total_rows, total_bytes = key_stats.agg(
        *exprs("coalesce(sum(_rows), 0)", "coalesce(sum(_bytes), 0)")
    ).first()
    num_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    bucket = f"int(pmod(_draw, {num_buckets}))"
    shard_starts = np.array(
        [total_rows * shard // num_shards for shard in range(num_shards)]
    )

    def shuffle_bucket(rows: pa.Table, offset_table: pa.Table) -> pa.Table:
        (offset_row,) = offset_table.to_pylist()
        # Sort first because the input order is nondeterministic. NumPy's shuffle implements Fisher-Yates.
        order = (
            pc.sort_indices(rows, [("_draw", "ascending"), ("_metadata", "ascending")])
            .to_numpy()
            .copy()
        )
        np.random.default_rng([seed % (1 << 64), offset_row["_bucket"]]).shuffle(order)
        positions = offset_row["_before"] + np.arange(len(order))
        shard = np.searchsorted(shard_starts, positions, side="right") - 1
        shuffled = rows.drop_columns(["_draw", "_metadata", "_bucket"]).take(order)
        return shuffled.append_column(
            "slot", [positions - shard_starts[shard]]
        ).append_column("shard", [np.int32(shard)])

    # Task size is independent of spark.sql.shuffle.partitions. A task with several buckets processes them sequentially.
    num_tasks = min(num_buckets, MAX_TASKS)
    inputs = with_column(keyed_docs, "_bucket", bucket), _compute_bucket_offsets(
        with_column(key_stats, "_bucket", bucket), num_buckets
    )
    bucketed_docs, offsets = (
        df.repartitionById(num_tasks, "_bucket").groupBy("_bucket") for df in inputs
    )
    schema = with_columns(docs, slot="0L", shard="0").schema.toNullable()
    return restore_column_names(
        bucketed_docs.cogroup(offsets).applyInArrow(shuffle_bucket, schema)
    )


def _with_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a pseudorandom shuffle key (``_draw``), and the ``_rows`` and ``_bytes`` totals per key.

    The key is a hash of id and text. Hot keys that would skew their bucket are salted with a row number and
    rehashed. The numbering order among otherwise identical rows does not affect the result.
    """
    keyed_docs = with_columns(
        docs,
        _draw=f"xxhash64({seed}, doc_id, text)",
        _metadata=serialize_metadata(docs),
    )
    keyed_docs = with_column(
        keyed_docs, "_bytes", f"octet_length({TEXT}) + {_ROW_OVERHEAD_BYTES}L"
    )
    key_stats = materialize(
        keyed_docs.groupBy("_draw").agg(
            *exprs("count(*) AS _rows", "sum(_bytes) AS _bytes")
        )
    )
    is_hot_key = F.expr(f"_rows > 1 AND _bytes > {bucket_bytes // 4}")
    if key_stats.filter(is_hot_key).isEmpty():
        return keyed_docs.drop("_bytes"), key_stats
    hot_keys = broadcast_if_small(
        materialize(key_stats.filter(is_hot_key).select("_draw"))
    )
    hot_rows = keyed_docs.join(hot_keys, "_draw", "left_semi").withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    numbered = number_rows(
        materialize(hot_rows), ["_draw", "_metadata", "_serial"], "_number"
    )
    salted = with_column(numbered, "_draw", "xxhash64(_draw, _number)").drop(
        "_number", "_serial"
    )
    all_rows = salted.unionByName(keyed_docs.join(hot_keys, "_draw", "left_anti"))
    return all_rows.drop("_bytes"), key_stats.filter(~is_hot_key).union(
        salted.selectExpr("_draw", "1L", "_bytes")
    )


def _compute_bucket_offsets(key_stats: DataFrame, num_buckets: int) -> DataFrame:
    """Compute bucket row offsets (``_before``) with a two-level prefix sum, limiting windows to about sqrt(num_buckets) rows."""
    counts = key_stats.groupBy("_bucket").agg(F.sum("_rows").alias("rows"))
    counts = with_column(
        materialize(counts), "block", f"_bucket DIV {math.isqrt(num_buckets)}"
    )
    block_counts = counts.groupBy("block").agg(F.sum("rows").alias("rows"))
    block_offsets = block_counts.selectExpr(
        "block", "sum(rows) OVER (ORDER BY block) - rows AS earlier"
    )
    offset_expr = "earlier + sum(rows) OVER (PARTITION BY block ORDER BY _bucket) - rows AS _before"
    return counts.join(block_offsets, "block").selectExpr("_bucket", offset_expr)
