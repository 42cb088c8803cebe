"""Merge, upsert and append incoming batches into stored tables.

Only partitions with updated or deleted rows are rewritten. Other partitions just have their new rows appended, and a
rerun writes nothing.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, is_in, quote
from larkhouse.functions.times import HOUR, time_bucket_index
from larkhouse.operators import merge
from larkhouse.operators.contracts import conform_to_schema, require_columns
from larkhouse.operators.dedupe import dedupe_by_key, order_keys_by_selectivity
from larkhouse.operators.lookups import (
    prepare_lookup,
    broadcast_if_small,
    is_small,
    join_group_summary,
)
from larkhouse.operators.sieve import build_bloom_filter
from larkhouse.schemas import MergeKey
from larkhouse.sources.extents import compute_partition_stats
from larkhouse.sources.partitions import (
    PARTITION,
    cluster_by_partition,
    collect_partition_values,
)
from larkhouse.sources.scratch import materialize
from larkhouse.sources.tables import AppendOnlyTable, Draft, RunId, Table

# Target stored bytes and changed rows per output file when a large change set rewrites a partition.
FILE_BYTES = 128 << 20
CHANGES_PER_FILE = 2_000_000


def merge_snapshot(
    table: Table,
    source: DataFrame,
    key: MergeKey,
    min_ratio: Fraction = merge.MIN_SNAPSHOT_RATIO,
) -> DataFrame:
    """Merge each sender's full snapshot: insert new rows, update changed rows and delete missing rows.

    A sender's existing rows are left unchanged if its snapshot is empty or smaller than ``min_ratio`` of their count.
    Returns the report from ``stage_merge``.
    """
    return apply_merge(table, merge.plan_merge(table.read(), source, key, min_ratio))


def apply_merge(table: Table, plan: merge.MergePlan) -> DataFrame:
    """Stage and commit a merge plan, and return the report from ``stage_merge``."""
    staged_write, report_df = stage_merge(table, plan)
    staged_write.commit()
    return report_df


def stage_merge(table: Table, plan: merge.MergePlan) -> tuple[Draft, DataFrame]:
    """Stage a merge plan, and report each sender's status and ``inserted``, ``updated`` and ``deleted`` counts."""
    plan, sender_columns = replace(plan, compared=materialize(plan.compared)), list(
        plan.key.sender
    )
    staged_write, existing_df = _draft(table, plan.compared, plan.key, plan.first_rows)
    count_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in ("inserted", "updated", "deleted")
    )
    report_df = plan.verdicts.join(
        merge.merge_stats(existing_df, plan.changes, plan.key),
        sender_columns or None,
        "left",
    )
    return staged_write, report_df.selectExpr(
        *map(quote, sender_columns),
        "status",
        "source_rows",
        "rows_before",
        *count_exprs,
    )


def upsert_rows(table: Table, batch: DataFrame, key: MergeKey) -> None:
    """Upsert a batch by key: update matching rows and insert the rest. Nothing is deleted.

    Partition statistics are refreshed immediately, so a rerun writes nothing.
    """
    stage_upsert(table, batch, key).commit()
    compute_partition_stats(table, key)


def stage_upsert(table: Table, batch: DataFrame, key: MergeKey) -> Draft:
    """Stage an upsert without committing it.

    A corrected timestamp can move a row to another partition, so existing rows are looked up by key. Each sender's
    key range in the batch is used to prune the partitions read and the rows shuffled.
    """
    require_columns(batch.schema, table.read([]).schema, f"the batch for {table.path}")
    batch = materialize(batch)
    key_column = quote(key.column)
    key_ranges_df = batch.groupBy(*key.sender).agg(
        *exprs(f"min({key_column}) AS _low", f"max({key_column}) AS _high")
    )
    overlapping_df = join_group_summary(
        compute_partition_stats(table, key), key_ranges_df, key.sender
    ).filter("low <= _high AND high >= _low")
    existing_df = table.read(collect_partition_values(overlapping_df, PARTITION))
    in_range_df = join_group_summary(existing_df, key_ranges_df, key.sender).filter(
        f"{key_column} BETWEEN _low AND _high"
    )
    diff_df = merge.snapshot_diff(
        in_range_df.selectExpr(*map(quote, existing_df.columns)), batch, key
    )
    return _draft(
        table,
        materialize(
            diff_df.filter(f"change_type IN ('{merge.INSERT}', '{merge.UPDATE}')")
        ),
        key,
    )[0]


def replace_rows(
    table: Table, old_df: DataFrame, new_df: DataFrame, key: MergeKey, run: RunId = None
) -> None:
    """Replace ``old_df``, a subset of the table's rows, with ``new_df``, writing only where they differ.

    Intended for streaming jobs, so it also periodically compacts their many small appends.
    """
    diff_df = merge.snapshot_diff(
        conform_to_schema(old_df, table.schema, table.path), new_df, key
    )
    _draft(
        table, materialize(diff_df.filter(f"change_type != '{merge.UNCHANGED}'")), key
    )[0].commit(run)
    table.compact()


def mirror_senders(
    table: Table, source: DataFrame, senders: DataFrame, key: MergeKey
) -> None:
    """Replace all existing rows for the given senders with ``source``, reading only those senders' buckets."""
    existing_df = table.read(
        table.partitioning.in_buckets_of(table.partitions(), senders)
    )
    replace_rows(table, merge.filter_by_senders(existing_df, senders, key), source, key)


def lookup_existing_rows(table: Table, batch: DataFrame, key: MergeKey) -> DataFrame:
    """Return the existing rows that match a checkpointed batch by key. Assumes rows never change partition."""
    keys_df = broadcast_if_small(batch.selectExpr(*map(quote, key.columns)))
    return table.read(table.partitions_of(batch)).join(
        keys_df, order_keys_by_selectivity(key.columns), "left_semi"
    )


def upsert_in_place(table: Table, batch: DataFrame, key: MergeKey) -> None:
    """Upsert a batch, reading only its partitions. Assumes rows never change partition."""
    batch = materialize(batch, table.spark)
    replace_rows(table, lookup_existing_rows(table, batch, key), batch, key)


def read_matching_hours(table: AppendOnlyTable, batch: DataFrame) -> DataFrame:
    """Return the existing rows that match a batch row on hour and bucket columns."""
    bucket_columns = table.partitioning.by
    hour_expr = f"{time_bucket_index(table.partitioning.time, HOUR)} AS _hour"
    existing_df = table.read(
        collect_partition_values(batch, table.partitioning.name)
    ).selectExpr("*", hour_expr)
    hours_df = prepare_lookup(
        batch.selectExpr(*map(quote, bucket_columns), hour_expr).distinct()
    )
    return existing_df.join(hours_df, ["_hour", *bucket_columns], "left_semi").drop(
        "_hour"
    )


def append_unseen(
    table: AppendOnlyTable, batch: DataFrame, keys: Sequence[str]
) -> None:
    """Append one row per key not yet in the table. The key must determine a row's bucket and non-null timestamp."""
    table.append(
        dedupe_by_key(batch, keys).join(
            read_matching_hours(table, batch),
            order_keys_by_selectivity(keys),
            "left_anti",
        )
    )


def _draft(
    table: Table,
    changes_df: DataFrame,
    key: MergeKey,
    inserts_df: DataFrame | None = None,
) -> tuple[Draft, DataFrame]:
    """Stage checkpointed changes and any ``inserts_df``. Also return a superset of the existing rows that changed."""
    before_after_df = merge.get_before_after_rows(changes_df, key)
    partition_expr = table.partition
    affected_partitions = (
        before_after_df.groupBy(*exprs(partition_expr))
        .agg(*exprs("any(is_old)", "count(*)"))
        .collect()
    )
    rewrite_partitions, append_partitions = (
        [
            name
            for name, needs_rewrite, _ in affected_partitions
            if needs_rewrite == flag
        ]
        for flag in (True, False)
    )
    existing_df = table.read(rewrite_partitions)
    is_large_diff = not is_small(changes_df)
    if is_large_diff and (
        bloom_filter := build_bloom_filter(
            changes_df.filter("old IS NOT NULL"), list(map(quote, key.columns))
        )
    ):
        # Shuffle only the rows that may have changed. The rest are copied directly to the new files.
        unchanged_df = bloom_filter.passed(existing_df)
        existing_df = bloom_filter.caught(existing_df)
        merged_df = unchanged_df.union(
            cluster_by_partition(
                merge.apply_diff(existing_df, changes_df, key), partition_expr
            )
        )
        needs_repartition = False
    elif is_large_diff and table.partitioning and not key.repeats:
        file_expr = _target_file_expr(
            table, key, {name: count for name, _, count in affected_partitions}
        )
        merged_df = merge.apply_diff_in_groups(existing_df, changes_df, key, file_expr)
        needs_repartition = False
    else:
        # A small change set is broadcast, so existing rows are copied to the new files without a shuffle.
        # A non-unique key may be skewed, and a join can split a hot key while a window cannot.
        merged_df = merge.apply_diff(existing_df, changes_df, key)
        needs_repartition = is_large_diff
    if inserts_df is not None:
        append_partitions = {
            *append_partitions,
            *table.partitions_of(inserts_df),
        } - set(rewrite_partitions)
        merged_df = merged_df.unionByName(
            inserts_df
            if needs_repartition or table.takes_as_they_come(inserts_df)
            else cluster_by_partition(inserts_df, partition_expr)
        )
    return (
        table.draft_change(
            merged_df, rewrite_partitions, append_partitions, needs_repartition
        ),
        existing_df,
    )


def _target_file_expr(
    table: Table, key: MergeKey, change_counts: Mapping[str, int]
) -> str:
    """Return an expression assigning each row a partition and file, so large partitions are split across tasks."""
    partitions_by_file_count = defaultdict(list)
    for name, size_bytes in table.sizes(change_counts).items():
        # Rounding up to a power of two limits the expression to a few branches, regardless of the partition count.
        partitions_by_file_count[
            1
            << (
                size_bytes // FILE_BYTES + change_counts[name] // CHANGES_PER_FILE
            ).bit_length()
        ].append(name)
    file_count_expr = "1"
    for file_count in sorted(partitions_by_file_count.keys() - {1}):
        file_count_expr = f"IF({is_in(table.partition, partitions_by_file_count[file_count])}, {file_count}, {file_count_expr})"
    return f"concat({table.partition}, '/', pmod(xxhash64({', '.join(map(quote, key.columns))}), {file_count_expr}))"
