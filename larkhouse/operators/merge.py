"""Diff and merge a target table with a source snapshot, returning DataFrames without modifying the table."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from larkhouse.functions.checksums import row_hash
from larkhouse.functions.sql import all_of, any_of, exprs, literal, quote
from larkhouse.operators.contracts import conform_to_schema
from larkhouse.operators.dedupe import dedupe_by_key, order_keys_by_selectivity
from larkhouse.operators.lookups import (
    prepare_lookup,
    broadcast_if_small,
    reads_little,
    join_group_summary,
)
from larkhouse.operators.sieve import BloomFilter, build_bloom_filter
from larkhouse.schemas import MergeKey
from larkhouse.sources.scratch import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"
ACCEPTED = "accepted"
REFUSED = "refused"
NOT_DELIVERED = "not_delivered"

# Minimum ratio of source keys to target rows for a full snapshot to be accepted. A Fraction keeps the threshold exact.
MIN_SNAPSHOT_RATIO = Fraction(9, 10)


@dataclass(frozen=True)
class MergePlan:
    """The changes needed to sync a target table with a source snapshot.

    Attributes:
        verdicts: The result of ``check_snapshot_size``, one row per sender.
        compared: The ``changes`` found by row-level comparison.
        first_rows: The remaining inserts, if any, in the table's schema: rows with unique keys from new senders.
    """

    key: MergeKey
    verdicts: DataFrame
    compared: DataFrame
    first_rows: DataFrame | None = None

    @property
    def changes(self) -> DataFrame:
        """The inserts, updates and deletes for accepted senders, in ``snapshot_diff`` format."""
        if self.first_rows is None:
            return self.compared
        insert_exprs = [
            *map(quote, self.key.columns),
            f"'{INSERT}'",
            "0L",
            "NULL",
            _values_struct(self.first_rows, self.key),
        ]
        return self.compared.union(self.first_rows.selectExpr(*insert_exprs))

    def refused(self) -> DataFrame:
        """Return the size check results for senders whose snapshot was rejected as too small."""
        return self.verdicts.filter(f"status = '{REFUSED}'")


def check_snapshot_size(
    target: DataFrame,
    source: DataFrame,
    key: MergeKey,
    min_ratio: Fraction = MIN_SNAPSHOT_RATIO,
    candidate_filter: BloomFilter | None = None,
) -> DataFrame:
    """Validate the size of each sender's snapshot, since merging a truncated one would delete valid rows.

    Returns one row per sender with its distinct source key count as ``source_rows``, its target row count as
    ``rows_before``, and a ``status`` of ``not_delivered``, ``refused`` or ``accepted``. Given the Bloom filter
    from ``find_candidate_blocks``, only keys that may have duplicates are shuffled.
    """
    sender_cols = list(map(quote, key.sender))
    source_keys = source.selectExpr(*map(quote, key.columns))
    distinct_keys = (
        candidate_filter.caught(source_keys)
        .distinct()
        .union(candidate_filter.passed(source_keys))
        if candidate_filter
        else source_keys.distinct()
    )
    tagged_source = distinct_keys.selectExpr(*sender_cols, "true AS _delivered")
    status = f"""CASE WHEN source_rows = 0 THEN '{NOT_DELIVERED}'
                      WHEN source_rows * {min_ratio.denominator} < rows_before * {min_ratio.numerator} THEN '{REFUSED}'
                      ELSE '{ACCEPTED}' END"""
    return (
        tagged_source.union(target.selectExpr(*sender_cols, "false"))
        .groupBy(*sender_cols)
        .agg(
            *exprs(
                "count_if(_delivered) AS source_rows",
                "count_if(NOT _delivered) AS rows_before",
            )
        )
        .selectExpr("*", f"{status} AS status")
    )


def filter_by_senders(rows: DataFrame, senders: DataFrame, key: MergeKey) -> DataFrame:
    """Keep the rows whose sender appears in ``senders``, so that other senders' rows are not treated as deletes."""
    join_condition = all_of(
        f"own.{quote(name)} = listed.{quote(name)}" for name in key.sender
    )
    return rows.alias("own").join(
        prepare_lookup(senders).alias("listed"), exprs(join_condition), "left_semi"
    )


def snapshot_diff(target: DataFrame, source: DataFrame, key: MergeKey) -> DataFrame:
    """Compare the target with a full source snapshot by key, shuffling each side once.

    Returns the key columns, ``change_type``, the target row count as ``stored_copies``, and each side's
    non-key columns in the structs ``old`` and ``new``. The source is deduplicated with ``dedupe_by_key``.
    Value comparison is null-safe, but a null key never matches: its target rows become a ``delete``
    and its source row an ``insert``.
    """
    source = conform_to_schema(source, target.schema, "the delivery")
    key_cols = list(map(quote, key.columns))
    join_keys = order_keys_by_selectivity(key.columns)
    values_expr = _values_struct(target, key)

    if key.repeats:
        # Pre-aggregate duplicates of hot keys before the shuffle, since a full outer join cannot split them.
        agg_exprs = exprs(
            "count(*) AS stored_copies",
            f"min({values_expr}) AS old",
            f"max({values_expr}) AS _other_old",
        )
        target_by_key = target.groupBy(*map(quote, join_keys)).agg(*agg_exprs)
    else:
        target_by_key = target.selectExpr(
            *key_cols, "1L AS stored_copies", f"{values_expr} AS old"
        )
    deduped_source = dedupe_by_key(source, key.columns, key.newest)

    is_unchanged = "old = new AND _other_old = new" if key.repeats else "old = new"
    change_type = f"""CASE WHEN old IS NULL THEN '{INSERT}' WHEN new IS NULL THEN '{DELETE}'
                           WHEN {is_unchanged} THEN '{UNCHANGED}' ELSE '{UPDATE}' END"""
    return target_by_key.join(
        deduped_source.selectExpr(*key_cols, f"{values_expr} AS new"), join_keys, "full"
    ).selectExpr(
        *key_cols,
        f"{change_type} AS change_type",
        "coalesce(stored_copies, 0) AS stored_copies",
        "old",
        "new",
    )


def find_candidate_blocks(
    target: DataFrame, source: DataFrame, key: MergeKey
) -> BloomFilter | None:
    """Return a Bloom filter of the key blocks that need row-level comparison, or None to compare all rows.

    A block can be skipped if each of its source rows has a distinct bit position, which rules out duplicate and null
    keys, and either its sender is new or both sides have the same row count and 64-bit row hash. Only these
    per-block aggregates are shuffled.
    """
    if not key.block or (reads_little(target) and reads_little(source)):
        return None
    sender_cols, (block_expr, position_expr) = list(map(quote, key.sender)), key.block
    columns = [
        *sender_cols,
        f"{block_expr} AS _block",
        f"{row_hash(map(quote, target.columns))} AS _hash",
    ]
    bitmask_expr = f"IF({quote(key.column)} IS NULL, 0, coalesce(shiftleft(1L, {position_expr}), 0))"
    target_hashes = filter_by_senders(
        target, _distinct_senders(source, key), key
    ).selectExpr(*columns, "0L AS _bit", "false AS _new")
    all_hashes = target_hashes.union(source.selectExpr(*columns, bitmask_expr, "true"))
    agg_exprs = exprs(
        "bit_count(bit_or(_bit)) < count_if(_new) AS _repeats",
        "count_if(_new) != count_if(NOT _new) OR bit_xor(_hash) != 0 AS _differs",
    )
    block_stats = join_group_summary(
        all_hashes.groupBy("_block", *sender_cols).agg(*agg_exprs),
        _distinct_senders(target, key),
        key.sender,
    )
    candidate_blocks = block_stats.filter("_repeats OR (_differs AND _known)").select(
        "_block", *sender_cols
    )
    return build_bloom_filter(
        materialize(candidate_blocks),
        [block_expr, *sender_cols],
        ["_block", *sender_cols],
    )


def plan_merge(
    target: DataFrame,
    source: DataFrame,
    key: MergeKey,
    min_ratio: Fraction = MIN_SNAPSHOT_RATIO,
) -> MergePlan:
    """Eagerly validate the source's schema and snapshot sizes, then return the plan for syncing the target with it."""
    source = conform_to_schema(source, target.schema, "the delivery")
    candidate_filter = find_candidate_blocks(target, source, key)
    size_checks = materialize(
        check_snapshot_size(target, source, key, min_ratio, candidate_filter)
    )
    accepted_senders = size_checks.filter(f"status = '{ACCEPTED}'")
    direct_inserts = None
    if candidate_filter:
        if not (new_senders := accepted_senders.filter("rows_before = 0")).isEmpty():
            direct_inserts = candidate_filter.passed(
                filter_by_senders(source, new_senders, key)
            )
        target = candidate_filter.caught(target)
        source = candidate_filter.caught(source)
    diff = snapshot_diff(
        filter_by_senders(target, accepted_senders, key),
        filter_by_senders(source, accepted_senders, key),
        key,
    )
    return MergePlan(
        key, size_checks, diff.filter(f"change_type != '{UNCHANGED}'"), direct_inserts
    )


def describe_diff(diff: DataFrame, key: MergeKey) -> DataFrame:
    """Return the keys of a diff with ``change_type`` and, for updates, the comma-separated ``changed_columns``."""
    changed_names_sql = ", ".join(
        f"IF(old.{quote(name)} <=> new.{quote(name)}, NULL, {literal(name)})"
        for name in diff.schema["new"].dataType.names
    )
    changed_columns_expr = f"IF(change_type = '{UPDATE}', concat_ws(',', {changed_names_sql}), NULL) AS changed_columns"
    return diff.selectExpr(
        *map(quote, key.columns), "change_type", changed_columns_expr
    )


def get_before_after_rows(diff: DataFrame, key: MergeKey) -> DataFrame:
    """Return the before and after images of each key in a diff, with the table's columns and an ``is_old`` flag."""
    versions = diff.selectExpr(
        *map(quote, key.columns),
        "explode(map(true, old, false, new)) AS (is_old, _version)",
    )
    return versions.filter("_version IS NOT NULL").selectExpr(
        "* EXCEPT (_version)", "_version.*"
    )


def apply_diff(target: DataFrame, diff: DataFrame, key: MergeKey) -> DataFrame:
    """Return the target with a ``snapshot_diff`` applied. Duplicate target rows of an updated key are all retained."""

    def build_select_exprs(value_template: str) -> list[str]:
        return [
            ("{0}" if name in key.columns else value_template + " AS {0}").format(
                quote(name)
            )
            for name in target.columns
        ]

    joined = _join_changes(
        target, diff.filter(f"change_type IN ('{UPDATE}', '{DELETE}')"), key, "left"
    )
    updated_target = joined.filter(f"NOT change_type <=> '{DELETE}'").selectExpr(
        *build_select_exprs("IF(new IS NULL, {0}, new.{0})")
    )
    return updated_target.union(
        diff.filter(f"change_type = '{INSERT}'").selectExpr(
            *build_select_exprs("new.{0}")
        )
    )


def apply_diff_in_groups(
    target: DataFrame, diff: DataFrame, key: MergeKey, partition_expr: str
) -> DataFrame:
    """Apply a diff like ``apply_diff`` and repartition the result by an expression. Target keys must be unique.

    Both steps share one shuffle. A change's before image lands in the same partition as its target row and marks it
    as outdated, while the after image goes directly to its own partition.
    """
    versions = get_before_after_rows(diff.filter(f"change_type != '{UNCHANGED}'"), key)
    combined = target.unionByName(versions, allowMissingColumns=True).selectExpr(
        "*", f"{partition_expr} AS _group"
    )
    window_keys = ", ".join(
        map(quote, [*order_keys_by_selectivity(key.columns), "_group"])
    )
    outdated_expr = f"coalesce(is_old, any(is_old) OVER (PARTITION BY {window_keys}), false) AS _outdated"
    current_rows = (
        combined.repartition("_group")
        .selectExpr("*", outdated_expr)
        .filter("NOT _outdated")
    )
    return current_rows.selectExpr(*map(quote, target.columns))


def get_changed_rows(target: DataFrame, diff: DataFrame, key: MergeKey) -> DataFrame:
    """Return the target rows that an update actually changes; some duplicates of a key may already be up to date."""
    has_changes = any_of(
        f"NOT {quote(name)} <=> new.{quote(name)}"
        for name in _value_columns(target, key)
    )
    updates = _join_changes(
        target, diff.filter(f"change_type = '{UPDATE}'"), key, "inner"
    )
    return updates.filter(has_changes).selectExpr(*map(quote, target.columns))


def merge_stats(target: DataFrame, diff: DataFrame, key: MergeKey) -> DataFrame:
    """Return per-sender counts of the rows ``inserted``, ``updated`` and ``deleted`` by applying a diff."""
    sender_cols = list(map(quote, key.sender))
    changes = diff.selectExpr(*sender_cols, "change_type", "stored_copies")
    if key.repeats:
        updates = get_changed_rows(target, diff, key).selectExpr(
            *sender_cols, f"'{UPDATE}'", "1L"
        )
        changes = changes.filter(f"change_type != '{UPDATE}'").union(updates)
    count_exprs = exprs(
        f"count_if(change_type = '{INSERT}') AS inserted",
        f"count_if(change_type = '{UPDATE}') AS updated",
        f"coalesce(sum(stored_copies) FILTER (WHERE change_type = '{DELETE}'), 0) AS deleted",
    )
    return changes.groupBy(*sender_cols).agg(*count_exprs)


def _distinct_senders(rows: DataFrame, key: MergeKey) -> DataFrame:
    return rows.selectExpr(*map(quote, key.sender), "true AS _known").distinct()


def _value_columns(rows: DataFrame, key: MergeKey) -> list[str]:
    return [name for name in rows.columns if name not in key.columns]


def _values_struct(rows: DataFrame, key: MergeKey) -> str:
    return f"struct({', '.join(map(quote, _value_columns(rows, key))) or 'true'})"


def _join_changes(
    target: DataFrame, changes: DataFrame, key: MergeKey, how: str
) -> DataFrame:
    key_aliases = {
        quote(name): quote(f"_changed_{name}")
        for name in order_keys_by_selectivity(key.columns)
    }
    aliased_changes = changes.selectExpr(
        *(f"{name} AS {alias}" for name, alias in key_aliases.items()),
        "change_type",
        "new",
    )
    join_condition = all_of(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return target.join(broadcast_if_small(aliased_changes), exprs(join_condition), how)
