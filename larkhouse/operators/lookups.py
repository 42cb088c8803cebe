"""Lookup joins that broadcast the lookup table when it is small enough and otherwise use a shuffle join."""

import math
from collections.abc import Sequence
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import exprs, quote
from larkhouse.operators.frames import union_by_name
from larkhouse.sources.scratch import materialize

# Maximum on-disk size of a table to broadcast.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024

# Target number of ids per broadcast when a large id list is split into slices.
IDS_PER_SLICE = 1_000_000


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame fits the broadcast limit, estimated from file sizes without running a job.

    Spark assumes that filters drop no rows and that joins are Cartesian products, so it tends to overestimate.
    """
    return _bytes(rows._jdf.queryExecution().optimizedPlan()) <= BROADCAST_LIMIT_BYTES


def reads_little(rows: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's input files is within the broadcast limit."""
    return get_input_size_bytes(rows) <= BROADCAST_LIMIT_BYTES


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, in bytes."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_bytes(scans.apply(i)) for i in range(scans.size()))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the DataFrame's estimated size is within the broadcast limit.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(rows) if is_small(rows) else rows


def prepare_lookup(summary: DataFrame) -> DataFrame:
    """Prepare an aggregate of a table, such as one row per device, to be joined back to that table.

    The planner estimates an aggregate to be as large as its input, and would start shuffling the table before
    runtime statistics arrive. A large table's aggregate is therefore materialized first to get its actual size.
    """
    return (
        F.broadcast(summary)
        if is_small(summary)
        else broadcast_if_small(materialize(summary))
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join ``summary``, which has one row per ``by`` group, to the rows. Unmatched rows get nulls."""
    if by:
        return rows.join(prepare_lookup(summary), list(by), "left")
    return rows.withColumns(
        {name: summary.select(quote(name)).scalar() for name in summary.columns}
    )


def broadcast_semi_join(rows: DataFrame, lookup: DataFrame, id_col: str) -> DataFrame:
    """Semi-join on a bigint id without shuffling ``rows``, whose records may hold entire files.

    An id list that is too large to broadcast is split by range into slices that fit. Each slice filters on its own
    id range, which allows data skipping if the rows are stored roughly in id order.
    """
    quoted_id = quote(id_col)
    if is_small(ids := lookup.selectExpr(quoted_id)):
        return rows.join(F.broadcast(ids), id_col, "left_semi")
    ids = materialize(ids.dropna().distinct())
    num_slices = math.ceil(ids.count() / IDS_PER_SLICE)
    percentiles = [i / num_slices for i in range(1, num_slices)]
    # At this accuracy, no slice exceeds its target size by more than 20%.
    split_points = (
        ids.select(
            F.percentile_approx(quoted_id, percentiles, 10 * num_slices)
        ).first()[0]
        if percentiles
        else []
    )
    bounds = pairwise([-(2**63) - 1, *split_points, 2**63 - 1])
    range_predicates = (
        f"{quoted_id} >= {low + 1}L AND {quoted_id} <= {high}L"
        for low, high in bounds
        if low < high
    )
    return union_by_name(
        rows.filter(predicate).join(
            F.broadcast(ids.filter(predicate)), id_col, "left_semi"
        )
        for predicate in range_predicates
    )


def every_match(
    rows: DataFrame, key: str, lookups: Sequence[DataFrame], fallback: str, name: str
) -> DataFrame:
    """Add column ``name`` with the first non-null value from a chain of (key, value) lookups, or else ``fallback``.

    Duplicate keys in a lookup fan out the row, which lets a uniqueness test detect them.
    """
    value_cols = [f"_value_{i}" for i in range(len(lookups))]
    for value_col, lookup in zip(value_cols, lookups, strict=True):
        rows = rows.join(broadcast_if_small(lookup.toDF(key, value_col)), key, "left")
    value_cols_sql = ", ".join(value_cols)
    return rows.selectExpr(
        f"* EXCEPT ({value_cols_sql})",
        f"coalesce({value_cols_sql}, {fallback}) AS {quote(name)}",
    )


def smallest_match(
    rows: DataFrame, key: str, lookups: Sequence[DataFrame], fallback: str, name: str
) -> DataFrame:
    """Add the minimum of the values that ``every_match`` would return for each row, without join fan-out."""
    min_expr, temp_cols = fallback, []
    for i, lookup in enumerate(reversed(lookups)):
        value_col = f"_value_{i}"
        is_final_col = f"_final_{i}"
        grouped = lookup.toDF(key, value_col).groupBy(key)
        summary = grouped.agg(
            *exprs(
                f"min({value_col}) AS {value_col}",
                f"every({value_col} IS NOT NULL) AS {is_final_col}",
            )
        )
        rows = rows.join(broadcast_if_small(summary), key, "left")
        # A match with a null value falls through to the next lookup, whose result also counts towards the minimum.
        min_expr = f"least({value_col}, IF({is_final_col}, NULL, {min_expr}))"
        temp_cols += [value_col, is_final_col]
    return rows.selectExpr(
        f"* EXCEPT ({', '.join(temp_cols)})", f"{min_expr} AS {quote(name)}"
    )


def _bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
