"""First occurrences, top-k selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkhouse.functions.sql import all_of, exprs, quote
from larkhouse.operators.filters import filter_time
from larkhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def first_seen(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the earliest timestamp for each key, keeping the original column name."""
    return df.groupBy(*keys).agg(F.expr(f"min({quote(time_col)}) AS {quote(time_col)}"))


def first_occurrences(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Keep the earliest rows for each key, including ties. Rows with a null key or timestamp are dropped.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its earliest rows for a hot key.
    """
    non_null_rows = filter_time(df, time_col).filter(
        all_of(f"{quote(key)} IS NOT NULL" for key in keys)
    )
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY {quote(time_col)})"
    return (
        non_null_rows.selectExpr("*", f"{rank_expr} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order, with their 1-based position in a leading ``row_order`` column."""
    ranked = (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("row_order", F.row_number().over(Window.orderBy(*order_by)))
    )
    return ranked.selectExpr("row_order", "* EXCEPT (row_order)")


def filter_top_k_groups(
    df: DataFrame, key: str, k: int, size: str = "count(*)"
) -> DataFrame:
    """Keep the rows of the ``k`` largest groups by the aggregate ``size``. Ties go to the smaller key.

    The null key counts towards the top ``k`` and ranks last in a tie, but its rows are dropped.
    """
    group_sizes = df.groupBy(F.expr(f"{quote(key)} AS _member")).agg(
        F.expr(f"{size} AS _size")
    )
    top_groups = (
        group_sizes.orderBy(*exprs("-_size", "isnull(_member)", "_member"))
        .limit(k)
        .filter("_member IS NOT NULL")
    )
    # A semi-join or plain equality would be pushed down into one plan branch, preventing reuse between the two.
    return df.join(F.broadcast(top_groups), F.expr(f"{quote(key)} <=> _member")).drop(
        "_member", "_size"
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, over the whole table or within each ``by`` group.

    ``row_number`` would move an entire group to one task. Instead, the rows are sorted across the cluster,
    and each range partition is offset by the row count of the preceding partitions. The sorted rows are
    checkpointed, because recomputing the sort could produce different range boundaries.
    """
    segment_fields = ", ".join([*map(quote, by), "spark_partition_id() AS _range"])
    sorted_rows = materialize(
        df.orderBy(*by, *order_by).selectExpr(
            "*",
            f"struct({segment_fields}) AS _piece",
            "monotonically_increasing_id() AS _at",
        )
    )
    # A group has at most one segment (``_piece``) per shuffle partition, which bounds the size of this window.
    partition_clause = (
        f"PARTITION BY {', '.join(f'_piece.{quote(key)}' for key in by)}" if by else ""
    )
    offsets = (
        sorted_rows.groupBy("_piece")
        .agg(*exprs("count(*) AS _rows", "max(_at) AS _last"))
        .selectExpr(
            "_piece",
            f"sum(_rows) OVER ({partition_clause} ORDER BY _piece._range) - _last AS _shift",
        )
    )
    # Without groups there is one offset per shuffle partition, few enough to broadcast at any data size.
    with_offsets = sorted_rows.join(offsets if by else F.broadcast(offsets), "_piece")
    return with_offsets.selectExpr(
        f"_at + _shift AS {quote(output_col)}", *map(quote, df.columns)
    )
