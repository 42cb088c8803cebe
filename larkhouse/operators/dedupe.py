"""Deterministic deduplication: keep one complete row per key, regardless of input order.

Rows are ranked by the timestamp column ``newest`` descending, then by each remaining column ascending,
nulls last. Null keys form one group. Each task deduplicates its own rows first, so a key contributes
at most one row per task to the shuffle, however many duplicates it has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, quote
from larkhouse.functions.times import to_micros


def order_keys_by_selectivity(keys: Sequence[str]) -> list[str]:
    """Reverse the keys for a shuffle. Spark sorts by a prefix of the first key, so it should be the most selective."""
    return list(reversed(keys))


def nulls_last_sort_fields(columns: Sequence[str]) -> list[str]:
    """Return field expressions for a struct that holds the columns and sorts by them in order, nulls last."""
    return [
        f"isnull({quote(name)}) AS {quote(f'_no_{name}')}, {quote(name)}"
        for name in columns
    ]


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], newest: str | None = None
) -> DataFrame:
    """Keep the top-ranked row for each key. Spark also applies the ``row_number`` limit before the shuffle."""
    sort_exprs = [
        f"{quote(name)} NULLS LAST" for name in df.columns if name not in keys
    ]
    if not sort_exprs:
        return df.distinct()
    if newest:
        sort_exprs.insert(0, f"{quote(newest)} DESC")
    window = f"PARTITION BY {', '.join(map(quote, order_keys_by_selectivity(keys)))} ORDER BY {', '.join(sort_exprs)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window}) AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def dedupe_and_count(df: DataFrame, keys: Sequence[str], newest: str) -> DataFrame:
    """Keep the top-ranked row for each key and add the key's row count as ``copies``.

    Uses an aggregation, because a windowed count would send all of a key's duplicates to one task.
    """
    sort_fields = [f"isnull({quote(newest)})", f"-{to_micros(quote(newest))}"]
    sort_fields += nulls_last_sort_fields(
        [name for name in df.columns if name not in keys]
    )
    agg_exprs = exprs(
        f"min(struct({', '.join(sort_fields)})) AS _row", "count(*) AS copies"
    )
    columns = (
        quote(name) if name in keys else f"_row.{quote(name)}" for name in df.columns
    )
    return (
        df.groupBy(*map(quote, order_keys_by_selectivity(keys)))
        .agg(*agg_exprs)
        .selectExpr(*columns, "copies")
    )
