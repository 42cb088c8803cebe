"""Filters on dates, timestamps and text."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import any_of, evaluate_once, is_in, literal, quote
from larkhouse.functions.times import DAY, time_bucket_index, utc_to_local
from larkhouse.operators.frames import with_column
from larkhouse.operators.lookups import join_group_summary

# Lookback cutoff for a series that has no rows in the target yet.
DEFAULT_CUTOFF = datetime(1900, 1, 1)


def filter_time(
    df: DataFrame, time_col: str, predicate: str = "IS NOT NULL"
) -> DataFrame:
    """Keep the rows whose timestamp satisfies ``predicate``, by default those where it is not null.

    Parsing a timestamp or converting its time zone costs more than reading the row. With a plain filter,
    Catalyst would evaluate it once per comparison and again for the output.
    """
    return with_column(df, time_col, evaluate_once(quote(time_col))).filter(
        f"{quote(time_col)} {predicate}"
    )


def outside_dates(time_expr: str, dates: Collection[date]) -> str:
    """Return a SQL predicate for timestamps that fall on none of ``dates``. Null timestamps never match."""
    return f"NOT {is_in(time_bucket_index(time_expr, DAY), ((day - date(1970, 1, 1)).days for day in dates))}"


def date_range_filter(
    df: DataFrame, time_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Keep the rows dated from ``start`` to ``end``, inclusive. None leaves that side unbounded.

    Bounds on a stored column are pushed down to the scan. For models over raw rows, use ``Models.between`` for that.
    """
    if start:
        df = df.filter(
            f"{quote(time_col)} >= {literal(datetime.combine(start, datetime.min.time()))}"
        )
    if end:
        df = df.filter(
            f"{quote(time_col)} <= {literal(datetime.combine(end, datetime.max.time()))}"
        )
    return df


def in_trailing_window(
    local_time: str, as_of: datetime, time_zone: str, duration: timedelta
) -> str:
    """Return a SQL predicate for times from ``duration`` before ``as_of`` (UTC) onwards, in local wall-clock time."""
    return f"{local_time} >= {utc_to_local(literal(as_of), time_zone)} - {literal(duration)}"


def get_lookback_cutoffs(
    target: DataFrame, time_col: str, lookback: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``cutoff`` per series in the target: its latest timestamp, however old, minus ``lookback``."""
    return target.groupBy(*by).agg(
        F.expr(f"max({quote(time_col)}) - {literal(lookback)} AS cutoff")
    )


def lookback_filter(
    df: DataFrame,
    cutoffs: DataFrame,
    time_col: str,
    by: Sequence[str] = (),
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Keep the rows at or after their series' cutoff minus ``margin``. A missing cutoff uses ``DEFAULT_CUTOFF``."""
    cutoff_predicate = f">= coalesce(cutoff, {literal(DEFAULT_CUTOFF - margin)})"
    adjusted_cutoffs = cutoffs.selectExpr(
        *map(quote, by), f"cutoff - {literal(margin)} AS cutoff"
    )
    return filter_time(
        join_group_summary(df, adjusted_cutoffs, by), time_col, cutoff_predicate
    ).drop("cutoff")


def filter_after_high_watermark(
    df: DataFrame, target: DataFrame, time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows later than their series' high watermark in the target, and all rows of new series."""
    with_cutoffs = join_group_summary(
        df, get_lookback_cutoffs(target, time_col, timedelta(0), by), by
    )
    return with_cutoffs.filter(f"cutoff IS NULL OR {quote(time_col)} > cutoff").drop(
        "cutoff"
    )


def search_text(df: DataFrame, text: str, columns: Sequence[str]) -> DataFrame:
    """Keep the rows where any of the columns contains ``text`` as a literal, case-insensitive substring."""
    return df.filter(
        any_of(
            f"contains(lower({quote(name)}), lower({literal(text)}))"
            for name in columns
        )
    )
