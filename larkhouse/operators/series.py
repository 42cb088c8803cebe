"""Gap detection, sessionization and coverage checks for time series.

These operators avoid sorting an entire series. Rows are first aggregated into one span per short time bucket,
using map-side partial aggregation. Spans are then sorted within each time block, and only those at block
boundaries enter a window over the full series. Group size is therefore bounded by time range, not row count.

A span is a row with the ``by`` columns and the timestamps ``first_at`` and ``last_at``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, literal, quote
from larkhouse.functions.times import (
    HOUR,
    MICROSECOND,
    hour_start,
    time_bucket_index,
    time_bucket_start,
    to_micros,
)
from larkhouse.operators.filters import filter_time
from larkhouse.session import get_shuffle_partitions

_BLOCK_DURATION = timedelta(days=7)
_NUMBERS_PER_CHUNK = 4096


def explode_range(df: DataFrame, low: str, high: str, output_col: str) -> DataFrame:
    """Explode each row into one row per integer from ``low`` to ``high``, inclusive.

    The range is chunked and repartitioned first, so a very long range cannot overload a single array or task.
    The partition count is explicit because Spark would otherwise derive it from the small pre-explode size.
    """
    chunk_end = f"least(_chunk + {_NUMBERS_PER_CHUNK - 1}, _high)"
    return (
        df.selectExpr("*", f"{low} AS _low", f"{high} AS _high")
        .filter("_low <= _high")
        .selectExpr(
            "* EXCEPT (_low)",
            f"explode(sequence(_low, _high, {_NUMBERS_PER_CHUNK})) AS _chunk",
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
        .selectExpr(
            "* EXCEPT (_high, _chunk)",
            f"explode(sequence(_chunk, {chunk_end})) AS {quote(output_col)}",
        )
    )


def aggregate_bucket_spans(
    df: DataFrame, time_col: str, width: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows into one span per time bucket, with its ``row_count``. No span can hide a gap of ``width``."""
    time_expr = quote(time_col)
    return (
        filter_time(df, time_col)
        .groupBy(*exprs(f"{time_bucket_index(time_expr, width)} AS _slot"), *by)
        .agg(
            *exprs(
                f"min({time_expr}) AS first_at",
                f"max({time_expr}) AS last_at",
                "count(*) AS row_count",
            )
        )
        .drop("_slot")
    )


def with_next_start(spans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``next_at``, the start of the next span, to non-overlapping spans. It is null for the last span."""
    block_window = _window_spec(["_block", *by], "first_at")
    with_next = spans.selectExpr(
        "*", f"{time_bucket_index('first_at', _BLOCK_DURATION)} AS _block"
    ).selectExpr(
        "*",
        f"lead(first_at) OVER ({block_window}) AS next_at",
        f"first(first_at) OVER ({block_window}) AS _opening",
    )
    last_in_block = with_next.filter("next_at IS NULL").selectExpr(
        "* EXCEPT (next_at)",
        f"lead(_opening) OVER ({_window_spec(by, '_block')}) AS next_at",
    )
    return (
        with_next.filter("next_at IS NOT NULL")
        .unionByName(last_in_block)
        .drop("_block", "_opening")
    )


def merge_spans(
    spans: DataFrame, max_gap: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart into sessions, summing their ``row_count``."""
    start_block = time_bucket_index("first_at", _BLOCK_DURATION)
    gap = literal(max_gap)
    exploded = spans.selectExpr(
        "*",
        f"explode(sequence({start_block}, {time_bucket_index('last_at', _BLOCK_DURATION)})) AS _block",
    )
    exploded = exploded.selectExpr(
        "* EXCEPT (row_count)", f"IF(_block = {start_block}, row_count, 0) AS row_count"
    )
    sessions = _merge_sorted_spans(exploded, max_gap, ["_block", *by])
    within_block = f"{time_bucket_index(f'first_at - {gap}', _BLOCK_DURATION)} = {time_bucket_index(f'last_at + {gap}', _BLOCK_DURATION)}"
    # A session clear of its block's boundaries is complete, so only the others need merging across blocks.
    regrouped = sessions.selectExpr(
        "* EXCEPT (_block)", f"IF({within_block}, _block, NULL) AS _block"
    )
    return _merge_sorted_spans(regrouped, max_gap, ["_block", *by]).drop("_block")


def find_gaps(
    df: DataFrame, time_col: str, cadence: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``missing_readings`` for each gap with at least one missing reading.

    The missing count is the gap length divided by ``cadence``, rounded half up, minus the reading that ends the gap.
    """
    cadence_us = cadence // MICROSECOND
    missing_count = f"({to_micros('next_at')} - {to_micros('last_at')} + {cadence_us // 2}) DIV {cadence_us} - 1"
    return (
        with_next_start(aggregate_bucket_spans(df, time_col, cadence, by), by)
        .selectExpr(
            *map(quote, by),
            "last_at AS gap_start",
            "next_at AS gap_end",
            f"{missing_count} AS missing_readings",
        )
        .filter("missing_readings > 0")
    )


def find_incomplete_hours(
    df: DataFrame, time_col: str, expected: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the clock hours in each series with fewer than ``expected`` distinct timestamps, including empty hours."""
    hourly_counts = (
        filter_time(df, time_col)
        .groupBy(*exprs(f"{hour_start(quote(time_col))} AS first_at"), *by)
        .agg(*exprs(f"count(DISTINCT {quote(time_col)}) AS _taken"))
    )
    # Each non-empty hour emits a row for itself, if incomplete, and one for each empty hour that follows it.
    indexed = with_next_start(hourly_counts, by).selectExpr(
        "*", f"{time_bucket_index('first_at', HOUR)} AS _own"
    )
    low = f"IF(_taken < {expected}, _own, _own + 1)"
    high = f"coalesce({time_bucket_index('next_at', HOUR)} - 1, _own)"
    reading_count = "IF(_hour = _own, _taken, 0)"
    return explode_range(indexed, low, high, "_hour").selectExpr(
        *map(quote, by),
        f"{time_bucket_start('_hour', HOUR)} AS hour_start",
        f"{reading_count} AS readings",
        f"{expected} - {reading_count} AS missing_readings",
    )


def _window_spec(keys: Sequence[str], order_by: str) -> str:
    return (
        f"PARTITION BY {', '.join(map(quote, keys))} ORDER BY {order_by}"
        if keys
        else f"ORDER BY {order_by}"
    )


def _merge_sorted_spans(
    spans: DataFrame, max_gap: timedelta, keys: Sequence[str]
) -> DataFrame:
    window = _window_spec(keys, "first_at")
    prev_max_end = (
        f"max(last_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        spans.selectExpr(
            "*", f"{to_micros('first_at')} - {to_micros(prev_max_end)} AS _pause"
        )
        .selectExpr(
            "*", f"count_if(_pause > {max_gap // MICROSECOND}) OVER ({window}) AS _run"
        )
        .groupBy(*keys, "_run")
        .agg(
            *exprs(
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "sum(row_count) AS row_count",
            )
        )
        .drop("_run")
    )
