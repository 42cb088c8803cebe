"""Bucketed range joins on time.

Spark would run a plain range condition as a nested loop, per device at best. These joins add a time bucket
to the join key, which distributes the work across the cluster even if one device has most of the rows.
The two sides must not share any column names except those in ``by``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import all_of, quote
from larkhouse.functions.times import MICROSECOND, time_bucket_index, to_micros
from larkhouse.operators.filters import filter_time
from larkhouse.operators.frames import union_by_name, with_column
from larkhouse.operators.lookups import prepare_lookup, broadcast_if_small, reads_little
from larkhouse.operators.series import explode_range
from larkhouse.operators.skew import find_hot_keys, salt_hot_keys
from larkhouse.sources.scratch import materialize


def band_join(
    events: DataFrame,
    readings: DataFrame,
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join each event to every reading within ``tolerance`` before or after it, inclusive.

    Events in a skewed time bucket are salted, and the bucket's readings are replicated for each salt.
    """
    reading_us = to_micros(quote(reading_time))
    tolerance_us = tolerance // MICROSECOND
    # Buckets are as wide as the band, so a reading spans two. An event is in only one, so no pair is duplicated.
    first_bucket = (
        f"shiftright({time_bucket_index(quote(reading_time), tolerance)} - 1, 1)"
    )
    bands = (
        filter_time(readings, reading_time)
        .selectExpr(
            "*",
            f"{reading_us} - {tolerance_us} AS _from",
            f"{reading_us} + {tolerance_us} AS _to",
            f"{first_bucket} AS _first_cell",
        )
        .selectExpr(
            "* EXCEPT (_first_cell)",
            "explode(array(_first_cell, _first_cell + 1)) AS _cell",
        )
    )
    bucket_width = 2 * tolerance

    def with_key_hash(rows: DataFrame, bucket_expr: str) -> DataFrame:
        return with_column(
            rows, "_group", f"hash({', '.join([bucket_expr, *map(quote, by)])})"
        )

    def find_hot_buckets(rows: DataFrame, bucket_expr: str) -> DataFrame | None:
        return (
            None
            if reads_little(rows)
            else find_hot_keys([with_key_hash(rows, bucket_expr)], "_group")
        )

    event_bucket = time_bucket_index(quote(event_time), bucket_width)
    join_keys = list(by)
    if (hot_keys := find_hot_buckets(events, event_bucket)) is not None:
        all_salts = "explode(sequence(0, coalesce(_parts, 1) - 1)) AS _part"
        bands = (
            with_key_hash(bands, "_cell")
            .join(hot_keys, "_group", "left")
            .selectExpr("*", all_salts)
            .drop(*hot_keys.columns)
        )
        events = salt_hot_keys(
            with_key_hash(events, event_bucket), hot_keys, "_group"
        ).drop("_group")
        join_keys.append("_part")

    def join_events(ranges: DataFrame, how: str) -> DataFrame:
        return _join_ranges(
            events, ranges, event_time, bucket_width, join_keys, how
        ).drop("_part")

    if find_hot_buckets(readings, first_bucket) is None:
        return join_events(bands, "left")
    # Spark splits skewed partitions on either side of an inner join, but only on the left side of a left join.
    distinct_ranges = bands.selectExpr(
        *map(quote, join_keys), "_cell", "_from", "_to"
    ).distinct()
    return union_by_name(
        [join_events(bands, "inner"), join_events(distinct_ranges, "left_anti")]
    )


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    event_time: str,
    start_col: str,
    end_col: str,
    bucket_width: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the intervals that strictly contain it. Set ``bucket_width`` near their typical length."""
    ranges = intervals.selectExpr(
        "*",
        f"{to_micros(quote(start_col))} + 1 AS _from",
        f"{to_micros(quote(end_col))} - 1 AS _to",
    )
    ranges = explode_range(
        ranges,
        time_bucket_index(quote(start_col), bucket_width),
        time_bucket_index(quote(end_col), bucket_width),
        "_cell",
    )
    # An interval can span any number of buckets, so the broadcast decision must use the materialized size.
    ranges = broadcast_if_small(materialize(ranges))
    return _join_ranges(
        filter_time(events, event_time), ranges, event_time, bucket_width, by, "inner"
    )


def around(
    rows: DataFrame,
    anchors: DataFrame,
    row_time: str,
    anchor_time: str,
    reach: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pre-filter rows for a time join, keeping all within ``reach`` of an anchor and none beyond ``2 * reach``."""
    keys = list(map(quote, by))
    anchor_buckets = anchors.selectExpr(
        *keys, f"{time_bucket_index(quote(anchor_time), reach)} AS _cell"
    )
    nearby_buckets = anchor_buckets.selectExpr(
        *keys, "explode(array(_cell - 1, _cell, _cell + 1)) AS _cell"
    ).distinct()
    bucketed = filter_time(rows, row_time).selectExpr(
        "*", f"{time_bucket_index(quote(row_time), reach)} AS _cell"
    )
    return bucketed.join(
        prepare_lookup(nearby_buckets), ["_cell", *by], "left_semi"
    ).selectExpr(*map(quote, rows.columns))


def _join_ranges(
    events: DataFrame,
    ranges: DataFrame,
    time_col: str,
    bucket_width: timedelta,
    by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join events to inclusive microsecond ranges ``_from`` to ``_to``. Each range has one row per ``_cell`` bucket."""
    bucketed = events.selectExpr(
        "*",
        f"{to_micros(quote(time_col))} AS _at",
        f"{time_bucket_index(quote(time_col), bucket_width)} AS _cell",
    )
    key_aliases = {key: f"_range_{key}" for key in ("_cell", *by)}
    keys_match = all_of(
        f"{quote(key)} = {quote(alias)}" for key, alias in key_aliases.items()
    )
    joined = bucketed.join(
        ranges.withColumnsRenamed(key_aliases),
        F.expr(f"{keys_match} AND _at >= _from AND _at <= _to"),
        how,
    )
    return joined.drop("_at", "_cell", "_from", "_to", *key_aliases.values())
