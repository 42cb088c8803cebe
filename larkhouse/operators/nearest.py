"""Nearest-timestamp (as-of) join that uses one shuffle and generates no candidate pairs.

Events and readings are unioned into one timeline, which is partitioned by series into blocks of a few hours.
Within a sorted block, each event is compared with the previous and the next reading.

A block can still be skewed, for example by a device whose clock is stuck. Skewed blocks are detected by
sampling. Their readings are deduplicated to at most two candidates per second, their events are salted across
several tasks, and the candidates are replicated to each of those tasks. The result never depends on the sample.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from larkhouse.functions.sql import all_of, quote
from larkhouse.functions.times import (
    SECOND,
    time_bucket_index,
    to_micros,
    to_whole_seconds,
)
from larkhouse.operators.dedupe import dedupe_by_key, nulls_last_sort_fields
from larkhouse.operators.filters import filter_time
from larkhouse.operators.frames import union_by_name, with_columns
from larkhouse.operators.lookups import reads_little
from larkhouse.operators.series import explode_range
from larkhouse.operators.skew import find_hot_keys, salt_hot_keys

_TOLERANCES_PER_BLOCK = 32


def nearest_join(
    events: DataFrame,
    readings: DataFrame,
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    by: Sequence[str] = (),
    by_period: bool = False,
) -> DataFrame:
    """Left-join each event to its nearest reading within ``tolerance`` in either direction.

    Event timestamps and time differences are truncated to whole seconds. Ties are broken by the earlier
    reading, then by its remaining columns ascending, nulls last. The two sides must share no column names
    except those in ``by``. With ``by_period``, the data is range-partitioned by time so that the result can
    be written without another shuffle, at the cost of an extra scan to compute the range boundaries.
    """
    tolerance_seconds = to_whole_seconds(tolerance)
    block_duration = tolerance * _TOLERANCES_PER_BLOCK
    keys = list(map(quote, by))
    value_cols = [name for name in readings.columns if name not in (*by, reading_time)]

    block_events = _assign_blocks(
        events, time_bucket_index(quote(event_time), block_duration), keys
    )
    block_readings = _explode_readings_to_blocks(
        filter_time(readings, reading_time),
        quote(reading_time),
        value_cols,
        tolerance_seconds,
        keys,
    )
    partition_cols = ["_group", "_block", *by]
    if not (reads_little(events) and reads_little(readings)):
        reading_groups = _assign_blocks(
            readings, time_bucket_index(quote(reading_time), block_duration), keys
        ).selectExpr("_group")
        hot_keys = find_hot_keys(
            [block_events.selectExpr("_group", "true AS _is_event"), reading_groups],
            "_group",
            "_is_event",
        )
        if hot_keys is not None:
            block_events, block_readings = _salt_skewed_blocks(
                block_events, block_readings, hot_keys, partition_cols
            )
            partition_cols.append("_part")

    event_second = time_bucket_index(quote(event_time), SECOND)
    timeline = union_by_name(
        [block_events.selectExpr("*", f"{event_second} AS _second"), block_readings]
    )
    if by_period:
        timeline = _repartition_by_block_range(
            timeline, partition_cols, event_second, quote(reading_time), value_cols
        )
    return _select_nearest_reading(
        timeline, partition_cols, tolerance_seconds
    ).selectExpr(
        *map(quote, events.columns),
        *(f"_nearest.{quote(name)}" for name in readings.columns if name not in by),
    )


def _assign_blocks(df: DataFrame, block_expr: str, keys: Sequence[str]) -> DataFrame:
    """Add ``_block`` and ``_group``, a hash of the block and series keys used to count and sort blocks cheaply."""
    return df.selectExpr("*", f"{block_expr} AS _block").selectExpr(
        "*", f"hash({', '.join(['_block', *keys])}) AS _group"
    )


def _explode_readings_to_blocks(
    readings: DataFrame,
    reading_time: str,
    value_cols: Sequence[str],
    tolerance_seconds: int,
    keys: Sequence[str],
) -> DataFrame:
    """Replicate each reading to every block that its tolerance window overlaps."""
    block_seconds = tolerance_seconds * _TOLERANCES_PER_BLOCK
    keys_not_null = all_of(f"{key} IS NOT NULL" for key in keys)
    reading_structs = _with_reading_struct(
        readings.filter(keys_not_null), reading_time, value_cols
    ).selectExpr(*keys, "_second", "_whole", "_reading")
    block_expr = f"explode(sequence(floor((_second - {tolerance_seconds}) / {block_seconds}), floor((_second + {tolerance_seconds}) / {block_seconds})))"
    return _assign_blocks(reading_structs, block_expr, keys)


def _with_reading_struct(
    readings: DataFrame, reading_time: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``_second`` (the timestamp rounded up), ``_whole`` (true on an exact second) and the struct ``_reading``.

    ``_reading`` sorts by ``_second`` descending, then in tie-break order, so the minimum is the latest reading.
    """
    struct_fields = ", ".join(
        [
            "-_second AS _minus_ceiling",
            "_floor",
            reading_time,
            *nulls_last_sort_fields(value_cols),
        ]
    )
    return (
        readings.selectExpr(
            "*",
            f"{time_bucket_index(reading_time, SECOND)} AS _floor",
            f"{to_micros(reading_time)} % 1000000 = 0 AS _whole",
        )
        .selectExpr("*", "IF(_whole, _floor, _floor + 1) AS _second")
        .selectExpr("* EXCEPT (_floor)", f"struct({struct_fields}) AS _reading")
    )


def _repartition_by_block_range(
    timeline: DataFrame,
    partition_cols: Sequence[str],
    event_second: str,
    reading_time: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Range-partition by block. Columns derived from timestamps are dropped before the shuffle and recomputed after."""
    reading_fields = (
        f"_reading.{name}" for name in (reading_time, *map(quote, value_cols))
    )
    projected = timeline.selectExpr(
        "* EXCEPT (_second, _whole, _reading)", *reading_fields
    )
    repartitioned = projected.repartitionByRange(
        "_block", *(quote(name) for name in partition_cols if name != "_block")
    )
    return with_columns(
        _with_reading_struct(repartitioned, reading_time, value_cols),
        _second=f"coalesce(_second, {event_second})",
        _reading=f"IF({reading_time} IS NULL, NULL, _reading)",
    )


def _select_nearest_reading(
    timeline: DataFrame, partition_cols: Sequence[str], tolerance_seconds: int
) -> DataFrame:
    """Return the events, each with its ``_nearest`` reading. Within a second, readings sort before events."""
    window = f"PARTITION BY {', '.join(map(quote, partition_cols))} ORDER BY _second, _reading NULLS LAST"
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    neighbours = timeline.selectExpr(
        "*",
        f"min(_reading) {running_window} AS _last",
        f"min(IF(_whole, _reading, NULL)) {running_window} AS _last_whole",
        f"lead(_reading) IGNORE NULLS OVER ({window}) AS _next",
    ).filter("_reading IS NULL")
    # At the lower bound of the tolerance window, only a reading exactly on the second is still in range.
    candidates = neighbours.selectExpr(
        "*",
        f"""CASE WHEN _second + _last._minus_ceiling < {tolerance_seconds} THEN _last
                 WHEN _second + _last_whole._minus_ceiling = {tolerance_seconds} THEN _last_whole END AS _before""",
        f"IF(-_next._minus_ceiling - _second <= {tolerance_seconds}, _next, NULL) AS _after",
    )
    later_is_nearer = "_after._floor - _second < _second + _before._minus_ceiling"
    return candidates.selectExpr(
        "*", f"IF(_before IS NULL OR {later_is_nearer}, _after, _before) AS _nearest"
    )


def _salt_skewed_blocks(
    events: DataFrame,
    readings: DataFrame,
    hot_keys: DataFrame,
    partition_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Salt the events of each skewed block with ``_part`` and replicate its candidate readings to every salt value."""
    non_skewed_readings = readings.join(hot_keys, "_group", "left_anti").selectExpr(
        "*", "0 AS _part"
    )
    candidate_readings = dedupe_by_key(
        readings.join(hot_keys, "_group"), [*partition_cols, "_whole", "_second"]
    )
    replicated_readings = explode_range(
        candidate_readings, "0", "_parts - 1", "_part"
    ).drop("_parts")
    return salt_hot_keys(events, hot_keys, "_group"), non_skewed_readings.unionByName(
        replicated_readings
    )
