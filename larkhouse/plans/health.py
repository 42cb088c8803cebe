"""Device health reports covering liveness, data completeness and ingestion latency. All timestamps are in UTC."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, literal
from larkhouse.functions.times import (
    DAY,
    MICROSECOND,
    to_timestamp_ntz,
    time_bucket_index,
    to_micros,
)
from larkhouse.operators.checks import freshness
from larkhouse.operators.filters import filter_time
from larkhouse.operators.frames import cast_timestamps_to_ntz, union_by_name
from larkhouse.operators.series import find_gaps, find_incomplete_hours
from larkhouse.operators.time_joins import interval_join
from larkhouse.plans.gold import is_accepted
from larkhouse.plans.models import Models
from larkhouse.plans.staging import standardize_detections
from larkhouse.rules import Rules
from larkhouse.schemas import DEVICE_KEY_COLUMNS
from larkhouse.sources.scratch import materialize


def find_stale_sensors(readings: DataFrame, as_of: datetime, rules: Rules) -> DataFrame:
    """Return the devices whose latest reading is older than ``rules.freshness``."""
    freshness_check = freshness(
        "readings", "recorded_at_utc", as_of, rules.freshness, DEVICE_KEY_COLUMNS
    )
    return freshness_check.violations({"readings": readings}).selectExpr(
        "device_id",
        f"{to_timestamp_ntz('found')} AS most_recent_reading_utc",
        f"{literal(as_of)} AS checked_at_utc",
    )


def find_inactive_devices(models: Models, as_of: datetime) -> DataFrame:
    """Return devices with no recent accepted detection. A live sensor suggests a microphone or classifier fault."""
    cutoff = literal(as_of - models.rules.freshness)
    detections = standardize_detections(models.bronze["detections"]).selectExpr(
        "device_id",
        f"IF({is_accepted(models.rules)}, detected_at_utc, NULL) AS accepted_at",
    )
    metrics = exprs(
        f"{to_timestamp_ntz('max(accepted_at)')} AS last_detection_utc",
        f"(max(recorded_at_utc) >= {cutoff}) IS TRUE AS sensor_alive",
    )
    return (
        union_by_name([detections, models.readings])
        .groupBy("device_id")
        .agg(*metrics)
        .filter(f"last_detection_utc IS NULL OR last_detection_utc < {cutoff}")
    )


def compute_daily_health(models: Models) -> DataFrame:
    """Return reading and detection counts, max enclosure temperature and mean processing time per device and day."""
    deduped_readings = (
        filter_time(models.readings, "recorded_at_utc")
        .groupBy("device_id", "recorded_at_utc")
        .agg(*exprs("max(enclosure_temp_f) AS temp_f"))
        .selectExpr(
            "device_id",
            "to_date(recorded_at_utc) AS utc_date",
            "true AS is_reading",
            "temp_f",
        )
    )
    detections = filter_time(
        standardize_detections(models.bronze["detections"]), "detected_at_utc"
    ).selectExpr(
        "device_id",
        "to_date(detected_at_utc) AS utc_date",
        "false AS is_reading",
        f"{is_accepted(models.rules)} AS is_accepted",
        "processing_time_ms",
    )
    metrics = exprs(
        "count_if(is_reading) AS readings",
        "max(temp_f) AS max_temp_f",
        "count_if(NOT is_reading) AS detections",
        "count_if(is_accepted) AS accepted",
        "avg(processing_time_ms) AS avg_processing_ms",
    )
    return (
        union_by_name([deduped_readings, detections])
        .groupBy("device_id", "utc_date")
        .agg(*metrics)
    )


def summarize_late_arrivals(models: Models) -> DataFrame:
    """Summarize ingestion delay per table and device. Incremental runs can miss rows delayed beyond the lookback."""
    metrics = exprs(
        "count(delay) AS timed_rows",
        f"count_if(delay > {models.rules.lookback // MICROSECOND}) AS late_rows",
        "count_if(delay < 0) AS future_rows",
        "max(delay) DIV 1000000 AS max_delay_seconds",
    )
    return _delays(models).groupBy("table_name", "device_id").agg(*metrics)


def compute_lookback_coverage(
    models: Models, lookback_days: Sequence[int]
) -> DataFrame:
    """Compute the share of each table's timestamped rows that arrive within each candidate lookback, in one pass."""
    late_counts = ", ".join(
        f"struct({days}, count_if(delay > {days * DAY // MICROSECOND}))"
        for days in lookback_days
    )
    return (
        _delays(models)
        .groupBy("table_name")
        .agg(*exprs("count(delay) AS timed_rows", f"array({late_counts}) AS options"))
        .selectExpr(
            "table_name", "inline(options) AS (lookback_days, later_rows)", "timed_rows"
        )
        .selectExpr("*", "1 - try_divide(later_rows, timed_rows) AS covered_share")
    )


def find_reading_gaps(readings: DataFrame, rules: Rules) -> DataFrame:
    """Return each device's outages with the number of missing readings in each."""
    return cast_timestamps_to_ntz(
        find_gaps(
            readings, "recorded_at_utc", rules.reading_cadence, DEVICE_KEY_COLUMNS
        )
    )


def short_hours(readings: DataFrame, rules: Rules) -> DataFrame:
    """Return the hours with fewer readings than expected, between each device's first and last reading."""
    return find_incomplete_hours(
        readings, "recorded_at_utc", rules.readings_per_hour, DEVICE_KEY_COLUMNS
    )


def estimate_lost_detections(
    accepted: DataFrame, readings: DataFrame, rules: Rules
) -> DataFrame:
    """Estimate the expected detections for each outage with at least an hour of missing readings.

    Each missing reading is weighted by the device's average detections per reading for that hour of
    day, so an outage at night loses fewer detections than one at dawn.
    """
    slots_per_hour = rules.readings_per_hour
    outages = materialize(
        find_reading_gaps(readings, rules).filter(
            f"missing_readings >= {slots_per_hour}"
        )
    )

    def count_slots_before(slot: str) -> str:
        """Return an expression counting the reading slots from the Unix epoch to ``slot`` that fall in ``hour_of_day``."""
        slot_offset = (
            f"pmod({slot}, {24 * slots_per_hour}) - hour_of_day * {slots_per_hour}"
        )
        return f"(floor(({slot}) / {24 * slots_per_hour}) * {slots_per_hour} + least(greatest({slot_offset}, 0), {slots_per_hour}))"

    # A closed-form slot count needs only 24 rows per outage, regardless of how many readings are missing.
    first_missed_slot = f"{time_bucket_index('gap_start', rules.reading_cadence)} + 1"
    missed_slots = f"{count_slots_before(f'{first_missed_slot} + missing_readings')} - {count_slots_before(first_missed_slot)}"
    expected = outages.join(
        _detections_per_reading(accepted, readings), "device_id"
    ).selectExpr(*outages.columns, f"rate * ({missed_slots}) AS expected")
    detections = accepted.selectExpr("device_id", "detected_at_utc")
    observed = interval_join(
        detections,
        outages,
        "detected_at_utc",
        "gap_start",
        "gap_end",
        DAY,
        DEVICE_KEY_COLUMNS,
    )
    totals = exprs(
        "coalesce(sum(expected), 0) AS expected_detections",
        "count(detected_at_utc) AS observed_detections",
    )
    return union_by_name([expected, observed]).groupBy(outages.columns).agg(*totals)


def _delays(models: Models) -> DataFrame:
    """Return the delay from event time to arrival, in microseconds, for every row of both event tables."""

    def select_delays(table_name: str, df: DataFrame, time_col: str) -> DataFrame:
        delay = f"{to_micros('received_at')} - {to_micros(time_col)}"
        return df.selectExpr(
            f"'{table_name}' AS table_name", "device_id", f"{delay} AS delay"
        )

    detection_delays = select_delays(
        "detections",
        standardize_detections(models.bronze["detections"]),
        "detected_at_utc",
    )
    return detection_delays.union(
        select_delays("raw_telemetry", models.readings, "recorded_at_utc")
    )


def _detections_per_reading(accepted: DataFrame, readings: DataFrame) -> DataFrame:
    reading_times = filter_time(
        readings.selectExpr("device_id", "recorded_at_utc"), "recorded_at_utc"
    ).distinct()
    return (
        union_by_name(
            [reading_times, accepted.selectExpr("device_id", "detected_at_utc")]
        )
        .groupBy(
            *exprs(
                "device_id",
                "hour(coalesce(recorded_at_utc, detected_at_utc)) AS hour_of_day",
            )
        )
        .agg(
            *exprs("try_divide(count(detected_at_utc), count(recorded_at_utc)) AS rate")
        )
    )
