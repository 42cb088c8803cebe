"""Audits of the enriched table: how detections are matched to readings, and what incremental runs miss."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, literal
from larkhouse.functions.times import DAY, local_to_utc, seconds_between
from larkhouse.operators.filters import (
    DEFAULT_CUTOFF,
    filter_time,
    get_lookback_cutoffs,
)
from larkhouse.operators.frames import (
    cast_timestamps_to_ntz,
    union_by_name,
    with_column,
)
from larkhouse.operators.lookups import broadcast_if_small, join_group_summary
from larkhouse.operators.time_joins import around, band_join
from larkhouse.plans import gold
from larkhouse.plans.models import Models
from larkhouse.plans.staging import standardize_detections
from larkhouse.rules import Rules
from larkhouse.schemas import DEVICE_KEY_COLUMNS, SENSOR_FIELDS
from larkhouse.session import run_concurrently
from larkhouse.sources.scratch import materialize

_KEY_COLUMNS = ("detection_id", "device_id", "detected_at_utc")
_SENSOR_VALUES_STRUCT = f"struct({', '.join(SENSOR_FIELDS.names)})"


def join_readings_within_tolerance(
    detections: DataFrame, readings: DataFrame, rules: Rules
) -> DataFrame:
    """Left-join each raw detection to every silver reading within ``rules.reading_tolerance``."""
    detection_keys = cast_timestamps_to_ntz(
        standardize_detections(detections).selectExpr(*_KEY_COLUMNS)
    )
    measurements = cast_timestamps_to_ntz(
        readings.selectExpr("device_id", "recorded_at_utc", *gold.MEASUREMENT_COLUMNS)
    )
    return band_join(
        detection_keys,
        measurements,
        "detected_at_utc",
        "recorded_at_utc",
        rules.reading_tolerance,
        DEVICE_KEY_COLUMNS,
    )


def nearest_readings(
    detections: DataFrame, readings: DataFrame, rules: Rules
) -> DataFrame:
    """Return the nearest reading and its distance in seconds for each raw detection, accepted or not."""
    joined = gold.with_nearest_reading(
        standardize_detections(detections).selectExpr(*_KEY_COLUMNS), readings, rules
    )
    distance = (
        f"abs({seconds_between('detected_at_utc', 'recorded_at_utc')}) AS seconds_apart"
    )
    return cast_timestamps_to_ntz(
        joined.selectExpr(
            *_KEY_COLUMNS, "recorded_at_utc", distance, *gold.MEASUREMENT_COLUMNS
        )
    )


def measure_timezone_error(
    accepted: DataFrame, readings: DataFrame, rules: Rules
) -> DataFrame:
    """Measure the per-device temperature error caused by incorrect time zone handling.

    The faulty join treats UTC reading times as local and converts them to UTC again,
    then matches them to local detection times. The two errors add up to twice the zone's offset.
    """
    baseline = gold.with_nearest_reading(
        accepted.selectExpr(*_KEY_COLUMNS), readings, rules
    ).selectExpr(
        "detection_id",
        "device_id",
        f"{gold.local_time_expr(rules)} AS detected_at_utc",
        "enclosure_temp_f AS right_temp_f",
    )
    shifted = with_column(
        readings, "recorded_at_utc", local_to_utc("recorded_at_utc", rules.zone)
    )
    metrics = exprs(
        "count(*) AS detections",
        "count_if(NOT enclosure_temp_f <=> right_temp_f) AS changed",
        "avg(abs(enclosure_temp_f - right_temp_f)) AS mean_abs_error_f",
    )
    return (
        gold.with_nearest_reading(baseline, shifted, rules)
        .groupBy("device_id")
        .agg(*metrics)
    )


def find_incremental_drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Return the rows of a full build that are missing from the incremental table or have different sensor values."""
    stored = incremental.selectExpr(
        "detection_id", "device_id", f"{_SENSOR_VALUES_STRUCT} AS stored"
    )
    return (
        full.join(stored, ["detection_id", "device_id"], "left")
        .filter(f"NOT stored <=> {_SENSOR_VALUES_STRUCT}")
        .selectExpr(
            "detection_id",
            "device_id",
            "detected_at",
            "IF(stored IS NULL, 'missing', 'stale_reading') AS drift",
            "stored.enclosure_temp_f AS incremental_temp_f",
            "enclosure_temp_f AS full_temp_f",
        )
    )


def find_drift_since(models: Models, built_at: datetime) -> DataFrame:
    """Return the drift remaining after a full build at ``built_at`` (UTC) followed by one incremental run.

    The incremental run reprocesses everything from the cutoff onward. Earlier rows can only differ near
    late-arriving data, so both versions are built for just those time ranges of each device.
    """
    rules = models.rules
    tolerance = models.rules.reading_tolerance
    on_time = f"received_at <= {literal(built_at)}"
    detections = models.accepted.selectExpr(
        "*", f"{gold.local_time_expr(rules)} AS _local"
    )
    cutoffs = materialize(
        get_lookback_cutoffs(
            detections.filter(on_time), "_local", rules.lookback, DEVICE_KEY_COLUMNS
        )
    )
    cutoff = f"coalesce(cutoff, {literal(DEFAULT_CUTOFF)})"

    arrivals = detections.selectExpr(
        "device_id", "detected_at_utc AS at", "received_at"
    ).union(models.readings.selectExpr("device_id", "recorded_at_utc", "received_at"))
    late = filter_time(
        join_group_summary(
            arrivals.filter(f"NOT {on_time}"), cutoffs, DEVICE_KEY_COLUMNS
        ),
        "at",
    )
    late = materialize(late.filter(f"at < {cutoff} + {literal(DAY + tolerance)}"))

    before_cutoff = filter_time(
        join_group_summary(detections, cutoffs, DEVICE_KEY_COLUMNS),
        "_local",
        f"< {cutoff}",
    )
    candidates, readings = run_concurrently(
        late.sparkSession,
        lambda: materialize(
            around(
                before_cutoff,
                late,
                "detected_at_utc",
                "at",
                tolerance,
                DEVICE_KEY_COLUMNS,
            )
        ),
        lambda: materialize(
            around(
                models.readings,
                late,
                "recorded_at_utc",
                "at",
                3 * tolerance,
                DEVICE_KEY_COLUMNS,
            )
        ),
    )
    stored = gold.enriched_detections(
        candidates.filter(on_time), readings.filter(on_time), models.names, rules
    )
    return find_incremental_drift(
        stored, gold.enriched_detections(candidates, readings, models.names, rules)
    )


def find_orphaned_rows(changes: DataFrame, rules: Rules) -> DataFrame:
    """Return the enriched rows left without a fact row after ``changes`` is merged into the bronze detections.

    Incremental runs never delete, so these rows remain until the next full build.
    """
    before = standardize_detections(
        changes.selectExpr("id", "device_id", "old.*", "new")
    ).filter(gold.is_accepted(rules))
    after = before.selectExpr(
        "detection_id AS id",
        "device_id",
        "new.*",
        f"{gold.local_time_expr(rules)} AS time_before",
        "IF(new IS NULL, 'deleted', 'filtered') AS reason",
    )
    return (
        standardize_detections(after)
        .filter(f"{gold.is_accepted(rules)} IS NOT TRUE")
        .selectExpr("detection_id", "device_id", "time_before AS detected_at", "reason")
    )


def replay_incremental_runs(models: Models, run_times: Sequence[datetime]) -> DataFrame:
    """Simulate incremental runs at ``run_times`` (UTC) from an empty table and count each run's inserts and updates.

    A run always stores the latest detection it sees, so every cutoff can be derived from the arrival
    history alone. All runs are therefore replayed in a single time join, without rewriting any table.
    """
    rules = models.rules
    run_literals = [literal(run_time) for run_time in sorted(run_times)]
    when_clauses = " ".join(
        f"WHEN received_at <= {run_time} THEN {run}"
        for run, run_time in enumerate(run_literals)
    )
    first_run = f"CASE {when_clauses} END AS first_run"
    detections = models.accepted.selectExpr(
        *_KEY_COLUMNS, f"{gold.local_time_expr(rules)} AS detected_at", first_run
    )
    readings = models.readings.selectExpr("*", first_run)
    cutoffs = _cutoffs_per_run(detections, len(run_literals), rules)

    def explode_by_run(df: DataFrame, time_col: str, cutoffs_col: str) -> DataFrame:
        exploded = (
            filter_time(df, time_col)
            .join(cutoffs, "device_id")
            .selectExpr("*", f"posexplode({cutoffs_col}) (run, cutoff)")
        )
        return exploded.filter(f"run >= first_run AND {time_col} >= cutoff")

    recomputed = gold.with_nearest_reading(
        explode_by_run(detections, "detected_at", "detections_from").selectExpr(
            *_KEY_COLUMNS, "run"
        ),
        explode_by_run(readings, "recorded_at_utc", "readings_from"),
        rules,
        by=("device_id", "run"),
    )
    prev_values = f"lag({_SENSOR_VALUES_STRUCT}) OVER (PARTITION BY detection_id, device_id ORDER BY run) AS earlier"
    change_flags = recomputed.selectExpr("*", prev_values).selectExpr(
        "run",
        "earlier IS NULL AS is_new",
        f"earlier != {_SENSOR_VALUES_STRUCT} AS is_revised",
        "enclosure_temp_f IS NULL AS is_unmatched",
        "earlier IS NOT NULL AND earlier.enclosure_temp_f IS NULL AS was_unmatched",
    )
    schedule = recomputed.sparkSession.sql(
        f"SELECT posexplode(array({', '.join(run_literals)})) AS (run, run_at)"
    )
    metrics = exprs(
        "max(run_at) AS run_at",
        "count_if(is_new) AS inserted",
        "count_if(is_revised) AS revised",
        "sum(count_if(is_unmatched) - count_if(was_unmatched)) OVER (ORDER BY run) AS unmatched",
        "sum(count_if(is_new)) OVER (ORDER BY run) AS target_rows",
    )
    return (
        union_by_name([change_flags, schedule]).groupBy("run").agg(*metrics).drop("run")
    )


def _cutoffs_per_run(detections: DataFrame, num_runs: int, rules: Rules) -> DataFrame:
    """Return each device's detection and reading cutoffs as arrays with one element per run."""
    default_cutoff = literal(DEFAULT_CUTOFF)
    cutoffs = ", ".join(
        f"coalesce(max(detected_at) FILTER (WHERE first_run < {run} AND storable) - {literal(rules.lookback)}, {default_cutoff})"
        for run in range(num_runs)
    )
    margin = literal(DAY + rules.reading_tolerance)
    device_cutoffs = (
        filter_time(detections, "detected_at")
        .selectExpr("*", f"detected_at >= {default_cutoff} AS storable")
        .groupBy("device_id")
        .agg(*exprs(f"array({cutoffs}) AS detections_from"))
        .selectExpr(
            "*",
            f"transform(detections_from, cutoff -> cutoff - {margin}) AS readings_from",
        )
    )
    return broadcast_if_small(materialize(device_cutoffs))
