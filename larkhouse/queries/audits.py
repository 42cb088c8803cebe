"""Audits of the detection-to-reading join and of drift between incremental and full builds."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from larkhouse.operators.merge import plan_merge
from larkhouse.plans import audits
from larkhouse.queries.common import LAST_LOAD, open_models
from larkhouse.queries.loads import MERGED_DETECTIONS_SQL
from larkhouse.queries.models import (
    EARLIER_BUILD,
    ENRICHED_DETECTIONS_SQL,
    IN_BAND_SQL,
    INCREMENTALLY_ENRICHED_SQL,
    IS_NEAREST_SQL,
    DETECTIONS_WITH_ACCEPTANCE_SQL,
    LOCAL_TIME_SQL,
    SECONDS_APART_SQL,
    SILVER_TELEMETRY_SQL,
    DETECTIONS_WITH_UTC_SQL,
)
from larkhouse.schemas import DETECTION_KEY

CANDIDATE_PAIRS_SQL = f"""(SELECT id AS detection_id, * FROM ({DETECTIONS_WITH_UTC_SQL})) d
LEFT JOIN ({SILVER_TELEMETRY_SQL}) r ON {IN_BAND_SQL}"""


def readings_in_band(spark: SparkSession, folder: str) -> DataFrame:
    """Join each raw detection to all readings from the same device within 15 minutes."""
    models = open_models(spark, folder)
    return audits.join_readings_within_tolerance(
        models.bronze["detections"], models.readings, models.rules
    )


READINGS_IN_BAND_SQL = f"""
SELECT detection_id, d.device_id, detected_at_utc,
       recorded_at_utc, enclosure_temp_c, enclosure_humidity_pct, pressure_hpa
FROM {CANDIDATE_PAIRS_SQL}"""


def nearest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Join each raw detection to its nearest reading and add the time difference in seconds."""
    models = open_models(spark, folder)
    return audits.nearest_readings(
        models.bronze["detections"], models.readings, models.rules
    )


NEAREST_READING_SQL = f"""
SELECT detection_id, d.device_id, detected_at_utc, recorded_at_utc, {SECONDS_APART_SQL} AS seconds_apart,
       enclosure_temp_c, enclosure_humidity_pct, pressure_hpa
FROM {CANDIDATE_PAIRS_SQL} QUALIFY {IS_NEAREST_SQL}"""


def zone_shift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the temperature error per device when UTC reading timestamps are misinterpreted as local time."""
    models = open_models(spark, folder)
    return audits.measure_timezone_error(models.accepted, models.readings, models.rules)


# DuckDB resolves a DST-ambiguous local time to its second occurrence. Check one hour earlier to get the first.
ZONE_SHIFT_ERROR_SQL = f"""
WITH shifted AS (
    SELECT * REPLACE (timezone('UTC', if(timezone('America/Chicago', early) = recorded_at_utc, early, late))
                      AS recorded_at_utc)
    FROM (SELECT *, timezone('America/Chicago', recorded_at_utc) AS late, late - INTERVAL 3600 SECONDS AS early
          FROM ({SILVER_TELEMETRY_SQL})))
SELECT device_id, count(*) AS detections, count(*) FILTER (right_f IS DISTINCT FROM wrong_f) AS changed,
       avg(abs(right_f - wrong_f)) AS mean_abs_error_f
FROM (SELECT d.device_id, d.enclosure_temp_f AS right_f, r.enclosure_temp_f AS wrong_f
      FROM (SELECT *, detected_at AS detected_at_utc FROM ({ENRICHED_DETECTIONS_SQL})) d
      LEFT JOIN shifted r ON {IN_BAND_SQL} QUALIFY {IS_NEAREST_SQL})
GROUP BY ALL"""


def incremental_drift(
    spark: SparkSession, folder: str, built_at: datetime = EARLIER_BUILD
) -> DataFrame:
    """List missing or stale rows, relative to a full build, after an incremental run on a table built at ``built_at``."""
    return audits.find_drift_since(open_models(spark, folder), built_at)


INCREMENTAL_DRIFT_SQL = f"""
SELECT detection_id, f.device_id, f.detected_at, if(i.device_id IS NULL, 'missing', 'stale_reading') AS drift,
       i.enclosure_temp_f AS incremental_temp_f, f.enclosure_temp_f AS full_temp_f
FROM ({ENRICHED_DETECTIONS_SQL}) f LEFT JOIN ({INCREMENTALLY_ENRICHED_SQL}) i USING (detection_id)
WHERE f IS DISTINCT FROM i"""


def incremental_replay(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD, num_runs: int = 8
) -> DataFrame:
    """Replay daily incremental runs up to ``as_of`` and report what each would have inserted and updated."""
    run_times = [as_of - timedelta(days=days_ago) for days_ago in range(num_runs)]
    return audits.replay_incremental_runs(open_models(spark, folder), run_times)


def orphaned_enriched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List the enriched rows that would have no matching fact after merging the detections export."""
    models = open_models(spark, folder)
    merge_plan = plan_merge(
        models.bronze["detections"], models.bronze["detections_export"], DETECTION_KEY
    )
    return audits.find_orphaned_rows(merge_plan.changes, models.rules)


ORPHANED_ROWS_SQL = f"""
WITH merged AS ({MERGED_DETECTIONS_SQL})
SELECT id AS detection_id, device_id, {LOCAL_TIME_SQL} AS detected_at, if(survives, 'filtered', 'deleted') AS reason
FROM ({DETECTIONS_WITH_ACCEPTANCE_SQL})
LEFT JOIN (SELECT device_id, id, true AS survives, is_accepted AS still_accepted
           FROM (WITH detections AS (FROM merged) {DETECTIONS_WITH_ACCEPTANCE_SQL})) USING (device_id, id)
WHERE is_accepted AND still_accepted IS NOT TRUE"""
