"""Device health queries: freshness, completeness and arrival latency."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larkhouse.plans import health
from larkhouse.queries.common import LAST_LOAD, open_models
from larkhouse.queries.models import (
    DETECTIONS_WITH_ACCEPTANCE_SQL,
    READING_TIME_SQL,
    SILVER_TELEMETRY_SQL,
)

READING_TIMESTAMPS_SQL = f"""
SELECT DISTINCT device_id, recorded_at_utc AS instant FROM ({SILVER_TELEMETRY_SQL}) WHERE instant IS NOT NULL"""


def telemetry_freshness(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Return devices whose latest reading is more than three hours old."""
    models = open_models(spark, folder)
    return health.find_stale_sensors(models.readings, as_of, models.rules)


STALE_SENSORS_SQL = f"""
SELECT device_id, max(instant) AS most_recent_reading_utc, TIMESTAMP '2026-11-02' AS checked_at_utc
FROM ({READING_TIMESTAMPS_SQL}) GROUP BY device_id HAVING max(instant) < '2026-11-01 21:00'"""


def gold_freshness(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Return devices with no accepted detection in the last three hours, flagging those with fresh telemetry."""
    return health.find_inactive_devices(open_models(spark, folder), as_of)


INACTIVE_DEVICES_SQL = f"""
SELECT device_id, last_detection_utc,
       device_id IN (SELECT device_id FROM ({READING_TIMESTAMPS_SQL}) WHERE instant >= '2026-11-01 21:00') AS sensor_alive
FROM (SELECT device_id FROM detections UNION SELECT device_id FROM raw_telemetry)
LEFT JOIN (SELECT device_id, max(detected_at_utc) AS last_detection_utc
           FROM ({DETECTIONS_WITH_ACCEPTANCE_SQL}) WHERE is_accepted GROUP BY ALL) USING (device_id)
WHERE last_detection_utc IS NULL OR last_detection_utc < '2026-11-01 21:00'"""


def device_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute health metrics per device and UTC date.

    Includes reading, detection and accepted counts, maximum enclosure temperature and mean classifier processing time.
    """
    return health.compute_daily_health(open_models(spark, folder))


DAILY_HEALTH_SQL = f"""
SELECT device_id, utc_date, coalesce(taken, 0) AS readings, max_temp_f,
       coalesce(heard, 0) AS detections, coalesce(passed, 0) AS accepted, avg_processing_ms
FROM (SELECT device_id, recorded_at_utc::DATE AS utc_date, count(DISTINCT recorded_at_utc) AS taken,
             max(enclosure_temp_f) AS max_temp_f FROM ({SILVER_TELEMETRY_SQL}) GROUP BY ALL)
FULL JOIN (SELECT device_id, detected_at_utc::DATE AS utc_date, count(*) AS heard,
                  count(*) FILTER (is_accepted) AS passed, avg(processing_time_ms) AS avg_processing_ms
           FROM ({DETECTIONS_WITH_ACCEPTANCE_SQL}) GROUP BY ALL) USING (device_id, utc_date)
WHERE utc_date IS NOT NULL"""


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each device's arrival delay at the hub, to check that the lookback window is long enough."""
    return health.summarize_late_arrivals(open_models(spark, folder))


ARRIVALS_SQL = f"""
SELECT 'detections' AS table_name, device_id, detected_at_utc AS own_time, received_at FROM ({DETECTIONS_WITH_ACCEPTANCE_SQL})
UNION ALL SELECT 'raw_telemetry', device_id, {READING_TIME_SQL}, received_at FROM raw_telemetry"""

LATE_ARRIVALS_SQL = f"""
SELECT table_name, device_id, count(own_time) AS timed_rows,
       count(*) FILTER (received_at > own_time + INTERVAL 48 HOURS) AS late_rows,
       count(*) FILTER (received_at < own_time) AS future_rows,
       max(date_sub('second', own_time, received_at)) AS max_delay_seconds
FROM ({ARRIVALS_SQL}) GROUP BY ALL"""


def lookback_coverage(
    spark: SparkSession, folder: str, days: Sequence[int] = (1, 2, 4, 7, 14, 28)
) -> DataFrame:
    """Compute the fraction of rows arriving within each lookback window, to choose one for incremental runs."""
    return health.compute_lookback_coverage(open_models(spark, folder), days)


LOOKBACK_COVERAGE_SQL = f"""
SELECT table_name, lookback_days, count(*) FILTER (received_at > own_time + to_days(lookback_days)) AS later_rows,
       count(own_time) AS timed_rows, 1 - later_rows / nullif(timed_rows, 0) AS covered_share
FROM (SELECT *, unnest([1, 2, 4, 7, 14, 28]) AS lookback_days FROM ({ARRIVALS_SQL}))
GROUP BY table_name, lookback_days"""


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's telemetry gaps and the number of readings missing from each."""
    models = open_models(spark, folder)
    return health.find_reading_gaps(models.readings, models.rules)


READING_GAPS_SQL = f"""
SELECT *, floor(epoch(gap_end - gap_start) / 300 + 0.5)::BIGINT - 1 AS missing_readings
FROM (SELECT device_id, instant AS gap_start, lead(instant) OVER (PARTITION BY device_id ORDER BY instant) AS gap_end
      FROM ({READING_TIMESTAMPS_SQL}))
WHERE gap_end >= gap_start + INTERVAL 450 SECONDS"""


def hourly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return device-hours with fewer than the expected twelve readings, including hours with none."""
    models = open_models(spark, folder)
    return health.short_hours(models.readings, models.rules)


INCOMPLETE_HOURS_SQL = f"""
WITH taken AS (SELECT *, date_trunc('hour', instant) AS hour_start FROM ({READING_TIMESTAMPS_SQL})),
     hours AS (SELECT device_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) hour_start
               FROM taken GROUP BY device_id)
SELECT device_id, hour_start, count(instant) AS readings, 12 - count(instant) AS missing_readings
FROM hours LEFT JOIN taken USING (device_id, hour_start) GROUP BY ALL HAVING readings < 12"""


def outage_lost_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected and observed detection counts for each long outage."""
    models = open_models(spark, folder)
    return health.estimate_lost_detections(
        models.accepted, models.readings, models.rules
    )


LOST_DETECTIONS_SQL = f"""
WITH heard AS (SELECT device_id, detected_at_utc FROM ({DETECTIONS_WITH_ACCEPTANCE_SQL}) WHERE is_accepted),
     rates AS (SELECT device_id, hour_of_day, h.n / r.n AS rate
               FROM (SELECT device_id, hour(detected_at_utc) AS hour_of_day, count(*) AS n FROM heard GROUP BY ALL) h
               JOIN (SELECT device_id, hour(instant) AS hour_of_day, count(*) AS n
                     FROM ({READING_TIMESTAMPS_SQL}) GROUP BY ALL) r USING (device_id, hour_of_day)),
     missed AS (SELECT *, hour(gap_start + to_seconds(300 * unnest(generate_series(1, missing_readings)))) hour_of_day
                FROM ({READING_GAPS_SQL}) WHERE missing_readings >= 12)
SELECT *, (SELECT count(*) FROM heard WHERE heard.device_id = outages.device_id
           AND detected_at_utc > gap_start AND detected_at_utc < gap_end) AS observed_detections
FROM (SELECT device_id, gap_start, gap_end, missing_readings, coalesce(sum(rate), 0) AS expected_detections
      FROM missed LEFT JOIN rates USING (device_id, hour_of_day) GROUP BY ALL) outages"""
