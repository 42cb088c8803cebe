"""Streaming queries. Each replays an input folder's history in arrival order and returns the final table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larkhouse.queries.common import LAST_LOAD, open_inputs, open_models
from larkhouse.queries.health import ARRIVALS_SQL, READING_TIMESTAMPS_SQL
from larkhouse.queries.models import (
    DETECTION_FACTS_SQL,
    DETECTIONS_WITH_ACCEPTANCE_SQL,
    READING_TIME_SQL,
    SILVER_TELEMETRY_SQL,
)
from larkhouse.sources.scratch import new_scratch_path
from larkhouse.streaming.counts import ArrivalDelays, HourlyCounts, UniqueReadings
from larkhouse.streaming.gold import EnrichedDetections, FirstSightings
from larkhouse.streaming.ingest import SnapshotIngest
from larkhouse.streaming.replay import replay
from larkhouse.streaming.uptime import DeviceSessions, HeartbeatAlerts, HubOutages


def stream_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each uploaded detections database into a table on arrival, subject to the snapshot size check."""
    inputs = open_inputs(spark, folder)
    return replay(SnapshotIngest(spark, new_scratch_path(spark, "stream")), inputs)


def stream_dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings, regardless of how late the duplicates arrive."""
    inputs = open_inputs(spark, folder)
    return replay(UniqueReadings(spark, new_scratch_path(spark, "stream")), inputs)


def stream_enrich_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the enriched table from both streams, updating a match when a closer reading arrives late."""
    models = open_models(spark, folder)
    return replay(
        EnrichedDetections(spark, new_scratch_path(spark, "stream"), models.names),
        models.bronze,
    )


def stream_first_sightings(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Track each species' first sighting and its alert, updating both when an earlier sighting arrives."""
    models = open_models(spark, folder)
    return replay(
        FirstSightings(
            spark, new_scratch_path(spark, "stream"), models.names, lambda: as_of
        ),
        models.bronze,
    )


FIRST_SIGHTINGS_SQL = f"""
SELECT DISTINCT ON (scientific_name) scientific_name, detected_at AS first_detected_at, detection_id, device_id,
       confidence_score, confidence_score >= 0.7::DOUBLE AND detected_at >= '2026-10-31 18:00' AS is_alert
FROM ({DETECTION_FACTS_SQL}) WHERE scientific_name IS NOT NULL
ORDER BY detected_at, confidence_score DESC, detection_id"""


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted detections and distinct readings per device and UTC hour as they arrive."""
    inputs = open_inputs(spark, folder)
    return replay(HourlyCounts(spark, new_scratch_path(spark, "stream")), inputs)


HOURLY_COUNTS_SQL = f"""
SELECT device_id, date_trunc('hour', coalesce(detected_at_utc, instant)) AS hour_start,
       count(detected_at_utc) AS detections, count(instant) AS readings
FROM (SELECT device_id, detected_at_utc FROM ({DETECTIONS_WITH_ACCEPTANCE_SQL}) WHERE is_accepted
      UNION ALL BY NAME {READING_TIMESTAMPS_SQL})
GROUP BY ALL"""


def stream_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stream of readings into uptime sessions per device."""
    inputs = open_inputs(spark, folder)
    return replay(DeviceSessions(spark, new_scratch_path(spark, "stream")), inputs)


DEVICE_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, recorded_at_utc - lag(recorded_at_utc) OVER (PARTITION BY device_id ORDER BY recorded_at_utc) AS pause
    FROM ({SILVER_TELEMETRY_SQL}) WHERE recorded_at_utc IS NOT NULL)
SELECT device_id, min(recorded_at_utc) AS first_reading, max(recorded_at_utc) AS last_reading, count(*) AS readings
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                OVER (PARTITION BY device_id ORDER BY recorded_at_utc) AS session_no FROM paused)
GROUP BY device_id, session_no"""


def stream_heartbeat_alerts(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Raise one alert whenever a device stops uploading for over 30 minutes, and close it on recovery."""
    inputs = open_inputs(spark, folder)
    job = HeartbeatAlerts(spark, new_scratch_path(spark, "stream"))
    replay(job, inputs)
    job.advance_clock(as_of)
    return job.result()


HEARTBEAT_ALERTS_SQL = """
SELECT device_id, received_at AS silent_since, received_at + INTERVAL 30 MINUTES AS alert_at,
       lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS recovered_at
FROM (SELECT DISTINCT device_id, received_at FROM raw_telemetry)
QUALIFY coalesce(recovered_at, TIMESTAMP '2026-11-02') > alert_at"""


def stream_hub_outages(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2026, 11, 2, 4)
) -> DataFrame:
    """Raise one alert whenever the hub receives no data for over 30 minutes, and count the backlog rows."""
    inputs = open_inputs(spark, folder)
    job = HubOutages(spark, new_scratch_path(spark, "stream"), until=as_of)
    replay(job, inputs)
    job.advance_clock(as_of)
    return job.result()


HUB_OUTAGES_SQL = f"""
WITH arrivals AS (SELECT * FROM ({ARRIVALS_SQL}) WHERE received_at <= '2026-11-02 04:00')
SELECT *, (SELECT count(*) FROM arrivals
           WHERE received_at >= recovered_at AND own_time > silent_since AND own_time < recovered_at) AS backlog_rows
FROM (SELECT received_at AS silent_since, received_at + INTERVAL 30 MINUTES AS alert_at,
             lead(received_at) OVER (ORDER BY received_at) AS recovered_at
      FROM (SELECT DISTINCT received_at FROM arrivals)
      QUALIFY coalesce(recovered_at, TIMESTAMP '2026-11-02 04:00') > alert_at)"""


def stream_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Count received and delayed readings per device and arrival hour, to show backlogs as they are flushed."""
    inputs = open_inputs(spark, folder)
    return replay(ArrivalDelays(spark, new_scratch_path(spark, "stream")), inputs)


ARRIVAL_DELAYS_SQL = f"""
SELECT device_id, date_trunc('hour', received_at) AS hour_start, count(*) AS received,
       count(*) FILTER (delay > 180 * 60) AS delayed, max(delay) AS max_delay_seconds
FROM (SELECT *, date_sub('second', {READING_TIME_SQL}, received_at) AS delay FROM raw_telemetry) GROUP BY ALL"""
