"""Queries for the staging, silver and gold models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larkhouse.jobs.build import update_enriched
from larkhouse.plans import gold
from larkhouse.queries.common import LAST_LOAD, create_warehouse, open_models

# Time of the previous enriched table build, used by queries that update it incrementally.
EARLIER_BUILD = datetime(2026, 10, 31)


def stage_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw detection with its UTC timestamp, scientific name and common name."""
    return open_models(spark, folder).staged_detections


DETECTIONS_WITH_UTC_SQL = """
SELECT *, CASE WHEN detected_at BETWEEN -62135596800 AND 253402300799
               THEN make_timestamp(detected_at * 1000000) END AS detected_at_utc
FROM detections"""

LABEL_NAMES_SQL = """
SELECT l.id AS label_id, l.scientific_name,
       coalesce(t.common_name, h.common_name, array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN regexp_split_to_array(l.scientific_name, '[_ ]')], ' '
       )) AS common_name
FROM species_labels l
LEFT JOIN taxonomy t ON lower(t.scientific_name) = lower(l.scientific_name)
LEFT JOIN species_common_names h ON h.scientific_name = lower(l.scientific_name)"""

STAGED_DETECTIONS_SQL = f"""
SELECT id AS raw_id, device_id, detected_at_utc, scientific_name, common_name, confidence AS confidence_score,
       latitude, longitude, clip_name AS audio_clip_name, processing_time_ms, unlikely AS is_unlikely
FROM ({DETECTIONS_WITH_UTC_SQL}) LEFT JOIN ({LABEL_NAMES_SQL}) USING (label_id)"""


def silver_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the silver detections table, with scientific names normalized."""
    models = open_models(spark, folder)
    table = create_warehouse(spark).silver_detections
    return table.replace(
        models.silver_detections, regroup=models.is_scattered("detections")
    )


SILVER_DETECTIONS_SQL = f"""
SELECT raw_id AS detection_id, device_id, detected_at_utc, common_name,
       trim(lower(scientific_name), ' ') AS scientific_name,
       confidence_score, latitude, longitude, audio_clip_name, processing_time_ms, is_unlikely
FROM ({STAGED_DETECTIONS_SQL})"""


def silver_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the silver telemetry table, with timestamps parsed to UTC and Fahrenheit temperatures added."""
    models = open_models(spark, folder)
    table = create_warehouse(spark).silver_telemetry
    return table.replace(
        models.silver_telemetry, regroup=models.is_scattered("raw_telemetry")
    )


READING_TIME_SQL = r"""
CASE WHEN regexp_full_match(trim(recorded_at, ' '),
                            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
          AND NOT starts_with(trim(recorded_at, ' '), '0000')
     THEN timezone('UTC', try_cast(regexp_replace(trim(recorded_at, ' '), '^(.{19}[.0-9]*)$', '\1Z') AS TIMESTAMPTZ))
END"""

SILVER_TELEMETRY_SQL = f"""
SELECT device_id, {READING_TIME_SQL} AS recorded_at_utc, temperature_c AS enclosure_temp_c,
       temperature_c * 9 / 5 + 32 AS enclosure_temp_f, humidity_pct AS enclosure_humidity_pct, pressure_hpa
FROM raw_telemetry"""


def gold_detection_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fact table of accepted detections, with local timestamps and confidence tiers."""
    models = open_models(spark, folder)
    return create_warehouse(spark).facts.replace(
        models.facts, regroup=models.is_scattered("detections")
    )


IS_ACCEPTED_SQL = """(confidence_score >= 0.30::DOUBLE AND is_unlikely = 0
    AND detected_at_utc::DATE NOT BETWEEN '2026-08-16' AND '2026-08-17')"""

LOCAL_TIME_SQL = "timezone('America/Chicago', timezone('UTC', detected_at_utc))"

DETECTIONS_WITH_ACCEPTANCE_SQL = f"""
SELECT *, {IS_ACCEPTED_SQL} AS is_accepted
FROM (SELECT *, confidence AS confidence_score, unlikely AS is_unlikely FROM ({DETECTIONS_WITH_UTC_SQL}))"""

FACTS_WITH_UTC_SQL = f"""
SELECT detection_id, device_id, {LOCAL_TIME_SQL} AS detected_at, common_name, scientific_name, confidence_score,
       latitude, longitude, audio_clip_name, processing_time_ms,
       ['Low', 'Medium', 'High'][1 + (confidence_score >= 0.5::DOUBLE)::INT + (confidence_score >= 0.7::DOUBLE)::INT]
           AS confidence_tier,
       detected_at_utc
FROM ({SILVER_DETECTIONS_SQL}) WHERE {IS_ACCEPTED_SQL}"""

DETECTION_FACTS_SQL = f"SELECT * EXCLUDE (detected_at_utc) FROM ({FACTS_WITH_UTC_SQL})"


def gold_enriched_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the enriched table, which joins each accepted detection to the reading nearest in time."""
    return create_warehouse(spark).enriched.replace(open_models(spark, folder).enriched)


IN_BAND_SQL = """r.device_id = d.device_id
    AND r.recorded_at_utc >= d.detected_at_utc - INTERVAL 900 SECONDS
    AND r.recorded_at_utc <= d.detected_at_utc + INTERVAL 900 SECONDS"""

SECONDS_APART_SQL = (
    "abs(epoch_us(r.recorded_at_utc) - epoch_us(d.detected_at_utc)) // 1000000"
)

IS_NEAREST_SQL = f"""row_number() OVER (
    PARTITION BY d.device_id, d.detection_id
    ORDER BY {SECONDS_APART_SQL}, r.recorded_at_utc, r.enclosure_temp_c, r.enclosure_humidity_pct, r.pressure_hpa
) = 1"""

ENRICHED_DETECTIONS_SQL = f"""
SELECT detection_id, d.device_id, detected_at, common_name, scientific_name, confidence_score, confidence_tier,
       enclosure_temp_f, enclosure_humidity_pct, pressure_hpa
FROM (SELECT DISTINCT ON (device_id, detection_id) * FROM ({FACTS_WITH_UTC_SQL}) ORDER BY common_name) d
LEFT JOIN ({SILVER_TELEMETRY_SQL}) r ON {IN_BAND_SQL}
QUALIFY {IS_NEAREST_SQL}"""


def gold_enriched_incremental(
    spark: SparkSession, folder: str, built_at: datetime = EARLIER_BUILD
) -> DataFrame:
    """Build the enriched table from rows received by ``built_at``, apply one incremental update, and return it."""
    models = open_models(spark, folder)
    table = create_warehouse(spark).enriched
    update_enriched(table, models.received_by(built_at), built_at)
    update_enriched(table, models, LAST_LOAD)
    return table.read()


# A single incremental run. Expects the relations ``target`` and ``rebuilt`` to be defined.
INCREMENTAL_RUN_SQL = """
WITH redone AS (
    SELECT * FROM rebuilt
    WHERE detected_at >= (SELECT coalesce(max(t.detected_at) - INTERVAL 48 HOURS, '1900-01-01')
                          FROM target t WHERE t.device_id = rebuilt.device_id))
SELECT * FROM redone UNION ALL SELECT * FROM target ANTI JOIN redone USING (device_id, detection_id)"""

INCREMENTALLY_ENRICHED_SQL = f"""
WITH rebuilt AS ({ENRICHED_DETECTIONS_SQL}),
     early_detections AS (SELECT * FROM detections WHERE received_at <= '2026-10-31'),
     early_readings AS (SELECT * FROM raw_telemetry WHERE received_at <= '2026-10-31'),
     target AS (WITH detections AS (FROM early_detections), raw_telemetry AS (FROM early_readings)
                {ENRICHED_DETECTIONS_SQL})
SELECT * FROM ({INCREMENTAL_RUN_SQL})"""


def gold_new_species_alerts(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Write and return alerts for species whose first detection was in the last day and had high confidence."""
    return create_warehouse(spark).alerts.replace(
        open_models(spark, folder).alerts(as_of)
    )


NEW_SPECIES_ALERTS_SQL = f"""
SELECT detection_id, device_id, detected_at, scientific_name, common_name, confidence_score,
       'NEW_SPECIES_UNLOCKED' AS alert_type,
       printf('🚨 New visitor! A %s was just detected with %s%% confidence.', common_name,
              (confidence_score * 100)::VARCHAR::DECIMAL(38, 1)::VARCHAR) AS alert_message
FROM ({DETECTION_FACTS_SQL}) WHERE scientific_name IS NOT NULL
QUALIFY detected_at = min(detected_at) OVER (PARTITION BY scientific_name)
    AND confidence_score >= 0.7::DOUBLE AND detected_at >= '2026-10-31 18:00'"""


def species_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local timestamp of the first accepted detection of each species across all devices."""
    return gold.get_species_first_seen(open_models(spark, folder).facts)


SPECIES_FIRST_SEEN_SQL = f"""
SELECT scientific_name, min(detected_at) AS first_detected_at FROM ({DETECTION_FACTS_SQL}) GROUP BY ALL"""


def device_first_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest fact rows for each device and species."""
    return gold.get_device_first_sightings(open_models(spark, folder).facts)


DEVICE_FIRST_SIGHTINGS_SQL = f"""
SELECT device_id, scientific_name, detection_id, detected_at, common_name, confidence_score, audio_clip_name
FROM ({DETECTION_FACTS_SQL}) WHERE scientific_name IS NOT NULL
QUALIFY detected_at = min(detected_at) OVER (PARTITION BY device_id, scientific_name)"""
