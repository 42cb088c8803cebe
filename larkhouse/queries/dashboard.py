"""Queries for the dashboard panels and the status page."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from larkhouse.jobs.publish import publish_dashboard, publish_headline
from larkhouse.plans import dashboard, gold
from larkhouse.queries.common import FIRST_DAY, LAST_DAY, LAST_LOAD, open_models
from larkhouse.queries.models import (
    DETECTION_FACTS_SQL,
    ENRICHED_DETECTIONS_SQL,
    NEW_SPECIES_ALERTS_SQL,
    SILVER_TELEMETRY_SQL,
)
from larkhouse.sources.scratch import new_scratch_path

IN_SEASON_SQL = "detected_at::DATE BETWEEN '2026-08-18' AND '2026-11-01'"

SEASON_FACTS_SQL = f"SELECT * FROM ({DETECTION_FACTS_SQL}) WHERE {IN_SEASON_SQL}"


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary tile metrics: detection count, species count, days running and last detection time."""
    return dashboard.summary_stats(open_models(spark, folder).facts)


SUMMARY_STATS_SQL = f"""
SELECT count(*) AS total_detections, count(DISTINCT common_name) AS species_count,
       (max(detected_at)::DATE - min(detected_at)::DATE)::INT AS days_running,
       strftime(max(detected_at), '%b %-d, %-I:%M %p') AS last_detection
FROM ({DETECTION_FACTS_SQL})"""


def headline_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the status page's counts and latest timestamps, and read them back. Fails if there is no data."""
    models = open_models(spark, folder)
    return publish_headline(
        models.facts,
        models.readings,
        new_scratch_path(spark, "status"),
        models.rules.zone_label,
    )


HEADLINE_STATS_SQL = f"""
SELECT f.n AS detections, species, r.n AS readings,
       printf('%,d', f.n) AS detections_text, printf('%,d', r.n) AS readings_text,
       strftime(f.newest, '%Y-%m-%d %H:%M CT') AS latest_detection,
       strftime(r.newest, '%Y-%m-%d %H:%M UTC') AS last_updated
FROM (SELECT count(*) n, count(DISTINCT common_name) species, max(detected_at) newest FROM ({DETECTION_FACTS_SQL})) f
POSITIONAL JOIN (SELECT count(*) n, max(recorded_at_utc) newest FROM ({SILVER_TELEMETRY_SQL})) r"""


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest local detection times for the date picker."""
    models = open_models(spark, folder)
    return dashboard.date_bounds(
        models.accepted.selectExpr(
            f"{gold.local_time_expr(models.rules)} AS detected_at"
        )
    )


DATE_BOUNDS_SQL = f"""
SELECT min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at FROM ({DETECTION_FACTS_SQL})"""


def alerts_extract(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Return the new-species alerts plus a placeholder row, which avoids an empty file when there are no alerts."""
    return dashboard.alerts_extract(open_models(spark, folder).alerts(as_of))


ALERTS_EXTRACT_SQL = f"SELECT * FROM ({NEW_SPECIES_ALERTS_SQL}) UNION ALL BY NAME SELECT -1 AS detection_id"


def latest_alerts(
    spark: SparkSession, folder: str, as_of: datetime = LAST_LOAD
) -> DataFrame:
    """Return the five most recent new-species alerts."""
    return dashboard.latest_alerts(alerts_extract(spark, folder, as_of))


LATEST_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY detected_at DESC, detection_id, alert_message)::INT AS row_order,
       scientific_name, detected_at, confidence_score, alert_message
FROM ({ALERTS_EXTRACT_SQL}) WHERE detection_id > 0 QUALIFY row_order <= 5"""


def tier_breakdown(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Count detections per confidence tier in a date range."""
    return dashboard.tier_breakdown(
        open_models(spark, folder).between(start, end).facts
    )


TIER_BREAKDOWN_SQL = f"""
SELECT confidence_tier, list_position(['High', 'Medium', 'Low'], confidence_tier) AS tier_order, count(*) AS detections
FROM ({SEASON_FACTS_SQL}) GROUP BY ALL"""


def top_species(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return the 15 most detected species in a date range."""
    return dashboard.top_species(open_models(spark, folder).between(start, end).facts)


TOP_SPECIES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, common_name)::INT AS row_order,
       common_name AS species, count(*) AS detections
FROM ({SEASON_FACTS_SQL}) GROUP BY common_name QUALIFY row_order <= 15"""


def hourly_activity(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Count detections per local hour of the day in a date range."""
    return dashboard.hourly_activity(
        open_models(spark, folder).between(start, end).facts
    )


HOURLY_ACTIVITY_SQL = f"""
SELECT hour(detected_at)::INT AS hour_of_day, count(*) AS detections FROM ({SEASON_FACTS_SQL}) GROUP BY ALL"""


def species_hour_heatmap(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Count detections per local hour for the ten most detected species in a date range."""
    return dashboard.species_hour_heatmap(
        open_models(spark, folder).between(start, end).facts
    )


SPECIES_HOUR_HEATMAP_SQL = f"""
SELECT species, strftime(detected_at, '%H') AS hour_of_day, count(*) AS detections
FROM ({SEASON_FACTS_SQL}) JOIN ({TOP_SPECIES_SQL}) ON species = common_name AND row_order <= 10 GROUP BY ALL"""


def species_with_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted species options for the scatter plot's picker."""
    return dashboard.species_with_readings(open_models(spark, folder).enriched)


SPECIES_WITH_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY common_name)::INT AS row_order, common_name
FROM ({ENRICHED_DETECTIONS_SQL}) GROUP BY common_name HAVING count(enclosure_temp_f) > 0"""


def sensor_scatter(
    spark: SparkSession,
    folder: str,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    species: Collection[str] | None = None,
) -> DataFrame:
    """Return enclosure temperature and humidity per detection in a date range, optionally filtered by species."""
    return dashboard.sensor_scatter(
        open_models(spark, folder).between(start, end).enriched, species=species
    )


SENSOR_SCATTER_SQL = f"""
SELECT detection_id, enclosure_temp_f, enclosure_humidity_pct, common_name, detected_at
FROM ({ENRICHED_DETECTIONS_SQL}) WHERE {IN_SEASON_SQL} AND enclosure_temp_f IS NOT NULL AND common_name IS NOT NULL"""


def sensor_scatter_grid(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Count scatter plot points per species in bins of five degrees Fahrenheit by five percent humidity."""
    return dashboard.scatter_grid(sensor_scatter(spark, folder, start, end))


SENSOR_SCATTER_GRID_SQL = f"""
SELECT common_name, floor(enclosure_temp_f / 5)::BIGINT * 5 AS temp_f_from,
       floor(enclosure_humidity_pct / 5)::BIGINT * 5 AS humidity_pct_from, count(*) AS detections
FROM ({SENSOR_SCATTER_SQL}) WHERE enclosure_humidity_pct IS NOT NULL GROUP BY ALL"""


def visitor_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accepted detections formatted for display, numbered newest first."""
    return dashboard.visitor_log(open_models(spark, folder).facts)


LOG_LINE_SQL = """strftime(detected_at, '%Y-%m-%d %I:%M:%S %p') AS timestamp_text,
       common_name, scientific_name, confidence_tier"""

VISITOR_LOG_SQL = f"""
SELECT row_number() OVER (ORDER BY detected_at DESC, detection_id, common_name) AS row_order, {LOG_LINE_SQL}
FROM ({DETECTION_FACTS_SQL})"""


def visitor_log_search(
    spark: SparkSession, folder: str, text: str = "PIPER"
) -> DataFrame:
    """Return the visitor log rows that contain ``text``, ignoring case."""
    return dashboard.search_visitor_log(open_models(spark, folder).facts, text)


VISITOR_LOG_SEARCH_SQL = f"""
SELECT detection_id, {LOG_LINE_SQL} FROM ({DETECTION_FACTS_SQL})
WHERE concat_ws('|', timestamp_text, common_name, scientific_name, confidence_tier) ILIKE '%piper%'"""


def dashboard_publish(
    spark: SparkSession,
    folder: str,
    as_of: datetime = LAST_LOAD,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
) -> DataFrame:
    """Publish the three gold extracts and the ten panels together, and return the row count of each."""
    models = open_models(spark, folder)
    return publish_dashboard(
        models.facts,
        models.enriched,
        models.alerts(as_of),
        new_scratch_path(spark, "site"),
        start,
        end,
    )


PUBLISHED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "gold_detection_facts": DETECTION_FACTS_SQL,
        "gold_enriched_detections": ENRICHED_DETECTIONS_SQL,
        "alerts_extract": ALERTS_EXTRACT_SQL,
        "summary_stats": SUMMARY_STATS_SQL,
        "date_bounds": DATE_BOUNDS_SQL,
        "latest_alerts": LATEST_ALERTS_SQL,
        "tier_breakdown": TIER_BREAKDOWN_SQL,
        "top_species": TOP_SPECIES_SQL,
        "hourly_activity": HOURLY_ACTIVITY_SQL,
        "species_hour_heatmap": SPECIES_HOUR_HEATMAP_SQL,
        "species_with_readings": SPECIES_WITH_READINGS_SQL,
        "sensor_scatter": SENSOR_SCATTER_SQL,
        "visitor_log": VISITOR_LOG_SQL,
    }.items()
)
