"""Dashboard panel queries over the gold tables. Dates are local, and date ranges are inclusive."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.measurements import bin_start, tier_order
from larkhouse.functions.sql import exprs, is_in, literal
from larkhouse.functions.text import (
    LOG_TIME_FORMAT,
    STATUS_TIME_FORMAT,
    TILE_TIME_FORMAT,
    format_count,
    format_time,
    hour_label,
)
from larkhouse.functions.times import days_between
from larkhouse.operators.filters import date_range_filter, search_text
from larkhouse.operators.frames import union_by_name
from larkhouse.operators.ranking import filter_top_k_groups, number_rows, top_k

PLACEHOLDER_ID = -1

_LOG_TIMESTAMP_EXPR = f"{format_time('detected_at', LOG_TIME_FORMAT)} AS timestamp_text"
_LOG_TEXT_COLUMNS = ("common_name", "scientific_name", "confidence_tier")


def summary_stats(facts: DataFrame) -> DataFrame:
    """Return the summary tile metrics: detection count, species count, days running and last detection time."""
    return facts.selectExpr(
        "count(*) AS total_detections",
        "count(DISTINCT common_name) AS species_count",
        f"{days_between('min(detected_at)', 'max(detected_at)')} AS days_running",
        f"{format_time('max(detected_at)', TILE_TIME_FORMAT)} AS last_detection",
    )


def headline_stats(facts: DataFrame, readings: DataFrame, zone_label: str) -> DataFrame:
    """Return one row of counts and latest timestamps for the status page. A timestamp is null if no row has one."""
    detection_stats = facts.selectExpr(
        "count(*) AS detections",
        "count(DISTINCT common_name) AS species",
        "max(detected_at) AS last_detected",
    )
    reading_stats = readings.selectExpr(
        "count(*) AS readings", "max(recorded_at_utc) AS last_recorded"
    )
    return union_by_name([detection_stats, reading_stats]).selectExpr(
        "max(detections) AS detections",
        "max(species) AS species",
        "max(readings) AS readings",
        f"{format_count('max(detections)')} AS detections_text",
        f"{format_count('max(readings)')} AS readings_text",
        f"{format_time('max(last_detected)', STATUS_TIME_FORMAT)} || ' ' || {literal(zone_label)} AS latest_detection",
        f"{format_time('max(last_recorded)', STATUS_TIME_FORMAT)} || ' UTC' AS last_updated",
    )


def date_bounds(facts: DataFrame) -> DataFrame:
    """Return the earliest and latest detection times for the date picker."""
    return facts.selectExpr(
        "min(detected_at) AS first_detected_at", "max(detected_at) AS last_detected_at"
    )


def alerts_extract(alerts: DataFrame) -> DataFrame:
    """Append a placeholder row to the alerts, since some dashboard tools cannot open an empty extract."""
    return union_by_name(
        [
            alerts,
            alerts.sparkSession.sql(f"SELECT bigint({PLACEHOLDER_ID}) AS detection_id"),
        ]
    )


def latest_alerts(extract: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` latest alerts in an extract, excluding the placeholder row."""
    order_by = [
        F.desc("detected_at"),
        "detection_id",
        F.asc_nulls_last("alert_message"),
    ]
    return top_k(extract.filter("detection_id > 0"), order_by, k).selectExpr(
        "row_order",
        "scientific_name",
        "detected_at",
        "confidence_score",
        "alert_message",
    )


def tier_breakdown(
    facts: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count detections per confidence tier and include each tier's display order."""
    counts = _count_by(
        date_range_filter(facts, "detected_at", start, end), "confidence_tier"
    )
    return counts.selectExpr(
        "confidence_tier",
        f"{tier_order('confidence_tier')} AS tier_order",
        "detections",
    )


def top_species(
    facts: DataFrame, start: date | None = None, end: date | None = None, k: int = 15
) -> DataFrame:
    """Return the top ``k`` species by detection count, breaking ties by name in ascending order."""
    counts = _count_by(
        date_range_filter(facts, "detected_at", start, end), "common_name AS species"
    )
    return top_k(counts, exprs("-detections", "isnull(species)", "species"), k)


def hourly_activity(
    facts: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count detections per hour of day. Hours with no detections are omitted."""
    return _count_by(
        date_range_filter(facts, "detected_at", start, end),
        "hour(detected_at) AS hour_of_day",
    )


def species_hour_heatmap(
    facts: DataFrame, start: date | None = None, end: date | None = None, k: int = 10
) -> DataFrame:
    """Count detections per hour of day for the top ``k`` species, in a single scan of the fact table."""
    in_range = date_range_filter(facts, "detected_at", start, end)
    counts = _count_by(in_range, "common_name AS species", "hour(detected_at) AS hour")
    return filter_top_k_groups(counts, "species", k, size="sum(detections)").selectExpr(
        "species", f"{hour_label('hour')} AS hour_of_day", "detections"
    )


def species_with_readings(enriched: DataFrame) -> DataFrame:
    """Return sorted species names with a temperature. The label set bounds their count, so a global window is safe."""
    names = (
        enriched.filter("enclosure_temp_f IS NOT NULL")
        .selectExpr("common_name")
        .distinct()
    )
    return names.selectExpr(
        "row_number() OVER (ORDER BY common_name NULLS LAST) AS row_order",
        "common_name",
    )


def sensor_scatter(
    enriched: DataFrame,
    start: date | None = None,
    end: date | None = None,
    species: Collection[str] | None = None,
) -> DataFrame:
    """Return temperature and humidity at detection time, optionally filtered to the common names in ``species``."""
    species_filter = (
        "common_name IS NOT NULL" if species is None else is_in("common_name", species)
    )
    return (
        date_range_filter(enriched, "detected_at", start, end)
        .filter(f"enclosure_temp_f IS NOT NULL AND {species_filter}")
        .selectExpr(
            "detection_id",
            "enclosure_temp_f",
            "enclosure_humidity_pct",
            "common_name",
            "detected_at",
        )
    )


def scatter_grid(points: DataFrame, bin_width: int = 5) -> DataFrame:
    """Count ``sensor_scatter`` points per species and square bin, for when there are too many to plot."""
    return _count_by(
        points.filter("enclosure_humidity_pct IS NOT NULL"),
        "common_name",
        f"{bin_start('enclosure_temp_f', bin_width)} AS temp_f_from",
        f"{bin_start('enclosure_humidity_pct', bin_width)} AS humidity_pct_from",
    )


def visitor_log(facts: DataFrame) -> DataFrame:
    """Format all facts for display and number them newest first, for pagination by ``row_order``."""
    order_by = [F.desc("detected_at"), "detection_id", F.asc_nulls_last("common_name")]
    numbered = number_rows(
        facts.selectExpr("detected_at", "detection_id", *_LOG_TEXT_COLUMNS),
        order_by,
        "row_order",
    )
    return numbered.selectExpr("row_order", _LOG_TIMESTAMP_EXPR, *_LOG_TEXT_COLUMNS)


def search_visitor_log(facts: DataFrame, text: str) -> DataFrame:
    """Return the log entries in which any displayed column contains ``text``, ignoring case."""
    entries = facts.selectExpr("detection_id", _LOG_TIMESTAMP_EXPR, *_LOG_TEXT_COLUMNS)
    return search_text(entries, text, [*_LOG_TEXT_COLUMNS, "timestamp_text"])


def _count_by(rows: DataFrame, *group_exprs: str) -> DataFrame:
    return rows.groupBy(*exprs(*group_exprs)).agg(*exprs("count(*) AS detections"))
