"""The gold tables: accepted detections in local time, their nearest readings, and new-species alerts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from larkhouse import schemas
from larkhouse.functions.measurements import celsius_to_fahrenheit, confidence_tier
from larkhouse.functions.sql import literal
from larkhouse.functions.text import alert_message, normalize_name
from larkhouse.functions.times import DAY, utc_to_local
from larkhouse.operators.filters import (
    in_trailing_window,
    lookback_filter,
    outside_dates,
)
from larkhouse.operators.frames import with_column
from larkhouse.operators.nearest import nearest_join
from larkhouse.operators.ranking import first_occurrences, first_seen
from larkhouse.plans.names import SpeciesNameLookups
from larkhouse.rules import Rules

# The value of ``alert_type`` in every new-species alert.
ALERT_TYPE = "NEW_SPECIES_UNLOCKED"

# Sensor measurement columns, in tie-breaking order for readings with the same timestamp.
MEASUREMENT_COLUMNS = ("enclosure_temp_c", "enclosure_humidity_pct", "pressure_hpa")


def is_accepted(rules: Rules) -> str:
    """Return the predicate for accepting a silver detection as a fact. A null score, flag or time never matches."""
    is_credible = f"confidence_score >= {literal(rules.min_score)} AND is_unlikely = 0"
    return (
        f"({is_credible} AND {outside_dates('detected_at_utc', rules.excluded_dates)})"
    )


def local_time_expr(rules: Rules) -> str:
    """Return the expression that converts a silver detection's UTC time to the local time of the gold tables."""
    return utc_to_local("detected_at_utc", rules.zone)


def detection_facts(silver: DataFrame, rules: Rules) -> DataFrame:
    """Return the accepted detections, in local time and with a confidence tier."""
    return _select_gold_columns(
        silver.filter(is_accepted(rules)), schemas.DETECTION_FACTS.names, rules
    )


def with_nearest_reading(
    detections: DataFrame,
    readings: DataFrame,
    rules: Rules,
    by: Sequence[str] = schemas.DEVICE_KEY_COLUMNS,
    by_period: bool = False,
) -> DataFrame:
    """Add the columns of the device's nearest silver reading. The join uses UTC, since local times can be ambiguous."""
    measurements = readings.selectExpr(*by, "recorded_at_utc", *MEASUREMENT_COLUMNS)
    tolerance = rules.reading_tolerance
    joined = nearest_join(
        detections,
        measurements,
        "detected_at_utc",
        "recorded_at_utc",
        tolerance,
        by,
        by_period,
    )
    return joined.selectExpr(
        "*", f"{celsius_to_fahrenheit('enclosure_temp_c')} AS enclosure_temp_f"
    )


def enriched_detections(
    accepted: DataFrame,
    readings: DataFrame,
    name_lookups: SpeciesNameLookups,
    rules: Rules,
    by_period: bool = False,
) -> DataFrame:
    """Return one row per accepted detection, with the sensor values of its nearest reading, or nulls if unmatched.

    Species names are added after the time join, so that only a label ID is shuffled instead of two strings.
    """
    label_col = "scientific_name" if name_lookups.labels is None else "label_id"
    projected = accepted.selectExpr(
        "detection_id", "device_id", "detected_at_utc", "confidence_score", label_col
    )
    with_names = name_lookups.add_one_name(
        with_nearest_reading(projected, readings, rules, by_period=by_period)
    )
    normalized = with_column(
        with_names, "scientific_name", normalize_name("scientific_name")
    )
    return _select_gold_columns(normalized, schemas.ENRICHED_DETECTIONS.names, rules)


def enrich_lookback_window(
    accepted: DataFrame,
    readings: DataFrame,
    name_lookups: SpeciesNameLookups,
    rules: Rules,
    cutoffs: DataFrame,
) -> DataFrame:
    """Re-enrich each device's detections starting at its local-time cutoff from ``get_lookback_cutoffs``.

    Older late-arriving detections are missed until a full build; ``audits.find_incremental_drift`` reports them.
    """
    with_local_time = accepted.selectExpr("*", f"{local_time_expr(rules)} AS _local")
    recent_detections = lookback_filter(
        with_local_time, cutoffs, "_local", schemas.DEVICE_KEY_COLUMNS
    )
    # The cutoff is in local time and the readings are in UTC. A one-day margin covers any time zone offset.
    recent_readings = lookback_filter(
        readings,
        cutoffs,
        "recorded_at_utc",
        schemas.DEVICE_KEY_COLUMNS,
        DAY + rules.reading_tolerance,
    )
    return enriched_detections(recent_detections, recent_readings, name_lookups, rules)


def new_species_alert_condition(time_col: str, as_of: datetime, rules: Rules) -> str:
    """Return the predicate for alerting on a first sighting. ``time_col`` is in local time."""
    is_recent = in_trailing_window(time_col, as_of, rules.zone, rules.alert_window)
    return f"(confidence_score >= {literal(rules.alert_score)} AND {is_recent})"


def new_species_alerts(
    facts: DataFrame,
    as_of: datetime,
    rules: Rules,
    recent_facts: DataFrame | None = None,
) -> DataFrame:
    """Return alerts for fleet-wide first sightings that are in the alert window and meet the score threshold.

    First sightings are computed over all tiers, so a species first detected with a low score never alerts. This scans the
    full history, but only two columns. ``recent_facts`` is an optional subset of ``facts`` covering the alert window.
    """
    first_sightings = first_seen(facts, ["scientific_name"], "detected_at")
    candidates = (facts if recent_facts is None else recent_facts).filter(
        new_species_alert_condition("detected_at", as_of, rules)
    )
    return candidates.join(
        first_sightings, ["detected_at", "scientific_name"], "left_semi"
    ).selectExpr(
        "detection_id",
        "device_id",
        "detected_at",
        "scientific_name",
        "common_name",
        "confidence_score",
        f"'{ALERT_TYPE}' AS alert_type",
        f"{alert_message('common_name', 'confidence_score')} AS alert_message",
    )


def get_species_first_seen(facts: DataFrame) -> DataFrame:
    """Return the time of each species' earliest accepted detection across the fleet."""
    return first_seen(facts, ["scientific_name"], "detected_at").withColumnRenamed(
        "detected_at", "first_detected_at"
    )


def get_device_first_sightings(facts: DataFrame) -> DataFrame:
    """Return the earliest detections per device and species, with their audio clip names."""
    return first_occurrences(
        facts, ["scientific_name", "device_id"], "detected_at"
    ).selectExpr(
        "device_id",
        "scientific_name",
        "detection_id",
        "detected_at",
        "common_name",
        "confidence_score",
        "audio_clip_name",
    )


def _select_gold_columns(
    df: DataFrame, columns: Sequence[str], rules: Rules
) -> DataFrame:
    derived = {
        "detected_at": local_time_expr(rules),
        "confidence_tier": confidence_tier(
            "confidence_score", rules.high_score, rules.medium_score
        ),
    }
    return df.selectExpr(
        *(f"{derived[name]} AS {name}" if name in derived else name for name in columns)
    )
