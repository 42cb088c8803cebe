"""Shared detection metrics at several grains, and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from larkhouse.functions.measurements import HIGH, MEDIUM
from larkhouse.plans.metrics import (
    DETECTION_METRICS,
    estimate_confidence_quantiles,
    estimate_distinct_species,
)
from larkhouse.queries.common import open_inputs, open_models
from larkhouse.queries.models import ENRICHED_DETECTIONS_SQL

DIMENSIONS_SQL = f"""
SELECT *, common_name AS species, detected_at::DATE AS detection_date, hour(detected_at)::INT AS detection_hour
FROM ({ENRICHED_DETECTIONS_SQL})"""

MEASURES_SQL = """count(*) AS detection_count, count(DISTINCT common_name) AS distinct_species,
       avg((confidence_tier = 'High')::INT) AS high_confidence_rate, avg(confidence_score) AS avg_confidence,
       avg(enclosure_temp_f) AS avg_enclosure_temp_f"""


def metrics_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """Compute detection count, high-confidence rate, mean confidence and mean enclosure temperature per species."""
    return DETECTION_METRICS.query(open_models(spark, folder).enriched, ["species"])


METRICS_BY_SPECIES_SQL = (
    f"SELECT species, {MEASURES_SQL} FROM ({DIMENSIONS_SQL}) GROUP BY ALL"
)


def metrics_by_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics per local date and hour for medium- and high-confidence detections."""
    filtered_models = open_models(spark, folder).in_tiers((HIGH, MEDIUM))
    return DETECTION_METRICS.query(
        filtered_models.enriched, ["detection_date", "detection_hour"]
    )


METRICS_BY_DATE_HOUR_SQL = f"""
SELECT detection_date, detection_hour, {MEASURES_SQL}
FROM ({DIMENSIONS_SQL}) WHERE confidence_tier != 'Low' GROUP BY ALL"""


def metrics_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics for every subset of the five dimensions (a full cube)."""
    return DETECTION_METRICS.all_grains(open_models(spark, folder).enriched)


METRICS_ALL_GRAINS_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(species) = 0, 'species', NULL),
           if(grouping(scientific_name) = 0, 'scientific_name', NULL),
           if(grouping(confidence_tier) = 0, 'confidence_tier', NULL),
           if(grouping(detection_date) = 0, 'detection_date', NULL),
           if(grouping(detection_hour) = 0, 'detection_hour', NULL)), ''), 'total') AS grain,
       species, scientific_name, confidence_tier, detection_date, detection_hour, {MEASURES_SQL}
FROM ({DIMENSIONS_SQL}) GROUP BY CUBE (species, scientific_name, confidence_tier, detection_date, detection_hour)"""


def approx_distinct_species(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct species count per local date, per device and overall."""
    return estimate_distinct_species(open_models(spark, folder).facts)


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of raw confidence scores per label."""
    return estimate_confidence_quantiles(open_inputs(spark, folder)["detections"])
