"""Shared metric definitions that keep dashboards and analyses consistent, plus approximate aggregations."""

from pyspark.sql import DataFrame

from larkhouse.functions.measurements import HIGH
from larkhouse.functions.sql import exprs
from larkhouse.operators.frames import union_by_name
from larkhouse.operators.metric_view import TOTAL, MetricView

# The metric layer over the enriched gold table. Dates and hours are local.
DETECTION_METRICS = MetricView(
    dimensions={
        "species": "common_name",
        "scientific_name": "scientific_name",
        "confidence_tier": "confidence_tier",
        "detection_date": "to_date(detected_at)",
        "detection_hour": "hour(detected_at)",
    },
    amounts={
        "detections": "1L",
        "confident": f"bigint(confidence_tier <=> '{HIGH}')",
        "scored": "bigint(confidence_score IS NOT NULL)",
        "score": "confidence_score",
        "measured": "bigint(enclosure_temp_f IS NOT NULL)",
        "temperature": "enclosure_temp_f",
    },
    measures={
        "detection_count": "coalesce(sum(detections), 0)",
        "distinct_species": "count(DISTINCT species)",
        "high_confidence_rate": "try_divide(sum(confident), sum(detections))",
        "avg_confidence": "try_divide(sum(score), sum(scored))",
        "avg_enclosure_temp_f": "try_divide(sum(temperature), sum(measured))",
    },
)

# 2^14 registers give a standard error of 0.8%, and negligible error below a few thousand species.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_species(facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct common names per local date, per device and overall, in one pass.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable, so one sketch per device
    and day rolls up to all three grains.
    """
    sketches = (
        facts.filter("common_name IS NOT NULL")
        .groupBy(*exprs("to_date(detected_at) AS detection_date", "device_id"))
        .agg(
            *exprs(
                "count(*) AS detections",
                f"hll_sketch_agg(xxhash64(common_name), {_HLL_LG_CONFIG_K}) AS sketch",
            )
        )
    )
    grains_expr = f"stack(3, 'date', detection_date, NULL, 'device', NULL, device_id, '{TOTAL}', NULL, NULL)"
    sketches_by_grain = sketches.selectExpr(
        f"{grains_expr} AS (grain, detection_date, device_id)", "detections", "sketch"
    )
    empty_total = facts.sparkSession.sql(f"SELECT '{TOTAL}' AS grain, 0L AS detections")
    return (
        union_by_name([sketches_by_grain, empty_total])
        .groupBy("grain", "detection_date", "device_id")
        .agg(
            *exprs(
                "sum(detections) AS detections",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS species_estimate",
            )
        )
    )


def estimate_confidence_quantiles(detections: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 confidence per label, for comparison with the fixed thresholds."""
    quantiles_expr = (
        f"percentile_approx(confidence, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    return (
        detections.filter("label_id IS NOT NULL AND confidence IS NOT NULL")
        .groupBy("label_id")
        .agg(*exprs("count(*) AS n", f"{quantiles_expr} AS scores"))
        .selectExpr(
            "label_id", "n", "scores[0] AS p10", "scores[1] AS p50", "scores[2] AS p90"
        )
    )
