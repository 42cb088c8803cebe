"""Predict hourly detection counts per device to identify devices that under-report."""

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, literal
from larkhouse.functions.times import hour_start
from larkhouse.learning.linear import MAX_ITERATIONS, fit_linear_model, scale_feature
from larkhouse.operators.filters import filter_time
from larkhouse.operators.frames import union_by_name
from larkhouse.operators.lookups import join_group_summary
from larkhouse.schemas import DEVICE_KEY_COLUMNS
from larkhouse.sources.scratch import materialize

# Hold out every fifth day of the month as the test set.
_HOLDOUT_CONDITION = "day(hour_start) % 5 = 0"

# Smoothing strength: a device's observed rate gets 50% weight at this many training hours.
_PRIOR_HOURS = 12

_SCALED_TEMPERATURE = scale_feature("temp_c", -10.0, 50.0)
_FEATURES = [
    "coalesce(device_level, 0)",
    *(
        f"{trig_fn}(hour(hour_start) * {harmonic} * pi() / 12)"
        for harmonic in (1, 2, 3)
        for trig_fn in ("sin", "cos")
    ),
    _SCALED_TEMPERATURE,
    f"pow({_SCALED_TEMPERATURE}, 2)",
    scale_feature("humidity_pct", 0.0, 100.0),
]


def predict_hourly_detections(
    accepted_detections: DataFrame,
    readings: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``held_out``, actual ``detections`` and ``predicted`` counts for each device and hour with a reading.

    Fits a Poisson regression on the device's baseline rate, daily seasonality, and enclosure temperature and humidity.
    """
    device_hours = materialize(_aggregate_device_hours(accepted_detections, readings))
    training = device_hours.filter("NOT held_out")
    (global_rate,) = training.selectExpr(
        "(coalesce(sum(detections), 0) + 1) / (count(*) + 1)"
    ).first()
    device_level_expr = f"ln((sum(detections) / {literal(global_rate)} + {_PRIOR_HOURS}) / (count(*) + {_PRIOR_HOURS})) AS device_level"
    device_hours = join_group_summary(
        device_hours,
        training.groupBy("device_id").agg(*exprs(device_level_expr)),
        DEVICE_KEY_COLUMNS,
    )

    prediction_expr = fit_linear_model(
        device_hours.filter("NOT held_out"),
        _FEATURES,
        "detections",
        "1",
        "poisson",
        max_iterations,
    )
    return device_hours.selectExpr(
        "device_id",
        "hour_start",
        "held_out",
        "detections",
        f"{prediction_expr} AS predicted",
    )


def _aggregate_device_hours(
    accepted_detections: DataFrame, readings: DataFrame
) -> DataFrame:
    aggregations = exprs(
        "count(detected_at_utc) AS detections",
        "count(recorded_at_utc) AS readings",
        "avg(enclosure_temp_c) AS temp_c",
        "avg(enclosure_humidity_pct) AS humidity_pct",
    )
    return (
        union_by_name(
            [
                filter_time(readings, "recorded_at_utc"),
                accepted_detections.selectExpr("device_id", "detected_at_utc"),
            ]
        )
        .groupBy(
            *exprs(
                "device_id",
                f"{hour_start('coalesce(recorded_at_utc, detected_at_utc)')} AS hour_start",
            )
        )
        .agg(*aggregations)
        .filter("readings > 0")
        .selectExpr("*", f"{_HOLDOUT_CONDITION} AS held_out")
    )
