"""Generalised linear models fitted with MLlib and evaluated as plain SQL expressions."""

import warnings
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.measurements import clamp
from larkhouse.functions.sql import literal
from larkhouse.sources.scratch import materialize

MAX_ITERATIONS = 50

_INVERSE_LINKS = {"poisson": "exp({})", "binomial": "1 / (1 + exp(-{}))"}
_L2_REG_PARAM = 1e-4


def fit_linear_model(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    weight: str,
    family: str,
    max_iterations: int = MAX_ITERATIONS,
) -> str:
    """Fit a ``poisson`` or ``binomial`` model and return a SQL expression that predicts ``target``.

    ``features``, ``target`` and ``weight`` are SQL expressions, and features must be non-null. An example may
    represent a group of rows, with their mean as its target and their count as its weight. If the fit reaches
    ``max_iterations``, the result is returned with a ``RuntimeWarning``.
    """
    projected = examples.selectExpr(
        f"array({', '.join(features)}) AS x",
        f"double({target}) y",
        f"double({weight}) w",
    )
    # A neutral pseudo-observation keeps the coefficients finite when the input is empty or the target is constant.
    pseudo_observation = examples.sparkSession.sql(
        f"SELECT array_repeat(0D, {len(features)}), 0.5D, 1D"
    )
    training = materialize(projected.union(pseudo_observation)).withColumn(
        "features", array_to_vector(F.expr("x"))
    )
    model = GeneralizedLinearRegression(
        family=family,
        labelCol="y",
        weightCol="w",
        regParam=_L2_REG_PARAM,
        maxIter=max_iterations,
        tol=0.01,
    ).fit(training)
    if model.summary.numIterations >= max_iterations:
        warnings.warn(
            f"the {family} model did not converge in {max_iterations} passes",
            RuntimeWarning,
            stacklevel=2,
        )

    terms = (
        f"{literal(coef)} * ({feature})"
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    return _INVERSE_LINKS[family].format(
        clamp(" + ".join([literal(model.intercept), *terms]), -30.0, 30.0)
    )


def scale_feature(value: str, low: float, high: float) -> str:
    """Scale ``value`` from [low, high] to [-1, 1], clamping outliers and imputing nulls with the midpoint."""
    return f"IF({value} IS NULL, 0D, ({clamp(value, low, high)} - {literal((low + high) / 2)}) / {(high - low) / 2})"
