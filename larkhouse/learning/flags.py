"""Estimate the probability that a device would flag a detection as unlikely, for detections with a missing flag."""

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs
from larkhouse.learning.linear import MAX_ITERATIONS, fit_linear_model, scale_feature
from larkhouse.operators.lookups import broadcast_if_small
from larkhouse.sources.scratch import materialize

# Hold out rows received on every fifth day of the month as the test set.
_SPLIT_EXPR = "IF(unlikely IN (0, 1), IF(day(received_at) % 5 = 0, 'test', 'train'), 'unlabelled')"

# Smoothing strength: a label's observed flag rate gets 50% weight at this many training rows.
_PRIOR_ROWS = 20


def score_unlikely_flags(
    detections: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return every raw detection's ``id``, ``row_role`` and the ``probability`` that its flag is 1.

    Fits a logistic regression on the confidence score and the label's flag rate. Training rows are
    pre-aggregated by label and score bin, so label cardinality bounds the size of the training set.
    """
    split_df = detections.selectExpr(
        "id",
        "label_id",
        "unlikely",
        f"{_SPLIT_EXPR} AS row_role",
        f"{scale_feature('confidence', 0.0, 1.0)} AS score",
    )
    bin_counts = materialize(
        split_df.filter("row_role = 'train'")
        .groupBy(*exprs("label_id", "rint(score * 25) / 25 AS score"))
        .agg(*exprs("count(*) AS seen", "sum(unlikely) AS flagged"))
    )
    label_log_odds = broadcast_if_small(_compute_label_log_odds(bin_counts))

    examples = bin_counts.join(label_log_odds, "label_id", "left")
    features = ["coalesce(label_odds, 0)", "score"]
    probability_expr = fit_linear_model(
        examples, features, "flagged / seen", "seen", "binomial", max_iterations
    )
    return split_df.join(label_log_odds, "label_id", "left").selectExpr(
        "id", "row_role", f"{probability_expr} AS probability"
    )


def _compute_label_log_odds(bin_counts: DataFrame) -> DataFrame:
    """Return each label's log odds of being flagged relative to the global log odds, with shrinkage for rare labels."""
    (global_rate,) = bin_counts.selectExpr(
        "(coalesce(sum(flagged), 0) + 1) / (coalesce(sum(seen), 0) + 2)"
    ).first()
    flagged = f"(sum(flagged) / {global_rate}D + {_PRIOR_ROWS})"
    unflagged = f"(sum(seen - flagged) / {1 - global_rate}D + {_PRIOR_ROWS})"
    return bin_counts.groupBy("label_id").agg(
        *exprs(f"ln({flagged} / {unflagged}) AS label_odds")
    )
