"""MLlib logistic regression and evaluation metrics."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.functions.syntax import array_of, to_columns, over_preceding_rows

# L2 regularization strength on the standardized coefficients, as an equivalent number of training rows.
_PRIOR_ROWS = 4
# Clip log-odds to this magnitude to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 12
# Scores that are equal when rounded to this many decimals count as ties in the ROC AUC.
_SCORE_DECIMALS = 6


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label: str
) -> str:
    """Fit a model of the boolean ``label`` on non-null ``features`` and return its probability as a SQL expression.

    Falls back to the smoothed base rate if the training data is empty or contains only one class.
    """
    row_count, positive_count = training_df.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if positive_count in (0, row_count):
        return f"{(positive_count + 1) / (row_count + 2)}D"
    vectorized_df = training_df.select(
        array_to_vector(
            F.expr(array_of(f"double({feature})" for feature in features))
        ).alias("features"),
        F.expr(f"double({label}) AS label"),
    )
    model = LogisticRegression(regParam=_PRIOR_ROWS / row_count, tol=1e-4).fit(
        vectorized_df
    )
    # Round the coefficients for reproducibility: their last digits depend on task completion order.
    terms = (
        f"{weight:.6e}D * {feature}"
        for weight, feature in zip(model.coefficients, features)
    )
    log_odds = " + ".join([f"{model.intercept:.6e}D", *terms])
    return f"1 / (1 + exp(-least(greatest({log_odds}, {-_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"


def log_loss(predictions: DataFrame, probability: str, label: str) -> float | None:
    """Return the mean log loss (natural log), or None for empty input. Always predicting 0.5 scores 0.693."""
    return predictions.selectExpr(
        f"-avg(ln(if({label}, {probability}, 1 - {probability})))"
    ).first()[0]


def area_under_roc(predictions: DataFrame, score: str, label: str) -> float | None:
    """Return the ROC AUC, counting ties as half, or None unless both classes are present.

    Scores must be between 0 and 1. Only the score histogram is sorted, which has at most about a million rows.
    """
    histogram = predictions.groupBy(
        F.expr(f"round({score}, {_SCORE_DECIMALS}) AS level")
    ).agg(
        *to_columns(
            f"double(count_if({label})) AS positives",
            f"double(count_if(NOT {label})) AS negatives",
        )
    )
    negatives_below = f"coalesce(sum(negatives) {over_preceding_rows([], ['level'])}, 0) + negatives / 2 AS outscored"
    auc_expr = "try_divide(sum(positives * outscored), sum(positives) * sum(negatives))"
    return histogram.selectExpr("*", negatives_below).selectExpr(auc_expr).first()[0]
