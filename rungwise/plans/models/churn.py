"""Churn prediction for active characters."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from rungwise.functions.syntax import array_of, to_columns
from rungwise.plans.models.logistic import area_under_roc, fit_logistic_regression
from rungwise.plans.silver.ladder import IS_ACTIVE
from rungwise.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = ("idle_days", "ln(idle_days)", "ln(active_days)", "ln(games_before)")


def _build_churn_features(
    snapshots: DataFrame, cutoff_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build features and churn labels for characters active in the ``horizon_days`` before each cutoff date."""
    cutoff_array = array_of(f"DATE '{cutoff}'" for cutoff in cutoff_dates)
    return (
        snapshots.filter(f"{IS_ACTIVE} AND character_id IS NOT NULL")
        .selectExpr("*", f"explode({cutoff_array}) AS vantage")
        .selectExpr(
            "vantage",
            "character_id",
            "games_delta",
            "datediff(vantage, snapshot_date) AS age",
        )
        .filter(f"age > {-horizon_days} AND age <= {horizon_days}")
        .groupBy("vantage", "character_id")
        .agg(
            *to_columns(
                "sum(games_delta) FILTER (WHERE age > 0) AS games_before",
                "min(age) FILTER (WHERE age > 0) AS idle_days",
                "bit_count(bit_or(shiftleft(1L, age - 1)) FILTER (WHERE age > 0)) AS active_days",
                "min(age) > 0 AS churned",
            )
        )
        .filter("games_before IS NOT NULL")
    )


def churn_model(
    snapshots: DataFrame,
    scoring_date: date,
    horizon_days: int = 28,
    training_weeks: int = 4,
) -> DataFrame:
    """Predict the churn probability of each character active in the ``horizon_days`` before ``scoring_date``.

    A character churns if it plays no games in the ``horizon_days`` starting on that date. The model trains on
    weekly cutoff dates whose labels were already known on ``scoring_date``. Later snapshots only populate
    ``churned``, which is used to log the ROC AUC.
    """
    if not 1 <= horizon_days <= 64:
        raise ValueError(
            "The horizon must be 1 to 64 days, because active days are counted in a 64-bit mask"
        )
    training_dates = [
        scoring_date - timedelta(days=horizon_days, weeks=offset)
        for offset in range(training_weeks)
    ]
    dataset = materialize(
        _build_churn_features(snapshots, [*training_dates, scoring_date], horizon_days),
        "churn-candidates",
    )
    probability_expr = fit_logistic_regression(
        dataset.filter(f"vantage < DATE '{scoring_date}'"), _FEATURES, "churned"
    )
    predictions = dataset.filter(f"vantage = DATE '{scoring_date}'").selectExpr(
        "character_id",
        "games_before",
        "churned",
        f"{probability_expr} AS churn_probability",
    )
    log.info(
        "Area under the ROC curve on %s: %s",
        scoring_date,
        area_under_roc(predictions, "churn_probability", "churned"),
    )
    return predictions
