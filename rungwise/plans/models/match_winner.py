"""Winner prediction for pro matches."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from rungwise.domain import MAIN_MATCHUPS, PRO_RACES
from rungwise.functions.labels import matchup
from rungwise.functions.syntax import to_columns, over_preceding_rows
from rungwise.operators.joins import null_safe_join
from rungwise.plans.models.logistic import fit_logistic_regression, log_loss
from rungwise.sources.scratch import materialize

log = logging.getLogger(__name__)

_RACE_OFFSET = " ".join(
    f"WHEN '{race}' THEN rated.rating_v{race.lower()}" for race in PRO_RACES
)
# Pre-match features for one side. The model inputs are side a's values minus side b's.
_SIDE_FEATURES = {
    "rating": "coalesce(rated.rating, 0)",
    "is_rated": "int(rated.rating IS NOT NULL)",
    "race_offset": f"coalesce(CASE versus_race {_RACE_OFFSET} END, 0)",
    "form": "ln((coalesce(earlier_wins, 0) + 4) / (coalesce(earlier_losses, 0) + 4))",
    "experience": "log1p(coalesce(earlier_wins + earlier_losses, 0))",
    **{
        f"plays_{pair.lower()}": f"int({matchup('race', 'versus_race')} = '{pair}')"
        for pair in MAIN_MATCHUPS
    },
}


def _build_match_features(
    pro_matches: DataFrame, ratings: DataFrame, cutoff: date
) -> DataFrame:
    """Build one feature row per match that has a winner.

    To avoid leakage, features use only ratings from earlier periods and results from before both the match
    date and ``cutoff``.
    """
    sides = pro_matches.filter(
        "match_date IS NOT NULL AND score != opponent_score"
    ).selectExpr(
        "match_id",
        "side",
        "player_id",
        "race",
        "versus_race",
        "period_id",
        "is_win",
        f"least(match_date, DATE '{cutoff}') AS horizon",
    )
    sides = materialize(sides, "decided-matches")
    prior_window = over_preceding_rows(["player_id"], ["horizon"])
    prior_results = (
        sides.filter("player_id IS NOT NULL")
        .groupBy("player_id", "horizon")
        .agg(*to_columns("count_if(is_win) AS wins", "count_if(NOT is_win) AS losses"))
        .selectExpr(
            "player_id",
            "horizon",
            f"sum(wins) {prior_window} AS earlier_wins",
            f"sum(losses) {prior_window} AS earlier_losses",
        )
    )
    # The collected array is bounded: each player has at most one entry per rating period.
    rating_history = (
        ratings.dropna(subset=["player_id", "period_id", "rating"])
        .groupBy("player_id")
        .agg(
            *to_columns(
                "collect_list(struct(period_id, rating, rating_vt, rating_vp, rating_vz)) AS career"
            )
        )
    )
    enriched_sides = null_safe_join(
        null_safe_join(sides, prior_results, ["player_id", "horizon"], "left"),
        rating_history,
        ["player_id"],
        "left",
    )
    feature_diffs = (
        f"sum(if(side = 'a', 1, -1) * {expr}) AS {name}"
        for name, expr in _SIDE_FEATURES.items()
    )
    return (
        enriched_sides.selectExpr(
            "*",
            "array_max(filter(career, entry -> entry.period_id < period_id)) AS rated",
        )
        .groupBy("match_id", "horizon")
        .agg(*to_columns("bool_or(side = 'a' AND is_win) AS a_won", *feature_diffs))
    )


def pro_win_model(
    pro_matches: DataFrame, ratings: DataFrame, cutoff: date
) -> DataFrame:
    """Train on matches before ``cutoff`` and predict side a's win probability for matches on or after it.

    Matches with unknown or unrated players are also scored. Logs the log loss of the predictions.
    """
    match_features = materialize(
        _build_match_features(pro_matches, ratings, cutoff), "match-features"
    )
    is_training = f"horizon < DATE '{cutoff}'"
    probability_expr = fit_logistic_regression(
        match_features.filter(is_training), list(_SIDE_FEATURES), "a_won"
    )
    predictions = match_features.filter(f"NOT {is_training}").selectExpr(
        "match_id", "a_won", f"{probability_expr} AS a_win_probability"
    )
    log.info(
        "Log loss on matches from %s: %s",
        cutoff,
        log_loss(predictions, "a_win_probability", "a_won"),
    )
    return predictions
