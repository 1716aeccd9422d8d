"""Model queries that run against the archive or warehouse given by ``source``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rungwise.plans.models import (
    account_links,
    churn,
    logistic,
    match_winner,
    race_advantage,
    strength,
)
from rungwise.plans.opponents.fetches import get_duels
from rungwise.plans.silver import ladder
from rungwise.plans.silver import queries as silver
from rungwise.sources.archive import read_table
from rungwise.sources.layers import Source


def pro_strength_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each pro player's Bradley-Terry strength from their match results."""
    return strength.pro_strength_fit(silver.fct_pro_match(spark, source))


def skill_adjusted_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each matchup's monthly win rate, controlling for rating differences."""
    return race_advantage.skill_adjusted_balance(
        get_duels(read_table(spark, source, "ladder_matches"))
    )


def pro_win_model(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict side A's win probability for pro matches from ``cutoff`` onward, training on earlier matches."""
    return match_winner.pro_win_model(
        silver.fct_pro_match(spark, source),
        silver.fct_pro_rating(spark, source),
        cutoff,
    )


def churn_model(
    spark: SparkSession, source: Source, scored_on: date = date(2025, 6, 3)
) -> DataFrame:
    """Predict the probability that each character active before ``scored_on`` is inactive for the next four weeks."""
    return churn.churn_model(silver.fct_ladder_team_snapshot(spark, source), scored_on)


def model_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the win and churn models on held-out outcomes, alongside a random baseline."""
    log_loss = logistic.log_loss(
        pro_win_model(spark, source), "a_win_probability", "a_won"
    )
    auc = logistic.area_under_roc(
        churn_model(spark, source), "churn_probability", "churned"
    )
    return spark.sql(
        """VALUES ('pro_win_model', 'log_loss', double(:loss), ln(2)), ('churn_model', 'area_under_roc', :area, 0.5)
        AS quality (model, measure, value, by_chance)""",
        {"loss": log_loss, "area": auc},
    )


def link_unlabelled_pro_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest which pro may own each unlabelled top-ladder character, with supporting evidence."""
    return account_links.link_unlabelled_pro_accounts(
        silver.fct_ladder_team_snapshot(spark, source),
        silver.fct_pro_rating(spark, source),
        read_table(spark, source, "ladder_characters"),
        read_table(spark, source, "ladder_matches"),
    )


def link_scene_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest pro account links for the separate scene crawl, where one person often owns several characters."""
    return account_links.link_unlabelled_pro_accounts(
        ladder.fct_ladder_team_snapshot(read_table(spark, source, "scene_teams")),
        silver.fct_pro_rating(spark, source),
        read_table(spark, source, "scene_characters"),
        read_table(spark, source, "scene_matches"),
    )
