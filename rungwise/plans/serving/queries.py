"""Entry points for dashboard datasets and views. ``source`` is either the archive or the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.plans.gold import queries as gold
from rungwise.plans.serving import datasets, views
from rungwise.sources.layers import Source


def serve_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the heatmap dataset: win rates per region and overall."""
    return datasets.serve_profile(gold.balance_profile(spark, source))


def serve_game_length(spark: SparkSession, source: Source) -> DataFrame:
    """Return the game length chart dataset, excluding small samples."""
    return datasets.serve_game_length(gold.balance_by_game_length(spark, source))


def serve_season_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Return the season delta table dataset, in percentage points."""
    return datasets.serve_season_delta(gold.balance_season_delta(spark, source))


def serve_patch_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patch chart dataset: pro win rate deltas that meet the minimum sample size."""
    return datasets.serve_patch_event(gold.patch_event_study(spark, source))


def list_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the options for the season filter."""
    return views.list_seasons(serve_profile(spark, source))


def winrate_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the win rate grid for each season and region filter."""
    return views.winrate_heatmap(serve_profile(spark, source))


def game_length_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return win rate series by game length for each season, region and league filter."""
    return views.game_length_series(serve_game_length(spark, source))


def rank_season_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Rank season deltas by significance and magnitude for each league and region filter."""
    ranked = views.rank_season_deltas(serve_season_delta(spark, source))
    return ranked.drop("winrate_prev_pct", "winrate_cur_pct", "games_prev", "games_cur")


def sort_season_deltas(
    spark: SparkSession,
    source: Source,
    column: str = "winrate_cur_pct",
    descending: bool = True,
) -> DataFrame:
    """Rank the full season delta table by ``column`` for each league and region filter."""
    return views.rank_season_deltas(
        serve_season_delta(spark, source), column, descending
    )


def patch_impact_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return pro win rate deltas by patch version and matchup."""
    return views.patch_impact_matrix(serve_patch_event(spark, source))
