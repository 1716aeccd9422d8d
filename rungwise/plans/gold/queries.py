"""Gold table queries. ``source`` is either the archive or the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.plans.gold import balance, patches, population
from rungwise.plans.silver import queries as silver
from rungwise.sources.layers import Source, stored_in


def matchup_frames(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frames underlying the balance analyses, labelled by matchup, for slicing by tier or map."""
    return balance.matchup_frames(silver.fct_balance_frame(spark, source))


@stored_in("gold")
def balance_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ladder win rate of each matchup, with a 95% confidence interval."""
    return balance.balance_profile(silver.fct_balance_frame(spark, source))


@stored_in("gold")
def balance_by_game_length(spark: SparkSession, source: Source) -> DataFrame:
    """Return each matchup's win rate by game length."""
    return balance.balance_by_game_length(silver.fct_balance_frame(spark, source))


@stored_in("gold")
def map_balance_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each map's deviation from the matchup's overall win rate."""
    return balance.map_balance_attribution(silver.fct_balance_frame(spark, source))


@stored_in("gold")
def patch_releases(spark: SparkSession, source: Source) -> DataFrame:
    """Return the release time of each balance patch per region."""
    return patches.patch_releases(silver.dim_patch(spark, source))


@stored_in("gold")
def balance_season_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Return season-over-season win rate changes and the patches released in each season."""
    return balance.balance_season_delta(
        balance_profile(spark, source),
        silver.dim_season(spark, source),
        patch_releases(spark, source),
    )


@stored_in("gold")
def patch_event_study(spark: SparkSession, source: Source) -> DataFrame:
    """Return pro win rates in the four weeks before and after each balance patch."""
    return patches.patch_event_study(
        patch_releases(spark, source), silver.fct_pro_match(spark, source)
    )


@stored_in("gold")
def race_migration_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts of characters that switched race, joined or churned around each balance patch."""
    return patches.race_migration_flow(
        patch_releases(spark, source), silver.fct_ladder_team_snapshot(spark, source)
    )


@stored_in("gold")
def climb_rate_by_race(spark: SparkSession, source: Source) -> DataFrame:
    """Return quartiles of team rating gain per 30 games, by race."""
    return population.climb_rate_by_race(silver.fct_ladder_team_snapshot(spark, source))


@stored_in("gold")
def population_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of active characters, new characters and games played."""
    return population.population_trend(silver.fct_ladder_team_snapshot(spark, source))


@stored_in("gold")
def pro_vs_ladder_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return each matchup's pro win rate alongside its win rates in the top ladder leagues."""
    return balance.pro_vs_ladder_gap(
        silver.dim_season(spark, source),
        silver.fct_pro_match(spark, source),
        balance_profile(spark, source),
    )
