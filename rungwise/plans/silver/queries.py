"""Entry points for silver tables. ``source`` is either the archive or the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.plans.silver import calendar, counters, frames, ladder, pro
from rungwise.sources import feeds
from rungwise.sources.archive import read_documents
from rungwise.sources.layers import Source, stored_in


@stored_in("silver")
def dim_season(spark: SparkSession, source: Source) -> DataFrame:
    """Return start and end times per season and region."""
    return calendar.dim_season(read_documents(spark, source, feeds.SEASONS))


@stored_in("silver")
def dim_patch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patch with its version, balance flag and regional release times."""
    return calendar.dim_patch(read_documents(spark, source, feeds.PATCHES))


@stored_in("silver")
def fct_balance_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest ladder win and game counts by map, race pair and game minute."""
    return frames.fct_balance_frame(
        read_documents(spark, source, feeds.BALANCE_REPORTS)
    )


@stored_in("silver")
def fct_ladder_team_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily ladder team snapshots, with the games played since each team's previous snapshot."""
    return ladder.fct_ladder_team_snapshot(read_documents(spark, source, feeds.TEAMS))


@stored_in("silver")
def dim_character(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ladder character with its current name and pro identity."""
    return ladder.dim_character(fct_ladder_team_snapshot(spark, source))


@stored_in("silver")
def fct_activity_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly game and team counts by region, league and race."""
    return counters.fct_activity_snapshot(read_documents(spark, source, feeds.ACTIVITY))


@stored_in("silver")
def fct_tier_threshold_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly rating bounds per tier."""
    return counters.fct_tier_threshold_snapshot(
        read_documents(spark, source, feeds.TIER_THRESHOLDS)
    )


@stored_in("silver")
def fct_player_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily player counts per season."""
    return counters.fct_player_base(read_documents(spark, source, feeds.PLAYER_BASE))


@stored_in("silver")
def fct_league_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Return the publisher's official member counts per tier."""
    return counters.fct_league_composition(
        read_documents(spark, source, feeds.OFFICIAL_LEAGUE)
    )


@stored_in("silver")
def fct_pro_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each pro match, with one row per side."""
    return pro.fct_pro_match(read_documents(spark, source, feeds.PRO_MATCHES))


@stored_in("silver")
def fct_pro_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return ratings per pro player and rating period."""
    return pro.fct_pro_rating(read_documents(spark, source, feeds.PRO_RATINGS))


@stored_in("silver")
def dim_pro_player(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pro players on the ladder, joined to the pro ratings by nickname."""
    return pro.dim_pro_player(
        dim_character(spark, source), fct_pro_rating(spark, source)
    )


def character_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD Type 2 history of each character's name and pro identity."""
    return ladder.character_history(fct_ladder_team_snapshot(spark, source))
