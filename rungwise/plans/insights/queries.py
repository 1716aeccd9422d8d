"""Entry points for the insight queries. ``source`` is either the archive or the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rungwise.plans.gold import queries as gold
from rungwise.plans.insights import balance, engagement, pros, sketches, standings
from rungwise.plans.opponents.fetches import get_duels
from rungwise.plans.serving import queries as serving
from rungwise.plans.silver import queries as silver
from rungwise.sources.archive import DEFAULT_AS_OF, read_table
from rungwise.sources.layers import Source
from rungwise.sources.scratch import materialize


def patch_impact_by_skill(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each patch's win rate impact across skill levels."""
    return balance.patch_impact_by_skill(
        gold.patch_event_study(spark, source),
        silver.dim_season(spark, source),
        serving.serve_profile(spark, source),
    )


def season_shift_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether a matchup's win rate moved in the same direction across regions and leagues."""
    return balance.season_shift_agreement(gold.balance_season_delta(spark, source))


def season_delta_by_cause(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much of each season's win rate delta is attributable to the map pool."""
    # Materialize first: downstream filters would stop the plan's two branches from sharing one scan of the reports.
    return balance.season_delta_by_cause(
        materialize(gold.map_balance_attribution(spark, source), "maps")
    )


def pro_balance_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Compute offline and online pro win rates for each two-week rating period."""
    return balance.pro_balance_by_period(silver.fct_pro_match(spark, source))


def ladder_patch_event_study(spark: SparkSession, source: Source) -> DataFrame:
    """Compare ladder win rates in the four weeks before and after each balance patch."""
    return balance.ladder_patch_event_study(
        gold.patch_releases(spark, source),
        get_duels(read_table(spark, source, "ladder_matches")),
    )


def season_ladder_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's final standings for Diamond and above, overall and per region."""
    return standings.season_ladder_ranking(
        silver.fct_ladder_team_snapshot(spark, source)
    )


def team_winrate_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Flag teams whose win rate differs significantly from that of their peers."""
    return standings.team_winrate_outliers(
        silver.fct_ladder_team_snapshot(spark, source)
    )


def tier_placement(spark: SparkSession, source: Source) -> DataFrame:
    """Count teams rated below, within or above their tier's bounds."""
    return standings.tier_placement(
        silver.fct_ladder_team_snapshot(spark, source),
        silver.fct_tier_threshold_snapshot(spark, source),
    )


def activity_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Compute games played between consecutive activity snapshots, by region, league or race."""
    return engagement.activity_gain(silver.fct_activity_snapshot(spark, source))


def player_base_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each season's player growth rate and share of high-activity players."""
    return engagement.player_base_trend(silver.fct_player_base(spark, source))


def league_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Count weekly promotions and demotions by region and race."""
    return engagement.league_moves(silver.fct_ladder_team_snapshot(spark, source))


def season_league_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count promoted, demoted, new and churned teams between seasons, by race."""
    return engagement.season_league_flow(silver.fct_ladder_team_snapshot(spark, source))


def character_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly cohort retention for new characters."""
    return engagement.character_retention(
        silver.fct_ladder_team_snapshot(spark, source)
    )


def select_recent_pro_matches(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF.date(),
    backfill_since: date = date(2025, 4, 20),
) -> DataFrame:
    """Return the pro matches in the daily lookback window and in the backfill range, labeled by ``selection``."""
    matches = silver.fct_pro_match(spark, source)
    lookback = pros.select_matches(matches, as_of).selectExpr(
        "'lookback' AS selection", "*"
    )
    backfill = pros.select_matches(matches, as_of, backfill_since).selectExpr(
        "'backfill' AS selection", "*"
    )
    return lookback.unionByName(backfill)


def top_rated_pros(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 1,000 pros in the latest rating period."""
    return pros.top_rated_pros(silver.fct_pro_rating(spark, source))


def pro_head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time head-to-head record for each pair of pros who have played each other."""
    return pros.pro_head_to_head(silver.fct_pro_match(spark, source))


def pro_player_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Combine ladder, rating and match data into one profile per pro."""
    return pros.pro_player_profile(
        silver.fct_ladder_team_snapshot(spark, source),
        # Materialize because both the nickname join and the latest-rating aggregation read it.
        materialize(silver.fct_pro_rating(spark, source), "ratings"),
        silver.fct_pro_match(spark, source),
    )


def approx_climb_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate climb rate quartiles using a quantile sketch."""
    return sketches.approx_climb_quartiles(
        silver.fct_ladder_team_snapshot(spark, source)
    )


def approx_active_characters(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active characters over trailing 1-, 7- and 28-day windows."""
    return sketches.approx_active_characters(
        silver.fct_ladder_team_snapshot(spark, source)
    )


def approx_rating_gap_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the rating gap between opponents, per month and matchup."""
    return sketches.approx_rating_gap_quantiles(
        get_duels(read_table(spark, source, "ladder_matches"))
    )
