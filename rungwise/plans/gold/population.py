"""Ladder population trends and rating climb rates."""

from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns, is_in, over
from rungwise.functions.utc import month_start
from rungwise.operators.quantiles import exact_percentiles
from rungwise.plans.silver.ladder import IS_ACTIVE

CLIMB_GROUP_KEYS = ("month", "region", "league", "race")
CLIMB_QUARTILES = {
    "gain_per_30games_p25": 0.25,
    "gain_per_30games_p50": 0.5,
    "gain_per_30games_p75": 0.75,
}
# Leagues that are too small to report separately.
_MASTER_PLUS_LEAGUES = ("MASTER", "GRANDMASTER")


def team_climbs(snapshots: DataFrame, min_games: int = 10) -> DataFrame:
    """Compute each team's rating ``gain`` per 30 games for each month and league with at least ``min_games``."""
    monthly_team_stats = (
        snapshots.filter("race IS NOT NULL")
        .selectExpr("*", f"{month_start('snapshot_date')} AS month")
        .groupBy(*CLIMB_GROUP_KEYS, "team_id")
        .agg(
            *to_columns(
                "sum(games_delta) AS games",
                "min_by(rating, snapshot_date) AS opening",
                "max_by(rating, snapshot_date) AS closing",
            )
        )
    )
    return monthly_team_stats.filter(f"games >= {min_games}").selectExpr(
        *CLIMB_GROUP_KEYS,
        "team_id",
        "try_divide(bigint(closing) - opening, games) * 30 AS gain",
    )


def climb_rate_by_race(snapshots: DataFrame, min_games: int = 10) -> DataFrame:
    """Compute exact quartiles of team climb rates per month, region, league and race."""
    return exact_percentiles(
        team_climbs(snapshots, min_games),
        CLIMB_GROUP_KEYS,
        "gain",
        CLIMB_QUARTILES,
        "teams",
    )


def population_trend(snapshots: DataFrame) -> DataFrame:
    """Count active characters, games and new characters per day, region, league group and race.

    A character counts as new on the first day it appears, provided it plays that day. A character that plays two
    races is counted under both, so character counts are not additive across rows.
    """
    group_keys = ["date", "region", "league_group", "race"]
    character_days = (
        snapshots.selectExpr(
            "*",
            "snapshot_date AS date",
            f"if({is_in('league', _MASTER_PLUS_LEAGUES)}, 'MASTER+', league) AS league_group",
        )
        .filter("character_id IS NOT NULL")
        .groupBy("character_id", *group_keys)
        .agg(*to_columns(f"sum(games_delta) FILTER (WHERE {IS_ACTIVE}) AS games"))
    )
    # After aggregation a character has only a few rows per day regardless of team count, so the window is small.
    return (
        character_days.selectExpr(
            "*", f"date = min(date) {over(['character_id'])} AS is_new"
        )
        .filter("games IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            *to_columns(
                "count(*) AS active_characters",
                "sum(games) AS games_played",
                "count_if(is_new) AS new_characters",
            )
        )
    )
