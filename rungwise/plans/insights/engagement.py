"""Player activity and retention metrics."""

from pyspark.sql import DataFrame

from rungwise.domain import LEAGUES
from rungwise.functions.syntax import (
    array_of,
    to_columns,
    over,
    over_preceding_rows,
    quoted,
)
from rungwise.functions.utc import week_start
from rungwise.operators.ranking import latest_per_key
from rungwise.plans.silver.counters import ACTIVITY_SERIES_KEY
from rungwise.plans.silver.ladder import IS_ACTIVE


def activity_gain(activity: DataFrame) -> DataFrame:
    """Compute games played between activity snapshots, and each region's, league's or race's share of them.

    The counters never reset, so a decrease indicates a stale reading. Deltas are therefore measured
    against the running maximum. Each series has at most one row per hour.
    """
    order_by = ["snapshot_ts"]
    running_max = (
        f"max(games_played) {over_preceding_rows(ACTIVITY_SERIES_KEY, order_by)}"
    )
    gains = activity.filter("games_played IS NOT NULL").selectExpr(
        "snapshot_ts",
        *ACTIVITY_SERIES_KEY,
        f"lag(snapshot_ts) {over(ACTIVITY_SERIES_KEY, order_by)} AS previous_ts",
        f"greatest(try_subtract(games_played, {running_max}), 0) AS games_gained",
    )
    total_gained = (
        f"sum(games_gained) {over(['snapshot_ts', 'season_bnet_id', 'dimension'])}"
    )
    return gains.filter("previous_ts IS NOT NULL").selectExpr(
        "*", f"try_divide(games_gained, {total_gained}) AS share"
    )


def player_base_trend(player_base: DataFrame) -> DataFrame:
    """Compute daily player growth since the season's previous snapshot, and the share of high-activity players."""
    season_window = over(["season_bnet_id"], ["snapshot_date"])
    days_between = f"datediff(snapshot_date, lag(snapshot_date) {season_window})"
    return player_base.dropna(subset=["season_bnet_id", "player_count"]).selectExpr(
        "snapshot_date",
        "season_bnet_id",
        "player_count",
        f"try_subtract(player_count, lag(player_count) {season_window}) / {days_between} AS players_gained_per_day",
        "try_divide(high_activity_cnt, player_count) AS high_activity_share",
    )


def league_moves(snapshots: DataFrame) -> DataFrame:
    """Count promotions and demotions between a team's consecutive snapshots, per week, region and race.

    ``comparisons`` is the number of snapshots that have a previous snapshot to compare against.
    """
    league_rank = f"array_position({array_of(map(quoted, LEAGUES))}, league)"
    return (
        snapshots.dropna(subset=["team_id", "league"])
        .selectExpr(
            "*",
            f"{league_rank} - lag({league_rank}) {over(['team_id'], ['snapshot_date'])} AS move",
        )
        .filter("move IS NOT NULL")
        .groupBy(
            *to_columns(f"{week_start('snapshot_date')} AS week", "region", "race")
        )
        .agg(
            *to_columns(
                "count(*) AS comparisons",
                "count_if(move > 0) AS promotions",
                "count_if(move < 0) AS demotions",
            )
        )
    )


def season_league_flow(snapshots: DataFrame) -> DataFrame:
    """Count league-to-league team transitions between consecutive seasons, per race.

    ``league_from`` is ``NEW`` for teams absent from the earlier season, and ``league_to`` is ``CHURN`` for
    teams absent from the later one. Teams are keyed by ``legacy_uid`` because ``team_id`` changes every season.
    """
    valid_snapshots = snapshots.dropna(
        subset=["season_bnet_id", "legacy_uid", "league", "race"]
    )
    final_snapshots = latest_per_key(
        valid_snapshots, ["legacy_uid", "season_bnet_id"], ["snapshot_date", "team_id"]
    )
    # A team's final league is both the destination for that season and the origin for the next.
    endpoints = final_snapshots.selectExpr(
        "legacy_uid",
        "race",
        "stack(2, season_bnet_id, NULL, league, try_add(season_bnet_id, 1), league, NULL) AS (season, was, now)",
    )
    transitions = (
        endpoints.groupBy("season", "race", "legacy_uid")
        .agg(*to_columns("max(was) AS was", "max(now) AS now"))
        .groupBy("season", "race", "was", "now")
        .count()
    )
    has_both_seasons = (
        f"least(count(was) {over(['season'])}, count(now) {over(['season'])}) > 0"
    )
    return (
        transitions.selectExpr("*", f"{has_both_seasons} AS both_collected")
        .filter("both_collected")
        .selectExpr(
            "season AS season_bnet_id",
            "race",
            "coalesce(was, 'NEW') AS league_from",
            "coalesce(now, 'CHURN') AS league_to",
            "count AS teams",
        )
    )


def character_retention(snapshots: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new characters that is active in its first and each later week."""
    week = week_start("snapshot_date")
    characters = (
        snapshots.filter("character_id IS NOT NULL")
        .groupBy("character_id")
        .agg(
            *to_columns(
                f"min({week}) AS cohort_week",
                f"collect_set({week}) FILTER (WHERE {IS_ACTIVE}) AS weeks",
            )
        )
    )
    # Also count every character under a null week to get the cohort size in the same pass.
    cohort_counts = (
        characters.selectExpr(
            "cohort_week", "explode(concat(weeks, array(date(NULL)))) AS week"
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    return cohort_counts.selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) div 7) AS weeks_since",
        f"max(count) {over(['cohort_week'])} AS cohort_size",
        "count AS active_characters",
        f"count / max(count) {over(['cohort_week'])} AS retention",
    ).filter("weeks_since IS NOT NULL")
