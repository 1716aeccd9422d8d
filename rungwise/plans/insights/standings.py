"""Team standings: season rankings, win rate outliers and tier placement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.domain import TOP_LEAGUES
from rungwise.functions.registration import register_sql_functions
from rungwise.functions.syntax import to_columns, is_in
from rungwise.operators.joins import as_of_join
from rungwise.operators.ranking import latest_per_key
from rungwise.operators.reshaping import with_group_totals
from rungwise.operators.sequences import with_row_numbers


def season_ladder_ranking(snapshots: DataFrame) -> DataFrame:
    """Rank the teams that ended a season in a top league by rating, overall and within their region."""
    keys = ["season_bnet_id", "team_id"]
    final_snapshots = latest_per_key(
        snapshots.dropna(subset=keys), keys, ["snapshot_date"]
    )
    top_teams = final_snapshots.filter(is_in("league", TOP_LEAGUES)).selectExpr(
        *keys, "region", "league", "race", "rating"
    )
    return with_row_numbers(
        top_teams,
        order=[F.asc("season_bnet_id"), F.desc_nulls_last("rating"), F.asc("team_id")],
        groupings={
            "position": ["season_bnet_id"],
            "region_position": ["season_bnet_id", "region"],
        },
    )


def team_winrate_outliers(snapshots: DataFrame) -> DataFrame:
    """Test whether each team's latest win rate differs from that of other teams in its season, league and race.

    Uses the analyst-facing SQL functions and, as a side effect, leaves them registered in the session.
    """
    register_sql_functions(snapshots.sparkSession)
    peer_keys = ["season_bnet_id", "league", "race"]
    teams = (
        latest_per_key(
            snapshots.filter("team_id IS NOT NULL"), ["team_id"], ["snapshot_date"]
        )
        .filter("wins >= 0 AND losses >= 0 AND greatest(wins, losses) > 0")
        .selectExpr(
            "team_id",
            *peer_keys,
            "bigint(wins) AS wins",
            "bigint(wins) + losses AS games",
        )
    )
    return with_group_totals(
        teams, peer_keys, ["sum(wins) AS all_wins", "sum(games) AS all_games"]
    ).selectExpr(
        *teams.columns,
        "wilson_low(wins, games) AS ci_low",
        "wilson_high(wins, games) AS ci_high",
        "try_divide(all_wins - wins, all_games - games) AS peer_winrate",
        "prop_diff_significant(all_wins - wins, all_games - games, wins, games) AS differs",
    )


def tier_placement(snapshots: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Count teams rated below, within or above their tier's bounds as of ingestion time, per day and tier."""
    tier_keys = ["season_bnet_id", "region", "league", "tier"]
    placements = snapshots.dropna(subset=[*tier_keys, "rating"]).selectExpr(
        *tier_keys, "snapshot_date", "ingest_ts", "rating"
    )
    valid_thresholds = thresholds.filter("mmr_min < mmr_max")
    return (
        as_of_join(
            placements,
            valid_thresholds,
            tier_keys,
            at="ingest_ts",
            since="snapshot_ts",
            values=["mmr_min", "mmr_max"],
        )
        .groupBy("snapshot_date", "region", "league", "tier")
        .agg(
            *to_columns(
                "count(*) AS teams",
                "count_if(rating < mmr_min) AS teams_below",
                "count_if(rating BETWEEN mmr_min AND mmr_max) AS teams_inside",
                "count_if(rating > mmr_max) AS teams_above",
                "count_if(mmr_min IS NULL) AS teams_without_bounds",
            )
        )
    )
