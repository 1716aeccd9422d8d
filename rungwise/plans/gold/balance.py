"""Ladder win rates per matchup: overall, by game length, by map, over time and compared with pro play."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rungwise.domain import PRO_CALENDAR_REGION, SLICE_KEYS
from rungwise.functions.labels import matchup
from rungwise.functions.stats import prop_diff_significant, winrate_with_interval
from rungwise.functions.syntax import to_columns, over, quoted
from rungwise.functions.utc import utc_date
from rungwise.operators.joins import interval_join
from rungwise.operators.reshaping import with_group_totals
from rungwise.plans.gold.patches import daily_pro_results, patches_by_season

_COUNT_AGGREGATES = ("sum(wins) AS wins", "sum(games) AS games")
# Output column for each league's win rate in the pro vs. ladder comparison.
_LEAGUE_WINRATE_COLUMNS = {
    "GRANDMASTER": "gm_winrate",
    "MASTER": "masters_winrate",
    "DIAMOND": "diamond_winrate",
}


def matchup_frames(frames: DataFrame) -> DataFrame:
    """Filter to non-mirror frames with both races known and add ``matchup``. PvT and TvP are separate matchups."""
    return frames.filter("race != versus_race").selectExpr(
        "*", f"{matchup('race', 'versus_race')} AS matchup"
    )


def _sum_counts(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum wins and games per key. Rates are always computed from sums, never averaged."""
    return matchup_frames(frames).groupBy(*keys).agg(*to_columns(*_COUNT_AGGREGATES))


def aggregate_over_maps(frames: DataFrame) -> DataFrame:
    """Roll frames up over tiers and maps into a small table that gives the same profile and game-length results."""
    keys = ["season_bnet_id", "region", "league", "race", "versus_race", "frame_number"]
    return frames.groupBy(*keys).agg(*to_columns(*_COUNT_AGGREGATES))


def balance_profile(frames: DataFrame) -> DataFrame:
    """Compute each matchup's win rate and 95% confidence interval per season, region and league."""
    return _sum_counts(frames, SLICE_KEYS).selectExpr(
        "*", *winrate_with_interval("wins", "games")
    )


def balance_by_game_length(frames: DataFrame, max_minute: int = 60) -> DataFrame:
    """Compute the balance profile by game length in minutes, excluding games of unknown length."""
    frames_by_minute = frames.filter(f"frame_number <= {max_minute}").withColumnRenamed(
        "frame_number", "game_minute"
    )
    return _sum_counts(frames_by_minute, [*SLICE_KEYS, "game_minute"]).selectExpr(
        "*", *winrate_with_interval("wins", "games")
    )


def map_balance_attribution(frames: DataFrame) -> DataFrame:
    """Compute each map's deviation from the map pool's win rate, and its share of the pool's games."""
    map_counts = _sum_counts(frames, [*SLICE_KEYS, "map_id", "map_name"])
    pool_aggs = [
        "sum(games) AS pool_games",
        "try_divide(sum(wins), sum(games)) AS pool_winrate",
    ]
    return with_group_totals(map_counts, SLICE_KEYS, pool_aggs).selectExpr(
        *map_counts.columns,
        "try_divide(wins, games) AS map_winrate",
        "pool_winrate",
        "map_winrate - pool_winrate AS map_deviation",
        "try_divide(games, pool_games) AS games_share",
    )


def with_previous_season(
    rates: DataFrame, measures: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Add the immediately preceding season's measures as ``previous``, dropping slices absent from that season.

    ``split_by`` lists the additional key columns of a table with multiple rows per slice.
    """
    lag_expr = f"lag(struct(season_bnet_id, {', '.join(measures)}))"
    season_window = over(["region", "league", "matchup", *split_by], ["season_bnet_id"])
    return (
        rates.dropna(subset=[*SLICE_KEYS, *split_by])
        .selectExpr("*", f"{lag_expr} {season_window} AS previous")
        .filter("previous.season_bnet_id + 1 = season_bnet_id")
    )


def balance_season_delta(
    profile: DataFrame, seasons: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute season-over-season win rate changes, with a significance flag and each season's patches."""
    season_pairs = with_previous_season(profile, ["wins", "games", "winrate"])
    return season_pairs.join(
        patches_by_season(seasons, releases), ["season_bnet_id", "region"], "left"
    ).selectExpr(
        *SLICE_KEYS,
        "previous.winrate AS winrate_prev",
        "previous.games AS games_prev",
        "winrate AS winrate_cur",
        "games AS games_cur",
        "winrate - previous.winrate AS winrate_delta",
        f"{prop_diff_significant('previous.wins', 'previous.games', 'wins', 'games')} AS delta_significant",
        "patches_in_season",
    )


def pro_vs_ladder_gap(
    seasons: DataFrame,
    pro_matches: DataFrame,
    profile: DataFrame,
    region: str = PRO_CALENDAR_REGION,
) -> DataFrame:
    """Compare pro and ladder win rates per season and matchup, using the season dates of ``region``.

    Each league's win rate is the maximum across regions, not a pooled rate.
    """
    season_ranges = seasons.filter(f"region = {quoted(region)}").selectExpr(
        "season_bnet_id",
        f"{utc_date('start_ts')} AS first_day",
        f"{utc_date('end_ts')} AS end_day",
    )
    pro_rates = (
        interval_join(
            daily_pro_results(pro_matches),
            season_ranges,
            "match_date",
            "first_day",
            "end_day",
        )
        .groupBy("season_bnet_id", "matchup")
        .agg(
            *to_columns(
                "sum(wins) / sum(games) AS pro_winrate", "sum(games) AS pro_games"
            )
        )
    )
    league_aggs = (
        f"max(winrate) FILTER (WHERE league = '{league}') AS {name}"
        for league, name in _LEAGUE_WINRATE_COLUMNS.items()
    )
    ladder_rates = profile.groupBy("season_bnet_id", "matchup").agg(
        *to_columns(*league_aggs)
    )
    return pro_rates.join(ladder_rates, ["season_bnet_id", "matchup"]).selectExpr(
        "*", "pro_winrate - diamond_winrate AS pro_diamond_gap"
    )
