"""Consistency of balance changes across skill levels, regions, maps and data sources."""

from pyspark.sql import DataFrame

from rungwise.domain import (
    ALL_REGIONS,
    MAIN_MATCHUPS,
    PATCH_WINDOW_DAYS,
    PRO_CALENDAR_REGION,
    SLICE_KEYS,
)
from rungwise.functions.labels import matchup
from rungwise.functions.stats import winrate, winrate_with_interval
from rungwise.functions.syntax import to_columns, is_in, quoted
from rungwise.functions.utc import utc_date
from rungwise.operators.joins import interval_join
from rungwise.plans.gold.balance import with_previous_season
from rungwise.plans.gold.patches import compare_pre_post_winrates

# Output column for each league's win rate delta.
_LEAGUE_DELTA_COLUMNS = {
    "DIAMOND": "diamond_delta",
    "MASTER": "master_delta",
    "GRANDMASTER": "gm_delta",
}


def patch_impact_by_skill(
    event_study: DataFrame,
    seasons: DataFrame,
    served_profile: DataFrame,
    region: str = PRO_CALENDAR_REGION,
) -> DataFrame:
    """Compare each patch's pro win rate delta with the per-league ladder deltas for its release season.

    Ladder deltas have season granularity, so all patches in a season share the same three values.
    """
    season_ranges = seasons.filter(f"region = {quoted(region)}").select(
        "season_bnet_id", "start_ts", "end_ts"
    )
    patch_deltas = event_study.filter(is_in("matchup", MAIN_MATCHUPS)).selectExpr(
        "version",
        "release_ts",
        "matchup",
        "winrate_delta AS pro_delta",
        "delta_significant AS pro_significant",
    )
    pro_deltas = (
        interval_join(
            patch_deltas, season_ranges, "release_ts", "start_ts", "end_ts", how="left"
        )
        .groupBy(*patch_deltas.columns)
        .agg(*to_columns("max(season_bnet_id) AS season_bnet_id"))
    )
    delta_exprs = (
        f"max(winrate - previous.winrate) FILTER (WHERE league = '{league}') AS {column}"
        for league, column in _LEAGUE_DELTA_COLUMNS.items()
    )
    ladder_deltas = (
        with_previous_season(
            served_profile.filter(f"region = '{ALL_REGIONS}'"), ["winrate"]
        )
        .groupBy("season_bnet_id", "matchup")
        .agg(*to_columns(*delta_exprs))
    )
    return pro_deltas.join(
        ladder_deltas, ["season_bnet_id", "matchup"], "left"
    ).selectExpr(
        "version",
        "release_ts",
        "matchup",
        "season_bnet_id",
        *_LEAGUE_DELTA_COLUMNS.values(),
        "pro_delta",
        "pro_significant",
    )


def season_shift_agreement(deltas: DataFrame) -> DataFrame:
    """Count the region/league slices where the win rate rose or fell, per season and matchup.

    A real balance change should appear in most slices.
    """
    return (
        deltas.filter("winrate_delta IS NOT NULL")
        .groupBy("season_bnet_id", "matchup")
        .agg(
            *to_columns(
                "count(*) AS slices",
                "count_if(winrate_delta > 0) AS rose",
                "count_if(winrate_delta < 0) AS fell",
                "count_if(winrate_delta > 0 AND delta_significant) AS significant_rises",
                "count_if(winrate_delta < 0 AND delta_significant) AS significant_falls",
                "min(winrate_delta) AS min_delta",
                "max(winrate_delta) AS max_delta",
                "count(patches_in_season) AS patched_slices",
            )
        )
    )


def season_delta_by_cause(map_attribution: DataFrame) -> DataFrame:
    """Decompose each season's win rate delta into a same-map effect and a map pool effect.

    ``same_map_effect`` weights the delta of each map played in both seasons by its mean share of games
    (Kitagawa, 1955). ``map_pool_effect`` is the residual from added maps, removed maps and pick rate
    changes, which should not be attributed to a patch. Slices with no shared map are omitted.
    """
    map_stats = map_attribution.groupBy(*SLICE_KEYS, "map_id").agg(
        *to_columns(
            f"{winrate('sum(wins)', 'sum(games)')} AS rate",
            "sum(games_share) AS share",
            "max(pool_winrate) AS pool",
        )
    )
    return (
        with_previous_season(
            map_stats.filter("rate IS NOT NULL"),
            ["rate", "share", "pool"],
            split_by=["map_id"],
        )
        .groupBy(*SLICE_KEYS)
        .agg(
            *to_columns(
                "count(*) AS shared_maps",
                "max(pool - previous.pool) AS winrate_delta",
                "sum((share + previous.share) / 2 * (rate - previous.rate)) AS same_map_effect",
            )
        )
        .selectExpr("*", "winrate_delta - same_map_effect AS map_pool_effect")
    )


def pro_balance_by_period(pro_matches: DataFrame) -> DataFrame:
    """Compute pro win rates with 95% confidence intervals by rating period, offline flag and main matchup."""
    return (
        pro_matches.selectExpr("*", f"{matchup('race', 'versus_race')} AS matchup")
        .filter(f"period_id IS NOT NULL AND {is_in('matchup', MAIN_MATCHUPS)}")
        .groupBy("period_id", "offline", "matchup")
        .agg(*to_columns("count_if(is_win) AS wins", "count(*) AS games"))
        .selectExpr("*", *winrate_with_interval("wins", "games"))
    )


def ladder_patch_event_study(
    releases: DataFrame,
    duels: DataFrame,
    window_days: int = PATCH_WINDOW_DAYS,
    region: str = PRO_CALENDAR_REGION,
) -> DataFrame:
    """Compare ladder win rates before and after each patch release in ``region``, using match-level data."""
    daily_results = duels.groupBy(
        *to_columns(f"{utc_date('match_ts')} AS match_date", "matchup")
    ).agg(*to_columns("count_if(won) AS wins", "count(*) AS games"))
    release_times = (
        releases.filter(f"region = {quoted(region)}")
        .select("version", "release_ts")
        .distinct()
    )
    return compare_pre_post_winrates(daily_results, release_times, window_days).drop(
        "ci_low_pre", "ci_high_pre", "ci_low_post", "ci_high_post"
    )
