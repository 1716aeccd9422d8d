"""The four serving datasets, each filtered to the three main matchups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rungwise.domain import ALL_REGIONS, MAIN_MATCHUPS, SLICE_KEYS
from rungwise.functions.stats import to_percent, winrate
from rungwise.functions.syntax import is_in, over
from rungwise.operators.reshaping import aggregate_with_total

_DIMENSION_SCHEMA = "season_bnet_id INT, region STRING, league STRING, matchup STRING"
SCHEMAS = {
    "profile": f"{_DIMENSION_SCHEMA}, winrate DOUBLE, games BIGINT",
    "game_length": f"{_DIMENSION_SCHEMA}, minute_bucket INT, winrate DOUBLE, games BIGINT",
    "season_delta": f"""{_DIMENSION_SCHEMA}, winrate_prev_pct DOUBLE, winrate_cur_pct DOUBLE, delta_pct DOUBLE,
        delta_significant BOOLEAN, patches_in_season STRING, games_prev BIGINT, games_cur BIGINT""",
    "patch_event": """version STRING, release_ts TIMESTAMP, matchup STRING, delta_pct DOUBLE,
        delta_significant BOOLEAN, games_pre BIGINT, games_post BIGINT, release_order INT""",
}

# Minimum sample size. Win rates based on fewer games are too noisy to plot.
MIN_GAMES = 100
_IS_MAIN_MATCHUP = is_in("matchup", MAIN_MATCHUPS)


def _rates_with_all_regions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = [
        f"{winrate('sum(wins)', 'sum(games)')} AS winrate",
        "sum(games) AS games",
    ]
    return aggregate_with_total(
        counts.filter(_IS_MAIN_MATCHUP), keys, "region", ALL_REGIONS, measures
    )


def serve_profile(profile: DataFrame) -> DataFrame:
    """Return win rates per region, plus a cross-region rollup labeled ``ALL``."""
    return _rates_with_all_regions(profile, SLICE_KEYS)


def serve_game_length(
    by_length: DataFrame,
    max_minute: int = 40,
    min_games: int = MIN_GAMES,
    grandmaster_minutes: int = 5,
) -> DataFrame:
    """Return regional and overall win rates for game length buckets with at least ``min_games`` games.

    Grandmaster uses wider buckets because it has few games. Regions below the threshold still contribute
    to the ``ALL`` rollup.
    """
    bucket_width = f"if(league = 'GRANDMASTER', {grandmaster_minutes}, 1)"
    bucketed = by_length.filter(f"game_minute <= {max_minute}").selectExpr(
        "*", f"game_minute - pmod(game_minute, {bucket_width}) AS minute_bucket"
    )
    return _rates_with_all_regions(bucketed, [*SLICE_KEYS, "minute_bucket"]).filter(
        f"games >= {min_games}"
    )


def serve_season_delta(deltas: DataFrame) -> DataFrame:
    """Return season-over-season win rate deltas in percentage points. Deltas are computed before rounding."""
    return deltas.filter(_IS_MAIN_MATCHUP).selectExpr(
        *SLICE_KEYS,
        f"{to_percent('winrate_prev')} AS winrate_prev_pct",
        f"{to_percent('winrate_cur')} AS winrate_cur_pct",
        f"{to_percent('winrate_delta')} AS delta_pct",
        "delta_significant",
        "patches_in_season",
        "games_prev",
        "games_cur",
    )


def serve_patch_event(event_study: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Return pro win rate deltas in percentage points, requiring ``min_games`` both before and after the patch.

    ``release_order`` uses a single-partition window, which is safe because each patch has at most three rows.
    """
    return event_study.filter(
        f"{_IS_MAIN_MATCHUP} AND least(games_pre, games_post) >= {min_games}"
    ).selectExpr(
        "version",
        "release_ts",
        "matchup",
        f"{to_percent('winrate_delta')} AS delta_pct",
        "delta_significant",
        "games_pre",
        "games_post",
        f"dense_rank() {over(order=['release_ts'])} AS release_order",
    )
