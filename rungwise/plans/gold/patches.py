"""Changes in win rates and race selection around balance patches."""

from pyspark.sql import DataFrame

from rungwise.domain import PATCH_WINDOW_DAYS, PRO_CALENDAR_REGION, RACES, REGIONS
from rungwise.functions.labels import matchup
from rungwise.functions.stats import prop_diff_significant, winrate_with_interval
from rungwise.functions.syntax import to_columns, quoted
from rungwise.functions.utc import utc_date
from rungwise.operators.joins import event_window_join, interval_join
from rungwise.plans.silver.ladder import IS_ACTIVE

_PHASES = ("pre", "post")


def patch_releases(patches: DataFrame) -> DataFrame:
    """Return one row per balance patch and region with a non-null release time."""
    release_cols = to_columns(
        *(f"release_{region.lower()} AS {region}" for region in REGIONS)
    )
    releases = patches.filter("is_versus").unpivot(
        ["patch_id", "version"], release_cols, "region", "release_ts"
    )
    return releases.filter("release_ts IS NOT NULL")


def patches_by_season(seasons: DataFrame, releases: DataFrame) -> DataFrame:
    """List the versions released in each season and region as a comma-separated string, oldest first."""
    versioned_releases = releases.filter("version IS NOT NULL")
    sorted_versions = "sort_array(collect_list(struct(release_ts, version))).version"
    return (
        interval_join(
            versioned_releases,
            seasons,
            "release_ts",
            "start_ts",
            "end_ts",
            keys=["region"],
        )
        .groupBy("season_bnet_id", "region")
        .agg(*to_columns(f"array_join({sorted_versions}, ', ') AS patches_in_season"))
    )


def daily_pro_results(pro_matches: DataFrame) -> DataFrame:
    """Count wins and games per day and non-mirror matchup.

    Each match counts as one game. Draws and unknown results count as games with no winner.
    """
    return (
        pro_matches.filter("race != versus_race")
        .groupBy(
            *to_columns("match_date", f"{matchup('race', 'versus_race')} AS matchup")
        )
        .agg(*to_columns("count_if(is_win) AS wins", "count(*) AS games"))
    )


def compare_pre_post_winrates(
    daily_results: DataFrame, releases: DataFrame, days: int
) -> DataFrame:
    """Compare each matchup's win rate in the ``days`` before and after each release, where both windows have games.

    Results are pre-aggregated by day, so the join size depends on the number of days rather than the number of
    matches. A day counts towards every release whose window contains it.
    """
    phase_aggs = (
        f"sum({measure}) FILTER (WHERE phase = '{phase}') AS {measure}_{phase}"
        for phase in _PHASES
        for measure in ("wins", "games")
    )
    totals = (
        event_window_join(
            daily_results, releases, "match_date", utc_date("release_ts"), days
        )
        .groupBy("version", "release_ts", "matchup")
        .agg(*to_columns(*phase_aggs))
        .dropna(subset=["games_pre", "games_post"])
    )
    return totals.selectExpr(
        "version",
        "release_ts",
        "matchup",
        "games_pre",
        *winrate_with_interval("wins_pre", "games_pre", "_pre"),
        "games_post",
        *winrate_with_interval("wins_post", "games_post", "_post"),
        "winrate_post - winrate_pre AS winrate_delta",
        f"{prop_diff_significant('wins_pre', 'games_pre', 'wins_post', 'games_post')} AS delta_significant",
    )


def patch_event_study(
    releases: DataFrame,
    pro_matches: DataFrame,
    days: int = PATCH_WINDOW_DAYS,
    region: str = PRO_CALENDAR_REGION,
) -> DataFrame:
    """Compare pro win rates before and after each balance patch, using its release date in ``region``."""
    return compare_pre_post_winrates(
        daily_pro_results(pro_matches),
        releases.filter(f"region = {quoted(region)}"),
        days,
    )


def _most_played_race(phase: str, default: str) -> str:
    """Build an aggregate expression for the most played race in a phase. Ties go to the alphabetically last."""
    games_template = (
        "sum(games_delta) FILTER (WHERE phase = '{phase}' AND race = '{race}')"
    )
    race_structs = (
        f"struct({games_template.format(phase=phase, race=race)} AS games, '{race}' AS race)"
        for race in RACES
    )
    return f"greatest(struct(0L AS games, '{default}' AS race), {', '.join(race_structs)}).race"


def race_migration_flow(
    releases: DataFrame, snapshots: DataFrame, days: int = PATCH_WINDOW_DAYS
) -> DataFrame:
    """Count characters by their main race before and after each version's regional release.

    ``race_from`` is ``NEW`` for characters with no games before the release. ``race_to`` is ``CHURN`` for those
    with no games after it, even if the window is still open. Builds that share a version are pooled.
    """
    window_snapshots = event_window_join(
        snapshots.filter(IS_ACTIVE),
        releases,
        "snapshot_date",
        utc_date("release_ts"),
        days,
        keys=["region"],
    )
    main_races = window_snapshots.groupBy("version", "region", "character_id").agg(
        *to_columns(
            f"{_most_played_race('pre', 'NEW')} AS race_from",
            f"{_most_played_race('post', 'CHURN')} AS race_to",
        )
    )
    flows = main_races.groupBy("version", "region", "race_from", "race_to").count()
    return flows.withColumnRenamed("count", "character_count")
