"""Dashboard views, computed for all filter combinations at once. Use ``where`` to select one.

Inputs have a fixed number of rows per season or patch, so all window partitions are bounded.
"""

from itertools import product

from pyspark.sql import DataFrame

from rungwise.domain import ALL_REGIONS, MAIN_MATCHUPS, REGIONS, SLICE_KEYS, TOP_LEAGUES
from rungwise.functions.syntax import array_of, to_columns, is_in, over
from rungwise.operators.ranking import display_sort_expr

REGION_CHOICES = (ALL_REGIONS, *REGIONS)


def list_seasons(profile: DataFrame) -> DataFrame:
    """Return the distinct seasons ranked newest first, with the latest flagged as current."""
    seasons = profile.select("season_bnet_id").dropna().distinct()
    ranked = seasons.selectExpr(
        "*", f"row_number() {over(order=['season_bnet_id DESC'])} AS position"
    )
    return ranked.selectExpr("*", "position = 1 AS is_current")


def winrate_heatmap(profile: DataFrame) -> DataFrame:
    """Return the full league-by-matchup grid for each season and region filter. Cells without data are null."""
    is_displayed = (
        f"{is_in('region', REGION_CHOICES)} AND {is_in('league', TOP_LEAGUES)}"
    )
    map_entry = "struct(array(region, league, matchup), struct(winrate, games))"
    seasons = (
        profile.filter("season_bnet_id IS NOT NULL")
        .groupBy("season_bnet_id")
        .agg(
            *to_columns(
                f"map_from_entries(collect_list({map_entry}) FILTER (WHERE {is_displayed})) AS cells"
            )
        )
    )
    grid = array_of(
        f"struct('{region}' AS region, '{league}' AS league)"
        for region, league in product(REGION_CHOICES, TOP_LEAGUES)
    )
    pivot_exprs = (
        f"cells[array(region, league, '{matchup}')].{measure} AS {matchup.lower()}_{measure}"
        for matchup, measure in product(MAIN_MATCHUPS, ("winrate", "games"))
    )
    return seasons.selectExpr("*", f"inline({grid})").selectExpr(
        "season_bnet_id", "region", "league", *pivot_exprs
    )


def game_length_series(game_length: DataFrame) -> DataFrame:
    """Number the points in each matchup's win rate series by game length and add the series' point count."""
    return game_length.selectExpr(
        *SLICE_KEYS,
        f"row_number() {over(SLICE_KEYS, ['minute_bucket'])} AS position",
        "minute_bucket",
        "winrate",
        f"int(count(*) {over(SLICE_KEYS)}) AS points",
    )


def rank_season_deltas(
    deltas: DataFrame, sort: str | None = None, descending: bool = True
) -> DataFrame:
    """Rank deltas across all seasons within each league and region filter. Ties share a position.

    Rows are ranked by significance, then absolute delta, unless ``sort`` names a column of ``deltas``. The
    ``ALL`` filter includes every region's rows without aggregating them.
    """
    if sort is None:
        order_by = [
            "delta_significant IS TRUE DESC",
            "abs(coalesce(delta_pct, 0)) DESC",
        ]
    else:
        order_by = [display_sort_expr(deltas, sort, descending)]
    filters = f"array_compact(array('{ALL_REGIONS}', if({is_in('region', REGIONS)}, region, NULL)))"
    exploded = deltas.filter(is_in("league", TOP_LEAGUES)).selectExpr(
        "*", f"explode({filters}) AS region_filter"
    )
    rank_expr = f"rank() {over(['region_filter', 'league'], order_by)} AS position"
    return exploded.selectExpr("region_filter", *deltas.columns, rank_expr)


def patch_impact_matrix(patch_events: DataFrame) -> DataFrame:
    """Pivot each matchup's latest delta into one row per patch version, numbered by first release."""
    metrics = "struct(release_ts, delta_pct, delta_significant AS significant, games_pre, games_post)"
    versions = patch_events.groupBy("version").agg(
        *to_columns(
            "min(release_ts) AS first_release",
            *(
                f"max({metrics}) FILTER (WHERE matchup = '{matchup}') AS {matchup}"
                for matchup in MAIN_MATCHUPS
            ),
        )
    )
    pivot_exprs = (
        f"{matchup}.{field} AS {matchup.lower()}_{field}"
        for matchup, field in product(
            MAIN_MATCHUPS, ("delta_pct", "significant", "games_pre", "games_post")
        )
    )
    release_window = over(order=["first_release", "version NULLS LAST"])
    return versions.selectExpr(
        "version", f"row_number() {release_window} AS position", *pivot_exprs
    )
