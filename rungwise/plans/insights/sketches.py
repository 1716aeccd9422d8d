"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rungwise.domain import ALL_REGIONS
from rungwise.functions.syntax import array_of, to_columns, over
from rungwise.functions.utc import month_start, utc_date
from rungwise.operators.reshaping import aggregate_with_total
from rungwise.plans.gold.population import (
    CLIMB_GROUP_KEYS,
    CLIMB_QUARTILES,
    team_climbs,
)
from rungwise.plans.silver.ladder import IS_ACTIVE

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_GAP_QUANTILES = {"gap_p50": 0.5, "gap_p90": 0.9, "gap_p99": 0.99}


def _approx_quantiles_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_col: str,
    rank_error: float,
) -> DataFrame:
    """Return each group's row count and approximate quantiles, with relative rank error at most ``rank_error``."""
    percentile_expr = f"percentile_approx({value_col}, {array_of(map(str, quantiles.values()))}, {round(1 / rank_error)})"
    return (
        df.groupBy(*keys)
        .agg(*to_columns(f"count(*) AS {count_col}", f"{percentile_expr} AS quantiles"))
        .selectExpr(
            *keys,
            count_col,
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
    )


def approx_climb_quartiles(
    snapshots: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate climb rate quartiles in a single aggregation, with bounded rank error."""
    return _approx_quantiles_by_group(
        team_climbs(snapshots),
        CLIMB_GROUP_KEYS,
        "gain",
        CLIMB_QUARTILES,
        "teams",
        rank_error,
    )


def approx_rating_gap_quantiles(
    duels: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of the absolute rating gap between opponents, per month and matchup."""
    gaps = duels.dropna(subset=["match_ts", "rating_lead"]).selectExpr(
        f"{month_start(utc_date('match_ts'))} AS month",
        "matchup",
        "try_cast(abs(rating_lead) AS INT) AS gap",
    )
    return _approx_quantiles_by_group(
        gaps, ["month", "matchup"], "gap", _GAP_QUANTILES, "games", rank_error
    )


def approx_active_characters(
    snapshots: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active characters over each trailing window, per day and region and across all regions.

    Snapshots are aggregated into one HyperLogLog sketch per day and region. Longer windows and the ``ALL``
    rollup merge those sketches, which avoids duplicating a snapshot for every window that contains it.
    """
    daily_sketches = (
        snapshots.filter(
            f"{IS_ACTIVE} AND region IS NOT NULL AND character_id IS NOT NULL"
        )
        .groupBy(*to_columns("snapshot_date AS date", "region"))
        .agg(
            *to_columns(
                "sum(games_delta) AS games",
                f"hll_sketch_agg(character_id, {_HLL_PRECISION}) AS seen",
            )
        )
    )
    agg_exprs = ["sum(games) AS games_played", "hll_union_agg(seen) AS seen"]

    def build_active_count_expr(days: int) -> str:
        trailing_window = over(
            ["region"], ["date"], f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        )
        return f"hll_sketch_estimate(hll_union_agg(seen) {trailing_window}) AS active_{days}d"

    return aggregate_with_total(
        daily_sketches, ["date", "region"], "region", ALL_REGIONS, agg_exprs
    ).selectExpr(
        "date", "region", "games_played", *map(build_active_count_expr, window_days)
    )
