"""Reconciliation of ingested ladder data against the publisher's official counts."""

from pyspark.sql import DataFrame

from rungwise.functions.labels import league_name
from rungwise.functions.syntax import to_columns


def reconcile_population(
    snapshots: DataFrame, composition: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare ingested team counts with official member counts per day, region, season and league.

    A league present in only one input is kept with a null ``passed``. ``tolerance`` is a fraction of the
    official count and is applied in decimal arithmetic, so a difference exactly at the threshold passes.
    """
    group_keys = ["snapshot_date", "region", "season_bnet_id", "league"]
    ingested = snapshots.selectExpr(
        "snapshot_date",
        "upper(region) AS region",
        "season_bnet_id",
        "league",
        "1 AS teams",
    )
    official = composition.selectExpr(
        "snapshot_date",
        "upper(region) AS region",
        "season_id AS season_bnet_id",
        f"{league_name('league_id')} AS league",
        "player_count",
    )
    return (
        ingested.unionByName(official, allowMissingColumns=True)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            *to_columns(
                "sum(teams) AS ladder_teams", "sum(player_count) AS official_members"
            )
        )
        .selectExpr(
            "*",
            "try_divide(ladder_teams - official_members, official_members) AS relative_diff",
            f"abs(ladder_teams - official_members) <= {tolerance}BD * official_members AS passed",
        )
    )
