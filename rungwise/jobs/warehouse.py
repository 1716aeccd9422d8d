"""The medallion (bronze, silver, gold) warehouse and the jobs that rebuild it."""

import re
from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.registration import register_sql_functions
from rungwise.functions.syntax import array_of, to_columns, quoted
from rungwise.jobs.concurrency import run_concurrently
from rungwise.plans.gold import balance, patches, population
from rungwise.plans.silver import calendar, counters, frames, ladder, pro
from rungwise.session import small_splits
from rungwise.sources import feeds
from rungwise.sources.bronze import FILES_PER_BATCH, BronzeStore
from rungwise.sources.landing import LandingZone
from rungwise.sources.layers import StoredLayers
from rungwise.sources.tables import StoredTable

LAYERS = ("bronze", "silver", "gold")

# Silver tables decoded directly from a feed: table name -> (source feed, transform).
_DECODED_TABLES = {
    "fct_ladder_team_snapshot": (feeds.TEAMS, ladder.fct_ladder_team_snapshot),
    "fct_balance_frame": (feeds.BALANCE_REPORTS, frames.fct_balance_frame),
    "fct_pro_match": (feeds.PRO_MATCHES, pro.fct_pro_match),
    "fct_pro_rating": (feeds.PRO_RATINGS, pro.fct_pro_rating),
    "dim_season": (feeds.SEASONS, calendar.dim_season),
    "dim_patch": (feeds.PATCHES, calendar.dim_patch),
    "fct_activity_snapshot": (feeds.ACTIVITY, counters.fct_activity_snapshot),
    "fct_tier_threshold_snapshot": (
        feeds.TIER_THRESHOLDS,
        counters.fct_tier_threshold_snapshot,
    ),
    "fct_player_base": (feeds.PLAYER_BASE, counters.fct_player_base),
    "fct_league_composition": (feeds.OFFICIAL_LEAGUE, counters.fct_league_composition),
}
SILVER_TABLES = (*_DECODED_TABLES, "dim_character", "dim_pro_player")
# The silver tables that the gold layer reads.
GOLD_INPUTS = (
    "dim_season",
    "dim_patch",
    "fct_balance_frame",
    "fct_ladder_team_snapshot",
    "fct_pro_match",
)
GOLD_TABLES = (
    "balance_profile",
    "balance_by_game_length",
    "map_balance_attribution",
    "patch_event_study",
    "race_migration_flow",
    "climb_rate_by_race",
    "population_trend",
    "balance_season_delta",
    "pro_vs_ladder_gap",
)


class Warehouse:
    """The bronze, silver and gold tables under one root path. Each layer is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._layers = StoredLayers(root)
        self.bronze = BronzeStore(spark, f"{root}/bronze")

    def silver(self, name: str) -> StoredTable:
        return self._layers.table(self.spark, "silver", name)

    def gold(self, name: str) -> StoredTable:
        return self._layers.table(self.spark, "gold", name)

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """Return a DataFrame for every table in a layer, keyed by table name."""
        if layer == "bronze":
            return {feed.name: self.bronze.table(feed) for feed in feeds.ALL_FEEDS}
        get_table, table_names = {
            "silver": (self.silver, SILVER_TABLES),
            "gold": (self.gold, GOLD_TABLES),
        }[layer]
        return {name: get_table(name).read() for name in table_names}

    def expose_to_sql(self) -> None:
        """Register the SQL functions and a temp view of each table's current version, e.g. ``gold_balance_profile``."""
        register_sql_functions(self.spark)
        for layer in LAYERS:
            for name, df in self.tables(layer).items():
                df.createOrReplaceTempView(re.sub(r"\W", "_", f"{layer}_{name}"))

    def row_counts(self, layer: str) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for every table in a layer, including empty tables."""
        tables = self.tables(layer)
        zero_counts_df = self.spark.sql(
            f"SELECT explode({array_of(map(quoted, tables))}) AS table_name, 0 AS stored"
        )
        tagged_dfs = (
            df.selectExpr(f"'{name}' AS table_name", "1 AS stored")
            for name, df in tables.items()
        )
        return (
            reduce(DataFrame.union, tagged_dfs, zero_counts_df)
            .groupBy("table_name")
            .agg(*to_columns("sum(stored) AS row_count"))
        )


def rebuild_silver(
    warehouse: Warehouse,
    read_feed: Callable[[feeds.Feed], DataFrame],
    table_names: Collection[str] = SILVER_TABLES,
) -> None:
    """Overwrite the silver tables in ``table_names``. ``read_feed`` returns all documents delivered by a feed."""
    if unknown_tables := set(table_names) - set(SILVER_TABLES):
        raise ValueError(f"Not silver tables: {', '.join(sorted(unknown_tables))}")

    silver = warehouse.silver

    def rebuild_from_feed(name: str) -> None:
        feed, transform = _DECODED_TABLES[name]
        silver(name).replace(transform(read_feed(feed)))

    with small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            [
                partial(rebuild_from_feed, name)
                for name in _DECODED_TABLES
                if name in table_names
            ],
        )
    if "dim_character" in table_names:
        silver("dim_character").replace(
            ladder.dim_character(silver("fct_ladder_team_snapshot").read())
        )
    if "dim_pro_player" in table_names:
        characters_df = silver("dim_character").read()
        ratings_df = silver("fct_pro_rating").read()
        silver("dim_pro_player").replace(pro.dim_pro_player(characters_df, ratings_df))


def rebuild_gold(warehouse: Warehouse) -> None:
    """Rebuild the gold tables from the stored silver tables."""
    seasons_df, patches_df, frames_df, snapshots_df, pro_matches_df = (
        warehouse.silver(name).read() for name in GOLD_INPUTS
    )
    releases_df = patches.patch_releases(patches_df)

    def write_gold(name: str, df: DataFrame) -> None:
        warehouse.gold(name).replace(df)

    def write_profile_and_dependents() -> None:
        write_gold("balance_profile", balance.balance_profile(frames_df))
        profile_df = warehouse.gold("balance_profile").read()
        dependent_tasks = [
            lambda: write_gold(
                "balance_season_delta",
                balance.balance_season_delta(profile_df, seasons_df, releases_df),
            ),
            lambda: write_gold(
                "pro_vs_ladder_gap",
                balance.pro_vs_ladder_gap(seasons_df, pro_matches_df, profile_df),
            ),
        ]
        run_concurrently(warehouse.spark, dependent_tasks)

    independent_tasks = [
        write_profile_and_dependents,
        lambda: write_gold(
            "balance_by_game_length", balance.balance_by_game_length(frames_df)
        ),
        lambda: write_gold(
            "map_balance_attribution", balance.map_balance_attribution(frames_df)
        ),
        lambda: write_gold(
            "patch_event_study", patches.patch_event_study(releases_df, pro_matches_df)
        ),
        lambda: write_gold(
            "race_migration_flow",
            patches.race_migration_flow(releases_df, snapshots_df),
        ),
        lambda: write_gold(
            "climb_rate_by_race", population.climb_rate_by_race(snapshots_df)
        ),
        lambda: write_gold(
            "population_trend", population.population_trend(snapshots_df)
        ),
    ]
    run_concurrently(warehouse.spark, independent_tasks)


def daily_refresh(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> Warehouse:
    """Load newly landed files into bronze, then rebuild silver from bronze and gold from silver.

    Each layer starts only after the previous one succeeds. Every table is updated atomically, so readers
    never see a partial write, and an interrupted job can simply be rerun.
    """
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.bronze.load(LandingZone(spark, landing_root), files_per_batch)
    rebuild_silver(warehouse, warehouse.bronze.table)
    rebuild_gold(warehouse)
    return warehouse
