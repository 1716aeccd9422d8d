"""Job entry points that run over the archive in ``data_dir``. Each returns a summary read back from its output.

Unless ``target`` is given, output is written to a new directory in the cluster's shared scratch space.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungwise.functions.utc import as_utc
from rungwise.jobs.concurrency import run_concurrently
from rungwise.jobs.incremental import (
    BalanceFrameTable,
    ProMatchTable,
    TeamSnapshotTable,
)
from rungwise.jobs.publishing import Dashboard, publish_dashboard, count_rows_and_nulls
from rungwise.jobs.warehouse import GOLD_INPUTS, Warehouse, rebuild_gold, rebuild_silver
from rungwise.plans.catalog import query_warehouse
from rungwise.plans.gold import balance
from rungwise.plans.gold import queries as gold
from rungwise.plans.silver import queries as silver
from rungwise.sources import feeds
from rungwise.sources.archive import DEFAULT_AS_OF, read_deliveries, read_documents
from rungwise.sources.landing import LandingZone, folder_inventory
from rungwise.sources.scratch import materialize, scratch_path

# Default reports to run against a freshly built warehouse.
STANDARD_REPORTS = (
    "reconcile_population",
    "tier_placement",
    "season_ladder_ranking",
    "character_retention",
    "pro_player_profile",
    "pro_strength_fit",
    "patch_impact_by_skill",
    "serve_game_length",
)


def land_raw_envelopes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every archived response to a landing zone and return a per-folder inventory."""
    landing_zone = LandingZone(spark, target or scratch_path(spark, "landing"))
    landing_zone.land(read_deliveries(spark, data_dir))
    return folder_inventory(landing_zone.scan())


def silver_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all twelve silver tables and return their row counts."""
    warehouse = Warehouse(spark, target or scratch_path(spark, "warehouse"))
    rebuild_silver(warehouse, partial(read_documents, spark, data_dir))
    return warehouse.row_counts("silver")


def gold_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build any missing silver inputs, then rebuild all nine gold tables and return their row counts."""
    warehouse = Warehouse(spark, target or scratch_path(spark, "warehouse"))
    missing_inputs = [
        name for name in GOLD_INPUTS if not warehouse.silver(name).exists()
    ]
    rebuild_silver(warehouse, partial(read_documents, spark, data_dir), missing_inputs)
    rebuild_gold(warehouse)
    return warehouse.row_counts("gold")


def query_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    reports: Sequence[str] = STANDARD_REPORTS,
) -> DataFrame:
    """Build silver and gold once, write ``reports`` from those tables only, and return their row and null counts."""
    warehouse_root = target or scratch_path(spark, "warehouse")
    output_dir = scratch_path(spark, "reports")
    warehouse = Warehouse(spark, warehouse_root)
    rebuild_silver(warehouse, partial(read_documents, spark, data_dir))
    rebuild_gold(warehouse)

    def write_report(name: str) -> None:
        query_warehouse(spark, warehouse_root, name).write.parquet(
            f"{output_dir}/{name}"
        )

    def summarize_report(name: str) -> DataFrame:
        return count_rows_and_nulls(
            spark.read.parquet(f"{output_dir}/{name}")
        ).selectExpr(f"'{name}' AS query_name", "*")

    run_concurrently(spark, [partial(write_report, name) for name in reports])
    return reduce(DataFrame.union, map(summarize_report, reports))


def export_dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    generated_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the dashboard without building a warehouse and return an inventory of its datasets."""
    frames_df = materialize(
        balance.aggregate_over_maps(silver.fct_balance_frame(spark, data_dir)), "frames"
    )
    profile_df = balance.balance_profile(frames_df)
    tables = {
        "balance_profile": profile_df,
        "balance_by_game_length": balance.balance_by_game_length(frames_df),
        "balance_season_delta": balance.balance_season_delta(
            profile_df,
            silver.dim_season(spark, data_dir),
            gold.patch_releases(spark, data_dir),
        ),
        "patch_event_study": gold.patch_event_study(spark, data_dir),
    }
    output_dir = target or scratch_path(spark, "dashboard")
    publish_dashboard(spark, tables, output_dir, generated_at)
    return Dashboard(spark, output_dir).inventory()


def backfill_seasons(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    runs: Sequence[Sequence[int] | None] = (None, (34, 35), (32, 33, 34)),
) -> DataFrame:
    """Refresh the balance frame table once per entry in ``runs``: a list of seasons, or None for the current season."""
    table = BalanceFrameTable(spark, target or scratch_path(spark, "frames"))
    reports_df = read_documents(spark, data_dir, feeds.BALANCE_REPORTS)
    calendar_df = silver.dim_season(spark, data_dir)
    for run_number, seasons in enumerate(runs, 1):
        table.refresh(reports_df, calendar_df, seasons, run_number)
    return table.inventory()


def _merge_and_get_changes(
    table: ProMatchTable | TeamSnapshotTable, documents: DataFrame, moment: datetime
) -> DataFrame:
    arrived_before_cutoff = F.col("arrived_ts") < as_utc(moment)
    table.merge(documents.filter(arrived_before_cutoff))
    baseline_version = table.store.version()
    table.merge(documents.filter(~arrived_before_cutoff))
    return table.changes_since(baseline_version)


def merge_pro_matches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: datetime = datetime(2025, 5, 10, tzinfo=UTC),
) -> DataFrame:
    """Load the pro matches as of ``since``, merge in the files that arrived later, and return the changes."""
    table = ProMatchTable(spark, target or scratch_path(spark, "pro-matches"))
    return _merge_and_get_changes(
        table, read_documents(spark, data_dir, feeds.PRO_MATCHES), since
    )


def merge_team_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: datetime = datetime(2025, 5, 9, 12, tzinfo=UTC),
) -> DataFrame:
    """Load the team snapshots as of ``since``, merge in the files that arrived later, and count changes per day."""
    table = TeamSnapshotTable(spark, target or scratch_path(spark, "snapshots"))
    return _merge_and_get_changes(
        table, read_documents(spark, data_dir, feeds.TEAMS), since
    )
