"""Warehouse and dashboard maintenance: compaction and version expiry. Table contents are never changed."""

from pyspark.sql import SparkSession

from rungwise.jobs.publishing import expire_releases
from rungwise.jobs.warehouse import GOLD_TABLES, SILVER_TABLES, Warehouse
from rungwise.sources.files import Folder

EXPIRED_LIST_FILE = "expired.txt"


def run_maintenance(
    spark: SparkSession, warehouse_root: str, dashboard_root: str | None = None
) -> list[str]:
    """Compact the small files left by bronze loads, and expire superseded table versions and dashboard releases.

    Only data written by the current process is deleted. Expired paths from earlier runs are returned and listed in
    ``WAREHOUSE/expired.txt`` for the storage system's retention job. Every step is atomic, so an interrupted run leaves
    all tables intact. Like any other job, this needs exclusive access to the warehouse, and no reader should still be
    using an old version.
    """
    warehouse = Warehouse(spark, warehouse_root)
    bronze_tables = [warehouse.bronze.store, warehouse.bronze.opened]
    for table in bronze_tables:
        table.compact()
    tables = [
        *bronze_tables,
        *map(warehouse.silver, SILVER_TABLES),
        *map(warehouse.gold, GOLD_TABLES),
    ]
    paths_to_delete = [path for table in tables for path in table.expire()]
    if dashboard_root:
        paths_to_delete += expire_releases(spark, dashboard_root)
    Folder(spark, warehouse_root).publish_text(
        EXPIRED_LIST_FILE,
        "".join(f"{path}\n" for path in paths_to_delete),
        replace=True,
    )
    return paths_to_delete
