"""Entry points for data quality checks. ``source`` is either the archive or the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.plans.quality import drift, files, reconciliation, records
from rungwise.plans.silver import queries as silver
from rungwise.sources import feeds
from rungwise.sources.archive import read_deliveries, read_documents
from rungwise.sources.layers import Source
from rungwise.sources.scratch import scratch_path
from rungwise.sources.tables import StoredTable


def validate_raw_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table at ``target`` with rejected files and return them without their payloads."""
    table = StoredTable(spark, target or scratch_path(spark, "quarantine"))
    table.replace(files.rejected_documents(read_deliveries(spark, source)))
    return table.read().drop("payload")


def validate_team_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the table at ``target`` with invalid team records and return their validation failures."""
    table = StoredTable(spark, target or scratch_path(spark, "team-problems"))
    table.replace(
        records.find_team_record_problems(read_documents(spark, source, feeds.TEAMS))
    )
    return table.read().drop("record")


def feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing and late deliveries per feed and day to identify backfill candidates."""
    return files.feed_coverage(read_deliveries(spark, source))


def feed_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report each feed's JSON fields and types, and when they were observed, to detect schema drift."""
    return drift.feed_schema_drift(read_deliveries(spark, source))


def pro_match_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return timestamped corrections made to pro match results after they were first reported."""
    return records.pro_match_corrections(
        read_documents(spark, source, feeds.PRO_MATCHES)
    )


def reconcile_population(spark: SparkSession, source: Source) -> DataFrame:
    """Check that ingested ladder team counts are within 5% of the official counts."""
    return reconciliation.reconcile_population(
        silver.fct_ladder_team_snapshot(spark, source),
        silver.fct_league_composition(spark, source),
    )
