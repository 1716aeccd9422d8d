"""Readers for the archive, a directory of Parquet tables containing all ingested data.

Seven ``raw_*`` tables hold one row per delivery of a landed file. Three typed tables hold one row per
fetch of a profile, ladder match or rating history. Each table is a file or directory named ``NAME.parquet``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rungwise.sources.feeds import ALL_FEEDS, Feed
from rungwise.sources.layers import Source, StoredLayers

# Default as-of timestamp for point-in-time queries on the archive.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

DELIVERY_SCHEMA = """
    file_path STRING, source STRING, endpoint STRING, ingest_ts TIMESTAMP, arrived_ts TIMESTAMP,
    request_params STRING, payload STRING"""
DELIVERY_TABLES = tuple(dict.fromkeys(feed.archive_table for feed in ALL_FEEDS))

SCHEMAS = {
    **dict.fromkeys(DELIVERY_TABLES, DELIVERY_SCHEMA),
    "ladder_characters": """
        character_id BIGINT, name STRING, region STRING, battle_tag STRING, rating_max INT,
        total_games_played INT, fetched_ts TIMESTAMP""",
    "ladder_matches": """
        match_id BIGINT, requested_character_id BIGINT, fetched_ts TIMESTAMP, match_type STRING,
        match_ts TIMESTAMP,
        participants ARRAY<STRUCT<
            character_id: BIGINT, decision: STRING,
            team: STRUCT<legacy_uid: STRING, rating: INT, members: ARRAY<STRUCT<
                character_id: BIGINT, name: STRING, battle_tag: STRING, pro_nickname: STRING>>>>>""",
    "rating_histories": """
        legacy_uid STRING, fetched_ts TIMESTAMP, epoch_seconds ARRAY<BIGINT>, ratings ARRAY<INT>""",
}

# Tables from a separate crawl of the top of the ladder, each mapped to the table whose schema it shares.
SCENE_TABLES = {
    "scene_teams": "raw_teams",
    "scene_characters": "ladder_characters",
    "scene_matches": "ladder_matches",
}

# By default, file streams ignore files over a week older than the newest one, which would drop backfills.
MAX_FILE_AGE = "36500d"


def _table_path(source: Source, table: str) -> str:
    if isinstance(source, StoredLayers):
        raise ValueError(
            f"This query reads {table}, which is in the archive and not in a warehouse"
        )
    return f"{source}/{table}.parquet"


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[SCENE_TABLES.get(table, table)]).parquet(
        _table_path(source, table)
    )


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the deliveries of all feeds in a single scan."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        *(_table_path(source, table) for table in DELIVERY_TABLES)
    )


def read_documents(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read the archive table that contains the documents for ``feed``."""
    return read_table(spark, source, feed.archive_table)


def stream_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read tables that share a schema as a single file stream. Each micro-batch includes at least one file."""
    reader = spark.readStream.schema(SCHEMAS[tables[0]]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # File streams reject a plain file path but accept a glob that matches files or directories.
    return reader.parquet(f"{data_dir}/{{{','.join(tables)}}}.parquet")
