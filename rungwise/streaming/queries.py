"""Streaming queries that process all available data in the archive at ``data_dir`` and then stop.

All queries take the same options. Rerunning one with the same ``target`` resumes from its checkpoint and reads only new
files; without a target it starts over in the cluster's shared scratch space. ``bytes_per_batch`` splits a backlog into
micro-batches that commit separately. ``compact`` compacts the appended files after the run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rungwise.sources.archive import DELIVERY_TABLES, stream_tables
from rungwise.sources.scratch import scratch_path
from rungwise.streaming.latest import (
    DailyTeamSnapshots,
    HourlyActivity,
    LatestProMatches,
)
from rungwise.streaming.live import StreamingTable
from rungwise.streaming.mirror import RawMirror, daily_volume
from rungwise.streaming.rivalries import HeadToHead
from rungwise.streaming.rollups import GamesPlayed, StreamingBalanceProfile


def _run_catch_up(
    kind: type[StreamingTable],
    tables: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    bytes_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    streaming_table = kind(spark, target or scratch_path(spark, "stream"))
    return streaming_table.catch_up(
        stream_tables(spark, data_dir, tables, bytes_per_batch), compact
    )


def stream_raw_pickup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Mirror the files of all feeds as they arrive, and return the mirrored volume per feed and day."""
    return daily_volume(
        _run_catch_up(RawMirror, DELIVERY_TABLES, spark, data_dir, **options)
    )


def stream_latest_pro_matches(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the latest record for each pro match."""
    return _run_catch_up(
        LatestProMatches, ["raw_pro_matches"], spark, data_dir, **options
    )


def stream_balance_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ladder win rates from the latest balance reports."""
    return _run_catch_up(
        StreamingBalanceProfile, ["raw_balance_reports"], spark, data_dir, **options
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest activity counters for each hour."""
    return _run_catch_up(HourlyActivity, ["raw_stats"], spark, data_dir, **options)


def stream_daily_team_snapshots(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the end-of-day snapshot for each team and day."""
    return _run_catch_up(DailyTeamSnapshots, ["raw_teams"], spark, data_dir, **options)


def stream_games_delta(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the games played per team, accounting for counter resets and late-arriving pages."""
    return _run_catch_up(GamesPlayed, ["raw_teams"], spark, data_dir, **options)


def stream_head_to_head(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the all-time head-to-head record for each pair of ladder opponents."""
    return _run_catch_up(HeadToHead, ["ladder_matches"], spark, data_dir, **options)
