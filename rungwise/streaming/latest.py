"""Streaming tables that keep the latest record for each key."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.utc import hour_start, utc_date
from rungwise.jobs.incremental import ProMatchTable
from rungwise.plans.silver import counters, ladder
from rungwise.sources.decoding import RECORD_VERSION
from rungwise.sources.tables import partition_by_week
from rungwise.sources.upserts import upsert_latest
from rungwise.streaming.live import StreamingTable


class LatestProMatches(StreamingTable):
    """The latest record for each pro match, merged from overlapping, corrected and late-arriving pages."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.matches = ProMatchTable(spark, f"{root}/matches")

    def absorb(self, batch: DataFrame) -> None:
        self.matches.merge(batch)

    def read(self) -> DataFrame:
        side_columns = (
            f"{field}_{side}" for field in ("player", "race", "score") for side in "ab"
        )
        return self.matches.store.read().selectExpr(
            "match_id", "ingest_ts", "match_date", *side_columns
        )


class DailyTeamSnapshots(StreamingTable):
    """The latest ladder snapshot for each team and day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._days = self._table("days", partition_by_week("snapshot_date"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ladder.extract_team_observations(stream).selectExpr(
            *ladder.SNAPSHOT_KEY,
            *RECORD_VERSION,
            "character_id",
            "league",
            "race",
            "rating",
            "wins",
            "losses",
        )

    def absorb(self, batch: DataFrame) -> None:
        upsert_latest(self._days, batch, ladder.SNAPSHOT_KEY, RECORD_VERSION)

    def read(self) -> DataFrame:
        return self._days.read().drop(*ladder.SOURCE_COLUMNS)


class HourlyActivity(StreamingTable):
    """The latest activity observation for each clock hour, including the current, incomplete hour."""

    _KEY = ("hour_start", *counters.ACTIVITY_SERIES_KEY)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._hours = self._table("hours", partition_by_week(utc_date("hour_start")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        observations = counters.extract_activity_observations(stream).selectExpr(
            "*", f"{hour_start('snapshot_ts')} AS hour_start"
        )
        return observations.select(
            *self._KEY, *counters.OBSERVATION_VERSION, "team_count", "games_played"
        )

    def absorb(self, batch: DataFrame) -> None:
        upsert_latest(self._hours, batch, self._KEY, counters.OBSERVATION_VERSION)

    def read(self) -> DataFrame:
        return self._hours.read().drop("file_path")
