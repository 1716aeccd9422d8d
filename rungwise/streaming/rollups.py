"""Streaming aggregates over rows that later files can update.

A streaming aggregation cannot retract rows. These tables upsert the latest detail rows and, after each
micro-batch, recompute only the affected aggregates.
"""

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.syntax import to_columns, over
from rungwise.operators.ranking import latest_per_key
from rungwise.operators.reshaping import with_counter_delta
from rungwise.plans.gold.balance import balance_profile
from rungwise.plans.silver import frames, ladder
from rungwise.sources.decoding import RECORD_VERSION
from rungwise.sources.scratch import materialized
from rungwise.sources.tables import partition_by_id_range, partition_by_week
from rungwise.sources.upserts import upsert_latest
from rungwise.streaming.live import StreamingTable


class StreamingBalanceProfile(StreamingTable):
    """The balance profile computed from cumulative reports. A batch normally affects only the current season."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._frames = self._table("frames", "season_bnet_id")
        self._profile = self._table("profile", "season_bnet_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return frames.extract_frame_observations(stream).selectExpr(
            *frames.FRAME_KEY, "wins", "games", *RECORD_VERSION
        )

    def absorb(self, batch: DataFrame) -> None:
        affected_seasons = upsert_latest(
            self._frames, batch, frames.FRAME_KEY, RECORD_VERSION
        )
        self._profile.replace_partitions(
            balance_profile(self._frames.read(affected_seasons)), affected_seasons
        )

    def read(self) -> DataFrame:
        return self._profile.read()


def aggregate_games_per_team(daily_totals: DataFrame) -> DataFrame:
    """Aggregate each team's cumulative daily ``total`` into day, game and reset counts and its first and last date.

    A team's first row may represent all its history so far, in which case ``so_far`` holds the prior aggregates.
    """
    daily_deltas = with_counter_delta(
        daily_totals, ["team_id"], "snapshot_date", "total", "played"
    ).selectExpr(
        "*", f"total < lag(total) {over(['team_id'], ['snapshot_date'])} AS was_reset"
    )
    return daily_deltas.groupBy("team_id").agg(
        *to_columns(
            "sum(coalesce(so_far.days, 1)) AS days",
            "sum(coalesce(so_far.games, played, 0)) AS games",
            "sum(coalesce(so_far.resets, int(was_reset), 0)) AS resets",
            "max(snapshot_date) AS last_date",
            "max_by(total, snapshot_date) AS last_total",
            "max_by(played, snapshot_date) AS last_delta",
            "min(coalesce(so_far.first_date, snapshot_date)) AS first_date",
        )
    )


def _to_daily_totals(counters: DataFrame) -> DataFrame:
    null_summary = "CAST(NULL AS STRUCT<days: BIGINT, games: BIGINT, resets: BIGINT, first_date: DATE>)"
    return counters.selectExpr(
        *ladder.SNAPSHOT_KEY, "total", f"{null_summary} AS so_far"
    )


class GamesPlayed(StreamingTable):
    """Games played per team, derived from cumulative counters.

    A team whose new rows all follow its last date is updated incrementally from its summary. A late or corrected day
    changes the next day's delta, so all daily totals are also stored, partitioned by week, and only the affected teams
    are recomputed from them. Teams get new ids each season, so the partitions of finished seasons need no rewriting.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._counters = self._table("counters", partition_by_week("snapshot_date"))
        self._teams = self._table("teams", partition_by_id_range("team_id"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        teams = ladder.extract_team_observations(stream).filter("team_id IS NOT NULL")
        return teams.selectExpr(
            *ladder.SNAPSHOT_KEY, f"{ladder.TOTAL_GAMES} AS total", *RECORD_VERSION
        )

    def absorb(self, batch: DataFrame) -> None:
        with materialized(
            latest_per_key(batch, ladder.SNAPSHOT_KEY, RECORD_VERSION), "days"
        ) as updates:
            upsert_latest(self._counters, updates, ladder.SNAPSHOT_KEY, RECORD_VERSION)
            if self._teams.exists():
                self._update_teams(updates)
            else:
                self._teams.replace(aggregate_games_per_team(_to_daily_totals(updates)))

    def _update_teams(self, updates: DataFrame) -> None:
        """Update the team summaries. A replayed batch is treated as late data, so nothing is double-counted."""
        affected_partitions = self._teams.partitions_of(updates)
        first_update_dates = updates.groupBy("team_id").agg(
            *to_columns("min(snapshot_date) AS news_from")
        )
        with materialized(
            self._teams.read(affected_partitions).join(
                first_update_dates, "team_id", "full"
            ),
            "teams",
        ) as teams:
            late_teams = teams.filter("news_from <= last_date")
            start_week = late_teams.selectExpr(
                f"string({partition_by_week('min(least(first_date, news_from))')})"
            ).first()[0]
            history = self._counters.read(
                week
                for week in self._counters.partitions()
                if start_week and week >= start_week
            )
            summaries = teams.filter("news_from > last_date").selectExpr(
                "team_id",
                "last_date",
                "last_total",
                "struct(days, games, resets, first_date)",
            )
            daily_counters = history.join(
                late_teams, "team_id", "left_semi"
            ).unionByName(updates.join(late_teams, "team_id", "left_anti"))
            updated_teams = aggregate_games_per_team(
                _to_daily_totals(daily_counters).union(summaries)
            )
            unchanged_teams = teams.filter("news_from IS NULL").drop("news_from")
            self._teams.replace_partitions(
                updated_teams.unionByName(unchanged_teams), affected_partitions
            )

    def read(self) -> DataFrame:
        return self._teams.read().drop("first_date")
