"""Tables that ingest new files incrementally, without a full rebuild.

Each row stores the version of its source record, so merges are idempotent and order-independent.
A merge rewrites only the affected partitions and commits them atomically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.syntax import to_columns, struct_of
from rungwise.operators.joins import null_safe_join
from rungwise.operators.ranking import latest_per_key
from rungwise.plans.silver import ladder, pro
from rungwise.plans.silver.frames import fct_balance_frame
from rungwise.sources.decoding import RECORD_VERSION
from rungwise.sources.scratch import materialized
from rungwise.sources.tables import (
    StoredTable,
    partition_by_id_range,
    partition_by_week,
)
from rungwise.sources.upserts import revisions, upsert_latest


def _join_versions(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two table versions on ``keys``, with non-key columns in ``before`` and ``after`` structs."""
    value_struct = struct_of(
        column for column in after_df.columns if column not in keys
    )
    old_df = before_df.selectExpr(
        f"{struct_of(keys)} AS key", f"{value_struct} AS before"
    )
    new_df = after_df.selectExpr(
        f"{struct_of(keys)} AS key", f"{value_struct} AS after"
    )
    return old_df.join(new_df, "key", "full").selectExpr("key.*", "before", "after")


class ProMatchTable:
    """Pro match table maintained by upserts.

    The latest record of every match is stored regardless of its races. A record that corrects a race to Random
    therefore acts as a tombstone, preventing an older record from restoring the match.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = StoredTable(spark, path, partition_by_id_range("match_id"))

    def merge(self, documents_df: DataFrame) -> None:
        upsert_latest(
            self.store,
            pro.extract_match_observations(documents_df),
            ["match_id"],
            RECORD_VERSION,
        )

    def read(self) -> DataFrame:
        """Return the same rows as running ``fct_pro_match`` over all merged files."""
        return pro.explode_match_sides(self.store.read())

    def changes_since(self, version: int) -> DataFrame:
        """Return the matches inserted, updated or deleted since ``version``, with their new results."""
        changed_partitions = self.store.partitions_changed_since(version)
        before_df, after_df = (
            self.store.read(changed_partitions, table_version)
            .filter(pro.HAS_KNOWN_RACES)
            .drop(*RECORD_VERSION)
            for table_version in (version, None)
        )
        return (
            _join_versions(before_df, after_df, ["match_id"])
            .filter("NOT (before <=> after)")
            .selectExpr(
                "match_id",
                "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS action",
                "after.match_date",
                "after.score_a",
                "after.score_b",
            )
        )


class TeamSnapshotTable:
    """Daily team snapshot table maintained by upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = StoredTable(spark, path, partition_by_week("snapshot_date"))

    def merge(self, documents_df: DataFrame) -> None:
        """Upsert new, late-arriving and revised snapshots, and recompute ``games_delta`` for those that follow them."""
        if not self.store.exists():
            self.store.replace(ladder.build_versioned_snapshots(documents_df))
            return
        observations_df = ladder.extract_team_observations(documents_df)
        with revisions(
            self.store, observations_df, ladder.SNAPSHOT_KEY, RECORD_VERSION
        ) as revisions_df:
            updates_df = revisions_df.select("new.*")
            with materialized(self._recounts(updates_df), "recounts") as deltas_df:
                self._rewrite(updates_df, deltas_df)

    def _rewrite(self, updates_df: DataFrame, deltas_df: DataFrame) -> None:
        join_keys = ladder.SNAPSHOT_KEY
        affected_partitions = self.store.partitions_of(deltas_df)
        retained_df = null_safe_join(
            self.store.read(affected_partitions),
            updates_df.select(*join_keys),
            join_keys,
            "left_anti",
        )
        merged_df = null_safe_join(
            retained_df.unionByName(updates_df, allowMissingColumns=True),
            deltas_df,
            join_keys,
            "left",
        )
        result_df = merged_df.selectExpr(
            *updates_df.columns, "if(is_recounted, recount, games_delta) AS games_delta"
        )
        self.store.replace_partitions(result_df, affected_partitions)

    def _recounts(self, updates_df: DataFrame) -> DataFrame:
        """Compute ``games_delta`` for each incoming snapshot and each stored snapshot whose delta changes as a result.

        A team's adjacent snapshots may be in any partition. Only the key and counter columns are read, and only
        rows for teams in ``updates_df`` are sorted.
        """
        counter_cols = [*ladder.SNAPSHOT_KEY, "wins", "losses"]
        history_df = self.store.read().selectExpr(
            *counter_cols, "games_delta AS stored_delta", "false AS is_new"
        )
        history_df = null_safe_join(
            history_df,
            updates_df.select("team_id").distinct(),
            ["team_id"],
            "left_semi",
        )
        snapshots_df = history_df.unionByName(
            updates_df.selectExpr(
                *counter_cols, "NULL AS stored_delta", "true AS is_new"
            )
        )
        return (
            ladder.with_games_delta(
                latest_per_key(snapshots_df, ladder.SNAPSHOT_KEY, ["is_new"])
            )
            .filter("is_new OR NOT (games_delta <=> stored_delta)")
            .selectExpr(
                *ladder.SNAPSHOT_KEY, "games_delta AS recount", "true AS is_recounted"
            )
        )

    def read(self) -> DataFrame:
        """Return the same rows as running ``fct_ladder_team_snapshot`` over all merged files."""
        return self.store.read().drop(*ladder.SOURCE_COLUMNS)

    def changes_since(self, version: int) -> DataFrame:
        """Return daily counts of rows inserted, updated and unchanged since ``version``, with current game totals."""
        changed_partitions = self.store.partitions_changed_since(version)
        before_df, after_df = (
            self.store.read(changed_partitions, table_version).drop(
                *ladder.SOURCE_COLUMNS
            )
            for table_version in (version, None)
        )
        diff_df = _join_versions(before_df, after_df, ladder.SNAPSHOT_KEY).selectExpr(
            "snapshot_date", "after.games_delta", "before = after AS is_same"
        )
        unchanged_df = self.store.read(
            set(self.store.partitions()) - set(changed_partitions)
        )
        return (
            diff_df.unionByName(
                unchanged_df.selectExpr(
                    "snapshot_date", "games_delta", "true AS is_same"
                )
            )
            .groupBy("snapshot_date")
            .agg(
                *to_columns(
                    "count_if(is_same IS NULL) AS inserted",
                    "count_if(NOT is_same) AS updated",
                    "count_if(is_same) AS unchanged",
                    "sum(games_delta) AS games",
                )
            )
        )


class BalanceFrameTable:
    """Balance frame table refreshed by overwriting season partitions. ``last_run`` records which run wrote each row."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = StoredTable(spark, path, "season_bnet_id")

    def refresh(
        self,
        documents_df: DataFrame,
        calendar_df: DataFrame,
        seasons: Sequence[int] | None = None,
        run_id: int | None = None,
    ) -> list[int]:
        """Overwrite the partitions for ``seasons`` (default: the latest in ``calendar_df``) and return the season ids.

        Runs are numbered sequentially unless ``run_id`` is given. Reports for other seasons are not decoded.
        """
        if seasons is None:
            latest_season = calendar_df.agg(*to_columns("max(season_bnet_id)")).first()[
                0
            ]
            seasons = [] if latest_season is None else [latest_season]
        frames_df = fct_balance_frame(documents_df)
        selected_df = frames_df.filter(frames_df.season_bnet_id.isin(list(seasons)))
        run_id = self.store.version() + 1 if run_id is None else run_id
        self.store.replace_partitions(
            selected_df.selectExpr("*", f"{run_id} AS last_run"), seasons
        )
        return list(seasons)

    def read(self) -> DataFrame:
        return self.store.read()

    def inventory(self) -> DataFrame:
        """Return frame, win and game totals per season, region and league, with the run that wrote them."""
        return (
            self.read()
            .groupBy("season_bnet_id", "region", "league")
            .agg(
                *to_columns(
                    "count(*) AS frames",
                    "sum(wins) AS wins",
                    "sum(games) AS games",
                    "max(last_run) AS last_run",
                )
            )
        )
