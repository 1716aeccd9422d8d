"""All-time head-to-head records from a stream of fetched ladder matches."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.syntax import to_columns
from rungwise.operators.joins import null_safe_join
from rungwise.operators.ranking import latest_per_key
from rungwise.operators.reshaping import unpivot_sides
from rungwise.plans.opponents.fetches import FETCH_VERSION, flatten_fetches
from rungwise.sources.scratch import materialized
from rungwise.sources.tables import partition_by_id_range
from rungwise.sources.upserts import revisions
from rungwise.streaming.live import StreamingTable

# Each micro-batch may add a file to every partition.
_NUM_PARTITIONS = 64
_PAIR_KEY = ("character_id", "opponent_character_id")
# If a newer version of a match changes any of these columns, its pair's last match time must be recomputed.
_MATCH_IDENTITY_COLUMNS = ("is_meeting", "character_a", "character_b", "match_ts")


def _compute_record_deltas(matches: DataFrame, sign: int = 1) -> DataFrame:
    """Return each match's deltas to both players' head-to-head records. A negative ``sign`` retracts the match."""
    sides = unpivot_sides(
        matches.filter("is_meeting"),
        shared=["match_ts"],
        sides={
            "character_id": ("character_a", "character_b"),
            "opponent_character_id": ("character_b", "character_a"),
            "decision": ("decision_a", "decision_b"),
        },
    )
    return sides.selectExpr(
        *_PAIR_KEY,
        f"{sign}L AS faced",
        f"if(decision = 'WIN', {sign}L, 0) AS wins",
        f"if(decision = 'LOSS', {sign}L, 0) AS losses",
        "match_ts AS last_match_ts",
    )


def _sum_record_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = (f"sum({column}) AS {column}" for column in ("faced", "wins", "losses"))
    return deltas.groupBy(*_PAIR_KEY).agg(
        *to_columns(*sum_exprs, "max(last_match_ts) AS last_match_ts")
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    return latest_per_key(matches, ["match_id"], FETCH_VERSION)


def _get_current_records(records: DataFrame) -> DataFrame:
    return latest_per_key(records, _PAIR_KEY, ["revision"]).filter("faced > 0")


class HeadToHead(StreamingTable):
    """Each character's record against each of its opponents, with every match counted once.

    Match ids are not ordered by time, so rewriting a batch's partitions would rewrite the whole table. Writes are
    therefore append-only: a batch adds its new match versions and a new revision of each affected record. Compaction
    drops the superseded rows. A max timestamp cannot be retracted, so it is recomputed for the rare pairs that have a
    match removed or its timestamp changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._matches = self._table(
            "matches", partition_by_id_range("match_id", partitions=_NUM_PARTITIONS)
        )
        self._records = self._table(
            "records", partition_by_id_range("character_id", partitions=_NUM_PARTITIONS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flatten_fetches(stream)

    def absorb(self, batch: DataFrame) -> None:
        # Commit the records first, tagged with the next version of the matches table. If the batch fails between the
        # two commits, the retry starts from the earlier revisions and appends the same rows again.
        revision = self._matches.version() + 1
        revision_expr = f"{revision}L AS revision"
        if self._matches.exists():
            with revisions(
                self._matches, batch, ["match_id"], FETCH_VERSION
            ) as match_changes:
                self._records.append(
                    self._changed_records(match_changes, revision).selectExpr(
                        "*", revision_expr
                    )
                )
                self._matches.append(match_changes.select("new.*"))
        else:
            with materialized(_deduplicate_matches(batch), "matches") as matches:
                self._records.replace(
                    _sum_record_deltas(_compute_record_deltas(matches)).selectExpr(
                        "*", revision_expr
                    )
                )
                self._matches.replace(matches)

    def _changed_records(self, match_changes: DataFrame, revision: int) -> DataFrame:
        new_matches = match_changes.select("new.*")
        old_matches = match_changes.select("old.*")
        deltas = _compute_record_deltas(new_matches).unionByName(
            _compute_record_deltas(old_matches, sign=-1)
        )
        prior_revisions = self._records.read(
            self._records.partitions_of(deltas)
        ).filter(f"revision < {revision}")
        prior_records = _get_current_records(
            null_safe_join(
                prior_revisions,
                deltas.select(*_PAIR_KEY).distinct(),
                _PAIR_KEY,
                "left_semi",
            )
        )
        combined = prior_records.drop("revision").unionByName(deltas)

        identity_changed = " OR ".join(
            f"NOT (old.{column} <=> new.{column})" for column in _MATCH_IDENTITY_COLUMNS
        )
        stale_pairs = (
            _compute_record_deltas(
                match_changes.filter(identity_changed).select("old.*")
            )
            .select(*_PAIR_KEY)
            .distinct()
        )
        if stale_pairs.isEmpty():
            return _sum_record_deltas(combined)
        last_match_times = self._last_meetings(
            self._matches.read().unionByName(new_matches), stale_pairs
        )
        return null_safe_join(
            _sum_record_deltas(combined), last_match_times, _PAIR_KEY, "left"
        ).selectExpr(
            *_PAIR_KEY,
            "faced",
            "wins",
            "losses",
            "if(is_recounted, recounted_ts, last_match_ts) AS last_match_ts",
        )

    @staticmethod
    def _last_meetings(match_versions: DataFrame, pairs: DataFrame) -> DataFrame:
        """Recompute the last match time of ``pairs``, deduplicating only matches with a version that involves one."""
        join_keys = ["character_a", "character_b"]
        candidate_ids = match_versions.join(
            pairs.toDF(*join_keys), join_keys, "left_semi"
        ).select("match_id")
        deltas = _compute_record_deltas(
            _deduplicate_matches(
                match_versions.join(candidate_ids, "match_id", "left_semi")
            )
        )
        recomputed = _sum_record_deltas(
            null_safe_join(deltas, pairs, _PAIR_KEY, "left_semi")
        )
        return recomputed.selectExpr(
            *_PAIR_KEY, "last_match_ts AS recounted_ts", "true AS is_recounted"
        )

    def _compact(self) -> None:
        self._records.compact(_get_current_records)
        self._matches.compact(_deduplicate_matches)

    def read(self) -> DataFrame:
        return _get_current_records(self._records.read()).drop("revision")
