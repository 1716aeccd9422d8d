"""Bronze layer: validate and deduplicate landed envelopes into an append-only table per feed.

Each feed's weekly data and the quarantine are partitions of one stored table. A load therefore reads new files in a
single pass, deduplicates them against the matching weeks only, and commits to all tables atomically.

Each row holds the parsed ingest time and request parameters alongside the raw envelope text. The payload
is stored as text because every silver rebuild reads all of bronze, and Spark parses text into
typed columns over twice as fast as it converts a VARIANT.

The text accounts for nearly all of a row's size, so a load deduplicates on file paths to avoid shuffling it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rungwise.functions.json_text import typed_value
from rungwise.functions.syntax import with_pushdown_barrier
from rungwise.functions.utc import parse_iso_date, parse_iso_timestamp, utc_date
from rungwise.operators.ranking import latest_per_key
from rungwise.session import small_splits
from rungwise.sources.feeds import Feed
from rungwise.sources.landing import LandingZone
from rungwise.sources.scratch import ScratchTables
from rungwise.sources.tables import StoredTable, partition_by_week

FILES_PER_BATCH = 100_000

# Zstandard compresses JSON to half the size that Snappy does. Small row groups let several tasks read one file.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}
_MAX_BROADCAST_IDS = 2_000_000
_TEXT_BYTES_PER_TASK = 32 * 2**20

_QUARANTINE = "quarantine"
_SCHEMA = """
    file_path STRING, source STRING, endpoint STRING, ingest_ts TIMESTAMP, request_params STRING,
    envelope STRING, is_quarantined BOOLEAN"""


def _feed_week_partition(date: str) -> str:
    return f"concat(source, '.', endpoint, '.', {partition_by_week(date)})"


def _validate_envelopes(envelopes: DataFrame) -> DataFrame:
    header = with_pushdown_barrier(
        typed_value("envelope", "STRUCT<ingest_ts: STRING, request_params: VARIANT>")
    )
    return envelopes.selectExpr("*", f"{header} AS header").selectExpr(
        "file_path",
        "source",
        "endpoint",
        f"{parse_iso_timestamp('header.ingest_ts')} AS ingest_ts",
        "header.request_params",
        "envelope",
        "ingest_ts IS NULL AS is_quarantined",
        "landed_as",
        "hash(envelope) AS digest",
        "octet_length(envelope) AS size",
        "monotonically_increasing_id() AS row_id",
    )


def _filter_by_ids(validated_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``validated_df`` whose ids are in ``selected_df``, coalesced according to their total size.

    A load usually keeps nearly all rows or nearly none, so the smaller id set (selected or dropped) is broadcast.
    The envelope text is shuffled only if both sets are too large to broadcast.
    """
    selected_count, total_bytes = selected_df.selectExpr(
        "count(row_id)", "coalesce(sum(size), 0)"
    ).first()
    dropped_count = validated_df.count() - selected_count
    ids = selected_df.select("row_id")
    join_type = "left_semi"
    if dropped_count < selected_count:
        ids = validated_df.select("row_id").join(
            ids.hint("merge"), "row_id", "left_anti"
        )
        join_type = "left_anti"
    ids = (
        F.broadcast(ids)
        if min(selected_count, dropped_count) <= _MAX_BROADCAST_IDS
        else ids.hint("shuffle_hash")
    )
    filtered_df = validated_df.join(ids, "row_id", join_type).select(
        *StructType.fromDDL(_SCHEMA).names
    )
    return filtered_df.coalesce(total_bytes // _TEXT_BYTES_PER_TASK + 1)


def _split_into_batches(files: DataFrame, batch_size: int) -> list[list[str]]:
    uris = sorted(row.uri for row in files.select("uri").collect())
    return [
        uris[start : start + batch_size] for start in range(0, len(uris), batch_size)
    ]


class BronzeStore:
    """The bronze and quarantine tables stored at ``path``. ``opened`` tracks the landing files already processed."""

    def __init__(self, spark: SparkSession, path: str):
        partitioning = (
            f"coalesce({_feed_week_partition(utc_date('ingest_ts'))}, '{_QUARANTINE}')"
        )
        self._spark = spark
        self.store = StoredTable(
            spark, path, partitioning, shuffle=False, **_PARQUET_OPTIONS
        )
        self.opened = StoredTable(spark, f"{path}/opened")

    def load(
        self, landing: LandingZone, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Append new envelopes, and quarantine those that are unreadable, invalid JSON or lack an ingest time.

        Every landed file is either loaded or quarantined. Each batch commits separately, so an interrupted backfill
        keeps its progress. The ``opened`` table is only an optimization: deduplicating against the stored paths is
        what makes the load idempotent, even after an interruption.

        Unreadable files are retried on every later load, since the cause may have been a network error or an
        incomplete upload. Once a file is read successfully, its quarantine entry is removed.
        """
        self.store.create(StructType.fromDDL(_SCHEMA))
        unreadable_df = (
            self.quarantine()
            .filter("envelope IS NULL")
            .selectExpr("file_path AS landed_as")
        )
        has_unreadable = not unreadable_df.isEmpty()
        for files in map(landing.described, landing.listings()):
            if has_unreadable:
                for uris in _split_into_batches(
                    files.join(unreadable_df, "landed_as", "left_semi"), files_per_batch
                ):
                    self._recover_files(landing, uris)
            if self.opened.exists():
                files = files.join(self.opened.read(), "landed_as", "left_anti")
            for uris in _split_into_batches(files, files_per_batch):
                self._load_files(landing, uris)

    def _load_files(self, landing: LandingZone, uris: Sequence[str]) -> None:
        files = landing.described(uris)
        with small_splits(self._spark), ScratchTables(self._spark) as scratch:
            validated_df = scratch.store(
                _validate_envelopes(landing.read(uris)), "envelopes", **_PARQUET_OPTIONS
            )
            unreadable_df = files.join(
                validated_df.select("landed_as").distinct(), "landed_as", "left_anti"
            ).selectExpr(
                "landed_as AS file_path", "source", "endpoint", "hash(NULL) AS digest"
            )
            candidates = validated_df.unionByName(
                unreadable_df, allowMissingColumns=True
            )
            new_df = scratch.store(
                self._unseen(candidates, self.store.read([_QUARANTINE])),
                "chosen",
                **_PARQUET_OPTIONS,
            )
            new_unreadable_df = new_df.filter("row_id IS NULL").selectExpr(
                "file_path", "source", "endpoint", "true AS is_quarantined"
            )
            self.store.append(
                _filter_by_ids(validated_df, new_df).unionByName(
                    new_unreadable_df, allowMissingColumns=True
                )
            )
        self.opened.append(files.select("landed_as").coalesce(1))

    def _recover_files(self, landing: LandingZone, uris: Sequence[str]) -> None:
        """Atomically replace the quarantine entries of files that are now readable with their contents."""
        with small_splits(self._spark), ScratchTables(self._spark) as scratch:
            validated_df = scratch.store(
                _validate_envelopes(landing.read(uris)), "envelopes", **_PARQUET_OPTIONS
            )
            if not validated_df.isEmpty():
                readable_paths = validated_df.selectExpr(
                    "landed_as AS file_path"
                ).distinct()
                remaining_df = self.store.read([_QUARANTINE]).join(
                    readable_paths, "file_path", "left_anti"
                )
                new_df = scratch.store(
                    self._unseen(validated_df, remaining_df),
                    "chosen",
                    **_PARQUET_OPTIONS,
                )
                self.store.replace_partitions(
                    remaining_df.unionByName(_filter_by_ids(validated_df, new_df)),
                    [_QUARANTINE],
                )

    def _unseen(self, df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
        """Return one row, without the envelope text, per path in ``df`` that is not already stored or quarantined."""
        # An envelope may appear in several bundles. Prefer a valid copy; the digest keeps retries deterministic.
        deduplicated_df = latest_per_key(df, ["file_path"], ["ingest_ts", "digest"])
        existing_paths = (
            self.store.read(self._places_of_copies(df))
            .unionByName(quarantined_df)
            .select("file_path")
        )
        # Force a sort-merge join: paths compress so well that Spark would otherwise broadcast millions of them.
        new_df = deduplicated_df.join(
            existing_paths.hint("merge"), "file_path", "left_anti"
        )
        return new_df.select("row_id", "size", "file_path", "source", "endpoint")

    @staticmethod
    def _places_of_copies(df: DataFrame) -> list[str]:
        """Return the weekly partitions that may hold duplicates. A corrupt copy can only be dated by its path."""
        date_exprs = [
            utc_date("ingest_ts"),
            parse_iso_date("regexp_extract(file_path, '/dt=([^/]*)/')"),
        ]
        weeks = (
            df.selectExpr(
                f"explode(array({', '.join(map(_feed_week_partition, date_exprs))})) AS part"
            )
            .dropna()
            .distinct()
        )
        return [row.part for row in weeks.collect()]

    def table(self, feed: Feed) -> DataFrame:
        """Return a feed's documents, one per file, with a VARIANT ``payload`` column for ad hoc queries."""
        weeks = [
            label
            for label in self.store.partitions()
            if label.startswith(f"{feed.source}.{feed.endpoint}.")
        ]
        stored_df = self.store.read(weeks).drop("is_quarantined")
        return stored_df.selectExpr(
            "*", "try_variant_get(try_parse_json(envelope), '$.payload') AS payload"
        )

    def quarantine(self) -> DataFrame:
        """Return the files that failed to load, with their raw text (null if they could not be decompressed)."""
        return self.store.read([_QUARANTINE]).select(
            "file_path", "source", "endpoint", "envelope"
        )

    def ledger(self) -> DataFrame:
        """Return every loaded or quarantined file, with the ``data_file`` that contains its row."""
        columns = ["file_path", "source", "endpoint", "ingest_ts", "is_quarantined"]
        return self.store.read().selectExpr(
            *columns, "_metadata.file_path AS data_file"
        )
