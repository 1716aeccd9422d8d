"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses data if the job fails midway, and the job cannot read the rows
it is replacing. Instead, every write goes to a new folder and is committed by publishing a small numbered
manifest that lists the table's folders::

    TABLE/data/WRITE_ID[/part=VALUE]/*.parquet
    TABLE/versions/0000000007.json

Earlier versions stay readable until ``expire`` is called. Concurrent writers are not supported.
"""

import json
import posixpath
from collections.abc import Callable, Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rungwise.functions.syntax import quoted
from rungwise.jobs.concurrency import run_concurrently
from rungwise.sources.files import Folder

# Spark's partition name for null values. An unpartitioned table lists all its rows under this label.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Partitions of at least this size are compacted in a separate job, which avoids a shuffle.
_SEPARATE_JOB_BYTES = 512 * 1024

Partition = str | int | None


def partition_by_week(date_expr: str) -> str:
    """Return a weekly partition expression, so that a daily load touches only the latest partition or two."""
    return f"trunc({date_expr}, 'WEEK')"


def partition_by_id_range(
    id_expr: str, ids_per_range: int = 65536, partitions: int = 1024
) -> str:
    """Return an expression that co-locates ids assigned around the same time, in a bounded number of partitions."""
    return f"pmod({id_expr} div {ids_per_range}, {partitions})"


def _format_partition(partition: Partition) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the SQL expression ``partitioning``.

    Partitioned writes are rebalanced so that a small partition gets one file and a large one is split across tasks.
    With ``shuffle=False``, each task writes one file per partition that it has rows for. ``options`` are passed to
    the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: str | None = None,
        shuffle: bool = True,
        **options: str,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partitioning = partitioning
        self._shuffle = shuffle
        self._options = options

    def version(self) -> int:
        """Return the current version (the number of commits), or 0 if the table does not exist."""
        manifests = self._folder.children("versions")
        return int(manifests[-1].removesuffix(".json")) if manifests else 0

    def exists(self) -> bool:
        return self._folder.exists(self._manifest_name(1))

    def read(
        self, partitions: Iterable[Partition] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or as of an earlier ``version``."""
        manifest = self._manifest(self.version() if version is None else version)
        labels = (
            manifest["folders"]
            if partitions is None
            else dict.fromkeys(map(_format_partition, partitions))
        )
        paths = [
            self._folder.join(name)
            for label in labels
            for name in manifest["folders"].get(label, [])
        ]
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def partitions(self) -> list[str]:
        """Return the labels of the table's partitions."""
        return list(self._manifest(self.version())["folders"])

    def partitions_changed_since(self, version: int) -> list[str]:
        """Return the labels of the partitions that changed after ``version``."""
        previous = self._folders(version)
        current = self._folders(self.version())
        return [
            label
            for label in {**previous, **current}
            if previous.get(label) != current.get(label)
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        return [
            row.part for row in self._labelled(df).select("part").distinct().collect()
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(self.version(), df, kept={})

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Truncate ``partitions`` and append ``df`` in one commit, without reading any other partition."""
        version = self.version()
        truncated = {_format_partition(partition): [] for partition in partitions}
        self._commit(version, df, kept={**self._folders(version), **truncated})

    def append(self, df: DataFrame) -> None:
        version = self.version()
        self._commit(version, df, kept=self._folders(version))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(1, schema, {})

    def compact(
        self,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Compact partitions that consist of several small files into files of about ``file_bytes``.

        ``filter_fn`` can drop obsolete rows from those partitions. Nothing is written if none needs compaction.
        """
        version = self.version()
        folders = self._folders(version)
        to_shuffle = {}
        to_coalesce = {}
        for label, names in folders.items():
            num_files = sum(len(self._folder.children(name)) for name in names)
            if (
                num_files > 1
                and (size := sum(map(self._folder.total_bytes, names)))
                < num_files * file_bytes / 8
            ):
                file_counts = (
                    to_shuffle
                    if filter_fn or size < _SEPARATE_JOB_BYTES
                    else to_coalesce
                )
                file_counts[label] = size // file_bytes + 1
        if not to_shuffle and not to_coalesce:
            return
        write_dir = self._folder.new_name("data/")
        df = self.read(to_shuffle, version)

        def coalesce_partition(label: str) -> None:
            name = (
                f"{write_dir}/{posixpath.basename(folders[label][0])}"
                if self._partitioning
                else write_dir
            )
            coalesced_df = self.read([label], version).coalesce(to_coalesce[label])
            coalesced_df.write.options(**self._options).parquet(self._folder.join(name))

        if to_shuffle:
            self._write(
                self._spread(filter_fn(df) if filter_fn else df, to_shuffle), write_dir
            )
        run_concurrently(
            self._spark, [partial(coalesce_partition, label) for label in to_coalesce]
        )
        self._publish_write(
            version,
            df.schema,
            folders | dict.fromkeys(to_shuffle | to_coalesce, []),
            write_dir,
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders of earlier versions and uncommitted writes that the current version does not use."""
        return list(map(self._folder.join, self._superseded()))

    def expire(self) -> list[str]:
        """Delete the superseded folders that this process wrote, and return the rest for a retention job."""
        return [
            self._folder.join(name)
            for name in self._superseded()
            if not self._folder.remove_if_own(name)
        ]

    def _superseded(self) -> list[str]:
        active = {
            name for names in self._folders(self.version()).values() for name in names
        }
        superseded = []
        for write_dir in (f"data/{child}" for child in self._folder.children("data")):
            written = set(self._written(write_dir).values())
            superseded += sorted(written - active) if written & active else [write_dir]
        return superseded

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"string({self._partitioning or 'NULL'}) AS part")

    @staticmethod
    def _manifest_name(version: int) -> str:
        return f"versions/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        if version == 0:
            raise FileNotFoundError(f"No table has been stored at {self._folder.path}")
        return json.loads(self._folder.read_bytes(self._manifest_name(version)))

    def _folders(self, version: int) -> dict[str, list[str]]:
        return self._manifest(version)["folders"] if version else {}

    def _written(self, write_dir: str) -> dict[str, str]:
        """Map each partition label to its folder under ``write_dir``."""
        if self._partitioning is None:
            return {_NULL_PARTITION: write_dir}
        children = self._folder.children(write_dir)
        return {
            unquote(child.removeprefix("part=")): f"{write_dir}/{child}"
            for child in children
        }

    def _spread(
        self, df: DataFrame, file_counts: dict[str, int] | None = None
    ) -> DataFrame:
        """Add the ``part`` column, then rebalance by size or repartition to the per-partition ``file_counts``."""
        labelled_df = self._labelled(df)
        if not file_counts:
            return (
                labelled_df.hint("rebalance", "part")
                if self._partitioning
                else labelled_df
            )
        map_entries = ", ".join(
            f"{quoted(label)}, {count}" for label, count in file_counts.items()
        )
        bucket_expr = f"pmod(hash(*), map({map_entries})[coalesce(part, '{_NULL_PARTITION}')]) AS _file"
        return (
            labelled_df.selectExpr("*", bucket_expr)
            .repartition("part", "_file")
            .drop("_file")
        )

    def _commit(self, version: int, df: DataFrame, kept: dict[str, list[str]]) -> None:
        write_dir = self._folder.new_name("data/")
        self._write(
            self._spread(df) if self._shuffle else self._labelled(df), write_dir
        )
        self._publish_write(version, df.schema, kept, write_dir)

    def _write(self, labelled_df: DataFrame, write_dir: str) -> None:
        writer = (
            labelled_df.write.partitionBy("part")
            if self._partitioning
            else labelled_df.drop("part").write
        )
        writer.options(**self._options).parquet(self._folder.join(write_dir))

    def _publish_write(
        self,
        version: int,
        schema: StructType,
        kept: dict[str, list[str]],
        write_dir: str,
    ) -> None:
        updated = {
            label: [*kept.get(label, []), name]
            for label, name in self._written(write_dir).items()
        }
        self._publish(version + 1, schema, {**kept, **updated})

    def _publish(
        self, version: int, schema: StructType, folders: dict[str, list[str]]
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "folders": folders}
        self._folder.publish_text(self._manifest_name(version), json.dumps(manifest))
