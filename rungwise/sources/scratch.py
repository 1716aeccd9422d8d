"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from rungwise.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rungwise-"))
    return sc.getCheckpointDir()


def _get_scratch_dir(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/rungwise"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and return a scan of the result.

    This truncates the lineage and survives executor loss. Unlike ``DataFrame.checkpoint``, it also
    gives downstream plans accurate size statistics and allows column pruning.
    """
    return _written(rows, scratch_path(rows.sparkSession, label))


class ScratchTables(AbstractContextManager):
    """Context manager for temporary materialized tables, such as loop intermediates. Deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, _get_scratch_dir(spark))
        self._tables: dict[str, DataFrame | None] = {}

    def store(self, rows: DataFrame, label: str, **options: str) -> DataFrame:
        """Write ``rows`` with the given Parquet writer ``options`` and return a scan of the result."""
        name = self._folder.new_name(f"{label}-")
        self._tables[name] = None
        self._tables[name] = _written(rows, self._folder.join(name), **options)
        return self._tables[name]

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete the files of every table stored here except ``retained_dfs``."""
        for name in [
            name
            for name, table in self._tables.items()
            if not any(table is df for df in retained_dfs)
        ]:
            self._folder.remove_if_own(name)
            del self._tables[name]

    def __exit__(self, *_exc_info) -> None:
        self.keep_only()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that deletes the files on exit."""
    with ScratchTables(rows.sparkSession) as scratch:
        yield scratch.store(rows, label)
