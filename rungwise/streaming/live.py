"""Base class for streaming tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rungwise.sources.tables import StoredTable


class StreamingTable(ABC):
    """A result maintained by a streaming query. Its backing tables and checkpoint are stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._tables: list[StoredTable] = []

    def _table(self, name: str, partitioning: str) -> StoredTable:
        self._tables.append(
            StoredTable(self._spark, f"{self._root}/{name}", partitioning)
        )
        return self._tables[-1]

    def _compact(self) -> None:
        """Compact the files appended by micro-batches. Only called when no batch is running or partially committed."""
        for table in self._tables:
            table.compact()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``absorb``."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``10 minutes``, or with ``availableNow`` if none is given."""
        writer = self.prepare(stream).writeStream.outputMode("update")
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        writer = writer.foreachBatch(lambda batch, _batch_id: self.absorb(batch))
        return writer.option("checkpointLocation", f"{self._root}/checkpoint").start()

    def catch_up(self, stream: DataFrame, compact: bool = False) -> DataFrame:
        """Process all new data since the last run, optionally ``compact`` the tables, and return the result."""
        self.follow(stream).awaitTermination()
        if compact:
            self._compact()
        return self.read()
