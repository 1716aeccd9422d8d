"""Mirror landed files into the warehouse's own storage."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.syntax import to_columns
from rungwise.functions.utc import utc_date
from rungwise.operators.ranking import latest_per_key
from rungwise.sources.tables import partition_by_week
from rungwise.streaming.live import StreamingTable


class RawMirror(StreamingTable):
    """One unmodified copy of each file delivered under ``raw/``, including corrupt files."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._files = self._table("files", partition_by_week(utc_date("ingest_ts")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("startswith(file_path, 'raw/')")

    def absorb(self, batch: DataFrame) -> None:
        new_files = latest_per_key(batch, ["file_path"], ["arrived_ts"])
        if self._files.exists():
            # Duplicates of a file share its ingest time, so only the batch's weekly partitions need to be read.
            existing_files = self._files.read(self._files.partitions_of(batch))
            new_files = new_files.join(
                existing_files.select("file_path"), "file_path", "left_anti"
            )
        self._files.append(new_files)

    def read(self) -> DataFrame:
        return self._files.read()


def daily_volume(files: DataFrame) -> DataFrame:
    """Return the file count, payload bytes and latest arrival time per feed and day."""
    return files.groupBy(
        *to_columns("source", "endpoint", f"{utc_date('ingest_ts')} AS ingest_date")
    ).agg(
        *to_columns(
            "count(*) AS files",
            "sum(coalesce(octet_length(payload), 0)) AS payload_bytes",
            "max(arrived_ts) AS last_arrived_ts",
        )
    )
