"""The stored silver and gold tables of a warehouse as a source of queries, in the place of an archive."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rungwise.sources.tables import StoredTable, partition_by_week

# The facts that grow with time, and what they are partitioned by. A filter on that column skips the other files.
_PARTITIONINGS = {
    "fct_ladder_team_snapshot": partition_by_week("snapshot_date"),
    "fct_balance_frame": "season_bnet_id",
}


@dataclass(frozen=True)
class StoredLayers:
    root: str

    def table(self, spark: SparkSession, layer: str, name: str) -> StoredTable:
        # These tables are rebuilt whole, by plans whose last shuffle has already dealt the rows to tasks by size.
        path = f"{self.root}/{layer}/{name}"
        return StoredTable(
            spark, path, _PARTITIONINGS.get(name), shuffle=False, compression="zstd"
        )


# What a query reads: the folder of an archive, or a warehouse.
Source = str | StoredLayers
Query = Callable[[SparkSession, Source], DataFrame]


def stored_in(layer: str) -> Callable[[Query], Query]:
    """Marks the query behind the like-named table of a layer. Asked of a warehouse, it reads that table."""

    def decorate(compute: Query) -> Query:
        @wraps(compute)
        def query(spark: SparkSession, source: Source) -> DataFrame:
            if isinstance(source, StoredLayers):
                return source.table(spark, layer, compute.__name__).read()
            return compute(spark, source)

        return query

    return decorate
