"""Upserts and change detection for stored tables. A table's partitioning must be derived from its key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rungwise.functions.syntax import struct_of
from rungwise.operators.joins import null_safe_join
from rungwise.operators.ranking import latest_per_key
from rungwise.sources.scratch import materialized
from rungwise.sources.tables import Partition, StoredTable


@contextmanager
def revisions(
    table: StoredTable, rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the inserts and updates for ``table`` as a ``new`` struct, each with the ``old`` row that it supersedes.

    The result is materialized once, reading only the affected partitions. The table is not modified, and may contain
    older versions of a key alongside the latest.
    """
    with materialized(latest_per_key(rows, keys, version), "incoming") as incoming_df:
        matched_df = null_safe_join(
            table.read(table.partitions_of(incoming_df)),
            incoming_df.select(*keys),
            keys,
            "left_semi",
        )
        current_df = latest_per_key(matched_df, keys, version)
        new_df = incoming_df.selectExpr(*keys, "struct(*) AS new")
        old_df = current_df.selectExpr(*keys, "struct(*) AS old")
        new_version, old_version = (
            struct_of(f"{alias}.{column}" for column in version)
            for alias in ("new", "old")
        )
        # Null fields sort lowest, so rows with no stored match also pass this filter.
        changed_df = null_safe_join(new_df, old_df, keys, "left").filter(
            f"{new_version} > {old_version}"
        )
        with materialized(changed_df, "revisions") as revisions_df:
            yield revisions_df


def upsert_latest(
    table: StoredTable, rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> list[Partition]:
    """Upsert ``rows``, keeping the greatest ``version`` for each key, and return the affected partitions."""
    latest_df = latest_per_key(rows, keys, version)
    if not table.exists():
        table.replace(latest_df)
        return table.partitions()
    with materialized(latest_df, "incoming") as incoming_df:
        partitions = table.partitions_of(incoming_df)
        table.replace_partitions(
            latest_per_key(
                table.read(partitions).unionByName(incoming_df), keys, version
            ),
            partitions,
        )
    return partitions
