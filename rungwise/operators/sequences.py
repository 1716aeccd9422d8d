"""Order-dependent operations on groups too large for a single task.

A window function sorts a whole group in one task. These operators instead split the data into range partitions
of roughly equal size, process each one locally, and propagate per-partition summaries across the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rungwise.functions.syntax import to_columns, over, over_preceding_rows, struct_of
from rungwise.operators.joins import null_safe_join
from rungwise.sources.scratch import materialize


def _assign_range_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID, non-decreasing in that order, as ``_slice``.

    Spark samples the range boundaries, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()),
        "slices",
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[Column], groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add 1-based row numbers by ``order``, which must have no ties.

    ``groupings`` maps each output column name to the keys within which rows are numbered. All output
    columns share one sort.
    """
    partitioned = _assign_range_partitions(df, order)
    numbered = partitioned.withColumns(
        {
            name: F.row_number().over(
                Window.partitionBy("_slice", *keys).orderBy(*order)
            )
            for name, keys in groupings.items()
        }
    )
    for name, keys in groupings.items():
        row_counts = partitioned.groupBy("_slice", *keys).agg(
            F.expr("count(*) AS _rows")
        )
        offsets = row_counts.selectExpr(
            "_slice",
            *keys,
            f"sum(_rows) {over_preceding_rows(keys, ['_slice'])} AS _offset",
        )
        numbered = null_safe_join(numbered, offsets, ["_slice", *keys], "left")
        numbered = numbered.withColumn(
            name, F.expr(f"coalesce(_offset, 0) + {name}")
        ).drop("_offset")
    return numbered.drop("_slice")


def detect_state_changes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``state_cols`` differ from the key's previous row, using null-safe comparison.

    The output has the keys, the order columns, the ``before`` and ``after`` structs, and ``change_no``, a
    1-based sequence number per key. Rows that tie in ``order`` must be duplicates.
    """
    observations = df.selectExpr(
        *keys, *order, f"{struct_of(state_cols)} AS after"
    ).distinct()
    partition_keys = ["_slice", *keys]
    local_window = over(partition_keys, order)
    cross_partition_window = over(keys, ["_slice"])
    # Also keeps each key's first row in every partition, since its predecessor may be in another partition.
    candidate_changes = (
        _assign_range_partitions(observations, [*keys, *order])
        .selectExpr("*", f"lag(after) {local_window} AS before")
        .filter("NOT (before <=> after)")
    )
    boundary_states = (
        candidate_changes.groupBy(*partition_keys)
        .agg(
            *to_columns(
                f"min_by(after, {struct_of(order)}) AS _opening",
                f"max_by(after, {struct_of(order)}) AS _closing",
                "count(before) AS _changes",
            )
        )
        .selectExpr("*", f"lag(_closing) {cross_partition_window} AS _carried")
        .selectExpr(
            *partition_keys,
            "_carried",
            f"sum(_changes + if(_carried != _opening, 1, 0)) {over_preceding_rows(keys, ['_slice'])} AS _earlier",
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        null_safe_join(candidate_changes, boundary_states, partition_keys, "left")
        .withColumn("before", F.coalesce("before", "_carried"))
        .filter("before != after")
        .selectExpr(
            *keys,
            *order,
            "before",
            "after",
            f"coalesce(_earlier, 0) + row_number() {local_window} AS change_no",
        )
    )
