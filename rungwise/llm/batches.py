"""Helpers for running Python functions on size-limited Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.llm.rows import restore_columns, stash_columns

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Set a small Arrow batch size on the session of ``df``, unless one is already configured.

    Word-level processing needs about 30 times the memory of the raw text, so Spark's 64 MB default is too large.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _call_and_release_memory(func: Callable, batch):
    """Call ``func(batch)``, then release the unused memory that Arrow's pool would otherwise hold while idle."""
    result = func(batch)
    pa.default_memory_pool().release_unused()
    return result


def with_arrow_udf_columns(
    df: DataFrame,
    input_expr: str,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Add the struct fields that ``func`` computes from ``input_expr`` as columns. No other data is sent to Python."""
    limit_arrow_batch_size(df)

    def process_batch(values: pa.Array) -> pa.Array:
        return _call_and_release_memory(func, values)

    result_col = F.arrow_udf(process_batch, schema)(F.expr(input_expr))
    return restore_columns(df, stash_columns(df, computed=result_col), "computed.*")


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to every Arrow batch of ``df``. Output batches may have any number of rows."""
    limit_arrow_batch_size(df)
    return df.mapInArrow(
        lambda batches: (_call_and_release_memory(func, batch) for batch in batches),
        schema,
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
