"""Helpers for passing input columns through an operator without name collisions with its working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite document key. Struct comparison is null-safe, so it works as a join or grouping key for any ID. The digest
# is nullable to match the schema of a stored table, so joining the two needs no cast and preserves partitioning.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'digest', if(string(text) != '', xxhash64(string(text)), NULL))"


def clean_text(column: str) -> str:
    """Return a SQL expression that casts ``column`` to a string, mapping null to '' and invalid UTF-8 to U+FFFD."""
    return f"coalesce(make_valid_utf8(string({column})), '')"


def _input_aliases(input_df: DataFrame) -> list[str]:
    return [f"_input_{index}" for index in range(len(input_df.columns))]


def stash_columns(input_df: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Rename the input columns to positional aliases and add ``working_columns``, computed from the originals."""
    working_exprs = [
        F.expr(value) if isinstance(value, str) else value
        for value in working_columns.values()
    ]
    return input_df.select("*", *working_exprs).toDF(
        *_input_aliases(input_df), *working_columns
    )


def restore_columns(
    input_df: DataFrame, working_df: DataFrame, *result_exprs: str
) -> DataFrame:
    """Select the stashed input columns under their original names, followed by ``result_exprs``.

    ``working_df`` must derive from ``stash_columns(input_df)``. A result replaces any input column of the same name.
    """
    result_names = (
        {name.lower() for name in working_df.selectExpr(*result_exprs).columns}
        if result_exprs
        else set()
    )
    passthrough_columns = [
        F.col(alias).alias(name)
        for alias, name in zip(_input_aliases(input_df), input_df.columns)
        if name.lower() not in result_names
    ]
    return working_df.select(*passthrough_columns, *map(F.expr, result_exprs))


def update_stashed_columns(
    input_df: DataFrame, working_df: DataFrame, condition: str, **values: str
) -> DataFrame:
    """Update the named stashed columns where ``condition`` is true, ignoring names that are not in ``input_df``."""
    aliases = {
        name.lower(): alias
        for alias, name in zip(_input_aliases(input_df), input_df.columns)
    }
    for name, value in values.items():
        if alias := aliases.get(name):
            working_df = working_df.withColumn(
                alias, F.expr(f"if({condition}, {value}, {alias})")
            )
    return working_df


def with_columns_evaluated_once(working_df: DataFrame, **values: str) -> DataFrame:
    """Add columns in order, ensuring that each is evaluated exactly once per row.

    Spark inlines projected expressions into downstream filters and lambdas, where an array would be recomputed for
    each of its elements. Generator output cannot be inlined, so each expression is wrapped in a single-row ``explode``.
    """
    for name, value in values.items():
        working_df = working_df.selectExpr("*", f"explode(array({value})) AS {name}")
    return working_df
