"""Exact percentiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns, over, over_preceding_rows
from rungwise.operators.joins import null_safe_join

# Each bin spans a relative range of about 0.4%.
_BINS_PER_LOG_UNIT = 256
# Offset that keeps the logarithm positive even for the smallest double.
_LOG_SHIFT = 746


def _log_bin(value_col: str) -> str:
    """Build a log-scale bin index that is non-decreasing in the value at any scale. Nulls get their own bin."""
    magnitude = f"floor((ln(abs({value_col})) + {_LOG_SHIFT}) * {_BINS_PER_LOG_UNIT})"
    return f"if({value_col} = 0, 0, bigint(signum({value_col})) * {magnitude})"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Compute each group's row count as ``count_col`` and one linearly interpolated percentile per fraction.

    Values must be finite or null. Nulls are included in the row count but excluded from percentiles. Spark's
    built-in ``percentile`` holds all of a group's distinct values in memory. This instead uses a coarse histogram
    to find the bins containing the target ranks, and sorts only the distinct values in those bins.
    """
    bin_keys = [*keys, "_bin"]
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(*to_columns("count(*) AS _rows"))
        .selectExpr(
            "*",
            f"{_log_bin(value_col)} AS _bin",
            f"if({value_col} IS NULL, 0, _rows) AS _known",
        )
    )
    ranks = {name: f"({fraction}D * (_n - 1))" for name, fraction in fractions.items()}
    contains_target_rank = " OR ".join(
        f"(ceil({rank}) >= _bin_start AND floor({rank}) < _bin_start + _bin_known)"
        for rank in ranks.values()
    )
    target_bins = (
        value_counts.groupBy(*bin_keys)
        .agg(*to_columns("sum(_rows) AS _bin_rows", "sum(_known) AS _bin_known"))
        .selectExpr(
            "*",
            f"coalesce(sum(_bin_known) {over_preceding_rows(keys, ['_bin'])}, 0) AS _bin_start",
            f"sum(_bin_known) {over(keys)} AS _n",
            f"sum(_bin_rows) {over(keys)} AS {count_col}",
        )
        .filter(f"_n = 0 OR {contains_target_rank}")
    )
    candidates = null_safe_join(value_counts, target_bins, bin_keys).selectExpr(
        "*", f"_bin_start + sum(_known) {over(bin_keys, [value_col])} AS _end"
    )

    def interpolate(rank: str) -> str:
        lower, upper = (
            f"min(if(_end > {round_fn}({rank}), {value_col}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"

    percentiles = (f"{interpolate(rank)} AS {name}" for name, rank in ranks.items())
    return (
        candidates.groupBy(*keys, count_col, "_n")
        .agg(*to_columns(*percentiles))
        .drop("_n")
    )
