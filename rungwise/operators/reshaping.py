"""Group totals, counter deltas and unpivoting of two-sided rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rungwise.functions.syntax import array_of, to_columns, over, quoted, struct_of
from rungwise.operators.joins import null_safe_join


def aggregate_with_total(
    df: DataFrame,
    keys: Sequence[str],
    rollup_key: str,
    total_label: str,
    measures: Sequence[str],
) -> DataFrame:
    """Aggregate by ``keys`` and, in the same pass, add subtotal rows across all values of ``rollup_key``.

    Subtotal rows have ``total_label`` in that column. A null there is an ordinary value, not a subtotal.
    """
    subtotal_keys = [key for key in keys if key != rollup_key]
    aggregated = df.groupingSets([list(keys), subtotal_keys], *keys).agg(
        *to_columns(f"grouping({rollup_key}) = 1 AS _is_total", *measures)
    )
    label_expr = f"if(_is_total, {quoted(total_label)}, {rollup_key}) AS {rollup_key}"
    return aggregated.selectExpr(
        *(label_expr if name == rollup_key else name for name in aggregated.columns)
    ).drop("_is_total")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add group-level aggregates to every row.

    Aggregates map-side and joins the result back, because a window would shuffle each group into a single task.
    """
    return null_safe_join(
        df, df.groupBy(*keys).agg(*to_columns(*measures)), keys, "left"
    )


def with_counter_delta(
    df: DataFrame, keys: Sequence[str], order: str, counter_col: str, delta_col: str
) -> DataFrame:
    """Add ``delta_col``, the increase in the cumulative ``counter_col`` since the key's previous row.

    A counter that is new, was null or has decreased is treated as reset to zero, so the delta is its full value.
    Each key's rows are sorted in a single task, so pass one row per key and period.
    """
    lagged = df.selectExpr(
        "*", f"lag({counter_col}) {over(keys, [order])} AS _previous"
    )
    delta_expr = f"if(_previous <= {counter_col}, try_subtract({counter_col}, _previous), {counter_col})"
    return lagged.selectExpr(*df.columns, f"{delta_expr} AS {delta_col}")


def unpivot_sides(
    df: DataFrame, shared: Sequence[str], sides: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot each two-sided row into one row per side, in a single pass.

    ``sides`` maps each output column to its expressions for the first and second side.
    """
    side_structs = (
        struct_of(f"{exprs[side]} AS {name}" for name, exprs in sides.items())
        for side in (0, 1)
    )
    return df.selectExpr(*shared, f"inline({array_of(side_structs)})")
