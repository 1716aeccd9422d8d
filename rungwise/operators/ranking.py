"""Top-k selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rungwise.functions.syntax import over, sort_expr

# Largest rank limit that Spark applies map-side, before the shuffle.
_MAP_SIDE_LIMIT = 1000
_NUM_SALT_BUCKETS = 1024


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    No task ever holds a whole group. Each map task emits at most ``k`` rows per group; if ``k`` is too
    large for that optimisation, the top ``k`` rows are first selected within salted buckets.
    """

    def take_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        ranked = candidates.selectExpr(
            "*", f"row_number() {over(partition_cols, order)} AS {rank_col}"
        )
        return ranked.filter(f"{rank_col} <= {k}")

    if k > _MAP_SIDE_LIMIT:
        salted = df.selectExpr("*", f"pmod(xxhash64(*), {_NUM_SALT_BUCKETS}) AS _salt")
        df = take_top_k(salted, [*keys, "_salt"]).drop("_salt", rank_col)
    return take_top_k(df, keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Null keys form one group."""
    newest_first = [f"{column} DESC NULLS LAST" for column in version_cols]
    return top_k_per_group(df, keys, newest_first, 1, "_age").drop("_age")


def display_sort_expr(df: DataFrame, column: str, descending: bool) -> str:
    """Build the sort expression for a user-selected column of ``df``: nulls last, strings in dictionary order."""
    dtypes = dict(df.dtypes)
    if column not in dtypes:
        raise ValueError(
            f"Cannot sort by {column!r}; choose one of {', '.join(dtypes)}"
        )
    return sort_expr(column, descending, is_text=dtypes[column] == "string")
