"""Small helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*expressions: str) -> list[Column]:
    """Convert expression strings to Columns, for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Dollar signs are escaped to prevent ``${name}`` variable substitution."""
    return (
        "'"
        + text.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\u0024"})
        + "'"
    )


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate that matches ``value`` against the given strings."""
    return f"{value} IN ({', '.join(map(quoted, choices))})"


def array_of(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct_of(fields: Iterable[str]) -> str:
    return f"struct({', '.join(fields)})"


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression to block predicate pushdown. Use at most one per select list.

    Spark pushes a filter below a projection by inlining the projected expression once per reference.
    Generator output cannot be inlined, so a single-row ``explode`` avoids the repeated evaluation.
    """
    return f"explode(array({expression}))"


def over(keys: Sequence[str] = (), order: Sequence[str] = (), frame: str = "") -> str:
    """Build an OVER clause. Entries in ``order`` may include a sort direction, as in ``rating DESC``."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def over_preceding_rows(keys: Sequence[str], order: Sequence[str]) -> str:
    """Build an OVER clause whose frame covers all rows before the current row."""
    return over(keys, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")


def sort_expr(column: str, descending: bool = False, is_text: bool = False) -> str:
    """Build a sort expression for display, with nulls last in both directions and Unicode collation for text."""
    sort_key = f"collate({column}, 'UNICODE')" if is_text else column
    return f"{sort_key} {'DESC' if descending else 'ASC'} NULLS LAST"
