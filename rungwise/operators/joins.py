"""Null-safe and temporal joins.

Temporal joins bucket their time ranges and run as equi-joins, which avoids nested loop joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.functions.syntax import over, struct_of
from rungwise.functions.utc import SECONDS_PER_DAY


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    Also use this to join a fresh aggregate back to rows with a hot key. Spark splits a skewed join only if
    both sides come directly from a shuffle, and null-safe keys always force a new shuffle.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    at: str,
    start: str,
    end: str,
    keys: Sequence[str] = (),
    how: str = "inner",
    bucket_days: int = 32,
) -> DataFrame:
    """Join points to intervals on ``keys`` where ``start <= at < end``.

    The three columns must be all dates or all timestamps. Null keys and bounds never match. Each interval
    is exploded into one row per ``bucket_days`` bucket that it spans.
    """

    def bucket_expr(time_col: str) -> str:
        return f"floor(unix_seconds(timestamp({time_col})) / {bucket_days * SECONDS_PER_DAY})"

    key_aliases = {key: f"_interval_{key}" for key in keys}
    bucketed = (
        intervals.filter(f"{start} < {end}")
        .withColumnsRenamed(key_aliases)
        .selectExpr(
            "*",
            f"explode(sequence({bucket_expr(start)}, {bucket_expr(end)})) AS _bucket",
        )
    )
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    conditions += [f"{bucket_expr(at)} = _bucket", f"{start} <= {at}", f"{at} < {end}"]
    return points.join(bucketed, F.expr(" AND ".join(conditions)), how).drop(
        "_bucket", *key_aliases.values()
    )


def event_window_join(
    facts: DataFrame,
    events: DataFrame,
    date_col: str,
    event_date: str,
    days: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join facts on ``keys`` to every event whose window contains them, and add a ``phase`` column.

    The phase is ``pre`` for the ``days`` days before the event and ``post`` for the ``days`` days starting on
    the event date. ``date_col`` is a column of ``facts``; ``event_date`` is an expression over ``events``.
    """
    if days < 1:
        raise ValueError("An event window needs at least one day on each side")
    event_days = events.selectExpr(
        "*", f"explode(sequence({-days}, {days - 1})) AS _offset"
    ).selectExpr(
        *events.columns,
        f"date_add({event_date}, _offset) AS {date_col}",
        "if(_offset < 0, 'pre', 'post') AS phase",
    )
    return facts.join(event_days, [date_col, *keys])


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    values: Sequence[str],
) -> DataFrame:
    """Add to each fact the ``values`` columns from the latest history row with ``since <= at``.

    The values are null for facts that predate their key's history. Only the history is sorted; the facts,
    which may be skewed towards a few keys, are joined to it by daily bucket.
    """
    intervals = history.selectExpr(
        *keys,
        f"{since} AS _since",
        f"lead({since}) {over(keys, [since, *values])} AS _until",
        f"{struct_of(values)} AS _then",
    )
    current = intervals.filter(
        " AND ".join(["_until IS NULL", *(f"{key} IS NOT NULL" for key in keys)])
    )
    current = current.selectExpr(*keys, "_since AS _current_since", "_then AS _current")
    matched = interval_join(
        facts, intervals, at, "_since", "_until", keys, how="left", bucket_days=1
    )
    return null_safe_join(matched, current, keys, "left").selectExpr(
        *facts.columns,
        *(
            f"if(_current_since <= {at}, _current.{value}, _then.{value}) AS {value}"
            for value in values
        ),
    )
