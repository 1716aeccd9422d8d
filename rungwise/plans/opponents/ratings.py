"""Rating history transformations: individual points, daily series per team, and rating changes."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rungwise.functions.syntax import with_pushdown_barrier
from rungwise.functions.utc import SECONDS_PER_DAY, as_utc, epoch_day
from rungwise.operators.ranking import latest_per_key


def _in_window(epoch_seconds: str, as_of: datetime, days: int) -> str:
    """Return a SQL predicate testing whether ``epoch_seconds`` is in the ``days`` before ``as_of`` (exclusive)."""
    end = math.ceil(as_utc(as_of).timestamp())
    return (
        f"{epoch_seconds} >= {end - days * SECONDS_PER_DAY} AND {epoch_seconds} < {end}"
    )


def _points_in_window(as_of: datetime, days: int) -> str:
    """Return SQL for a history's non-null points in the window, each with its position in the source arrays."""
    # Zip first so the lambda references no outer columns, whose expressions would be re-evaluated per element.
    point = "struct(pair.epoch_seconds AS second, i + 1 AS position, pair.ratings AS rating)"
    indexed_points = (
        f"transform(arrays_zip(epoch_seconds, ratings), (pair, i) -> {point})"
    )
    return f"filter({indexed_points}, point -> {_in_window('point.second', as_of, days)} AND point.rating IS NOT NULL)"


def _get_latest_histories(histories: DataFrame) -> DataFrame:
    return latest_per_key(histories, ["legacy_uid"], ["fetched_ts"]).drop("fetched_ts")


def rating_history(
    histories: DataFrame, teams: DataFrame, as_of: datetime, days: int = 90
) -> DataFrame:
    """Return all rating points in the window for each ``legacy_uid`` in ``teams``."""
    latest = _get_latest_histories(
        histories.selectExpr(
            "legacy_uid", "fetched_ts", f"{_points_in_window(as_of, days)} AS points"
        )
    )
    return (
        latest.join(teams.select("legacy_uid").distinct(), "legacy_uid", "left_semi")
        .selectExpr("legacy_uid", "inline(points)")
        .selectExpr(
            "legacy_uid", "position", "timestamp_seconds(second) AS point_ts", "rating"
        )
    )


def build_rating_series(
    histories: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return one row per team, with the last point of each UTC day in the window in the ``line`` array, oldest first.

    Each history is downsampled within its row, so at most one point per day is shuffled regardless of its length.
    """
    points = with_pushdown_barrier(f"sort_array({_points_in_window(as_of, days)})")
    sorted_histories = histories.selectExpr(
        "legacy_uid", "fetched_ts", f"{points} AS points"
    )
    is_last_of_day = f"NOT ({epoch_day('point.second')} <=> {epoch_day('get(points, i + 1).second')})"
    daily_points = f"coalesce(filter(points, (point, i) -> {is_last_of_day}), array())"
    return _get_latest_histories(
        sorted_histories.selectExpr(
            "legacy_uid", "fetched_ts", f"{daily_points} AS line"
        )
    )


def last_rating(series: str) -> str:
    return f"try_element_at({series}, -1).rating"


def rating_change(series: str) -> str:
    """Return SQL for the change from a series' first to last closing rating, or null with fewer than two days."""
    return f"if(array_size({series}) > 1, try_subtract({last_rating(series)}, get({series}, 0).rating), NULL)"


def daily_last_rating(rating_series: DataFrame) -> DataFrame:
    """Explode the rating series into one row per team and day."""
    return rating_series.selectExpr("legacy_uid", "inline(line)").selectExpr(
        "legacy_uid",
        f"{epoch_day('second')} AS epoch_day",
        "second * 1000 AS epoch_millis",
        "rating",
    )


def rating_delta(
    histories: DataFrame, as_of: datetime, spans: Sequence[int] = (30, 90)
) -> DataFrame:
    """Return each team's number of days with data and rating change for each window length in ``spans``."""
    rating_series = build_rating_series(histories, as_of, max(spans)).selectExpr(
        "legacy_uid",
        *(
            f"filter(line, point -> {_in_window('point.second', as_of, days)}) AS line_{days}"
            for days in spans
        ),
    )
    metric_exprs = []
    for days in spans:
        metric_exprs.append(f"array_size(line_{days}) AS days_{days}d")
        metric_exprs.append(f"{rating_change(f'line_{days}')} AS change_{days}d")
    return rating_series.selectExpr("legacy_uid", *metric_exprs)
