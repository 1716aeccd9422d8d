"""Components of the opponent page: the table, race cards and rating chart."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.functions.syntax import to_columns, over, quoted
from rungwise.operators.joins import null_safe_join
from rungwise.operators.ranking import display_sort_expr
from rungwise.plans.opponents.ratings import (
    last_rating,
    rating_change,
    build_rating_series,
)
from rungwise.plans.opponents.records import build_opponent_lists

# Supported rating window lengths, in days.
WINDOW_DAYS = (30, 90)
# Large enough that one win outweighs any number of losses in a player's recent matches.
_WIN_WEIGHT = 1000


def opponent_table(
    opponents: DataFrame, rating_series: DataFrame, race: str | None = None
) -> DataFrame:
    """Join current ratings to the opponent lists and rank opponents by match count, descending.

    ``d30`` is the opponent's rating change over the ``rating_series`` window. Without a series, ``mmr`` falls back
    to the rating in the latest head-to-head match. ``wl`` is a sort key for the win-loss record.
    """
    if race is not None:
        opponents = opponents.filter(F.col("opponent_race") == race)
    ranked = opponents.selectExpr(
        "*",
        f"row_number() {over(['character_id'], ['faced DESC', 'met_order'])} AS position",
        f"wins * {_WIN_WEIGHT} - losses AS wl",
    )
    rating_stats = rating_series.selectExpr(
        "legacy_uid AS opponent_uid",
        f"{last_rating('line')} AS mmr",
        f"{rating_change('line')} AS d30",
    )
    return null_safe_join(ranked, rating_stats, ["opponent_uid"], "left").withColumn(
        "mmr", F.coalesce("mmr", "match_rating")
    )


def with_own_rating_change(table: DataFrame, rating_series: DataFrame) -> DataFrame:
    """Add ``own_d30``, the rating change of the player's main team."""
    rating_changes = rating_series.selectExpr(
        "legacy_uid AS main_uid", f"{rating_change('line')} AS own_d30"
    )
    return null_safe_join(table, rating_changes, ["main_uid"], "left")


def sort_opponents(
    table: DataFrame, sort_orders: Mapping[str, tuple[str, bool]], per_race: bool = True
) -> DataFrame:
    """Add a row number column for each sort order, partitioned by player and optionally by opponent race.

    ``sort_orders`` maps each output column name to ``(sort_column, descending)``. Nulls always sort last,
    text sorts in dictionary order, and ties are broken by most recent match.
    """
    partition_keys = ["character_id", "opponent_race"] if per_race else ["character_id"]
    rank_exprs = (
        f"row_number() {over(partition_keys, [display_sort_expr(table, column, descending), 'met_order'])} AS {name}"
        for name, (column, descending) in sort_orders.items()
    )
    return table.selectExpr("*", *rank_exprs)


def race_cards(table: DataFrame) -> DataFrame:
    """Aggregate each player's record by opponent race, with the upper median of those opponents' rating changes."""
    sorted_changes = "sort_array(collect_list(d30))"
    return table.groupBy("character_id", "opponent_race").agg(
        *to_columns(
            "count(*) AS opponents",
            "sum(wins) AS wins",
            "sum(losses) AS losses",
            f"get({sorted_changes}, int(count(d30) div 2)) AS median_d30",
        )
    )


def comparison_series(
    opponents: DataFrame,
    rating_series: DataFrame,
    race: str | None = None,
    solo: str | None = None,
) -> DataFrame:
    """Return chart points for each player and their opponents, omitting series with fewer than two points.

    ``race`` keeps only opponents of that race. ``solo`` keeps only that opposing team, on charts where
    it has a series. Neither filter removes the player's own series.
    """
    race_filter = "true" if race is None else f"opponent_race = {quoted(race)}"
    teams = opponents.selectExpr(
        "character_id",
        f"stack(2, false, if({race_filter}, opponent_uid, NULL), true, if(met_order = 1, main_uid, NULL))"
        " AS (is_own, legacy_uid)",
    )
    chart_series = null_safe_join(
        teams.filter("legacy_uid IS NOT NULL"),
        rating_series.filter("array_size(line) > 1"),
        ["legacy_uid"],
    )
    if solo is not None:
        is_solo = f"NOT is_own AND legacy_uid = {quoted(solo)}"
        chart_series = chart_series.selectExpr(
            "*", f"bool_or({is_solo}) {over(['character_id'])} AS has_solo"
        )
        chart_series = chart_series.filter(f"is_own OR ({is_solo}) OR NOT has_solo")
    return chart_series.selectExpr(
        "*", "array_size(line) AS points", "inline(line)"
    ).selectExpr(
        "character_id",
        "is_own",
        "legacy_uid",
        "second * 1000 AS epoch_millis",
        "rating",
        "points",
    )


@dataclass(frozen=True)
class OpponentPage:
    """A point-in-time view of every player's opponent page. Components are evaluated lazily."""

    opponents: DataFrame
    lines: DataFrame

    def table(self, race: str | None = None) -> DataFrame:
        return opponent_table(self.opponents, self.lines, race)

    def report(self) -> DataFrame:
        """Return the opponent table with the player's own rating change on every row."""
        return with_own_rating_change(self.table(), self.lines)

    def cards(self) -> DataFrame:
        return race_cards(self.table())

    def chart(self, race: str | None = None, solo: str | None = None) -> DataFrame:
        return comparison_series(self.opponents, self.lines, race, solo)


def validate_window_days(days: int) -> None:
    if days not in WINDOW_DAYS:
        raise ValueError(
            f"The page covers {' or '.join(map(str, WINDOW_DAYS))} days, not {days}"
        )


def build_opponent_page(
    fetches: DataFrame, histories: DataFrame, as_of: datetime, days: int = 30
) -> OpponentPage:
    """Build the opponent page from fetched matches and histories, using ratings from the ``days`` before ``as_of``."""
    validate_window_days(days)
    return OpponentPage(
        build_opponent_lists(fetches), build_rating_series(histories, as_of, days)
    )
