"""Queries for the opponent page and its intermediate steps, run directly on the archive in ``data_dir``."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.syntax import quoted
from rungwise.plans.opponents import lookup, network, page, ratings, records, search
from rungwise.sources.archive import DEFAULT_AS_OF, read_table

# Default search terms.
EXAMPLE_TERMS = ("vel", " QUA ", "ÉL", "#12", "r.x", " ")
# Default page requests.
EXAMPLE_REQUESTS = {
    "by_id": lookup.PageRequest(DEFAULT_AS_OF, 30, character_ids=(7000000001, 42)),
    "by_term": lookup.PageRequest(datetime(2025, 6, 15, tzinfo=UTC), 90, term="vel"),
}


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ladder_matches")


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_histories")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.pair_opponents(
        records.recent_matches(_read_fetches(spark, data_dir))
    )


def _load_page(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> page.OpponentPage:
    return page.build_opponent_page(
        _read_fetches(spark, data_dir), _read_histories(spark, data_dir), as_of, days
    )


def search_characters(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = EXAMPLE_TERMS
) -> DataFrame:
    """Return the top 20 characters whose name or account tag contains each search term."""
    return search.search_characters(
        read_table(spark, data_dir, "ladder_characters"), terms
    )


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's 100 most recent ranked matches."""
    return records.recent_matches(_read_fetches(spark, data_dir)).selectExpr(
        "character_id",
        "match_id",
        "recency",
        "match_ts",
        "participant_count",
        "decision",
        "own_uid",
    )


def pair_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's result and opposing team for each recent match."""
    return _pairs(spark, data_dir).selectExpr(
        "character_id",
        "match_id",
        "recency",
        "match_ts",
        "decision",
        "opponent_uid",
        "opponent_race",
        "opponent_rating",
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's recent win-loss record against each opposing team."""
    return records.head_to_head(_pairs(spark, data_dir)).selectExpr(
        "character_id",
        "opponent_uid",
        "opponent_race",
        "opponent_character_id",
        "name",
        "battle_tag",
        "pro_nickname",
        "match_rating",
        "faced",
        "wins",
        "losses",
        "last_match_ts",
    )


def recent_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's 30 most recent opposing teams."""
    return records.build_opponent_lists(_read_fetches(spark, data_dir)).selectExpr(
        "character_id",
        "opponent_uid",
        "met_order AS position",
        "opponent_race",
        "opponent_character_id",
        "faced",
        "wins",
        "losses",
        "last_match_ts",
    )


def main_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's most used team in their recent matches."""
    return records.main_team(records.recent_matches(_read_fetches(spark, data_dir)))


def rating_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Return the recent rating history of every team that appears on an opponent page."""
    fetches = _read_fetches(spark, data_dir)
    opponent_teams = records.build_opponent_lists(fetches).selectExpr(
        "opponent_uid AS legacy_uid"
    )
    main_teams = records.main_team(records.recent_matches(fetches)).selectExpr(
        "main_uid AS legacy_uid"
    )
    return ratings.rating_history(
        _read_histories(spark, data_dir),
        opponent_teams.unionByName(main_teams),
        as_of,
        days,
    )


def daily_last_rating(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return each team's closing rating for each day it played within the window."""
    return ratings.daily_last_rating(
        ratings.build_rating_series(_read_histories(spark, data_dir), as_of, days)
    )


def rating_delta(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each team's rating change over the last 30 and 90 days."""
    return ratings.rating_delta(_read_histories(spark, data_dir), as_of)


def opponent_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return each player's recent opponents with win-loss record, current rating and rating change."""
    report = _load_page(spark, data_dir, as_of, days).report()
    return report.selectExpr(
        "character_id",
        "opponent_uid",
        "position",
        "opponent_race",
        "name",
        "battle_tag",
        "pro_nickname",
        "faced",
        "wins",
        "losses",
        "wl",
        "mmr",
        "d30",
        "main_uid",
        "own_d30",
    )


def race_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return each player's recent win-loss record against each race."""
    return _load_page(spark, data_dir, as_of, days).cards()


def comparison_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    race: str | None = None,
    solo: str | None = None,
) -> DataFrame:
    """Return each player's rating chart data, optionally filtered to one race or one opposing team."""
    return _load_page(spark, data_dir, as_of, days).chart(race, solo)


def sort_opponents(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Rank each player's opponents within each race by name, rating (descending) and rating change (ascending)."""
    sort_orders = {
        "by_name": ("name", False),
        "by_mmr": ("mmr", True),
        "by_change": ("d30", False),
    }
    ranked = page.sort_opponents(
        _load_page(spark, data_dir, as_of, days).table(), sort_orders
    )
    return ranked.selectExpr(
        "character_id",
        "opponent_uid",
        "opponent_race",
        "name",
        "mmr",
        "d30",
        *sort_orders,
    )


def lookup_player_page(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, lookup.PageRequest] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Return the flattened opponent pages of the players selected by each named request."""
    tables = [read_table(spark, data_dir, table) for table in lookup.TABLES]
    pages = (
        lookup.flatten_page(lookup.lookup_opponent_page(request, *tables)).selectExpr(
            f"{quoted(name)} AS request", "*"
        )
        for name, request in requests.items()
    )
    return reduce(DataFrame.union, pages)


def opponent_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the ranked match graph."""
    return network.opponent_pools(_read_fetches(spark, data_dir))


def opponent_hops_to_pro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops through opponent lists from each player to the nearest pro."""
    return network.opponent_hops_to_pro(
        records.build_opponent_lists(_read_fetches(spark, data_dir))
    )
