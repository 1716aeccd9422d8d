"""Build opponent pages for selected players without computing them for all players."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rungwise.operators.joins import null_safe_join
from rungwise.plans.opponents.page import OpponentPage, validate_window_days
from rungwise.plans.opponents.ratings import build_rating_series
from rungwise.plans.opponents.records import build_opponent_lists
from rungwise.plans.opponents.search import search_characters
from rungwise.sources.scratch import materialize

# Archive tables required by lookup_opponent_page, in argument order.
TABLES = ("ladder_characters", "ladder_matches", "rating_histories")


@dataclass(frozen=True)
class PageRequest:
    """A request for ``character_ids`` and search results for ``term``, with ``days`` of ratings before ``as_of``."""

    as_of: datetime
    days: int = 30
    character_ids: Sequence[int] = ()
    term: str | None = None


def _resolve_character_ids(request: PageRequest, profiles: DataFrame) -> list[int]:
    """Combine the requested IDs with the search results. A search collects at most 20 rows."""
    hits = (
        search_characters(profiles, [request.term]).select("character_id").collect()
        if request.term
        else []
    )
    return sorted(
        {*map(int, request.character_ids), *(hit.character_id for hit in hits)}
    )


def lookup_opponent_page(
    request: PageRequest, profiles: DataFrame, fetches: DataFrame, histories: DataFrame
) -> OpponentPage:
    """Build the opponent page for the requested characters. Its table, cards and chart share materialized inputs.

    A match is kept if *any* of its fetches includes one of them, since a later fetch may correct the participants.
    """
    validate_window_days(request.days)
    ids_expr = f"CAST(array({', '.join(map(str, _resolve_character_ids(request, profiles)))}) AS ARRAY<BIGINT>)"
    match_ids = (
        fetches.filter(f"arrays_overlap(participants.character_id, {ids_expr})")
        .select("match_id")
        .distinct()
    )
    # Materialize the IDs so Spark knows they are small enough to broadcast and avoids shuffling all fetches.
    matching_fetches = fetches.join(
        materialize(match_ids, "chosen-matches"), "match_id", "left_semi"
    )
    opponents = materialize(
        build_opponent_lists(matching_fetches).filter(
            f"array_contains({ids_expr}, character_id)"
        ),
        "chosen-opponents",
    )
    teams = opponents.selectExpr("explode(array(opponent_uid, main_uid)) AS legacy_uid")
    rating_series = build_rating_series(
        histories.join(teams, "legacy_uid", "left_semi"), request.as_of, request.days
    )
    return OpponentPage(opponents, materialize(rating_series, "chosen-lines"))


def flatten_page(page: OpponentPage) -> DataFrame:
    """Denormalize a page into one table: each opponent with its race card and its number of chart points."""
    cards = page.cards().selectExpr(
        "character_id",
        "opponent_race",
        "wins AS race_wins",
        "losses AS race_losses",
        "median_d30",
    )
    point_counts = page.lines.filter("size(line) > 1").selectExpr(
        "legacy_uid AS opponent_uid", "size(line) AS points"
    )
    joined = null_safe_join(
        page.report().join(cards, ["character_id", "opponent_race"]),
        point_counts,
        ["opponent_uid"],
        "left",
    )
    return joined.selectExpr(
        "character_id",
        "opponent_uid",
        "position",
        "opponent_race",
        "name",
        "faced",
        "wins",
        "losses",
        "mmr",
        "d30 AS rating_change",
        "main_uid",
        "own_d30 AS own_change",
        "race_wins",
        "race_losses",
        "median_d30 AS race_median_change",
        "coalesce(points, 0) AS points",
    )
