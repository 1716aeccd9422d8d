"""Ladder matches deduplicated to their latest fetch, with projections for different analyses.

Columns are projected from the nested row before deduplication, so only a few flat columns are shuffled.
Filters are applied after deduplication, so only the latest version determines whether a match qualifies.
"""

from pyspark.sql import DataFrame

from rungwise.domain import MAIN_MATCHUPS
from rungwise.functions.labels import matchup, team_race
from rungwise.functions.syntax import is_in
from rungwise.operators.ranking import latest_per_key
from rungwise.operators.reshaping import unpivot_sides

# Ordering columns for deduplication: the fetch that sorts highest is the latest version of a match.
FETCH_VERSION = ("fetched_ts", "requested_character_id")
IS_RANKED = "match_type = '_1V1'"
_IS_RANKED_PAIR = f"{IS_RANKED} AND array_size(participants.decision) = 2"


def get_latest_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    """Select ``match_id`` and the given expressions from the latest fetch of each match."""
    projected = fetches.selectExpr("match_id", *FETCH_VERSION, *columns)
    return latest_per_key(projected, ["match_id"], FETCH_VERSION).drop(*FETCH_VERSION)


def _participant_columns(field: str, prefix: str) -> list[str]:
    return [
        f"get(participants.{field}, 0) AS {prefix}_a",
        f"get(participants.{field}, 1) AS {prefix}_b",
    ]


def flatten_fetches(fetches: DataFrame) -> DataFrame:
    """Flatten each fetch into one row. ``is_meeting`` flags ranked matches between two distinct known characters."""
    return fetches.selectExpr(
        "match_id",
        *FETCH_VERSION,
        "match_ts",
        *_participant_columns("character_id", "character"),
        *_participant_columns("decision", "decision"),
        f"({_IS_RANKED_PAIR} AND character_a != character_b) IS TRUE AS is_meeting",
    )


def get_ranked_matches(fetches: DataFrame) -> DataFrame:
    """Return one row per ranked match between two distinct known characters."""
    return latest_per_key(flatten_fetches(fetches), ["match_id"], FETCH_VERSION).filter(
        "is_meeting"
    )


def get_duels(fetches: DataFrame) -> DataFrame:
    """Return decided matches in the three main matchups, from the perspective of the matchup's first race.

    ``rating_lead`` is that side's rating minus the opponent's, or null if either is missing.
    """
    matches = get_latest_fetches(
        fetches,
        "match_ts",
        f"{_IS_RANKED_PAIR} AND sort_array(participants.decision) = array('LOSS', 'WIN') AS is_decided",
        "get(participants.decision, 0) = 'WIN' AS a_won",
        f"{team_race('get(participants.team.legacy_uid, 0)')} AS race_a",
        f"{team_race('get(participants.team.legacy_uid, 1)')} AS race_b",
        "bigint(get(participants.team.rating, 0)) - get(participants.team.rating, 1) AS a_lead",
    )
    sides = unpivot_sides(
        matches.filter("is_decided"),
        shared=["match_id", "match_ts"],
        sides={
            "matchup": (matchup("race_a", "race_b"), matchup("race_b", "race_a")),
            "won": ("a_won", "NOT a_won"),
            "rating_lead": ("a_lead", "-a_lead"),
        },
    )
    return sides.filter(is_in("matchup", MAIN_MATCHUPS))
