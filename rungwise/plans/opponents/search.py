"""Player search by name or account tag."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.operators.ranking import latest_per_key, top_k_per_group


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the most recently fetched profile for each character."""
    return latest_per_key(profiles, ["character_id"], ["fetched_ts"]).drop("fetched_ts")


def search_characters(
    profiles: DataFrame, terms: Iterable[str], limit: int = 20
) -> DataFrame:
    """Return the highest-rated characters whose current name or account tag contains each term.

    Terms are trimmed of spaces and matched as case-insensitive literal substrings. Blank terms are ignored.
    All terms are evaluated in a single pass.
    """
    search_terms = sorted({term.strip(" ") for term in terms} - {""})
    hits = (
        get_latest_profiles(profiles)
        .selectExpr("*", "lower(name) AS _name", "lower(battle_tag) AS _tag")
        .withColumn("term", F.explode(F.lit(search_terms).cast("ARRAY<STRING>")))
        .filter("contains(_name, lower(term)) OR contains(_tag, lower(term))")
    )
    top_hits = top_k_per_group(
        hits,
        ["term"],
        ["rating_max DESC NULLS LAST", "character_id"],
        limit,
        "position",
    )
    return top_hits.selectExpr(
        "term",
        "position",
        "character_id",
        "name",
        "battle_tag",
        "region",
        "rating_max",
        "total_games_played",
    )
