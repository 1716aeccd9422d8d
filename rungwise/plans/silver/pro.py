"""Pro matches, pro ratings and the mapping from ladder characters to rated players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.domain import PRO_RACES
from rungwise.functions.labels import extract_trailing_id
from rungwise.functions.stats import finite_or_null
from rungwise.functions.syntax import is_in
from rungwise.functions.utc import parse_iso_date
from rungwise.operators.ranking import latest_per_key
from rungwise.operators.reshaping import unpivot_sides
from rungwise.sources import feeds
from rungwise.sources.decoding import RECORD_VERSION, records

# Only matches that satisfy this predicate are included in analyses.
HAS_KNOWN_RACES = f"{is_in('race_a', PRO_RACES)} AND {is_in('race_b', PRO_RACES)}"


def extract_match_observations(documents: DataFrame) -> DataFrame:
    """Return one row per fetched pro match record, with both sides and the version columns."""
    return records(documents, feeds.PRO_MATCHES).selectExpr(
        "record.id AS match_id",
        f"{parse_iso_date('record.date')} AS match_date",
        "record.period AS period_uri",
        "record.pla.id AS player_a",
        "record.plb.id AS player_b",
        "upper(record.rca) AS race_a",
        "upper(record.rcb) AS race_b",
        "record.sca AS score_a",
        "record.scb AS score_b",
        "record.offline",
        *RECORD_VERSION,
    )


def explode_match_sides(matches: DataFrame) -> DataFrame:
    """Unpivot matches with known races into one row per side. ``matches`` must have one row per match."""
    valid_matches = matches.filter(HAS_KNOWN_RACES).selectExpr(
        "*", f"{extract_trailing_id('period_uri')} AS period_id"
    )
    sides = unpivot_sides(
        valid_matches,
        shared=["match_id", "match_date", "period_uri", "offline", "period_id"],
        sides={
            "side": ("'a'", "'b'"),
            "player_id": ("player_a", "player_b"),
            "opponent_id": ("player_b", "player_a"),
            "race": ("race_a", "race_b"),
            "versus_race": ("race_b", "race_a"),
            "score": ("score_a", "score_b"),
            "opponent_score": ("score_b", "score_a"),
        },
    )
    return sides.selectExpr(
        "match_id",
        "side",
        "match_date",
        "period_uri",
        "player_id",
        "opponent_id",
        "race",
        "versus_race",
        "score",
        "opponent_score",
        "offline",
        "period_id",
        "score > opponent_score AS is_win",
    )


def fct_pro_match(documents: DataFrame) -> DataFrame:
    """Return the latest version of each pro match, with one row per side.

    The race filter runs after deduplication, so a correction to Random removes the match instead of
    falling back to an older version.
    """
    return explode_match_sides(
        latest_per_key(
            extract_match_observations(documents), ["match_id"], RECORD_VERSION
        )
    )


def fct_pro_rating(documents: DataFrame) -> DataFrame:
    """Return the latest rating per player and period, with its offsets against each of the three races."""
    rating_columns = ("rating", "rating_vt", "rating_vz", "rating_vp")
    ratings = records(documents, feeds.PRO_RATINGS).selectExpr(
        "params.period AS period_id",
        "record.player.id AS player_id",
        "record.player.tag AS player_tag",
        "upper(record.player.race) AS race",
        *(
            f"{finite_or_null(f'record.{column}')} AS {column}"
            for column in rating_columns
        ),
        "record.decay",
        *RECORD_VERSION,
    )
    return latest_per_key(ratings, ["period_id", "player_id"], RECORD_VERSION).drop(
        *RECORD_VERSION
    )


def with_rated_player(pros: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``rated_player_id`` using a case-insensitive left join of ``nickname`` to the player tag.

    Tags can be shared or reused, so the lookup is deduplicated to the latest player per tag to prevent
    join fan-out.
    """
    tag_lookup = (
        ratings.filter("period_id IS NOT NULL AND player_tag IS NOT NULL")
        .groupBy(F.lower("player_tag").alias("_tag"))
        .agg(F.expr("max(struct(period_id, player_id)).player_id AS rated_player_id"))
    )
    return pros.join(tag_lookup, F.expr("lower(nickname) <=> _tag"), "left").drop(
        "_tag"
    )


def dim_pro_player(characters: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the pro players on the ladder, each with a sample character and their ID in the pro ratings."""
    pros = (
        characters.filter("pro_id IS NOT NULL")
        .groupBy("pro_id", F.col("pro_nickname").alias("nickname"))
        .agg(F.min("character_id").alias("sample_character_id"))
    )
    return with_rated_player(pros, ratings)
