"""Each player's recent matches and head-to-head records against the opponents in them.

The first step produces a bounded number of rows per player, partitioned by player. Later steps group
within a player and need no further shuffle. The steps return more columns than most callers use;
Spark prunes the unused ones, including nested fields at the file scan.
"""

from pyspark.sql import DataFrame

from rungwise.functions.labels import team_race, strip_discriminator
from rungwise.functions.syntax import to_columns, over
from rungwise.operators.ranking import top_k_per_group
from rungwise.plans.opponents.fetches import IS_RANKED, get_latest_fetches

RECENT_MATCH_LIMIT = 100
RECENT_OPPONENT_LIMIT = 30


def recent_matches(fetches: DataFrame, limit: int = RECENT_MATCH_LIMIT) -> DataFrame:
    """Return each character's most recent ranked matches with the opposing team, numbered by ``recency``."""
    ranked_matches = get_latest_fetches(
        fetches,
        "match_ts",
        f"{IS_RANKED} AS is_ranked",
        "participants.character_id AS characters",
        "participants.decision AS decisions",
        "participants.team.legacy_uid AS uids",
        "participants.team.rating AS ratings",
        "participants.team.members AS rosters",
    ).filter("is_ranked")
    participants = ranked_matches.selectExpr(
        "*", "posexplode(characters) AS (seat, character_id)"
    )
    player_matches = participants.filter(
        "array_position(characters, character_id) = seat + 1"
    ).selectExpr(
        "character_id",
        "match_id",
        "match_ts",
        "array_size(characters) AS participant_count",
        "decisions[seat] AS decision",
        "uids[seat] AS own_uid",
        "participant_count = 2 AND NOT (get(characters, 1 - seat) <=> character_id) AS has_opponent",
        "get(uids, 1 - seat) AS opponent_uid",
        "get(ratings, 1 - seat) AS opponent_rating",
        "get(get(rosters, 1 - seat), 0) AS opponent",
    )
    newest_first = ["match_ts DESC NULLS LAST", "match_id DESC"]
    return top_k_per_group(
        player_matches, ["character_id"], newest_first, limit, "recency"
    )


def pair_opponents(matches: DataFrame) -> DataFrame:
    """Keep recent matches against a single opponent of known race. Older matches do not replace the dropped rows."""
    with_race = matches.selectExpr("*", f"{team_race('opponent_uid')} AS opponent_race")
    return with_race.filter("has_opponent AND opponent_race IS NOT NULL")


def head_to_head(pairs: DataFrame) -> DataFrame:
    """Return each player's record against each opposing team, with team attributes from their latest match."""
    latest_attributes = {
        "opponent_character_id": "opponent.character_id",
        "name": strip_discriminator("if(opponent.name != '', opponent.name, '?')"),
        "battle_tag": "coalesce(opponent.battle_tag, '')",
        "pro_nickname": "opponent.pro_nickname",
        "match_rating": "opponent_rating",
        "last_match_ts": "match_ts",
    }
    pair_window = over(["character_id", "opponent_uid"])
    with_counts = pairs.selectExpr(
        "*",
        f"count(*) {pair_window} AS faced",
        f"count_if(decision = 'WIN') {pair_window} AS wins",
        f"count_if(decision = 'LOSS') {pair_window} AS losses",
        f"min(recency) {pair_window} AS last_recency",
    )
    latest = with_counts.filter("recency = last_recency").selectExpr(
        "*", *(f"{expr} AS {column}" for column, expr in latest_attributes.items())
    )
    return latest.drop(
        "match_id",
        "match_ts",
        "participant_count",
        "decision",
        "own_uid",
        "has_opponent",
        "opponent_rating",
        "opponent",
        "recency",
    )


def recent_opponents(
    records: DataFrame, limit: int = RECENT_OPPONENT_LIMIT
) -> DataFrame:
    """Return the head-to-head records for each player's most recent opposing teams, numbered by ``met_order``."""
    return top_k_per_group(
        records, ["character_id"], ["last_recency"], limit, "met_order"
    )


def with_main_uid(matches: DataFrame) -> DataFrame:
    """Add ``main_uid``, the player's most used team, to each recent match. Ties go to the most recently used team."""
    with_counts = matches.selectExpr(
        "*", f"count(own_uid) {over(['character_id', 'own_uid'])} AS _uses"
    )
    usage_window = over(["character_id"], ["_uses DESC", "recency"])
    return with_counts.selectExpr(
        *matches.columns, f"first(own_uid) {usage_window} AS main_uid"
    )


def main_team(matches: DataFrame) -> DataFrame:
    """Return each player's most used team, its match count, and the number of distinct teams they used."""
    return (
        with_main_uid(matches.filter("own_uid IS NOT NULL"))
        .groupBy("character_id", "main_uid")
        .agg(
            *to_columns(
                "count_if(own_uid = main_uid) AS matches",
                "count(DISTINCT own_uid) AS teams_used",
            )
        )
    )


def build_opponent_lists(
    fetches: DataFrame,
    match_limit: int = RECENT_MATCH_LIMIT,
    opponent_limit: int = RECENT_OPPONENT_LIMIT,
) -> DataFrame:
    """Build each player's list of recent opponents, with head-to-head records and the player's ``main_uid``."""
    matches = with_main_uid(recent_matches(fetches, match_limit))
    return recent_opponents(head_to_head(pair_opponents(matches)), opponent_limit)
