"""Entity resolution that links anonymous high-rated characters to pro players.

Characters and pros are described by *signals*: rows with a ``kind``, a ``token`` and a ``weight``. A token votes for
a pro in proportion to that pro's share of its weight across all pros, minus a chance baseline. Opponents or name
n-grams common to many pros therefore contribute nothing, and generate no candidate pairs in the join. Votes are then
adjusted for race and rating. The weights are hand-tuned; the tests evaluate them against links recorded later.
"""

import unicodedata
from functools import reduce

from pyspark.sql import DataFrame

from rungwise.functions.labels import strip_discriminator
from rungwise.functions.syntax import to_columns
from rungwise.operators.joins import null_safe_join
from rungwise.operators.ranking import top_k_per_group
from rungwise.operators.reshaping import unpivot_sides, with_group_totals
from rungwise.plans.opponents.fetches import IS_RANKED, get_latest_fetches
from rungwise.plans.silver.ladder import dim_character
from rungwise.plans.silver.pro import with_rated_player
from rungwise.sources.scratch import materialize

# Score for a signal that matches exactly one pro. Only a character's strongest signal of each kind counts.
IDENTITY_WEIGHTS = {
    "former_link": 8.0,
    "shown_nickname": 8.0,
    "account": 8.0,
    "name": 4.0,
}
# Score when all of a character's signals of one kind match the same single pro.
BEHAVIOR_WEIGHTS = {"practice": 12.0, "opponents": 8.0}
# Smooth behavioral signals with this many uninformative games, so that a single game is not enough evidence.
_GAMES_DISCOUNT = 3
# A pro's share of a token's weight must exceed this baseline to receive any vote.
_BASELINE_SHARE = 0.1
# Added when the pro plays the character's main race, and subtracted on a mismatch.
_RACE_WEIGHT = 0.75
# Peak rating difference that reduces the score by one point.
_RATING_PER_POINT = 400
# Minimum score for a pro to be suggested.
_LIKELY_SCORE_THRESHOLD = 3.5
_NAME_NGRAM_LENGTH = 7
_CHARACTER_COLUMNS = ("character_id", "name", "region", "race", "peak_rating")

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def _normalize_name(name_expr: str) -> str:
    return f"nullif(lower(trim({strip_discriminator(name_expr)})), '')"


def _last_non_null(column: str, by: str) -> str:
    """Return an aggregate expression for the last non-null value of ``column`` when ordered by ``by``."""
    return f"max(if({column} IS NULL, NULL, struct({by}, {column}))).{column}"


def _select_signals(
    df: DataFrame, id_col: str, kind: str, token_expr: str
) -> DataFrame:
    return df.selectExpr(id_col, f"'{kind}' AS kind", f"{token_expr} AS token").dropna()


def _extract_name_signals(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Extract n-grams from names after stripping accents and digits.

    Names shorter than the n-gram length are kept whole. Barcode names such as IlIlI are skipped.
    """
    normalized_name = f"translate({_normalize_name(name_col)}, '{_ACCENTED}0123456789', '{_UNACCENTED}')"
    names = df.selectExpr(id_col, f"{normalized_name} AS plain").filter(
        "plain RLIKE '[^il]'"
    )
    ngram_pattern = f"(?=(.{{{_NAME_NGRAM_LENGTH}}}|^.+))"
    return _select_signals(
        names, id_col, "name", f"explode(regexp_extract_all(plain, '{ngram_pattern}'))"
    )


def _build_character_features(snapshots: DataFrame) -> DataFrame:
    """Build the character dimension with main race, peak rating and latest pro link, even if since removed."""
    return dim_character(
        snapshots.filter("character_id IS NOT NULL"),
        race=_last_non_null("race", by="rating"),
        peak_rating="max(rating)",
        last_link=_last_non_null("pro_id", by="snapshot_date"),
    )


def _extract_character_signals(
    characters: DataFrame, profiles: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Extract weighted signals for the given characters, treating historical names and tags like current ones."""
    id_col = "character_id"
    members = fetches.selectExpr(
        "explode(participants.team.members) AS roster"
    ).selectExpr("inline(roster)")
    games = get_latest_fetches(
        fetches, "match_type", "participants.character_id AS seats"
    ).filter("size(seats) = 2")
    sides = unpivot_sides(
        games,
        ["match_type"],
        {id_col: ("seats[0]", "seats[1]"), "other": ("seats[1]", "seats[0]")},
    )
    # Resolve partners to pro IDs, since players practice with the same people on any of their characters.
    pro_lookup = characters.selectExpr(f"{id_col} AS other", "pro_id")
    partners = sides.filter("match_type = 'CUSTOM'").join(pro_lookup, "other", "left")
    signal_dfs = [
        _select_signals(characters, id_col, "former_link", "string(last_link)"),
        _select_signals(
            members, id_col, "shown_nickname", _normalize_name("pro_nickname")
        ),
        _select_signals(profiles, id_col, "account", "nullif(battle_tag, '')"),
        _extract_name_signals(characters, id_col, "name"),
        _extract_name_signals(
            profiles.selectExpr(id_col, "explode(array(name, battle_tag)) AS name"),
            id_col,
            "name",
        ),
        _select_signals(sides.filter(IS_RANKED), id_col, "opponents", "string(other)"),
        _select_signals(
            partners, id_col, "practice", "coalesce('pro ' || pro_id, string(other))"
        ),
    ]
    signal_counts = (
        reduce(DataFrame.union, signal_dfs)
        .groupBy(id_col, "kind", "token")
        .agg(*to_columns("count(*) AS weight"))
    )
    return signal_counts.join(characters.select(id_col, "pro_id"), id_col)


def _build_pro_features(characters: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each pro's nickname, peak rating, ladder races and latest tournament race."""
    pros = (
        characters.filter("pro_id IS NOT NULL")
        .groupBy("pro_id")
        .agg(
            *to_columns(
                f"{_last_non_null('pro_nickname', by='last_seen')} AS nickname",
                "collect_set(substring(race, 1, 1)) AS ladder_races",
                "max(peak_rating) AS pro_peak",
            )
        )
    )
    tournament_races = (
        ratings.filter("player_id IS NOT NULL")
        .groupBy(*to_columns("player_id AS rated_player_id"))
        .agg(*to_columns("max_by(race, period_id) AS tournament_race"))
    )
    return null_safe_join(
        with_rated_player(pros, ratings), tournament_races, ["rated_player_id"], "left"
    )


def _extract_pro_signals(signals: DataFrame, pros: DataFrame) -> DataFrame:
    """Union the signals of each pro's linked characters with those derived from the pro's nickname."""
    nicknames = _select_signals(
        pros, "pro_id", "shown_nickname", _normalize_name("nickname")
    )
    nickname_signals = nicknames.union(
        _extract_name_signals(pros, "pro_id", "nickname")
    ).selectExpr("*", "1L AS weight")
    return (
        signals.filter("pro_id IS NOT NULL")
        .drop("character_id")
        .unionByName(nickname_signals)
    )


def _filter_unlinked_characters(characters: DataFrame, pros: DataFrame) -> DataFrame:
    """Return characters that have no pro link and whose normalized name matches no pro's nickname."""
    unlinked = characters.filter("pro_id IS NULL").selectExpr(
        *_CHARACTER_COLUMNS,
        f"{_normalize_name('coalesce(pro_nickname, name)')} AS plain",
    )
    return unlinked.join(
        pros.selectExpr(f"{_normalize_name('nickname')} AS plain"), "plain", "left_anti"
    )


def _aggregate_votes(signals: DataFrame, pro_signals: DataFrame) -> DataFrame:
    """Sum ``votes`` and list the contributing signal kinds for each matched pair of unlinked character and pro."""
    token_keys = ["kind", "token"]
    pro_weights = pro_signals.groupBy(*token_keys, "pro_id").agg(
        *to_columns("sum(weight) AS weight")
    )
    token_scores = with_group_totals(
        pro_weights, token_keys, ["sum(weight) AS total"]
    ).selectExpr(
        *token_keys,
        "pro_id",
        f"(weight / total - {_BASELINE_SHARE}) / {1 - _BASELINE_SHARE} AS certainty",
    )
    identity_weight, behavior_weight = (
        f"""map({", ".join(f"'{kind}', {weight}D" for kind, weight in weights.items())})[kind]"""
        for weights in (IDENTITY_WEIGHTS, BEHAVIOR_WEIGHTS)
    )
    weighted_signals = with_group_totals(
        signals,
        ["character_id", "kind"],
        [f"sum(weight) + {_GAMES_DISCOUNT} AS kind_weight"],
    )
    return (
        null_safe_join(
            weighted_signals, token_scores.filter("certainty > 0"), token_keys
        )
        .groupBy("character_id", "pro_id", "kind")
        .agg(
            *to_columns(
                f"coalesce({identity_weight} * max(certainty), {behavior_weight} * sum(certainty * weight / kind_weight)) AS votes"
            )
        )
        .groupBy("character_id", "pro_id")
        .agg(
            *to_columns(
                "sum(votes) AS votes",
                "array_join(sort_array(collect_list(kind)), ', ') AS evidence",
            )
        )
    )


def link_unlabelled_pro_accounts(
    snapshots: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame,
    fetches: DataFrame,
    min_rating: int = 4500,
) -> DataFrame:
    """Suggest the most likely pro for each unlinked character with a peak rating of at least ``min_rating``.

    Returns one row per character. ``evidence`` lists the signal kinds behind ``score``. If no pro reaches the score
    threshold, ``is_likely`` is false and the pro columns are null. A pro is excluded if any of their linked
    characters has played a ranked match against the character.
    """
    eligible_characters = _build_character_features(snapshots).filter(
        f"pro_id IS NOT NULL OR peak_rating >= {min_rating}"
    )
    characters = materialize(eligible_characters, "characters")
    signals = materialize(
        _extract_character_signals(characters, profiles, fetches), "clues"
    )
    pros = materialize(_build_pro_features(characters, ratings), "pros")
    pro_signals = _extract_pro_signals(signals, pros)
    opponent_pairs = pro_signals.filter("kind = 'opponents'").selectExpr(
        "try_cast(token AS BIGINT) AS character_id", "pro_id"
    )

    plays_race = "array_contains(array_compact(array_append(ladder_races, tournament_race)), substring(race, 1, 1))"
    race_score = f"CASE {plays_race} WHEN true THEN {_RACE_WEIGHT}D WHEN false THEN {-_RACE_WEIGHT}D ELSE 0 END"
    rating_penalty = (
        f"coalesce(abs(double(peak_rating) - pro_peak) / {_RATING_PER_POINT}, 0)"
    )
    candidates = _filter_unlinked_characters(characters, pros)
    scored_pairs = (
        _aggregate_votes(signals.filter("pro_id IS NULL").drop("pro_id"), pro_signals)
        .join(opponent_pairs, ["character_id", "pro_id"], "left_anti")
        .join(pros, "pro_id")
        .join(candidates, "character_id")
        .selectExpr("*", f"round(votes + {race_score} - {rating_penalty}, 6) AS score")
        .filter(f"score >= {_LIKELY_SCORE_THRESHOLD}")
    )
    link_cols = ["pro_id", "nickname", "rated_player_id", "score"]
    best_links = top_k_per_group(
        scored_pairs, ["character_id"], ["score DESC", "pro_id"], 1, "choice"
    )
    return candidates.join(
        best_links.select("character_id", *link_cols, "evidence"),
        "character_id",
        "left",
    ).selectExpr(
        *_CHARACTER_COLUMNS, *link_cols, "pro_id IS NOT NULL AS is_likely", "evidence"
    )
