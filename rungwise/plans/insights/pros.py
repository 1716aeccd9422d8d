"""Match selections, leaderboards, head-to-head records and profiles for pro players."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.functions.syntax import to_columns, over
from rungwise.operators.joins import null_safe_join
from rungwise.plans.silver.ladder import dim_character
from rungwise.plans.silver.pro import with_rated_player

# Results can arrive late or be corrected for a few days after a match, so daily windows overlap.
LOOKBACK_DAYS = 3


def select_matches(
    pro_matches: DataFrame,
    as_of: date,
    since: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return side ``a`` of each match on or after ``since``, which defaults to the start of the lookback window."""
    start_date = since or as_of - timedelta(days=lookback_days)
    return pro_matches.filter(
        f"side = 'a' AND match_date >= DATE '{start_date:%Y-%m-%d}'"
    ).selectExpr(
        "match_id", "match_date", "player_id", "opponent_id", "score", "opponent_score"
    )


def top_rated_pros(ratings: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the highest-rated players in the latest rating period.

    Sorting by period first finds both the latest period and its top players in one distributed top-k, so
    the window functions process at most ``limit`` rows.
    """
    top_ratings = (
        ratings.selectExpr(
            "*", "rating IS NOT NULL AND player_id IS NOT NULL AS is_ranked"
        )
        .orderBy(
            F.desc("period_id"), F.desc("is_ranked"), F.desc("rating"), "player_id"
        )
        .limit(limit)
        .selectExpr("*", f"period_id = max(period_id) {over()} AS is_latest")
    )
    position = f"row_number() {over(order=['rating DESC', 'player_id'])} AS position"
    return top_ratings.filter("is_latest AND is_ranked").selectExpr(
        position, "period_id", "player_id", "player_tag", "race", "rating"
    )


def pro_head_to_head(pro_matches: DataFrame) -> DataFrame:
    """Aggregate each player's all-time match and map record against each opponent."""
    has_result_filter = "FILTER (WHERE is_win IS NOT NULL)"
    return (
        pro_matches.filter("player_id != opponent_id")
        .groupBy("player_id", "opponent_id")
        .agg(
            *to_columns(
                "count(*) AS faced",
                "count_if(score > opponent_score) AS wins",
                "count_if(score < opponent_score) AS losses",
                "count_if(score = opponent_score) AS draws",
                f"coalesce(sum(score) {has_result_filter}, 0) AS maps_won",
                f"coalesce(sum(opponent_score) {has_result_filter}, 0) AS maps_lost",
                "max(match_date) AS last_match_date",
            )
        )
    )


def pro_player_profile(
    snapshots: DataFrame, ratings: DataFrame, pro_matches: DataFrame
) -> DataFrame:
    """Build a profile per pro with character count, peak ladder rating, latest pro rating and match record.

    Ratings and matches are aggregated to one row per player before the join.
    """
    pros = (
        dim_character(snapshots, peak_rating="max(rating)")
        .filter("pro_id IS NOT NULL")
        .groupBy(*to_columns("pro_id", "pro_nickname AS nickname"))
        .agg(
            *to_columns(
                "count(*) AS characters",
                "max(peak_rating) FILTER (WHERE character_id IS NOT NULL) AS peak_ladder_rating",
            )
        )
    )
    player_key = F.col("player_id").alias("rated_player_id")
    latest_ratings = (
        ratings.dropna(subset=["period_id", "player_id"])
        .groupBy(player_key)
        .agg(*to_columns("max_by(rating, period_id) AS pro_rating"))
    )
    match_stats = (
        pro_matches.filter("player_id IS NOT NULL")
        .groupBy(player_key)
        .agg(
            *to_columns(
                "count(*) AS matches",
                "count_if(is_win) AS wins",
                "max(match_date) AS last_match_date",
            )
        )
    )
    profiles = with_rated_player(pros, ratings)
    for player_stats in (latest_ratings, match_stats):
        profiles = null_safe_join(profiles, player_stats, ["rated_player_id"], "left")
    return profiles.selectExpr(
        "pro_id",
        "nickname",
        "rated_player_id",
        "characters",
        "peak_ladder_rating",
        "pro_rating",
        "coalesce(matches, 0) AS matches",
        "coalesce(wins, 0) AS wins",
        "last_match_date",
    )
