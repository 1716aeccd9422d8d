"""Fact tables for game-wide metrics: activity, tier thresholds, player base and official league sizes."""

from pyspark.sql import DataFrame

from rungwise.functions.labels import league_name
from rungwise.functions.syntax import array_of
from rungwise.functions.utc import hour_start, utc_date
from rungwise.operators.ranking import latest_per_key
from rungwise.sources import feeds
from rungwise.sources.decoding import RECORD_VERSION, decode, records

# Dimension name -> map field in the activity feed.
ACTIVITY_MAP_FIELDS = {
    "region": "regionGamesPlayed",
    "league": "leagueGamesPlayed",
    "race": "raceGamesPlayed",
    "race_teams": "raceTeamCount",
}
ACTIVITY_SERIES_KEY = ("season_bnet_id", "dimension", "dimension_value")
# Ordering columns for deduplicating observations within an hour. The row with the highest values is kept.
OBSERVATION_VERSION = ("snapshot_ts", "file_path")


def _entries(
    df: DataFrame, map_column: str, key_alias: str, value_alias: str
) -> DataFrame:
    """Explode ``map_column`` into one row per entry."""
    return df.selectExpr("*", f"explode({map_column}) AS ({key_alias}, {value_alias})")


def extract_activity_observations(documents: DataFrame) -> DataFrame:
    """Flatten the activity feed to one row per count, populating either ``team_count`` or ``games_played``."""
    dimensions = array_of(
        f"struct('{dimension}' AS dimension, counters.{field} AS counts)"
        for dimension, field in ACTIVITY_MAP_FIELDS.items()
    )
    count_maps = _entries(
        decode(documents, feeds.ACTIVITY), "payload", "season", "counters"
    ).selectExpr(
        "ingest_ts AS snapshot_ts",
        "file_path",
        "try_cast(season AS INT) AS season_bnet_id",
        f"inline({dimensions})",
    )
    return _entries(
        count_maps.filter("season_bnet_id IS NOT NULL"),
        "counts",
        "dimension_value",
        "count",
    ).selectExpr(
        "snapshot_ts",
        *ACTIVITY_SERIES_KEY,
        "if(dimension = 'race_teams', count, NULL) AS team_count",
        "if(dimension = 'race_teams', NULL, count) AS games_played",
        "file_path",
    )


def fct_activity_snapshot(documents: DataFrame) -> DataFrame:
    """Return the latest count per hour, season and dimension value (region, league or race)."""
    hourly_key = [hour_start("snapshot_ts"), *ACTIVITY_SERIES_KEY]
    return latest_per_key(
        extract_activity_observations(documents), hourly_key, OBSERVATION_VERSION
    ).drop("file_path")


def fct_tier_threshold_snapshot(documents: DataFrame) -> DataFrame:
    """Return the latest rating bounds per hour, season, region, league and tier.

    Deduplication uses the raw league and tier keys, so distinct unknown codes do not overwrite each other.
    """
    regions = _entries(
        decode(documents, feeds.TIER_THRESHOLDS), "payload", "region", "leagues"
    )
    leagues = _entries(regions, "leagues", "league_key", "tiers")
    observations = _entries(leagues, "tiers", "tier_key", "bounds").selectExpr(
        "ingest_ts AS snapshot_ts",
        "params.season AS season_bnet_id",
        "region",
        "league_key",
        "tier_key",
        "get(bounds, 0) AS mmr_min",
        "get(bounds, 1) AS mmr_max",
        "file_path",
    )
    hourly_key = [
        hour_start("snapshot_ts"),
        "season_bnet_id",
        "region",
        "league_key",
        "tier_key",
    ]
    return latest_per_key(observations, hourly_key, OBSERVATION_VERSION).selectExpr(
        "snapshot_ts",
        "season_bnet_id",
        "region",
        f"{league_name('try_cast(league_key AS INT)')} AS league",
        "try_cast(tier_key AS INT) AS tier",
        "mmr_min",
        "mmr_max",
    )


def fct_player_base(documents: DataFrame) -> DataFrame:
    """Return the latest player counts per day and season, in total and by activity level."""
    counts = records(documents, feeds.PLAYER_BASE).selectExpr(
        f"{utc_date('ingest_ts')} AS snapshot_date",
        "record.season AS season_bnet_id",
        "record.playerBase AS player_base",
        "record.playerCount AS player_count",
        *(
            f"record.{level}ActivityPlayerCount AS {level}_activity_cnt"
            for level in ("low", "medium", "high")
        ),
        *RECORD_VERSION,
    )
    return latest_per_key(
        counts, ["snapshot_date", "season_bnet_id"], RECORD_VERSION
    ).drop(*RECORD_VERSION)


def fct_league_composition(documents: DataFrame) -> DataFrame:
    """Return the official daily rating bounds, division count and member count per tier. Regions stay lowercase."""
    member_count = "aggregate(array_compact(record.division.member_count), 0L, (total, count) -> total + count)"
    tiers = records(documents, feeds.OFFICIAL_LEAGUE, "payload.tier").selectExpr(
        f"{utc_date('ingest_ts')} AS snapshot_date",
        "params.region",
        "params.seasonId AS season_id",
        "params.leagueId AS league_id",
        "record.id AS tier",
        "record.min_rating AS mmr_min",
        "record.max_rating AS mmr_max",
        "array_size(record.division) AS division_count",
        f"try_cast({member_count} AS INT) AS player_count",
        *RECORD_VERSION,
    )
    daily_key = ["snapshot_date", "region", "season_id", "league_id", "tier"]
    return latest_per_key(tiers, daily_key, RECORD_VERSION).drop(*RECORD_VERSION)
