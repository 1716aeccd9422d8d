"""Team snapshots and character dimensions built from the daily ladder feed."""

from pyspark.sql import DataFrame

from rungwise.functions.labels import league_name, team_race
from rungwise.functions.syntax import to_columns, over
from rungwise.functions.utc import parse_iso_timestamp, utc_date
from rungwise.operators.ranking import latest_per_key
from rungwise.operators.reshaping import with_counter_delta
from rungwise.sources import feeds
from rungwise.sources.decoding import RECORD_VERSION, records

SNAPSHOT_KEY = ("team_id", "snapshot_date")
# Lineage columns. Together with ``ingest_ts``, they form the record version.
SOURCE_COLUMNS = ("file_path", "position")
# A team's season-to-date game count.
TOTAL_GAMES = "try_add(wins, losses)"
# Matches snapshots with new games played and a known race.
IS_ACTIVE = "games_delta > 0 AND race IS NOT NULL"


def extract_team_observations(documents: DataFrame) -> DataFrame:
    """Return all team records with version columns. ``snapshot_date`` is the ingest date, even for past seasons."""
    first_member = "get(record.members, 0)"
    return records(documents, feeds.TEAMS).selectExpr(
        f"{utc_date('ingest_ts')} AS snapshot_date",
        "ingest_ts",
        "params.season AS season_bnet_id",
        "record.id AS team_id",
        "record.legacyUid AS legacy_uid",
        "record.region",
        f"{league_name('record.leagueType')} AS league",
        "record.tierType AS tier",
        "record.divisionId AS division_id",
        "record.rating",
        "record.wins",
        "record.losses",
        f"{first_member}.character.id AS character_id",
        f"{first_member}.character.name AS character_name",
        f"{first_member}.proId AS pro_id",
        f"{first_member}.proNickname AS pro_nickname",
        f"{team_race('record.legacyUid')} AS race",
        f"{parse_iso_timestamp('record.lastPlayed')} AS last_played",
        "record.globalRank AS global_rank",
        "record.regionRank AS region_rank",
        *SOURCE_COLUMNS,
    )


def with_games_delta(snapshots: DataFrame) -> DataFrame:
    """Add the number of games played since the team's previous snapshot, handling date gaps and counter resets."""
    return with_counter_delta(
        snapshots, ["team_id"], "snapshot_date", TOTAL_GAMES, "games_delta"
    )


def build_versioned_snapshots(documents: DataFrame) -> DataFrame:
    """Build the snapshot table, keeping the version columns needed for incremental merges."""
    return with_games_delta(
        latest_per_key(
            extract_team_observations(documents), SNAPSHOT_KEY, RECORD_VERSION
        )
    )


def fct_ladder_team_snapshot(documents: DataFrame) -> DataFrame:
    """Return the latest record per team and day, with the games played since the previous snapshot."""
    return build_versioned_snapshots(documents).drop(*SOURCE_COLUMNS)


def dim_character(snapshots: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each character's latest name and pro identity, with its first and last seen dates.

    ``extra_aggs`` maps output column names to additional aggregate expressions computed in the same pass.
    """
    characters = snapshots.groupBy("character_id").agg(
        *to_columns(
            "min(region) AS region",
            "max(struct(snapshot_date, team_id, character_name, pro_id, pro_nickname)) AS newest",
            "min(snapshot_date) AS first_seen",
            *(f"{agg_expr} AS {name}" for name, agg_expr in extra_aggs.items()),
        )
    )
    return characters.selectExpr(
        "character_id",
        "region",
        "newest.character_name AS name",
        "newest.pro_id",
        "newest.pro_nickname",
        "first_seen",
        "newest.snapshot_date AS last_seen",
        *extra_aggs,
    )


def character_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each character's name and pro identity.

    Each day's state comes from the character's highest ``team_id``. Versions cover ``[valid_from, valid_to)``,
    including days without a snapshot. Rows are aggregated to one per character and day before windowing.
    """
    character_window = over(["character_id"], ["snapshot_date"])
    state_struct = "struct(character_name AS name, pro_id, pro_nickname)"
    return (
        snapshots.filter("character_id IS NOT NULL")
        .groupBy("character_id", "snapshot_date")
        .agg(
            *to_columns(f"max(struct(team_id, {state_struct} AS state)).state AS state")
        )
        .selectExpr(
            "*", f"NOT (state <=> lag(state) {character_window}) AS has_changed"
        )
        .selectExpr("*", f"int(count_if(has_changed) {character_window}) AS version_no")
        .groupBy("character_id", "version_no", "state")
        .agg(
            *to_columns(
                "min(snapshot_date) AS valid_from", "max(snapshot_date) AS last_seen"
            )
        )
        .selectExpr(
            "character_id",
            "version_no",
            "state.*",
            "valid_from",
            f"lead(valid_from) {over(['character_id'], ['version_no'])} AS valid_to",
            "last_seen",
        )
    )
