"""Record-level data quality checks."""

from dataclasses import replace

from pyspark.sql import DataFrame

from rungwise.functions.json_text import replace_numeric_types
from rungwise.functions.labels import league_name, team_race
from rungwise.functions.syntax import array_of, struct_of
from rungwise.operators.sequences import detect_state_changes
from rungwise.plans.silver.pro import extract_match_observations
from rungwise.sources import feeds
from rungwise.sources.decoding import RECORD_VERSION, records

# Rule name -> failure condition, expressed over the raw ``record`` and its cast counterpart ``typed``.
TEAM_VALIDATION_RULES = {
    "no_id": "typed.id IS NULL",
    "unreadable_number": " OR ".join(
        f"(record.{field} IS NOT NULL AND typed.{field} IS NULL)"
        for field in ("rating", "wins", "losses")
    ),
    "unknown_league": f"{league_name('typed.leagueType')} IS NULL",
    "no_race": f"{team_race('typed.legacyUid')} IS NULL",
    "no_character": "get(typed.members, 0).character.id IS NULL",
}

# Pro match result columns tracked for corrections, grouped by change flag.
_RESULT_COLUMN_GROUPS = {
    "date": ["match_date"],
    "race": ["race_a", "race_b"],
    "score": ["score_a", "score_b"],
}


def find_team_record_problems(documents: DataFrame) -> DataFrame:
    """Return one row per team record and failed rule, with the record as JSON. Includes superseded records.

    The silver layer silently converts invalid values to null; this report shows the resulting data loss.
    """
    variant_feed = replace(
        feeds.TEAMS, payload=replace_numeric_types("VARIANT", feeds.TEAMS.payload)
    )
    failed_rules = array_of(
        f"if({condition}, '{name}', NULL)"
        for name, condition in TEAM_VALIDATION_RULES.items()
    )
    return (
        records(documents, variant_feed)
        .selectExpr(
            "*", f"explode(try_cast(array(record) AS {feeds.TEAMS.payload})) AS typed"
        )
        .selectExpr("*", f"explode({failed_rules}) AS problem")
        .filter("problem IS NOT NULL")
        .selectExpr(
            "file_path",
            "position + 1 AS position",
            "problem",
            "typed.id AS team_id",
            "to_json(record) AS record",
        )
        .distinct()
    )


def pro_match_corrections(documents: DataFrame) -> DataFrame:
    """Return one row per change between consecutive versions of a pro match, with flags for what changed."""
    observations = extract_match_observations(documents).filter("match_id IS NOT NULL")
    tracked_columns = [
        column for columns in _RESULT_COLUMN_GROUPS.values() for column in columns
    ]

    def build_struct(prefix: str, columns: list[str]) -> str:
        return struct_of(f"{prefix}.{column}" for column in columns)

    return detect_state_changes(
        observations, ["match_id"], RECORD_VERSION, tracked_columns
    ).selectExpr(
        "match_id",
        "int(change_no) AS correction_no",
        "ingest_ts AS corrected_ts",
        *(
            f"{build_struct('before', columns)} != {build_struct('after', columns)} AS {name}_changed"
            for name, columns in _RESULT_COLUMN_GROUPS.items()
        ),
    )
