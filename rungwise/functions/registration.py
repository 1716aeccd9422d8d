"""Register the label and statistics helpers as Spark SQL functions."""

from pyspark.sql import SparkSession

from rungwise.functions import labels, stats

# Maps each function signature to its SQL body.
SQL_FUNCTIONS = {
    "league_name(code INT) RETURNS STRING": labels.league_name("code"),
    "race_name(label STRING) RETURNS STRING": labels.race_name("label"),
    "team_race(uid STRING) RETURNS STRING": labels.team_race("uid"),
    "wilson_low(won BIGINT, played BIGINT) RETURNS DOUBLE": stats.wilson_low(
        "won", "played"
    ),
    "wilson_high(won BIGINT, played BIGINT) RETURNS DOUBLE": stats.wilson_high(
        "won", "played"
    ),
    "prop_diff_significant(won_a BIGINT, played_a BIGINT, won_b BIGINT, played_b BIGINT) RETURNS BOOLEAN": (
        stats.prop_diff_significant("won_a", "played_a", "won_b", "played_b")
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the functions for this session. Spark inlines their bodies into the calling query."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
