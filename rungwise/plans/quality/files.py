"""File-level data quality checks on raw deliveries from any combination of feeds."""

from pyspark.sql import DataFrame

from rungwise.functions.json_text import is_broken
from rungwise.functions.syntax import with_pushdown_barrier, to_columns, is_in, over
from rungwise.functions.utc import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from rungwise.sources.feeds import ALL_FEEDS

# Hour (UTC) of the daily refresh. Files that arrive later are not included in that day's refresh.
REFRESH_HOUR = 4


def rejected_documents(deliveries: DataFrame) -> DataFrame:
    """Return the distinct files with an unusable payload, including the payload and first matching ``reason``.

    The reasons are ``missing``, ``invalid_json``, ``wrong_type`` and ``empty``. Validation runs before
    deduplication, so only rejected files are shuffled.
    """
    expects_array = is_in(
        "endpoint", [feed.endpoint for feed in ALL_FEEDS if feed.is_array]
    )
    trimmed_payload = r"ltrim(' \t\r\n', payload)"
    # ltrim stops at the first non-matching character, so nearly all files short-circuit before the full translate.
    is_empty = r"ltrim(' \t\r\n[]{}', payload) = '' AND length(translate(payload, ' \t\r\n', '')) = 2"
    reason_expr = f"""CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN {is_broken("payload")} THEN 'invalid_json'
        WHEN startswith({trimmed_payload}, 'null') THEN 'missing'
        WHEN NOT startswith({trimmed_payload}, if({expects_array}, '[', '{{')) THEN 'wrong_type'
        WHEN {is_empty} THEN 'empty'
    END"""
    validated = deliveries.selectExpr(
        "file_path",
        "source",
        "endpoint",
        "ingest_ts",
        f"{with_pushdown_barrier(reason_expr)} AS reason",
        "payload",
    )
    return validated.filter("reason IS NOT NULL").distinct()


def feed_coverage(deliveries: DataFrame, refresh_hour: int = REFRESH_HOUR) -> DataFrame:
    """Count total and late files per feed and day, filling gaps between each feed's first and last ingest date."""
    deadline = (
        f"(unix_date(day) + 1L) * {SECONDS_PER_DAY} + {refresh_hour * SECONDS_PER_HOUR}"
    )
    feed_keys = ["source", "endpoint"]
    daily_counts = (
        deliveries.selectExpr(
            *feed_keys,
            "file_path",
            f"{utc_date('ingest_ts')} AS day",
            f"arrived_ts > timestamp_seconds({deadline}) AS is_late",
        )
        .distinct()
        .groupBy(*feed_keys, "day")
        .agg(*to_columns("count(*) AS files", "count_if(is_late) AS late_files"))
    )
    # Fill date gaps by exploding each row up to the next day with files, which avoids a calendar table join.
    return (
        daily_counts.selectExpr(
            "*",
            f"datediff(lead(day) {over(feed_keys, ['day'])}, day) - 1 AS empty_days",
        )
        .selectExpr(
            "*", "explode(sequence(0, coalesce(empty_days, 0))) AS days_since_data"
        )
        .selectExpr(
            *feed_keys,
            "date_add(day, days_since_data) AS ingest_date",
            "if(days_since_data = 0, files, 0) AS files",
            "if(days_since_data = 0, late_files, 0) AS late_files",
            "days_since_data",
        )
    )
