"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from rungwise.functions.syntax import quoted

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# ISO 8601 date with an optional time and an optional offset.
_ISO_PATTERN = quoted(
    r"\A(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))(Z|[-+]\d\d(?::?\d\d)?|)\z"
)
_FULL_ISO_PATTERN = quoted(
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[-+]\d\d:\d\d)\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_day(seconds: str) -> str:
    """Convert epoch seconds to whole days since the Unix epoch."""
    return f"int(floor({seconds} / {SECONDS_PER_DAY}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date({epoch_day(f'unix_seconds({timestamp})')})"


def hour_start(timestamp: str) -> str:
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR})"


def week_start(date: str) -> str:
    """Truncate a date to the Monday on or before it."""
    return f"trunc({date}, 'WEEK')"


def month_start(date: str) -> str:
    return f"trunc({date}, 'MONTH')"


def _format_time_part(timestamp: str, unit_seconds: int, period_seconds: int) -> str:
    return f"lpad(string(pmod(unix_seconds({timestamp}), {period_seconds}) div {unit_seconds}), 2, '0')"


def hour_label(timestamp: str) -> str:
    """Format the hour of the day as two digits."""
    return _format_time_part(timestamp, SECONDS_PER_HOUR, SECONDS_PER_DAY)


def format_iso_timestamp(timestamp: str, microseconds: bool = False) -> str:
    """ISO 8601 text such as ``2025-03-26T01:00:00Z``."""
    minute = _format_time_part(timestamp, 60, SECONDS_PER_HOUR)
    second = _format_time_part(timestamp, 1, 60)
    parts = [
        f"string({utc_date(timestamp)})",
        "'T'",
        hour_label(timestamp),
        "':'",
        minute,
        "':'",
        second,
    ]
    if microseconds:
        parts += [
            "'.'",
            f"lpad(string(pmod(unix_micros({timestamp}), 1000000)), 6, '0')",
        ]
    return f"concat({', '.join(parts)}, 'Z')"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Other input returns null."""
    local, offset = (
        f"regexp_extract({text}, {_ISO_PATTERN}, {group})" for group in (1, 2)
    )
    normalized = f"concat({local}, substr('T00:00:00', length({local}) - 9), if({offset} = '', 'Z', {offset}))"
    validated = f"CASE WHEN {text} RLIKE {_FULL_ISO_PATTERN} THEN {text} WHEN {text} RLIKE {_ISO_PATTERN} THEN {normalized} END"
    return f"try_cast({validated} AS TIMESTAMP)"


def parse_iso_date(text: str) -> str:
    """Parse the date part of an ISO 8601 string. Other input returns null."""
    return f"try_cast(if({text} RLIKE {_ISO_PATTERN}, left({text}, 10), NULL) AS DATE)"
