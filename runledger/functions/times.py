"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timedelta

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SECOND_US = 1_000_000
HOUR_US = HOUR_SECONDS * SECOND_US


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp literal. The datetime must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP_LTZ '{timestamp.isoformat()}'"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(int({time_bucket(timestamp, DAY_SECONDS)}))"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"
