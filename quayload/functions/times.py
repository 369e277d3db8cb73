"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Reader options that accept only yyyy-MM-dd dates. Without them Spark parses the string
# "2025" as 2025-01-01 and "3" as 1970-01-04.
STRICT_DATE_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}


def parse_utc_timestamp(text: str) -> Column:
    """Parse a UTC date or datetime, such as ``2025-03-15 12:00``, into a timestamp literal."""
    return lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counting from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)
