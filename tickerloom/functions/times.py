"""UTC dates and timestamps from epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def utc_date(unix_ms: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    return F.expr(f"date_from_unix_date(try_cast(floor({unix_ms} / {DAY_MS}) AS INT))")


def utc_timestamp(unix_ms: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC TIMESTAMP_NTZ, or null if out of range."""
    elapsed = f"try_multiply(INTERVAL '0.001' SECOND, {unix_ms})"
    return F.expr(f"try_add(TIMESTAMP_NTZ '1970-01-01 00:00:00', {elapsed})")


def utc_text(unix_ms: str) -> Column:
    """Format a column of epoch milliseconds as yyyy-MM-dd HH:mm:ss in UTC, truncated to seconds."""
    return F.substring_index(utc_timestamp(unix_ms).cast("string"), ".", 1)
