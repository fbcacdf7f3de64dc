"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, without a zone suffix."""
    return F.translate(_to_utc_ntz(timestamp).cast("string"), " ", "T")


def format_utc_compact(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss` in UTC, which sorts chronologically."""
    return F.translate(F.substring(format_utc_iso(timestamp), 1, 19), "T-:", "_")


def _to_utc_ntz(timestamp: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_epoch_week(timestamp: str) -> Column:
    """Return the UTC week index. Weeks start on Monday; week 0 contains Thursday, 1970-01-01."""
    micros_per_day = 86_400_000_000
    shifted = f"(unix_micros(`{timestamp}`) + {3 * micros_per_day})"
    return F.expr(
        f"({shifted} - pmod({shifted}, {7 * micros_per_day})) DIV {7 * micros_per_day}"
    )
