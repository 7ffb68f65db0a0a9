"""Time arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3.6e9

# Accepted text forms of a time: date, a space or 'T', hours and minutes, optional seconds.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
EXACT_TIME_PATTERN = TIME_TEXT_PATTERN.replace(r"(:[0-9]{2})?", r"(:[0-9]{2}(\.[0-9]{1,6})?)?")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours, exact to the microsecond (may be negative)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_HOUR)


def day_block(ts: Column, days: int) -> Column:
    """Number of the ``days``-long block since 1970-01-01 that ``ts`` falls in."""
    return F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01")) / F.lit(days)).cast("long")


def parse_time_text(text: Column, pattern: str = TIME_TEXT_PATTERN) -> Column:
    """Read ``YYYY-MM-DD HH:MM[:SS]`` (space or ``T``) as TIMESTAMP_NTZ; NULL if invalid.

    The calendar is checked too: 2150-02-30 gives NULL.  ``EXACT_TIME_PATTERN`` also takes
    fractions of a second.
    """
    normal = F.regexp_replace(text, "T", " ")
    normal = F.when(F.length(normal) == 16, F.concat(normal, F.lit(":00"))).otherwise(normal)
    # Cast without a detour through the session's time zone, where some hours do not exist.
    return F.when(text.rlike(pattern), normal).try_cast("timestamp_ntz")
