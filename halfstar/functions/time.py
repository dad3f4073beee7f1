"""Date and time expressions on epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName, as_column

DAY = 86_400
WEEK = 7 * DAY

# Devices without a clock report timestamp 0, so this year indicates an invalid timestamp.
EPOCH_YEAR = 1970

# The epoch fell on a Thursday, twelve hours after the week rounding boundary of Wednesday noon.
_EPOCH_AFTER_WEDNESDAY_NOON = DAY // 2
_FIRST_SUNDAY = 3 * DAY


def instant(ts: ColumnOrName = "ts") -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_micros(F.try_multiply(ts, F.lit(1_000_000)))


def utc_date(ts: ColumnOrName = "ts") -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return F.date_from_unix_date(F.floor(as_column(ts) / DAY).try_cast("int"))


def utc_year(ts: ColumnOrName = "ts") -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return F.year(utc_date(ts))


def nearest_week(ts: ColumnOrName = "ts") -> Column:
    """Round epoch seconds to the nearest Sunday 00:00 UTC; Wednesday noon rounds up.

    `date_trunc('week')` is not equivalent: it truncates to Monday in the session time zone.
    """
    week = F.lit(WEEK)
    since_wednesday_noon = F.pmod(F.pmod(ts, week) + _EPOCH_AFTER_WEDNESDAY_NOON, week)
    return F.try_add(ts, WEEK // 2 - since_wednesday_noon)


def week_number(ts: ColumnOrName = "ts") -> Column:
    """Encode `nearest_week` as weeks since the first Sunday of 1970, to reduce shuffle size."""
    return F.call_function("div", nearest_week(ts) - _FIRST_SUNDAY, F.lit(WEEK))


def week_from_number(number: ColumnOrName) -> Column:
    """Convert a `week_number` back to its `nearest_week` in epoch seconds."""
    return as_column(number) * WEEK + _FIRST_SUNDAY
