"""ISO timestamp parsing and UTC date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_DAY = 86_400

_ISO_DATE_PATTERN = r"\A\d{4}(-\d\d(-\d\d)?)?\z"
_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"

# Supported range in epoch seconds: from 0001-01-07 (the last day of the first full week) to the end of year 9999.
_FIRST_EPOCH = -62_135_078_400
_END_EPOCH = 253_402_300_800


def parse_iso_sql(column: str) -> str:
    """Return the Spark SQL for :func:`parse_iso`, so that views and DataFrame jobs share the same logic."""
    trimmed = rf"btrim({column}, ' \t\n\r\u000B\u000C')"
    return rf"""try_cast(CASE
        WHEN {trimmed} RLIKE r'{_ISO_DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)\z' THEN {trimmed}
        WHEN {trimmed} RLIKE r'{_ISO_DATETIME_PATTERN}\z' THEN concat({trimmed}, 'Z')
        WHEN {trimmed} RLIKE r'{_ISO_DATE_PATTERN}' THEN overlay('0000-01-01T00:00:00Z' PLACING {trimmed} FROM 1)
    END AS timestamp_ltz)"""


def parse_iso(column: str) -> Column:
    """Parse an ISO year, month, date or datetime into a timestamp, defaulting to UTC. Return null if invalid."""
    return F.expr(parse_iso_sql(column))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, floored to the second. Return null if its week is outside years 1-9999."""
    return F.when(
        (seconds >= _FIRST_EPOCH) & (seconds < _END_EPOCH),
        F.timestamp_seconds(F.floor(seconds)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date, "month")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    return F.explode(F.transform(epoch_days, lambda day: F.date_from_unix_date(day)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)
