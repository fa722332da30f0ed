"""Event-time parsing that never fails and never depends on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one space, time, an optional
# fraction of a second and an optional 'Z' or +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_event_time(text: Column) -> Column:
    """The instant an event-time text denotes, or null when it is not valid.

    Text without a zone is read as UTC, whatever the session zone: a ``Z``
    is appended before the cast. Impossible calendar dates (Feb 30) give null
    instead of an error because the cast is a ``try_cast``; the pattern check
    keeps out the bare numbers and partial dates that Spark's cast would
    otherwise accept. Spark's cast takes ``T`` or a space between date and
    time, and the zone test looks at fixed positions, so each row costs one
    regular-expression match and one cast.
    """
    shaped = text.rlike(EVENT_TIME_PATTERN)
    has_zone = text.endswith("Z") | text.substr(-6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(shaped, zoned.try_cast("timestamp"))


def _utc_day_number(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    # A whole number of days divides exactly, also where a double can't hold every microsecond.
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(_utc_day_number(ts))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, independent of the session zone."""
    return F.year(utc_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of an instant in UTC."""
    micros = F.unix_micros(ts)
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")
