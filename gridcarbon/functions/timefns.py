"""Column expressions for instants, calendars and time grids.

Instants are ``TimestampType`` (UTC instants). Calendar parts are taken from
the wall clock of an explicit IANA zone, so results never depend on the
session time zone; keys and joins stay on instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Offset-aware ISO-8601 text as meter pages carry it: 2024-03-04T01:00:00.000+01:00, with or
# without seconds and fractions.
ISO_WITH_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)$"

# Epoch milliseconds of the years 1 to 9999, the range of timestamps.
FIRST_MILLI, LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999


def parse_offset_time(text: Column) -> Column:
    """Offset-aware ISO text to an instant; null when unparseable."""
    return F.when(text.rlike(ISO_WITH_OFFSET), F.coalesce(
        F.try_to_timestamp(text), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmXXX"))))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of instant ``ts`` as timestamp_ntz.

    Built from epoch microseconds, so it never passes through the session
    time zone (a cast to timestamp_ntz would, and is ambiguous in that
    zone's fall-back hour).
    """
    epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return epoch + F.unix_micros(ts) * F.expr("interval '0.000001' second")


def local_wall_clock(ts: Column, tz: str) -> Column:
    """The wall-clock time of instant ``ts`` in zone ``tz`` (timestamp_ntz)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def local_parts(ts: Column, tz: str) -> dict[str, Column]:
    """Year, month, day of month and hour of ``ts`` in zone ``tz``."""
    local = local_wall_clock(ts, tz)
    return {
        "year": F.year(local),
        "month": F.month(local),
        "day": F.dayofmonth(local),
        "hour": F.hour(local),
    }


def month_start(ts: Column) -> Column:
    """First day of the month that instant ``ts`` falls in (UTC)."""
    return F.to_date(F.date_trunc("month", utc_wall_clock(ts)))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of ``ts`` in zone ``tz``."""
    return F.to_date(local_wall_clock(ts, tz))


def local_month_start(ts: Column, tz: str) -> Column:
    """First day of the local calendar month holding ``ts``."""
    return F.trunc(local_date(ts, tz), "month")


def known_at_closing(ingest_time: Column, month: Column, tz: str) -> Column:
    """Whether a row had arrived when ``month`` (its first day) was closed, at the end of the month after it."""
    return local_month_start(ingest_time, tz) <= F.add_months(month, 1)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return local_date(ts, "UTC")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def floor_to_grid(ts: Column, step_seconds: int) -> Column:
    """Start of the ``step_seconds`` slot holding ``ts`` (grid anchored at the epoch)."""
    step = step_seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def snap_to_grid(ts: Column, step_seconds: int) -> Column:
    """Round ``ts`` to the nearest multiple of ``step_seconds``; exact halves go up."""
    step = step_seconds * MICROS_PER_SECOND
    shifted = F.unix_micros(ts) + F.lit(step // 2)
    return F.timestamp_micros(shifted - F.pmod(shifted, F.lit(step)))


def epoch_millis_text(text: Column) -> Column:
    """Whole epoch milliseconds given as text to an instant; null when not a whole number or out of range."""
    return epoch_millis(text.try_cast("bigint"))


def epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds to an instant; null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(FIRST_MILLI, LAST_MILLI), millis))
