"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def truncate_micros(ts, width_micros: int) -> Column:
    """Timestamp truncated to a multiple of ``width_micros`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / width_micros).cast("long") * width_micros)


def hour_index(ts) -> Column:
    """Whole hours since the epoch; used to split long ordered sequences."""
    return F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR).cast("long")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def day_start(day) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * MICROS_PER_DAY)
