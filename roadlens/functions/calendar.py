"""Calendar parts of timestamps taken in UTC, whatever the session time zone.

The parts are computed from the epoch offset of the instant, so the answers do not move
when a cluster runs in another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of the instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def iso_weekday(ts: str | Column) -> Column:
    """1 for Monday to 7 for Sunday, in UTC."""
    return F.weekday(utc_date(ts)) + 1


def whole_days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from earlier to later, rounded down; NULL if either is NULL."""
    return F.floor((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / _MICROS_PER_DAY)
