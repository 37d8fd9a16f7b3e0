"""Scalar column expressions: null handling, clamps and UTC date parts.

Date parts are computed from the instant's microseconds since the epoch, so
they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: Column | str) -> Column:
    """NaN becomes null; other values are kept."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def clamp_log1p(c: Column | str) -> Column:
    """ln(1 + max(x, 0)); null and NaN give null."""
    x = nan_as_null(c)
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(_utc_date(_col(ts)))


def utc_month(ts: Column | str) -> Column:
    return F.month(_utc_date(_col(ts)))


def utc_year(ts: Column | str) -> Column:
    return F.year(_utc_date(_col(ts)))


def utc_date_parts(ts: Column | str) -> dict[str, Column]:
    """transaction_hour, transaction_day, transaction_month, transaction_year of an instant."""
    t = _col(ts)
    return {
        "transaction_hour": utc_hour(t),
        "transaction_day": utc_day_of_month(t),
        "transaction_month": utc_month(t),
        "transaction_year": utc_year(t),
    }


def days_between_floor(later: Column, earlier: Column) -> Column:
    """Whole elapsed days from ``earlier`` to ``later`` (floor of 24-hour periods)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / _MICROS_PER_DAY).cast("bigint")
