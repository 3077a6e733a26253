"""Calendar arithmetic on timestamps, always in UTC whatever the session zone.

Dates are computed from epoch microseconds, so a timestamp's UTC day does not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Number of whole 24-hour periods from ``start`` to ``end``, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / F.lit(MICROS_PER_DAY))
