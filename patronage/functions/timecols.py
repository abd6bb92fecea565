"""Calendar and elapsed-time helpers for TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_days_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (26 h is 1, -12 h is -1).

    ``datediff`` counts midnights instead, which is not elapsed time.
    """
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(_c(ts)), "month")


def months_between_calendar(start_month: Column | str, end_month: Column | str) -> Column:
    """Calendar months from one month to another: 12 x years + months."""
    s, e = _c(start_month), _c(end_month)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def week_ending_sunday(ts: Column | str) -> Column:
    """The Sunday closing the Monday-to-Sunday week of the timestamp."""
    d = F.to_date(_c(ts))
    return F.next_day(F.date_sub(d, 1), "Sun")
