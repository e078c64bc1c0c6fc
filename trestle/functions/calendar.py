"""Inspection calendar arithmetic on the integer ``MMYY`` inspection date.

Inventories record the last inspection as ``month * 100 + two-digit year``
(715 is July 2015).  A date is valid when it is positive and its month lies in
1..12.  The century is resolved against a reference date: ``2000 + yy`` unless
that lies after the reference year, else ``1900 + yy``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LONGEST_INTERVAL = 12 * 7000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inspection_month(date_code: Column | str) -> Column:
    d = _col(date_code)
    m = F.floor(d / 100).cast("int")
    return F.when((d > 0) & (m >= 1) & (m <= 12), m)


def inspection_full_year(date_code: Column | str, as_of: dt.date) -> Column:
    """Four-digit year of a valid inspection date, NULL when invalid."""
    d = _col(date_code)
    yy = F.pmod(d, F.lit(100))
    year = F.when(F.lit(2000) + yy <= F.lit(as_of.year), F.lit(2000) + yy).otherwise(F.lit(1900) + yy)
    return F.when(inspection_month(d).isNotNull(), year.cast("int"))


def last_inspection(date_code: Column | str, as_of: dt.date) -> Column:
    """First day of the month of the last inspection, NULL when invalid."""
    return F.make_date(inspection_full_year(date_code, as_of), inspection_month(date_code), F.lit(1))


def due_date(date_code: Column | str, months: Column | str, as_of: dt.date) -> Column:
    """Date the next inspection falls due: last inspection plus the interval.

    NULL without an interval, and for one so long that no calendar date holds it.
    """
    m = _col(months)
    return F.when((m > 0) & (m <= LONGEST_INTERVAL), F.add_months(last_inspection(date_code, as_of), m))


def month_index(d: Column) -> Column:
    """Months since year 0, for whole-month differences."""
    return F.year(d) * 12 + F.month(d)


def local_timestamp(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, compared with stored times as written.

    A Python datetime passed to ``F.lit`` becomes a zone-aware timestamp that
    the session time zone would shift; this literal never moves.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_day(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
