"""Date and time expressions.

Days are UTC calendar days unless a fixed offset is given, so every session
that runs these jobs should set ``spark.sql.session.timeZone`` to ``UTC``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date | Column


def as_date(d: DateLike) -> Column:
    """A DATE column from a column, a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(d, Column):
        return d
    if isinstance(d, dt.date):
        d = d.isoformat()
    return F.to_date(F.lit(d))


def run_date(as_of: DateLike | None = None) -> Column:
    """The run's date: the given ``as_of``, or today when none is given."""
    return F.current_date() if as_of is None else as_date(as_of)


def months_back(d: DateLike, n: int = 1) -> Column:
    """``d`` minus ``n`` calendar months, clamped to the month's last day."""
    return F.add_months(as_date(d), -n)


def timeframe_label(start: DateLike, end: DateLike) -> Column:
    """Request window as two ISO dates joined by a space, earlier first."""
    s, e = as_date(start), as_date(end)
    lo = F.least(s, e)
    hi = F.greatest(s, e)
    return F.concat_ws(" ", F.date_format(lo, "yyyy-MM-dd"), F.date_format(hi, "yyyy-MM-dd"))


def month_label(d: DateLike) -> Column:
    """English three-letter month of a date, such as 'Aug', with no year."""
    return F.date_format(as_date(d), "MMM")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session time zone must be UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def timestamp_to_date(ts: str | Column) -> Column:
    """A timestamp key cut to its calendar day, so it fits a DATE column."""
    return utc_day(ts)


def local_day(ts: str | Column, offset_minutes: int = 0) -> Column:
    """Day of a timestamp when days are cut ``offset_minutes`` behind UTC.

    With an offset of 180, 2024-01-02 01:00 UTC falls on 2024-01-01.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if offset_minutes:
        c = c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(offset_minutes)))
    return F.to_date(c)


def offset_day(ts: str | Column, minutes: int) -> Column:
    """Day of a timestamp in a time zone ``minutes`` behind UTC (see :func:`local_day`)."""
    return local_day(ts, minutes)


def day_start(d: DateLike, days_after: int = 0) -> Column:
    """Start of a UTC day as a TIMESTAMP, optionally some days later.

    Used for half-open bounds ``[day_start(start), day_start(end, 1))`` that
    reach the Parquet reader as pushed filters, unlike ``to_date(ts)``.
    """
    c = as_date(d)
    if days_after:
        c = F.date_add(c, days_after)
    return c.cast("timestamp")
