"""Reporting periods: which monthly partitions a run reads.

Months are ``yyyyMM`` text. They are computed from the run date once, on the
driver, and used as literal filter values so the Parquet scan prunes by them.
"""

from __future__ import annotations

import datetime as dt


def month_id(asof: dt.date, months_back: int = 1) -> str:
    """The month ``months_back`` calendar months before asof's month, as yyyyMM."""
    index = asof.year * 12 + (asof.month - 1) - months_back
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def previous_month(asof: dt.date) -> str:
    """Last full month before the run date (January gives December of last year)."""
    return month_id(asof, 1)


def two_previous_months(asof: dt.date) -> tuple[str, str]:
    """The two full months before the run date, the later one first."""
    return month_id(asof, 1), month_id(asof, 2)


def snapshot_day(asof: dt.date) -> dt.date:
    """The 28th of the last full month before the run date: a day that every month has."""
    month = previous_month(asof)
    return dt.date(int(month[:4]), int(month[4:]), 28)


def first_day_after(month: str) -> dt.date:
    """First day of the month following a yyyyMM month."""
    year, mon = int(month[:4]), int(month[4:])
    return dt.date(year + mon // 12, mon % 12 + 1, 1)


def month_end_instant(month: str) -> dt.datetime:
    """End of a yyyyMM month (start of the next one) at 00:00 UTC."""
    nxt = first_day_after(month)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)
