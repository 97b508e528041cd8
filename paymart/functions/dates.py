"""Date and time rules of the daily jobs.

All timestamps are zone-less (``timestamp_ntz``), so every expression here is
independent of the session time zone: days are ``CAST(ts AS DATE)`` and day bounds are
``CAST(date AS TIMESTAMP_NTZ)``, both of which Catalyst folds into literals that reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day given to timestamps that are missing when a batch is partitioned by day.
NULL_DAY = dt.date(1900, 1, 1)


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A ``datetime.date`` from an ISO string, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def business_day(logical_date: str | dt.date) -> dt.date:
    """The day a scheduled run processes: its logical date minus one day."""
    return as_date(logical_date) - dt.timedelta(days=1)


def business_day_col(logical_date: Column | str) -> Column:
    """Column form of :func:`business_day`."""
    return F.date_sub(F.col(logical_date) if isinstance(logical_date, str) else logical_date, 1)


def date_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last`` inclusive (a driver-side list of dates, not rows)."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def midnight(day: Column | str | dt.date) -> Column:
    """Midnight of a day as ``timestamp_ntz``."""
    if isinstance(day, Column):
        return day.cast("timestamp_ntz")
    if isinstance(day, str) and not day[:1].isdigit():
        return F.col(day).cast("timestamp_ntz")
    return F.lit(as_date(day)).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def within_days(ts: Column | str, first: str | dt.date | None, last: str | dt.date | None) -> Column:
    """``first <= date(ts) <= last`` written as a half-open timestamp range, so it is pushed
    to the scan; either bound may be ``None``. NULL timestamps never pass."""
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = c.isNotNull()
    if first is not None:
        cond = cond & (c >= midnight(as_date(first)))
    if last is not None:
        cond = cond & (c < midnight(as_date(last) + dt.timedelta(days=1)))
    return cond


def round_to_second(ts: Column | str) -> Column:
    """Round a zone-less timestamp half up to whole seconds (``23:59:59.5`` becomes the next day)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    shifted = c + F.expr("INTERVAL '0.5' SECOND")
    return F.make_timestamp_ntz(
        F.year(shifted),
        F.month(shifted),
        F.dayofmonth(shifted),
        F.hour(shifted),
        F.minute(shifted),
        F.second(shifted),
    )


def format_day(ts: Column | str) -> Column:
    """Timestamp to ``yyyy-MM-dd`` text (display only; filters use :func:`within_days`)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd")


def parse_day(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date."""
    return F.to_date(F.col(text) if isinstance(text, str) else text, "yyyy-MM-dd")


def partition_day(ts: Column | str) -> Column:
    """Day partition of a landing row: the date of its timestamp, or 1900-01-01 when missing."""
    return F.coalesce(day_of(ts), F.lit(NULL_DAY))


def day_of_year(ts: Column | str) -> Column:
    """Day number within the year."""
    return F.dayofyear(F.col(ts) if isinstance(ts, str) else ts)
