"""Dates derived from timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def as_date(value: str | _dt.date) -> _dt.date:
    """A run date given as 'YYYY-MM-DD' or as a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def load_date(run_date: str | _dt.date | None = None) -> Column:
    """The load date stamped on rows: the given run date, or today's date."""
    if run_date is None:
        return F.current_date()
    return F.lit(as_date(run_date))
