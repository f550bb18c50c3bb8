"""Date and time expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text) -> Column:
    """Parse ``d.M.yyyy`` text (one or two digit day and month, four digit year).

    Invalid dates such as ``31.02.2025``, two-digit years and any other text
    become null.  ``dd.MM.yyyy`` alone would reject ``1.2.2024``.
    """
    t = _col(text)
    return F.when(
        t.rlike(r"^\d{1,2}\.\d{1,2}\.\d{4}$"), F.try_to_date(t, "d.M.yyyy")
    )


def parse_iso_date(text) -> Column:
    """Parse strict ``yyyy-MM-dd`` text; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_event_time(text) -> Column:
    """Parse event-time text such as ``2025-01-01 03:26:28.083130`` as a
    zone-less timestamp.

    Spark's ISO timestamp cast is used, so a date alone or a ``T`` separator
    also parse; unreadable or empty text becomes null, which lets ingestion
    reject the record instead of failing the job.
    """
    return _col(text).try_cast("timestamp_ntz")


def format_date(date, pattern: str = "dd.MM.yyyy") -> Column:
    """Zero-padded date text; null stays null."""
    return F.date_format(_col(date), pattern)


def period_start(ts, grain: str = "month") -> Column:
    """First day of the ``grain`` (day, week, month, quarter, year) holding ``ts``."""
    return F.trunc(F.to_date(_col(ts)), grain) if grain != "day" else F.to_date(_col(ts))


def as_date(value) -> _dt.date | None:
    """A ``datetime.date`` from a date or ``yyyy-MM-dd`` text (None stays None)."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def day_start(day) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal.

    Built from text, so neither the session time zone nor the Python
    process's local zone can shift it.
    """
    return F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def day_range(column, first_day=None, last_day=None) -> Column:
    """Condition: ``column`` (a zone-less timestamp) falls on a day from
    ``first_day`` to ``last_day``, both included; either bound may be open.
    Written as a half-open range so Parquet row-group statistics can skip."""
    c = _col(column)
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (c >= day_start(first_day))
    if last_day is not None:
        cond = cond & (c < day_start(as_date(last_day) + _dt.timedelta(days=1)))
    return cond
