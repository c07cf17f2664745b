"""Calendar arithmetic on date columns: shard days, UTC days, month and quarter bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def daily_shard_date(suffix: str | Column = "table_suffix") -> Column:
    """Date of a daily shard suffix (exactly eight digits forming a valid date), else NULL."""
    c = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def intraday_shard_date(suffix: str | Column = "table_suffix") -> Column:
    """Date of an 'intraday_yyyyMMdd' suffix, else NULL."""
    c = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.when(
        c.rlike("^intraday_[0-9]{8}$"),
        F.try_to_date(F.substring(c, 10, 8), "yyyyMMdd"),
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def window_start_for(day: Column, months: int | Column) -> Column:
    """day moved back `months` months keeping the day; a missing day rolls forward."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.date_add(F.add_months(F.trunc(day, "MM"), -m), F.dayofmonth(day) - F.lit(1))


def month_bounds(day: Column) -> tuple[Column, Column]:
    start = F.trunc(day, "MM")
    return start, F.last_day(start)


def previous_month_bounds(day: Column) -> tuple[Column, Column]:
    start = F.add_months(F.trunc(day, "MM"), -1)
    return start, F.last_day(start)


def quarter_bounds(day: Column) -> tuple[Column, Column]:
    start = F.trunc(day, "quarter")
    return start, F.last_day(F.add_months(start, 2))


def previous_quarter_bounds(day: Column) -> tuple[Column, Column]:
    start = F.add_months(F.trunc(day, "quarter"), -3)
    return start, F.last_day(F.add_months(start, 2))
