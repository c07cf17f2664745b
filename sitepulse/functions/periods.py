"""Period labels: 'YYYY-MM' for months and 'YYYY-Qn' for quarters; text order is time order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import PERIOD_MONTH, PERIOD_QUARTER


def event_day(event_date: str | Column = "event_date") -> Column:
    """The `yyyyMMdd` event_date as a date; NULL when it is not a valid date."""
    c = F.col(event_date) if isinstance(event_date, str) else event_date
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def month_label(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column) -> Column:
    return F.date_format(day, "yyyy-'Q'Q")


def period_label(period: str, event_date: str | Column = "event_date") -> Column:
    """Month or quarter label of an event_date string."""
    day = event_day(event_date)
    if period == PERIOD_MONTH:
        return month_label(day)
    if period == PERIOD_QUARTER:
        return quarter_label(day)
    raise ValueError(f"period must be 'month' or 'quarter', got {period!r}")


# Days of calendar generated on each side of a window for period lookups.
CALENDAR_MARGIN_DAYS = 366


def calendar(spark, start: dt.date, end: dt.date, margin_days: int = CALENDAR_MARGIN_DAYS) -> DataFrame:
    """One row per day around [start, end]: event_date text and its month and quarter labels.

    Its size is fixed by the window (about three years of days), so it is
    always safe to broadcast.
    """
    lo = start - dt.timedelta(days=margin_days)
    hi = end + dt.timedelta(days=margin_days)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("d"))
    return days.select(
        F.date_format("d", "yyyyMMdd").alias("event_date"),
        month_label(F.col("d")).alias("cal_month"),
        quarter_label(F.col("d")).alias("cal_quarter"),
    )


def with_period(df: DataFrame, period: str, start: dt.date, end: dt.date, name: str = "period") -> DataFrame:
    """Add the period label of event_date, NULL for an invalid event_date.

    Labels come from a broadcast hash join against a generated calendar
    around the window, which costs a hash lookup per row instead of a regex
    and a date parse; dates outside the calendar fall back to parsing, so
    every valid date is labelled exactly.
    """
    if period not in (PERIOD_MONTH, PERIOD_QUARTER):
        raise ValueError(f"period must be 'month' or 'quarter', got {period!r}")
    cal_col = "cal_month" if period == PERIOD_MONTH else "cal_quarter"
    cal = calendar(df.sparkSession, start, end).select("event_date", cal_col)
    joined = df.join(F.broadcast(cal), "event_date", "left")
    label = F.coalesce(F.col(cal_col), period_label(period))
    return joined.withColumn(name, label).drop(cal_col)
