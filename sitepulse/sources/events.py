"""Reading the event export.

The raw export is a Parquet table (or folder of files) with one row per
exported event and a `table_suffix` naming its shard: `YYYYMMDD` for daily
shards, `intraday_YYYYMMDD` for intraday ones. `event_landing` turns it into a
store partitioned by `dataset` and `shard_date`, which the same readers accept
and which lets Spark prune whole partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import ReportWindow
from sitepulse.functions.dates import daily_shard_date
from sitepulse.schema import EVENT_COLUMNS, EVENT_SCHEMA, LANDED_SCHEMA


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw export read with the declared event schema (no inference)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_landed_events(spark: SparkSession, store: str) -> DataFrame:
    """Events of a landed store (partitioned by dataset and shard_date)."""
    df = spark.read.schema(LANDED_SCHEMA).option("basePath", store).parquet(store)
    return df.select(*EVENT_COLUMNS, "shard_date")


def _as_suffix(day: dt.date | str) -> str:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def shard_days(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """(table_suffix, shard_date) for every day in start..end: the daily suffixes of that range."""
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("shard_date"))
    return days.select(F.date_format("shard_date", "yyyyMMdd").alias("table_suffix"), "shard_date")


def event_scan(events: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily-shard rows whose shard day lies in start..end, both inclusive, with shard_date.

    The range test is first written on the suffix text, which Parquet checks
    against row-group statistics (a landed store prunes whole partitions on
    shard_date instead). The exact test, eight digits forming a valid date in
    the range, is an inner broadcast join with the range's daily suffixes: a
    hash lookup per row instead of a regex and a date parse, and it supplies
    shard_date. The days table is bounded by the range length. Intraday and
    other suffixes never match. event_date is not consulted, so a late row
    counts by its shard.
    """
    lo, hi = _as_suffix(start), _as_suffix(end)
    suffix = F.col("table_suffix")
    if "shard_date" in events.columns:
        out = events.where(F.col("shard_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        return out.where(daily_shard_date(suffix).isNotNull())
    out = events.where((suffix >= F.lit(lo)) & (suffix <= F.lit(hi)))
    days = shard_days(events.sparkSession, start, end)
    return out.join(F.broadcast(days), "table_suffix").select(*events.columns, "shard_date")


def window_rows(events: DataFrame, window: ReportWindow) -> DataFrame:
    """Rows of the daily shards inside a report window (all datasets)."""
    return event_scan(events, window.start, window.end)
