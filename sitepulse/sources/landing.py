"""Landing the raw export into a store partitioned by dataset and shard day.

Daily shards are authoritative. Intraday shards are provisional copies of the
most recent days: an intraday row is landed only for a (dataset, day) that has
no daily row. Rows whose suffix is neither form, or that cannot be placed in a
period, are set aside in a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.dates import daily_shard_date, intraday_shard_date
from sitepulse.functions.periods import event_day
from sitepulse.schema import EVENT_COLUMNS, LANDED_SCHEMA

QUARANTINE_COLUMNS = ["dataset", "table_suffix", "event_date", "event_timestamp", "event_name", "user_pseudo_id"]


def landed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that belong in the store, with shard_date and origin ('daily' / 'intraday')."""
    daily = raw.withColumn("shard_date", daily_shard_date()).where(F.col("shard_date").isNotNull())
    daily = daily.withColumn("origin", F.lit("daily"))
    intraday = raw.withColumn("shard_date", intraday_shard_date()).where(F.col("shard_date").isNotNull())
    daily_days = daily.select("dataset", "shard_date").distinct()
    intraday = intraday.join(daily_days, ["dataset", "shard_date"], "left_anti").withColumn("origin", F.lit("intraday"))
    return daily.unionByName(intraday)


def event_quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot be placed in a shard or period, each with the first reason that applies."""
    suffix_day = F.coalesce(daily_shard_date(), intraday_shard_date())
    day = event_day("event_date")
    reason = (
        F.when(suffix_day.isNull(), F.lit("bad_suffix"))
        .when(day.isNull(), F.lit("bad_event_date"))
        .when(day > suffix_day, F.lit("date_after_shard"))
        .when(F.col("event_name").isNull(), F.lit("null_event_name"))
    )
    out = raw.select(*QUARANTINE_COLUMNS, reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def land_events(raw: DataFrame, store: str, quarantine: str | None = None) -> DataFrame:
    """Write landed rows partitioned by dataset and shard_date; return rows per partition and origin.

    Dynamic partition overwrite replaces exactly the partitions this run
    writes, so a rerun or a restart after a stop never appends twice; other
    partitions of the store are left as they are. Quarantined rows go to
    `quarantine` (replaced whole) when a path is given.
    """
    rows = landed_rows(raw).select(*EVENT_COLUMNS, "origin", "shard_date")
    # Cluster rows by partition so each partition gets few files; adaptive
    # execution splits a hot (dataset, day) across tasks instead of one.
    rows = rows.hint("rebalance", "dataset", "shard_date")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "shard_date")
        .parquet(store)
    )
    if quarantine is not None:
        event_quarantine(raw).write.mode("overwrite").parquet(quarantine)
    return store_summary(raw.sparkSession, store)


def store_summary(spark: SparkSession, store: str) -> DataFrame:
    """Rows per (dataset, shard_date, origin) in a landed store."""
    df = spark.read.schema(LANDED_SCHEMA).parquet(store).where("origin is not null")
    return df.groupBy("dataset", "shard_date", "origin").agg(F.count(F.lit(1)).alias("rows"))
