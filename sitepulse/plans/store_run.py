"""The scheduled run from a partitioned store: land the export, then report from the store alone.

Reports read only the export days of their window, as partitions of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import AnalysisConfig, ReportWindow
from sitepulse.functions.dates import daily_shard_date, intraday_shard_date
from sitepulse.operators.scan import EventWindow
from sitepulse.plans import jobs
from sitepulse.sources.events import read_landed_events
from sitepulse.sources.landing import land_events


def unlanded_rows(raw: DataFrame) -> DataFrame:
    """(output_name, rows) of export rows that are not landed.

    'superseded' counts intraday rows of days that have daily rows, 'set_aside' rows
    whose suffix names no day. Both come from the row counts per dataset and suffix.
    """
    shards = raw.groupBy("dataset", "table_suffix").agg(F.count(F.lit(1)).alias("n"))
    daily, intraday = daily_shard_date(), intraday_shard_date()
    days = shards.groupBy("dataset", F.coalesce(daily, intraday).alias("day")).agg(
        F.sum(F.when(daily.isNotNull(), F.col("n")).otherwise(0)).alias("daily"),
        F.sum("n").alias("every"),
    )
    superseded = F.when(F.col("day").isNotNull() & (F.col("daily") > 0), F.col("every") - F.col("daily")).otherwise(0)
    set_aside = F.when(F.col("day").isNull(), F.col("every")).otherwise(0)
    counts = days.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in ((superseded, "superseded"), (set_aside, "set_aside"))])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("output_name"), F.col(c).alias("rows")) for c in counts.columns])))


def scheduled_store_run(
    raw: DataFrame, registry: DataFrame, window: ReportWindow, store: str, out_root: str, config: AnalysisConfig | None = None
) -> DataFrame:
    """Land `raw` in `store` and write the periodic reports from there; return (output_name, rows).

    `raw` is the export as one table (`read_events`) or as one folder per dataset and
    shard (`read_sharded_export`). Besides the reports, the rows landed in the store,
    superseded and set aside are returned. Landing and every report replace what an
    earlier run left, so a run that stopped is simply started again.
    """
    spark = raw.sparkSession
    landed = land_events(raw, store, quarantine=store + "_quarantine").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    reports = jobs.periodic_reports(EventWindow(read_landed_events(spark, store), registry, window, config), out_root)
    return reports.unionByName(landed.select(F.lit("landed").alias("output_name"), "rows")).unionByName(unlanded_rows(raw))
