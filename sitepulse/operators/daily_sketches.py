"""Distinct-user sketches per day, kept in a table that dashboards merge instead of reading events.

The table holds one row per dataset, export day and event day, with a sketch of the
active users and one of the purchasers. It is partitioned by export day: late rows of
an event day arrive with later exports, so a rerun can replace exactly the export days
that it covers, and any window of export days is the union of its partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import AnalysisConfig, ReportWindow
from sitepulse.functions.periods import event_day, month_label, quarter_label
from sitepulse.operators.approx import SKETCH_LG_K
from sitepulse.sources.events import event_scan, shard_days
from sitepulse.sources.registry import site_entries

SKETCH_SCHEMA = "dataset string, event_day date, active_sketch binary, purchase_sketch binary, shard_date date"


def day_sketches(events: DataFrame, start: dt.date, end: dt.date, config: AnalysisConfig | None = None, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketches of the export days start..end, both inclusive; a day without rows has one row with a null dataset."""
    cfg = config or AnalysisConfig()
    user = F.concat(F.lit("u"), F.col("user_pseudo_id"))  # sketches skip empty text, which is a user like any other
    rows = event_scan(events, start, end).withColumn("event_day", event_day("event_date")).where("event_day is not null")
    found = rows.groupBy("dataset", "event_day", "shard_date").agg(
        F.hll_sketch_agg(user, lg_k).alias("active_sketch"),
        F.hll_sketch_agg(F.when(F.col("event_name").isin(*cfg.purchase_events), user), lg_k).alias("purchase_sketch"),
    )
    covered = shard_days(events.sparkSession, start, end).select("shard_date")
    return found.unionByName(covered, allowMissingColumns=True)


def update_day_sketches(events: DataFrame, table: str, start: dt.date, end: dt.date, config: AnalysisConfig | None = None) -> None:
    """Replace the export days start..end of the sketch table; its other days stay as they are.

    A run that stopped halfway is repaired by running it again: each day is replaced
    whole and never added to.
    """
    days = day_sketches(events, start, end, config).hint("rebalance", "shard_date")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard_date").parquet(table)


def read_day_sketches(spark: SparkSession, table: str, window: ReportWindow) -> DataFrame:
    """The sketches of a window's export days; only their partitions are read."""
    rows = spark.read.schema(SKETCH_SCHEMA).parquet(table)
    return rows.where(F.col("shard_date").between(F.lit(window.start), F.lit(window.end)) & F.col("dataset").isNotNull())


def estimated_users(sketches: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimated active users and purchasers per entry and day, month and quarter, from merged sketches."""
    day = F.col("event_day")
    periods = [("day", day.cast("string")), ("month", month_label(day)), ("quarter", quarter_label(day))]
    labels = F.array(*[F.struct(F.lit(kind).alias("period_type"), label.alias("period")) for kind, label in periods])
    merged = sketches.select("dataset", "active_sketch", "purchase_sketch", F.inline(labels)).groupBy("dataset", "period_type", "period")
    estimates = merged.agg(
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"{kind}_sketch")), F.lit(0)).cast("double").alias(f"{kind}_users_estimate")
            for kind in ("active", "purchase")
        ]
    )
    return estimates.join(site_entries(registry), "dataset").select(
        "list_position", "dataset_name", "dataset_description", "period_type", "period", "active_users_estimate", "purchase_users_estimate"
    )
