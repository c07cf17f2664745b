"""Continuously maintained CVR, funnel and first touch.

Exact distinct users cannot be counted by a streaming aggregate directly, so
each event becomes (dataset, period, user, fact) rows, a streaming
dropDuplicates keeps the first of each, and a streaming aggregate counts them:
repeats and replays change nothing. Queries run in update mode and log only
the rows that changed in each micro-batch; readers take each key's latest row. The state is one entry per distinct
(dataset, period, user, fact); a RocksDB state store provider suits it at scale.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.config import STEP_RATE_COLUMNS, AnalysisConfig
from sitepulse.functions.params import param_value
from sitepulse.streaming.source import attach_entries, daily_stream_of_enabled, with_dataset_period

USER = "user_pseudo_id"


def _log_sink(target: str):
    """foreachBatch sink appending a micro-batch's updated rows to a log partitioned by batch id.

    Dynamic partition overwrite makes a replayed batch replace its own rows.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(target)
        )

    return sink


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows of an update log: the last logged row of each key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def _read_log(spark: SparkSession, path: str, counts: list[str]) -> DataFrame:
    """An update log of counts per dataset and period; a stream without rows leaves it empty."""
    columns = ", ".join(f"`{c}` long" for c in counts)
    return spark.read.schema(f"dataset string, period string, {columns}, batch long").parquet(path)


def _start(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool, name: str) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def cvr_stream(stream: DataFrame, registry: DataFrame, config: AnalysisConfig | None = None) -> DataFrame:
    """Streaming (dataset, period, active_users, purchase_users) aggregate."""
    cfg = config or AnalysisConfig()
    rows = with_dataset_period(daily_stream_of_enabled(stream, registry))
    purchase = F.col("event_name").isin(*cfg.purchase_events)
    facts = rows.select(
        "dataset",
        "period",
        USER,
        F.explode(F.when(purchase, F.array(F.lit("a"), F.lit("p"))).otherwise(F.array(F.lit("a")))).alias("fact"),
    )
    facts = facts.dropDuplicates(["dataset", "period", USER, "fact"])
    return facts.groupBy("dataset", "period").agg(
        F.count(F.when(F.col("fact") == "a", F.col(USER))).alias("active_users"),
        F.count(F.when(F.col("fact") == "p", F.col(USER))).alias("purchase_users"),
    )


def start_streaming_cvr(
    stream: DataFrame, registry: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Update mode: each micro-batch logs only the (dataset, period) rows whose counts changed."""
    sink = _log_sink(os.path.join(out_dir, "cvr_log"))
    return _start(cvr_stream(stream, registry), "update", checkpoint, sink, available_now, f"cvr-{abs(hash(out_dir))}")


def read_streaming_cvr(spark: SparkSession, out_dir: str, registry: DataFrame) -> DataFrame:
    df = _latest(_read_log(spark, os.path.join(out_dir, "cvr_log"), ["active_users", "purchase_users"]), ["dataset", "period"])
    df = df.withColumn("cvr", F.try_divide(F.col("purchase_users").cast("double"), F.col("active_users").cast("double")))
    return attach_entries(df, registry)


def funnel_stream(stream: DataFrame, registry: DataFrame, config: AnalysisConfig | None = None) -> DataFrame:
    """Streaming stage user counts per (dataset, period); the NULL user counts as one user."""
    cfg = config or AnalysisConfig()
    rows = with_dataset_period(daily_stream_of_enabled(stream, registry))
    stage = None
    for number, _, names in cfg.funnel_stages:
        cond = F.col("event_name").isin(*names)
        stage = F.when(cond, F.lit(number)) if stage is None else stage.when(cond, F.lit(number))
    facts = rows.select("dataset", "period", USER, stage.alias("stage")).where(F.col("stage").isNotNull())
    facts = facts.dropDuplicates(["dataset", "period", USER, "stage"])
    return facts.groupBy("dataset", "period").agg(
        *[F.count(F.when(F.col("stage") == n, F.lit(1))).alias(c) for n, c, _ in cfg.funnel_stages]
    )


def start_streaming_funnel(
    stream: DataFrame, registry: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Update mode: each micro-batch logs only the (dataset, period) rows whose stage counts changed."""
    sink = _log_sink(os.path.join(out_dir, "funnel_log"))
    return _start(funnel_stream(stream, registry), "update", checkpoint, sink, available_now, f"funnel-{abs(hash(out_dir))}")


def read_streaming_funnel(spark: SparkSession, out_dir: str, registry: DataFrame, config: AnalysisConfig | None = None) -> DataFrame:
    cfg = config or AnalysisConfig()
    counts = [c for _, c, _ in cfg.funnel_stages]
    df = _latest(_read_log(spark, os.path.join(out_dir, "funnel_log"), counts), ["dataset", "period"])
    df = df.select("dataset", "period", *[F.col(c).cast("long").alias(c) for c in counts])
    for rate, (prev, cur) in zip(STEP_RATE_COLUMNS, zip(counts, counts[1:])):
        df = df.withColumn(rate, F.try_divide(F.col(cur).cast("double"), F.col(prev).cast("double")))
    return attach_entries(df, registry)


def first_touch_stream(stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Streaming per-user earliest touch; state is one struct per (dataset, user)."""
    rows = daily_stream_of_enabled(stream, registry).where(F.col(USER).isNotNull())
    src = F.coalesce(param_value("source"), F.col("traffic_source.source"))
    med = F.coalesce(param_value("medium"), F.col("traffic_source.medium"))
    touch = F.struct(F.col("event_timestamp").alias("t"), src.alias("s"), med.alias("m"))
    return rows.groupBy("dataset", USER).agg(F.min(touch).alias("touch"))


TOUCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField(USER, T.StringType()),
        T.StructField(
            "touch",
            T.StructType(
                [T.StructField("t", T.LongType()), T.StructField("s", T.StringType()), T.StructField("m", T.StringType())]
            ),
        ),
        T.StructField("batch", T.LongType()),
    ]
)


def start_streaming_first_touch(
    stream: DataFrame, registry: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Update mode: each micro-batch appends the users whose touch changed to an update log.

    The log is partitioned by batch id and written with dynamic partition
    overwrite, so a replayed batch replaces its own rows. A touch only ever
    moves earlier, so the current touch of a user is the least logged one.
    """
    sink = _log_sink(os.path.join(out_dir, "first_touch_log"))
    return _start(first_touch_stream(stream, registry), "update", checkpoint, sink, available_now, f"touch-{abs(hash(out_dir))}")


def read_streaming_first_touch(spark: SparkSession, out_dir: str, registry: DataFrame) -> DataFrame:
    log = spark.read.schema(TOUCH_LOG_SCHEMA).parquet(os.path.join(out_dir, "first_touch_log"))
    cur = log.groupBy("dataset", USER).agg(F.min("touch").alias("touch"))
    cur = cur.select(
        "dataset",
        USER,
        F.col("touch.t").alias("first_event_timestamp"),
        F.col("touch.s").alias("first_source"),
        F.col("touch.m").alias("first_medium"),
    )
    return attach_entries(cur, registry)
