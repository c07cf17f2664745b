"""Continuous landing of export rows into a store by dataset and shard day.

Every micro-batch only adds partitions of its own, so nothing that an earlier batch
landed is read or written again:

    <store>/rows/dataset=…/shard_date=…/origin=…/landed_batch=…
    <store>/commits/landed_batch=…

A batch writes its rows, records that they are complete, and then withdraws
provisional intraday rows of days that have daily rows by overwriting their
partitions with a mark. Each step can be repeated: after a stop, Spark runs the same
batch again and it replaces exactly its own partitions. Readers skip batches that are
not complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.functions.dates import daily_shard_date, intraday_shard_date
from sitepulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from sitepulse.session import bounded_broadcast, reliable_checkpoint

PARTITIONS = ["dataset", "shard_date", "origin", "landed_batch"]

ROWS_SCHEMA = T.StructType(
    [f for f in EVENT_SCHEMA.fields if f.name != "dataset"]
    + [
        T.StructField("withdrawn", T.BooleanType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("shard_date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("landed_batch", T.LongType()),
    ]
)


def _replace_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(ROWS_SCHEMA).parquet(f"{store}/rows")


def write_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write the rows of a batch that name a day."""
    daily, intraday = daily_shard_date(), intraday_shard_date()
    rows = batch.select(
        *EVENT_COLUMNS,
        F.lit(False).alias("withdrawn"),
        F.coalesce(daily, intraday).alias("shard_date"),
        F.when(daily.isNotNull(), "daily").otherwise("intraday").alias("origin"),
        F.lit(batch_id).cast("long").alias("landed_batch"),
    )
    _replace_partitions(rows.where("shard_date is not null").hint("rebalance", "dataset", "shard_date"), f"{store}/rows", PARTITIONS)


def commit_batch(spark: SparkSession, batch_id: int, store: str) -> None:
    """Record that a batch's rows are complete."""
    _replace_partitions(spark.range(1).select(F.current_timestamp().alias("landed_at"), F.lit(batch_id).cast("long").alias("landed_batch")), f"{store}/commits", ["landed_batch"])


def withdraw_superseded(spark: SparkSession, batch_id: int, store: str) -> None:
    """Empty the intraday partitions of days that this batch brought, where the store has daily rows."""
    rows = _stored_rows(spark, store)
    days = rows.where(F.col("landed_batch") == batch_id).select("dataset", "shard_date").distinct()
    first, last = days.agg(F.min("shard_date"), F.max("shard_date")).first()
    near = rows.where(F.col("shard_date").between(F.lit(first), F.lit(last)))
    superseded = near.where("origin = 'daily'").select("dataset", "shard_date").join(days, ["dataset", "shard_date"], "left_semi").distinct()
    stale = near.where("origin = 'intraday' and not withdrawn").select(*PARTITIONS).distinct().join(superseded, ["dataset", "shard_date"], "left_semi")
    marks = reliable_checkpoint(stale.withColumn("withdrawn", F.lit(True)))
    _replace_partitions(spark.createDataFrame([], ROWS_SCHEMA).unionByName(marks, allowMissingColumns=True), f"{store}/rows", PARTITIONS)


def land_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    spark = batch.sparkSession
    write_batch(batch, batch_id, store)
    commit_batch(spark, batch_id, store)
    withdraw_superseded(spark, batch_id, store)


def start_streaming_landing(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land a stream of export rows; start again with the same store and checkpoint to go on after a stop."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: land_batch(df, bid, store))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_stream_store(spark: SparkSession, store: str) -> DataFrame:
    """The landed rows of complete batches, without withdrawn ones."""
    commits = spark.read.schema("landed_at timestamp, landed_batch long").parquet(f"{store}/commits").select("landed_batch")
    return _stored_rows(spark, store).where("not withdrawn").join(bounded_broadcast(commits), "landed_batch", "left_semi").drop("withdrawn")


def stream_store_summary(spark: SparkSession, store: str) -> DataFrame:
    """Rows per (dataset, shard_date, origin) in the store."""
    return read_stream_store(spark, store).groupBy("dataset", "shard_date", "origin").agg(F.count(F.lit(1)).alias("rows"))
