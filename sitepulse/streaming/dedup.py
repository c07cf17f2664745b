"""Streaming de-duplication of exported events.

Two rows are one event when every column but table_suffix is equal (NULL
equal to NULL, lists element by element), which also folds intraday copies
into their daily rows. The stream keeps a 16-byte fingerprint per distinct
event as state and appends first occurrences to a Parquet file sink, whose
commit log makes the output exactly-once across restarts. Events travel to their
state as JSON, which takes about half the bytes of nested columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.schema import EVENT_COLUMNS, EVENT_SCHEMA

EVENT_IDENTITY = [c for c in EVENT_COLUMNS if c != "table_suffix"]
IDENTITY_SCHEMA = T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "table_suffix"])
FINGERPRINT_BYTES = 16


def packed(events: DataFrame) -> DataFrame:
    """Each event's fingerprint `fp` and its JSON form, or its columns as `whole` where JSON may not hold its text."""
    rows = events.select(F.struct(*EVENT_IDENTITY).alias("event")).withColumn("json", F.to_json("event"))
    fp = F.substring(F.unhex(F.sha2("json", 256)), 1, FINGERPRINT_BYTES).alias("fp")
    lossy = F.col("json").contains("\ufffd")  # stands for bytes that are no UTF-8
    return rows.select(fp, F.when(~lossy, F.col("json")).alias("json"), F.when(lossy, F.col("event")).alias("whole"))


def unpacked(rows: DataFrame) -> DataFrame:
    """The events that `packed` packed."""
    return rows.select(F.coalesce("whole", F.from_json("json", IDENTITY_SCHEMA)).alias("event")).select("event.*")


def dedup_stream(stream: DataFrame) -> DataFrame:
    return unpacked(packed(stream).dropDuplicates(["fp"]))


def start_streaming_dedup(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = (
        dedup_stream(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(out_dir, "events"))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_streaming_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(IDENTITY_SCHEMA).parquet(os.path.join(out_dir, "events"))
