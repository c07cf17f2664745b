"""The event export read as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.dates import daily_shard_date
from sitepulse.schema import EVENT_SCHEMA
from sitepulse.session import bounded_broadcast
from sitepulse.sources.registry import site_entries


def read_event_stream(
    spark: SparkSession, path: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Export files under `path` (a folder or a glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def daily_stream_of_enabled(stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily-shard rows of datasets with an enabled entry (a stream-static broadcast semi-join)."""
    enabled = bounded_broadcast(site_entries(registry).select("dataset").distinct())
    rows = stream.where(daily_shard_date().isNotNull())
    return rows.join(enabled, "dataset", "left_semi")


def attach_entries(df: DataFrame, registry: DataFrame) -> DataFrame:
    entries = bounded_broadcast(site_entries(registry))
    rest = [c for c in df.columns if c != "dataset"]
    return df.join(entries, "dataset").select("list_position", "dataset_name", "dataset_description", *rest)


def with_dataset_period(rows: DataFrame) -> DataFrame:
    from sitepulse.functions.periods import period_label

    return rows.withColumn("period", period_label("month")).where(F.col("period").isNotNull())
