"""The log of report requests (scheduler, command line and HTTP firings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.schema import RUNS_SCHEMA


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUNS_SCHEMA).parquet(path)
