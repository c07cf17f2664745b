"""The site registry: which datasets to report, under what name, in which order."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.schema import REGISTRY_SCHEMA


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry as a Parquet table, or a site list where the path ends in .json."""
    return read_site_list(spark, path) if path.endswith(".json") else spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """The registry from a JSON file: an array of objects with name, dataset, tablePrefix, description and enabled.

    The list is configuration, one object per site, so it is parsed whole. A file that is
    not valid JSON, or no array of objects with texts and a boolean, raises ValueError:
    a run must not go on with half a list.
    """
    files = spark.read.text(path, wholetext=True).collect()
    listed = json.loads(files[0].value) if len(files) == 1 else None
    if not isinstance(listed, list) or not all(isinstance(site, dict) for site in listed):
        raise ValueError(f"{path} must hold one JSON array of objects")
    rows = []
    for position, site in enumerate(listed):
        texts = [site.get(k) for k in ("name", "dataset", "tablePrefix", "description")]
        enabled = site.get("enabled")
        if not all(t is None or isinstance(t, str) for t in texts) or not (enabled is None or isinstance(enabled, bool)):
            raise ValueError(f"{path}: entry {position} has a value of a wrong type")
        rows.append((position, *texts, enabled))
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def site_list_check(registry: DataFrame) -> DataFrame:
    """Per entry in list order: what is missing, how many entries share its name, and whether it is reported."""
    required = {"name": "name", "dataset": "dataset", "tablePrefix": "table_prefix"}
    missing = F.concat_ws(",", *[F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(label)) for label, c in required.items()])
    named = F.coalesce(F.col("name"), F.lit("")) != ""
    return registry.select(
        F.col("list_position").alias("position"),
        "name",
        "dataset",
        "table_prefix",
        "description",
        "enabled",
        missing.alias("missing_fields"),
        F.when(named, F.count(F.lit(1)).over(Window.partitionBy("name"))).otherwise(0).alias("same_name_entries"),
        F.coalesce("enabled", F.lit(False)).alias("reported"),
    )


def enabled_entries(registry: DataFrame) -> DataFrame:
    """Entries whose enabled flag is true; false and NULL (missing) mean disabled."""
    return registry.where(F.col("enabled") == F.lit(True))


def dataset_registry(registry: DataFrame) -> DataFrame:
    """Enabled entries in registry order, text kept exactly as written."""
    return enabled_entries(registry).select("list_position", "name", "dataset", "table_prefix", "description")


def site_entries(registry: DataFrame) -> DataFrame:
    """Enabled entries shaped for tagging metric rows: one row per entry, keyed by dataset."""
    return enabled_entries(registry).select(
        "dataset",
        "list_position",
        F.col("name").alias("dataset_name"),
        F.col("description").alias("dataset_description"),
    )
