"""Writing report outputs: each output is a table replaced whole on every write."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.config import DEFAULT_FUNNEL_STAGES, STEP_RATE_COLUMNS

PER_SITE_TABLE = "per_site"

# Columns of an entry's two outputs.
OUTPUT_COLUMNS = {
    "CVR": ("period", "active_users", "purchase_users", "cvr"),
    "ファネル": ("period", *(column for _, column, _ in DEFAULT_FUNNEL_STAGES), *STEP_RATE_COLUMNS),
}

# Layout of the per-site table.
PER_SITE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("active_users", T.LongType()),
        T.StructField("purchase_users", T.LongType()),
        T.StructField("cvr", T.DoubleType()),
        T.StructField("first_visit_users", T.LongType()),
        T.StructField("plan_selection_users", T.LongType()),
        T.StructField("booking_input_users", T.LongType()),
        T.StructField("personal_info_users", T.LongType()),
        T.StructField("completion_users", T.LongType()),
        T.StructField("hp_to_plan_rate", T.DoubleType()),
        T.StructField("plan_to_booking_rate", T.DoubleType()),
        T.StructField("booking_to_personal_rate", T.DoubleType()),
        T.StructField("personal_to_completion_rate", T.DoubleType()),
        T.StructField("site", T.StringType()),
        T.StructField("entry", T.IntegerType()),
    ]
)


def output_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_output(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> int:
    """Replace output `name` under `root` with df and return its data row count.

    The old output is removed before the new one is committed: after a stopped
    run the output may be missing until a rerun, which leaves the same content.
    """
    path = output_path(root, name)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    spark = df.sparkSession
    reader = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.parquet(path)
    return reader.count()


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(output_path(root, name))


def write_per_site(cvr_df: DataFrame, funnel_df: DataFrame, root: str) -> DataFrame:
    """Write '<site>_CVR' and '<site>_ファネル' outputs, replacing only entries present in cvr_df.

    Both outputs of an entry live in one partition (`entry=<list_position>`), written with
    dynamic partition overwrite: an entry with CVR rows always has a partition, so both of
    its outputs are replaced whole (without funnel rows it gets an empty funnel output),
    and entries absent from the new results keep theirs. The name is a column, so entries
    of one name, or without one, keep their own outputs. Returns (output_name, rows) per
    output written.
    """
    cvr_df = cvr_df.withColumnsRenamed({"list_position": "entry", "dataset_name": "site"})
    entries = cvr_df.select("entry", "site").distinct()
    funnels = funnel_df.withColumnsRenamed({"list_position": "entry", "dataset_name": "site"}).join(entries, "entry", "left_semi")
    rows = [df.select("entry", "site", F.lit(kind).alias("kind"), *OUTPUT_COLUMNS[kind]) for kind, df in (("CVR", cvr_df), ("ファネル", funnels))]
    path = output_path(root, PER_SITE_TABLE)
    (
        rows[0].unionByName(rows[1], allowMissingColumns=True)
        .hint("rebalance", "entry")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("entry")
        .parquet(path)
    )
    written = cvr_df.sparkSession.read.schema(PER_SITE_SCHEMA).parquet(path)
    counts = written.groupBy("entry", "kind").agg(F.count(F.lit(1)).alias("rows"))
    outputs = entries.select("entry", "site", F.explode(F.array(*map(F.lit, OUTPUT_COLUMNS))).alias("kind")).join(counts, ["entry", "kind"], "left")
    name = F.concat(F.coalesce("site", F.lit("")), F.lit("_"), F.col("kind"))
    return outputs.select(name.alias("output_name"), F.coalesce("rows", F.lit(0)).alias("rows"))


def read_site_output(spark: SparkSession, root: str, entry: int, kind: str) -> DataFrame:
    """An entry's output of kind 'CVR' or 'ファネル', with exactly the columns of its kind."""
    rows = spark.read.schema(PER_SITE_SCHEMA).parquet(output_path(root, PER_SITE_TABLE))
    return rows.where((F.col("entry") == entry) & (F.col("kind") == kind)).select(*OUTPUT_COLUMNS[kind])


def write_lists(rows: DataFrame, entries: DataFrame, key: str, root: str, name: str) -> DataFrame:
    """Replace the list of every entry in `entries` under output `name`; return the lists just written.

    Lists are partitions by list_position. Each also gets a row without `key`, so that an
    entry with nothing to list replaces its earlier list too; readers skip these rows.
    """
    path = output_path(root, name)
    marked = rows.unionByName(entries.select("list_position"), allowMissingColumns=True).hint("rebalance", "list_position")
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("list_position").parquet(path)
    return read_lists(rows, key, root, name).join(entries.select("list_position"), "list_position", "left_semi").select(*rows.columns)


def read_lists(like: DataFrame, key: str, root: str, name: str) -> DataFrame:
    """Every entry's list under output `name`, with the columns of `like`."""
    return like.sparkSession.read.schema(like.schema).parquet(output_path(root, name)).where(F.col(key).isNotNull())
