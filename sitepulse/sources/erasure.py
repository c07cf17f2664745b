"""Erasing visitors from a landed store and from the rows set aside beside it.

Only the days that hold a visitor's rows are written again. Their remaining rows are
first written to a journal beside the store, and replace the store's partitions from
there. A run that stops in between has either changed nothing or left a complete
journal, which the next run puts in place before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.schema import LANDED_SCHEMA
from sitepulse.session import bounded_broadcast, fits_broadcast, path_exists, reliable_checkpoint

DAY = ["dataset", "shard_date"]
VISITOR = ["dataset", "user_pseudo_id"]

# Hashes of requested visitors are broadcast up to this many (8 bytes each); beyond it, rows are shuffled to the requests.
BROADCAST_VISITORS = 5_000_000


def _landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def _write_days(rows: DataFrame, path: str, mode: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*DAY).parquet(path)


def _journal(store: str) -> str:
    return store.rstrip("/") + "_erasure"


def apply_journal(spark: SparkSession, store: str) -> None:
    """Put the days of a complete journal in place and empty it; without one, do nothing."""
    if path_exists(spark, f"{_journal(store)}/_SUCCESS"):
        _write_days(_landed(spark, _journal(store)), store, "dynamic")
        _write_days(spark.createDataFrame([], LANDED_SCHEMA), _journal(store), "static")


def _visitor_hash() -> F.Column:
    return F.when(F.col("user_pseudo_id").isNotNull(), F.xxhash64(*VISITOR))


def _lookup(rows: DataFrame, requests: DataFrame) -> tuple[DataFrame, list[str]]:
    """A table to find the requested visitors' rows with, and the columns to join it by.

    Rows have their visitor's hash as `visitor`. Hashes are small enough to broadcast, so
    that rows stay where they are; they serve if no other visitor in `rows` shares one.
    """
    hashes = requests.select(_visitor_hash().alias("visitor")).distinct()
    if fits_broadcast(hashes, BROADCAST_VISITORS):
        hashes = F.broadcast(reliable_checkpoint(hashes))
        others = rows.join(hashes, "visitor", "left_semi").select(*VISITOR).distinct().join(requests, VISITOR, "left_anti")
        if others.isEmpty():
            return hashes, ["visitor"]
    return bounded_broadcast(requests), VISITOR


def _erase_set_aside(spark: SparkSession, requests: DataFrame, quarantine: str) -> None:
    """Replace the table of rows set aside by its rows of other visitors."""
    rows = spark.read.parquet(quarantine)
    hashed = rows.withColumn("visitor", _visitor_hash())
    found, keys = _lookup(hashed, requests)
    kept = reliable_checkpoint(hashed.join(found, keys, "left_anti").select(*rows.columns))
    kept.write.mode("overwrite").parquet(quarantine)


def erase_visitors(spark: SparkSession, requests: DataFrame, store: str, quarantine: str | None = None) -> DataFrame:
    """Erase every stored row of the requested visitors; report per dataset what went and what stays.

    `requests` has dataset and user_pseudo_id; a request covers that dataset only, and
    rows without a user stay. Returns dataset, erased_users (its requests), erased_rows,
    remaining_rows and changed_days for every dataset in the store. A day that loses all
    its rows keeps one row without origin or suffix, which readers skip. No export may
    be landed between a run that stopped and the one that finishes it.
    """
    apply_journal(spark, store)
    requests = reliable_checkpoint(requests.select(*VISITOR).where("user_pseudo_id is not null").distinct())
    rows = _landed(spark, store).where("origin is not null").withColumn("visitor", _visitor_hash())
    found, keys = _lookup(rows, requests)
    marked = rows.join(found.withColumn("requested", F.lit(1)), keys, "left")
    days = reliable_checkpoint(marked.groupBy(*DAY).agg(F.count(F.lit(1)).alias("rows"), F.count("requested").alias("erased")))
    changed = days.where("erased > 0")
    if not changed.isEmpty():
        kept = rows.join(bounded_broadcast(changed.select(*DAY)), DAY, "left_semi").join(found, keys, "left_anti").drop("visitor")
        if keys == VISITOR:  # shuffled by visitor; otherwise each task still has whole files of a day
            kept = kept.hint("rebalance", *DAY)
        emptied = changed.where("rows = erased").select(*DAY)
        _write_days(kept.unionByName(emptied, allowMissingColumns=True), _journal(store), "static")
        apply_journal(spark, store)
    if quarantine:
        _erase_set_aside(spark, requests, quarantine)
    asked = requests.groupBy("dataset").agg(F.count(F.lit(1)).alias("erased_users"))
    report = days.groupBy("dataset").agg(
        F.sum("erased").alias("erased_rows"), (F.sum("rows") - F.sum("erased")).alias("remaining_rows"), F.count_if(F.col("erased") > 0).alias("changed_days")
    )
    return report.join(asked, "dataset", "left").select("dataset", F.coalesce("erased_users", F.lit(0)).alias("erased_users"), "erased_rows", "remaining_rows", "changed_days")
