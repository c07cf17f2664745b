"""Session-level helpers: size-checked broadcast and the shared checkpoint folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest number of rows of a dimension (registry, run requests, pivot axes)
# that is broadcast to every task; bigger inputs fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 100_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when df holds at most `limit` rows (one small job that stops counting at limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only after checking that it holds at most `limit` rows.

    Dimension tables here are bounded by configuration (one row per site or
    per run request), but the bound is verified rather than assumed: the count
    of a small table is one cheap job, and above the limit the join is left to
    the optimizer and adaptive execution.
    """
    if fits_broadcast(df, limit):
        return F.broadcast(df)
    log.warning("not broadcasting a dimension of more than %s rows", limit)
    return df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    Lineage is cut only with reliable checkpoints or written tables in this
    folder, which a cluster places on shared storage. The library never picks a
    machine-local folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` into the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches `pattern`, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0
