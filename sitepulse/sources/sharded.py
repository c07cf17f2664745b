"""Reading exports stored one folder per dataset and one table per shard day.

Layout: `<root>/<dataset>/<table_prefix><suffix>` (a Parquet file or folder),
the way warehouse exports name their daily and intraday tables. The shard
tables carry neither the dataset nor the suffix, so both are taken from the
path. Every enabled entry is read with its own table prefix (an entry without
one uses 'events_'); all are unioned without de-duplication into one DataFrame
with the declared event schema. A dataset with no shard tables is skipped with
a warning, and reading fails only when no dataset has any.
"""

from __future__ import annotations

import logging
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from sitepulse.session import path_exists
from sitepulse.sources.registry import enabled_entries

log = logging.getLogger(__name__)

DEFAULT_TABLE_PREFIX = "events_"
SHARD_SCHEMA = T.StructType([f for f in EVENT_SCHEMA.fields if f.name not in ("dataset", "table_suffix")])


def read_sharded_export(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """Union of the shard tables of every enabled dataset, tagged with dataset and table_suffix."""
    sources = {
        (r["dataset"], r["table_prefix"] or DEFAULT_TABLE_PREFIX)
        for r in enabled_entries(registry).select("dataset", "table_prefix").collect()
        if r["dataset"]
    }
    parts = []
    for dataset, prefix in sorted(sources):
        pattern = f"{root.rstrip('/')}/{dataset}/{prefix}*"
        if not path_exists(spark, pattern):
            log.warning("dataset %s has no %s* shard tables under %s; skipped", dataset, prefix, root)
            continue
        suffix = F.regexp_extract(
            F.col("_metadata.file_path"), "/" + re.escape(prefix) + r"([^/]+?)(?:\.parquet)?(?:/[^/]*)?$", 1
        )
        df = spark.read.schema(SHARD_SCHEMA).parquet(pattern)
        parts.append(
            df.select(F.lit(dataset).alias("dataset"), suffix.alias("table_suffix"), *SHARD_SCHEMA.fieldNames())
        )
    if not parts:
        raise FileNotFoundError(f"no enabled dataset has shard tables under {root}")
    return reduce(DataFrame.unionByName, parts).select(*EVENT_COLUMNS)
