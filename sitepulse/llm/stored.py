"""Intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sitepulse.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats only its own
    part, and joins are planned with the table's true size. (A checkpoint keeps
    the size estimate of its whole history, which loops multiply without end.)
    """
    spark = df.sparkSession
    into = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(into)
    return spark.read.schema(df.schema).parquet(into)
