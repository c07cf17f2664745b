"""Raw-data defect counts and near-miss event names that exact matching ignores."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.config import AnalysisConfig, ReportWindow
from sitepulse.functions.dates import daily_shard_date, intraday_shard_date
from sitepulse.schema import EVENT_COLUMNS
from sitepulse.session import bounded_broadcast, fits_broadcast
from sitepulse.sources.events import window_rows

USER = "user_pseudo_id"


def row_fingerprint(columns: list[str]) -> F.Column:
    """SHA-256 of a row's JSON form: equal rows (NULL equal to NULL) give equal fingerprints.

    The JSON form keeps the structure of NULLs: a NULL list and an empty one,
    or a NULL struct and one whose fields are all NULL, serialise differently
    (native row hashes skip NULLs and would confuse them). Grouping by these 32
    bytes instead of by every column shuffles a fraction of the bytes.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def suffix_classes(raw: DataFrame) -> DataFrame:
    """(table_suffix, is_daily, is_intraday) for each distinct suffix of the export.

    There is one suffix per shard table (a few per day), so the suffixes are
    classified once here and joined back, instead of testing every row.
    """
    suffixes = raw.select("table_suffix").distinct()
    return suffixes.select(
        "table_suffix",
        daily_shard_date().isNotNull().alias("is_daily"),
        intraday_shard_date().isNotNull().alias("is_intraday"),
    )


def event_quality_report(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per exported dataset: counts of the defects the reports tolerate, and registry status."""
    params = F.col("event_params")
    keys = params.getField("key")
    classes = suffix_classes(raw)
    classes = F.broadcast(classes) if fits_broadcast(classes) else classes
    raw = raw.join(classes, "table_suffix", "left")
    is_daily = F.coalesce(F.col("is_daily"), F.lit(False))
    is_intraday = F.coalesce(F.col("is_intraday"), F.lit(False))
    flags = raw.select(
        "dataset",
        row_fingerprint(EVENT_COLUMNS).alias("fp"),
        is_daily.cast("int").alias("daily"),
        is_intraday.cast("int").alias("intraday"),
        (is_daily & (F.col("event_date") != F.col("table_suffix"))).cast("int").alias("late"),
        F.col(USER).isNull().cast("int").alias("null_user"),
        params.isNull().cast("int").alias("null_params"),
        (F.size(params) == 0).cast("int").alias("empty_params"),
        (F.size(F.array_distinct(keys)) < F.size(keys)).cast("int").alias("repeated_key"),
    )
    per_row = flags.groupBy("dataset", "fp").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in ("daily", "intraday", "late", "null_user", "null_params", "empty_params", "repeated_key")],
    )
    per_ds = per_row.groupBy("dataset").agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.sum("daily").cast("long").alias("daily_rows"),
        F.sum("intraday").cast("long").alias("intraday_rows"),
        F.sum("late").cast("long").alias("late_rows"),
        F.sum("null_user").cast("long").alias("null_user_rows"),
        F.sum("null_params").cast("long").alias("null_params_rows"),
        F.coalesce(F.sum("empty_params"), F.lit(0)).cast("long").alias("empty_params_rows"),
        F.coalesce(F.sum("repeated_key"), F.lit(0)).cast("long").alias("repeated_key_rows"),
        F.sum(F.col("n") - 1).cast("long").alias("duplicate_rows"),
    )
    reg = registry.groupBy("dataset").agg(
        F.lit(True).alias("registered"), F.bool_or(F.coalesce(F.col("enabled"), F.lit(False))).alias("enabled")
    )
    out = per_ds.join(bounded_broadcast(reg), "dataset", "left")
    return out.select(
        "dataset",
        "total_rows",
        "daily_rows",
        "intraday_rows",
        (F.col("total_rows") - F.col("daily_rows") - F.col("intraday_rows")).alias("other_suffix_rows"),
        "late_rows",
        "null_user_rows",
        "null_params_rows",
        "empty_params_rows",
        "repeated_key_rows",
        "duplicate_rows",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("enabled"), F.lit(False)).alias("enabled"),
    )


def canonical_form(name: str | None) -> str | None:
    """NFC-normalised, blank-trimmed, lower-cased event name."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip(" ").lower()


def funnel_name_variants(raw: DataFrame, window: ReportWindow, config: AnalysisConfig | None = None) -> DataFrame:
    """Event names that equal a funnel name only after NFC, trimming and lower-casing.

    Spark has no Unicode normalisation built in, so the check runs in a pandas
    UDF, but only over the distinct event names of the window (a handful), not
    over events; the variants found are then broadcast and counted in Spark.
    """
    cfg = config or AnalysisConfig()
    targets = {canonical_form(n): n for n in cfg.funnel_names}
    exact = set(cfg.funnel_names)

    @F.pandas_udf(T.StringType())
    def canonical_target(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def target(n):
            if n is None or n in exact:
                return None
            return targets.get(ud.normalize("NFC", n).strip().lower())

        return names.map(target)

    rows = window_rows(raw, window)
    names = rows.select("event_name").distinct().where(F.col("event_name").isNotNull())
    variants = names.select("event_name", canonical_target("event_name").alias("canonical_name")).where(
        F.col("canonical_name").isNotNull()
    )
    hits = rows.join(bounded_broadcast(variants), "event_name")
    per_user = hits.groupBy("dataset", "event_name", "canonical_name", USER).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("dataset", "event_name", "canonical_name").agg(
        F.sum("n").cast("long").alias("rows"), F.count(USER).alias("users")
    )
