"""The report runs: the periodic (monthly / quarterly) run and the cross-site comparison run.

A run computes every analysis for the enabled sites over a trailing window and
replaces each of its outputs whole. The user-grain tables that several
analyses share are checkpointed once into the shared checkpoint folder, so the
event scan is not repeated per report and a lost executor does not recompute
the run from the raw export.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import PERIOD_MONTH, AnalysisConfig, trailing_window
from sitepulse.operators import conversion, demographics, funnel, traffic, trends
from sitepulse.operators.scan import EventWindow, NoSiteDataError
from sitepulse.plans import labelled, pivots, reports, sinks
from sitepulse.session import checkpoint_dir

log = logging.getLogger(__name__)

# Output names of the periodic run, in write order.
PERIODIC_OUTPUTS = (
    "宿泊施設CVR分析",
    "予約ファネル分析",
    "流入元分析",
    "ユーザー属性分析",
    "CVRピボットテーブル",
    "ファネルピボットテーブル",
    "宿泊施設一覧",
    "宿泊施設パフォーマンスサマリー",
)

# Output names of the comparison run, in write order.
COMPARISON_OUTPUTS = (
    "CVR比較（全データセット）",
    "ファネル比較（全データセット）",
    "流入元比較（全データセット）",
    "ユーザー属性比較（全データセット）",
    "データセット比較サマリー",
)


def default_output_root(spark: SparkSession) -> str:
    """`spark.sitepulse.output.dir` if set, else a fresh folder under the shared checkpoint folder."""
    configured = spark.conf.get("spark.sitepulse.output.dir", None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "sitepulse-output", uuid.uuid4().hex)


def check_coverage(ew: EventWindow) -> None:
    """Log enabled sites without window rows; fail when no enabled site has any.

    Answered from the (already materialised) user-period activity table, one
    row per enabled entry, instead of another pass over the events.
    """
    rows = ew.activity.groupBy("dataset").agg(F.sum("events").alias("window_rows"))
    cov = (
        ew.entries.join(rows, "dataset", "left")
        .select("list_position", "dataset_name", F.coalesce("window_rows", F.lit(0)).alias("window_rows"))
        .collect()
    )
    for r in cov:
        if r["window_rows"] == 0:
            log.warning(
                "site %s (%s) has no rows in the window; its reports are skipped", r["list_position"], r["dataset_name"]
            )
    if not any(r["window_rows"] > 0 for r in cov):
        raise NoSiteDataError("no enabled site has rows in the reporting window")


def _result(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "output_name string, rows long")


def periodic_outputs(ew: EventWindow) -> dict[str, DataFrame]:
    """The eight reports of a monthly or quarterly run by output name, in write order."""
    ew.materialise_activity()
    check_coverage(ew)
    cvr = conversion.cvr(ew)
    fun = funnel.funnel(ew)
    tables = (
        reports.report_cvr(cvr, trends.cvr_change(cvr, conversion.cvr_excluding_ads(ew))),
        reports.report_funnel(fun),
        reports.report_traffic(traffic.traffic_sources(ew)),
        reports.report_demographics(demographics.demographics(ew)),
        pivots.cvr_pivot(cvr),
        pivots.funnel_pivot(fun),
        reports.report_datasets(ew.registry),
        reports.report_performance(trends.performance_tier(cvr, ew.config)),
    )
    return dict(zip(PERIODIC_OUTPUTS, tables, strict=True))


def periodic_reports(ew: EventWindow, out_root: str) -> DataFrame:
    """Write the eight outputs of a monthly or quarterly run; return (output_name, rows)."""
    rows = [(name, sinks.write_output(report, out_root, name)) for name, report in periodic_outputs(ew).items()]
    return _result(ew.raw_events.sparkSession, rows)


def labelled_reports(ew: EventWindow, out_root: str) -> DataFrame:
    """Write the reports of a periodic run as CSV files with readable labels; return (output_name, header, rows)."""
    rows = []
    for name, report in periodic_outputs(ew).items():
        labels = labelled.column_labels(name, report)
        rows.append((name, ",".join(labels), labelled.write_labelled(report, labels, out_root, name)))
    return ew.raw_events.sparkSession.createDataFrame(rows, "output_name string, header string, rows long")


def comparison_reports(ew: EventWindow, out_root: str, per_site: bool = False) -> DataFrame:
    """Write the five cross-site comparison outputs (plus per-site outputs when asked)."""
    spark = ew.raw_events.sparkSession
    ew.materialise_activity()
    check_coverage(ew)
    cvr = conversion.cvr(ew)
    no_ads = conversion.cvr_excluding_ads(ew)
    fun = funnel.funnel(ew)
    outputs = {
        "CVR比較（全データセット）": reports.report_compare_cvr(cvr, no_ads),
        "ファネル比較（全データセット）": reports.report_compare_funnel(fun),
        "流入元比較（全データセット）": reports.report_traffic(traffic.traffic_sources(ew)),
        "ユーザー属性比較（全データセット）": reports.report_demographics(demographics.demographics(ew)),
        "データセット比較サマリー": reports.report_compare_summary(trends.comparison_summary(cvr, fun)),
    }
    rows = [(name, sinks.write_output(outputs[name], out_root, name)) for name in COMPARISON_OUTPUTS]
    result = _result(spark, rows)
    if per_site:
        result = result.unionByName(sinks.write_per_site(cvr, fun, out_root))
    return result


def per_dataset_sink(ew: EventWindow, out_root: str) -> DataFrame:
    """Write each site's CVR and funnel outputs, leaving sites absent from the results untouched."""
    ew.materialise_activity()
    return sinks.write_per_site(conversion.cvr(ew), funnel.funnel(ew), out_root)


def run_periodic(
    spark: SparkSession,
    events_path: str,
    registry_path: str,
    out_root: str,
    as_of: str,
    months: int = 12,
    period: str = PERIOD_MONTH,
    config: AnalysisConfig | None = None,
) -> DataFrame:
    """Command-line shaped entry: one periodic run for an explicit reporting date."""
    ew = EventWindow.load(spark, events_path, registry_path, trailing_window(as_of, months, period), config)
    return periodic_reports(ew, out_root)
