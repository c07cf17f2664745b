"""Queries over a folder of export tables, one function per query.

Each function takes a SparkSession and a folder holding `ga_events.parquet`,
`site_registry.parquet` and `report_runs.parquet`, and returns a lazy
DataFrame. Reporting parameters are keyword arguments; the default reporting
date is DEFAULT_AS_OF with twelve months of history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import PERIOD_MONTH, PERIOD_QUARTER, AnalysisConfig, trailing_window
from sitepulse.operators import (
    approx,
    attribution,
    conversion,
    daily_sketches,
    demographics,
    forecast,
    funnel,
    journeys,
    overlap,
    pages,
    quality,
    requests,
    scan,
    traffic,
    trends,
    visits,
)
from sitepulse.operators.scan import EventWindow
from sitepulse.plans import jobs, pivots, reports, sinks, store_run
from sitepulse.session import reliable_checkpoint
from sitepulse.sources.events import event_scan as scan_shards
from sitepulse.sources.events import read_events
from sitepulse.sources.landing import event_quarantine as quarantine_rows
from sitepulse.sources.landing import land_events
from sitepulse.sources.registry import dataset_registry as enabled_registry
from sitepulse.sources.registry import read_registry
from sitepulse.sources.runs import read_runs
from sitepulse.sources.sharded import read_sharded_export
from sitepulse.streaming import dedup, landing, metrics
from sitepulse.streaming.source import read_event_stream

DEFAULT_AS_OF = "2025-03-15"
DEFAULT_MONTHS = 12


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def event_window(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    period: str = PERIOD_MONTH,
    site_list: str | None = None,
    config: AnalysisConfig | None = None,
) -> EventWindow:
    """The folder's events in a trailing window; every reporting query passes its keyword arguments on to here.

    `site_list` names a JSON file to report by instead of the folder's registry;
    `config` holds other metric definitions than the default ones.
    """
    registry = site_list or table_path(tables_dir, "site_registry")
    return EventWindow.load(spark, table_path(tables_dir, "ga_events"), registry, trailing_window(as_of, months, period), config)


def cvr(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return conversion.cvr(event_window(spark, tables_dir, **kw))


def cvr_quarterly(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return conversion.cvr(event_window(spark, tables_dir, period=PERIOD_QUARTER, **kw))


def cvr_excluding_ads(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return conversion.cvr_excluding_ads(event_window(spark, tables_dir, **kw))


def total_users(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return conversion.total_users(event_window(spark, tables_dir, **kw))


def first_touch(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return attribution.first_touch(event_window(spark, tables_dir, **kw))


def first_acquisition_medium(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return attribution.first_acquisition_medium(event_window(spark, tables_dir, **kw))


def ad_users(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return attribution.ad_users(event_window(spark, tables_dir, **kw))


def funnel_user_stages(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return funnel.funnel_user_stages(event_window(spark, tables_dir, **kw))


def funnel_report_table(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return funnel.funnel(event_window(spark, tables_dir, **kw))


def funnel_overall_rate(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return funnel.funnel_overall_rate(event_window(spark, tables_dir, **kw))


def traffic_sources(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return traffic.traffic_sources(event_window(spark, tables_dir, **kw))


def traffic_source_trend(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return traffic.traffic_source_trend(event_window(spark, tables_dir, **kw))


def user_profile(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return demographics.user_profile(event_window(spark, tables_dir, **kw))


def demographics_table(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return demographics.demographics(event_window(spark, tables_dir, **kw))


def region_breakdown(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return demographics.region_breakdown(event_window(spark, tables_dir, **kw))


def multi_dataset_scan(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return scan.multi_dataset_scan(event_window(spark, tables_dir, **kw))


def dataset_coverage(spark: SparkSession, tables_dir: str, require_rows: bool = True, **kw) -> DataFrame:
    """Coverage per registry entry; by default fails when no enabled entry has window rows."""
    cov = scan.dataset_coverage(event_window(spark, tables_dir, **kw))
    return scan.require_site_rows(reliable_checkpoint(cov)) if require_rows else cov


def event_param_flatten(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return scan.event_param_flatten(event_window(spark, tables_dir, **kw))


def event_param_values(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return scan.event_param_values(event_window(spark, tables_dir, **kw))


def funnel_event_filter(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return scan.funnel_event_filter(event_window(spark, tables_dir, **kw))


def cvr_change(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw).materialise_activity()
    return trends.cvr_change(conversion.cvr(ew), conversion.cvr_excluding_ads(ew))


def latest_period(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return trends.latest_period(conversion.cvr(event_window(spark, tables_dir, **kw)))


def performance_tier(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw)
    return trends.performance_tier(conversion.cvr(ew), ew.config)


def cvr_leaderboard(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw)
    return trends.cvr_leaderboard(trends.performance_tier(conversion.cvr(ew), ew.config))


def comparison_summary(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw).materialise_activity()
    return trends.comparison_summary(conversion.cvr(ew), funnel.funnel(ew))


def site_period_scorecard(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw).materialise_activity()
    return trends.site_period_scorecard(
        conversion.cvr(ew), conversion.cvr_excluding_ads(ew), funnel.funnel(ew), traffic.traffic_sources(ew)
    )


def top_pages(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return pages.top_pages(event_window(spark, tables_dir, **kw))


def _written(df: DataFrame, name: str, out_root: str | None) -> DataFrame:
    """Replace output `name` under out_root (default: a fresh output root) and return what was written."""
    root = out_root or jobs.default_output_root(df.sparkSession)
    sinks.write_output(df, root, name)
    return sinks.read_output(df.sparkSession, root, name)


def report_cvr(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw).materialise_activity()
    c = conversion.cvr(ew)
    report = reports.report_cvr(c, trends.cvr_change(c, conversion.cvr_excluding_ads(ew)))
    return _written(report, "report_cvr", out_root)


def report_funnel(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    report = reports.report_funnel(funnel.funnel(event_window(spark, tables_dir, **kw)))
    return _written(report, "report_funnel", out_root)


def report_traffic(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    report = reports.report_traffic(traffic.traffic_sources(event_window(spark, tables_dir, **kw)))
    return _written(report, "report_traffic", out_root)


def report_demographics(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    report = reports.report_demographics(demographics.demographics(event_window(spark, tables_dir, **kw)))
    return _written(report, "report_demographics", out_root)


def report_performance(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw)
    report = reports.report_performance(trends.performance_tier(conversion.cvr(ew), ew.config))
    return _written(report, "report_performance", out_root)


def report_compare_cvr(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw).materialise_activity()
    report = reports.report_compare_cvr(conversion.cvr(ew), conversion.cvr_excluding_ads(ew))
    return _written(report, "report_compare_cvr", out_root)


def report_compare_funnel(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    report = reports.report_compare_funnel(funnel.funnel(event_window(spark, tables_dir, **kw)))
    return _written(report, "report_compare_funnel", out_root)


def report_compare_summary(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw).materialise_activity()
    report = reports.report_compare_summary(trends.comparison_summary(conversion.cvr(ew), funnel.funnel(ew)))
    return _written(report, "report_compare_summary", out_root)


def report_datasets(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    listing = reports.report_datasets(read_registry(spark, table_path(tables_dir, "site_registry")))
    return _written(listing, "report_datasets", out_root)


def cvr_pivot(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return pivots.cvr_pivot(conversion.cvr(event_window(spark, tables_dir, **kw)))


def funnel_pivot(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return pivots.funnel_pivot(funnel.funnel(event_window(spark, tables_dir, **kw)))


def periodic_reports_monthly(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    """Monthly run writing the eight outputs under out_root (default: see jobs.default_output_root)."""
    ew = event_window(spark, tables_dir, period=PERIOD_MONTH, **kw)
    return jobs.periodic_reports(ew, out_root or jobs.default_output_root(spark))


def periodic_reports_quarterly(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, period=PERIOD_QUARTER, **kw)
    return jobs.periodic_reports(ew, out_root or jobs.default_output_root(spark))


def comparison_reports(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, per_site: bool = False, **kw
) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw)
    return jobs.comparison_reports(ew, out_root or jobs.default_output_root(spark), per_site=per_site)


def per_dataset_sink(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    ew = event_window(spark, tables_dir, **kw)
    return jobs.per_dataset_sink(ew, out_root or jobs.default_output_root(spark))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, table_path(tables_dir, "ga_events"))


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_registry(spark, table_path(tables_dir, "site_registry"))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_runs(spark, table_path(tables_dir, "report_runs"))


def event_scan(spark: SparkSession, tables_dir: str, start: str = "2024-03-15", end: str = DEFAULT_AS_OF) -> DataFrame:
    return scan_shards(_raw(spark, tables_dir), start, end)


def dataset_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enabled_registry(_registry(spark, tables_dir))


def period_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan.period_bucket(_raw(spark, tables_dir))


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_quality_report(_raw(spark, tables_dir), _registry(spark, tables_dir))


def funnel_name_variants(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    return quality.funnel_name_variants(_raw(spark, tables_dir), trailing_window(as_of, months))


def event_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantined rows, written to their own output apart from any landed store."""
    return _written(quarantine_rows(_raw(spark, tables_dir)), "quarantine", out_root)


def event_landing(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Land the export into `store` (default: a fresh folder under the output root)."""
    root = store or os.path.join(jobs.default_output_root(spark), "landed")
    return land_events(_raw(spark, tables_dir), root, quarantine=root + "_quarantine")


def run_request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.run_request_windows(_runs(spark, tables_dir))


def calendar_period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.calendar_period_filter(_runs(spark, tables_dir))


def run_request_cvr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.run_request_cvr(_raw(spark, tables_dir), _registry(spark, tables_dir), _runs(spark, tables_dir))


def _stream_dirs(spark: SparkSession, name: str, out_root: str | None) -> tuple[str, str]:
    """Output and checkpoint of a stream; a later call with the same out_root goes on where this one ends."""
    root = os.path.join(out_root or jobs.default_output_root(spark), "streams", name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_event_stream(spark, os.path.join(tables_dir, "ga_events*.parquet"), base_path=tables_dir)


def streaming_cvr(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the streaming CVR over everything available, then return its result table."""
    out, ckpt = _stream_dirs(spark, "cvr", out_root)
    reg = _registry(spark, tables_dir)
    metrics.start_streaming_cvr(_export_stream(spark, tables_dir), reg, out, ckpt).awaitTermination()
    return metrics.read_streaming_cvr(spark, out, reg)


def streaming_funnel(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "funnel", out_root)
    reg = _registry(spark, tables_dir)
    metrics.start_streaming_funnel(_export_stream(spark, tables_dir), reg, out, ckpt).awaitTermination()
    return metrics.read_streaming_funnel(spark, out, reg)


def streaming_first_touch(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "first_touch", out_root)
    reg = _registry(spark, tables_dir)
    metrics.start_streaming_first_touch(_export_stream(spark, tables_dir), reg, out, ckpt).awaitTermination()
    return metrics.read_streaming_first_touch(spark, out, reg)


def streaming_dedup_events(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "dedup", out_root)
    dedup.start_streaming_dedup(_export_stream(spark, tables_dir), out, ckpt).awaitTermination()
    return dedup.read_streaming_dedup(spark, out)


def streaming_event_landing(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "landing", out_root)
    store = os.path.join(out, "store")
    landing.start_streaming_landing(_export_stream(spark, tables_dir), store, ckpt).awaitTermination()
    return landing.stream_store_summary(spark, store)


def approx_active_users(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return approx.approx_active_users(event_window(spark, tables_dir, **kw))


def approx_cvr(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return approx.approx_cvr(event_window(spark, tables_dir, **kw))


def approx_top_pages(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return approx.approx_top_pages(event_window(spark, tables_dir, **kw))


def cross_site_audience_overlap(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return overlap.cross_site_audience_overlap(event_window(spark, tables_dir, **kw))


def conversion_forecast(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return forecast.conversion_forecast(event_window(spark, tables_dir, **kw))


def purchase_propensity(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return forecast.purchase_propensity(event_window(spark, tables_dir, **kw))


def booking_attribution(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return journeys.booking_attribution(event_window(spark, tables_dir, **kw))


def visitor_cohorts(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return journeys.visitor_cohorts(event_window(spark, tables_dir, **kw))


def daily_user_sketches(
    spark: SparkSession, tables_dir: str, table: str | None = None, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Bring the sketch table (default: a fresh one) up to date, then estimate users from it."""
    table = table or os.path.join(jobs.default_output_root(spark), "day_sketches")
    window = trailing_window(as_of, months)
    daily_sketches.update_day_sketches(_raw(spark, tables_dir), table, window.start, window.end)
    return daily_sketches.estimated_users(daily_sketches.read_day_sketches(spark, table, window), _registry(spark, tables_dir))


def scheduled_store_run(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    out_root: str | None = None,
    shards: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    period: str = PERIOD_MONTH,
    site_list: str | None = None,
    config: AnalysisConfig | None = None,
) -> DataFrame:
    """Land the export in `store` and write the reports from it (both default to fresh folders).

    The export is the folder's event table, or `shards`: one folder per dataset with a
    table per shard, named by each site's table prefix.
    """
    root = out_root or jobs.default_output_root(spark)
    registry = read_registry(spark, site_list or table_path(tables_dir, "site_registry"))
    raw = read_sharded_export(spark, shards, registry) if shards else _raw(spark, tables_dir)
    return store_run.scheduled_store_run(raw, registry, trailing_window(as_of, months, period), store or os.path.join(root, "store"), root, config)


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.report_restatements(_raw(spark, tables_dir), _registry(spark, tables_dir), _runs(spark, tables_dir))


def labelled_report_export(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    """The monthly reports as labelled CSV files under out_root."""
    return jobs.labelled_reports(event_window(spark, tables_dir, **kw), out_root or jobs.default_output_root(spark))


def analysis_summary(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    """The summary dashboard, written as output '分析サマリー'."""
    ew = event_window(spark, tables_dir, **kw).materialise_activity()
    return _written(trends.analysis_summary(conversion.cvr(ew), funnel.funnel(ew), ew.config), "分析サマリー", out_root)


# Names that some booking engines send for a finished booking, blanks and capitals included, and both kinds of paid media.
WIDE_DEFINITIONS = AnalysisConfig().with_events(
    purchase_events=("purchase", "Purchase", "purchase ", "予約完了", "予約完了 "),
    completion_events=("purchase", "Purchase", "purchase ", "予約完了", "予約完了 "),
    ad_media=("cpm", "cpc"),
)


def custom_definition_run(spark: SparkSession, tables_dir: str, config: AnalysisConfig = WIDE_DEFINITIONS, **kw) -> DataFrame:
    """Conversion and completion under a user's own definitions next to the default ones."""
    return conversion.definition_comparison(event_window(spark, tables_dir, config=config, **kw))


def visit_sessions(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    """Write the table of visits as output 'visits' and summarise it by entry page."""
    ew = event_window(spark, tables_dir, **kw)
    return visits.entry_page_results(ew, _written(visits.visits(ew), "visits", out_root))


def abandoned_bookings(spark: SparkSession, tables_dir: str, out_root: str | None = None, **kw) -> DataFrame:
    """Replace each site's list of unfinished bookings under output 'abandoned_bookings'."""
    ew = event_window(spark, tables_dir, **kw)
    root = out_root or jobs.default_output_root(spark)
    return sinks.write_lists(visits.abandoned_bookings(ew), ew.entries, "user_pseudo_id", root, "abandoned_bookings")


def tracking_gaps(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return visits.tracking_gaps(event_window(spark, tables_dir, **kw))
