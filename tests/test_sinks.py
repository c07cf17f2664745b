"""Report outputs are replaced whole; per-site outputs replace only sites present; landing never doubles."""

import os

from pyspark.sql import functions as F

from sitepulse.config import trailing_window
from sitepulse.operators.scan import EventWindow
from sitepulse.plans import jobs, sinks
from sitepulse.sources.events import read_events
from sitepulse.sources.landing import land_events
from sitepulse.sources.registry import read_registry


def _ew(spark, sf001, registry=None):
    events = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    reg = registry if registry is not None else read_registry(spark, os.path.join(sf001, "site_registry.parquet"))
    return EventWindow(events, reg, trailing_window("2025-03-15"))


def test_periodic_rerun_leaves_same_outputs(spark, sf001, scratch_dir):
    first = {r.output_name: r.rows for r in jobs.periodic_reports(_ew(spark, sf001), scratch_dir).collect()}
    snap = sorted(tuple(r) for r in sinks.read_output(spark, scratch_dir, "宿泊施設CVR分析").collect())
    second = {r.output_name: r.rows for r in jobs.periodic_reports(_ew(spark, sf001), scratch_dir).collect()}
    assert first == second and len(first) == 8
    assert snap == sorted(tuple(r) for r in sinks.read_output(spark, scratch_dir, "宿泊施設CVR分析").collect())


def test_rerun_with_fewer_sites_replaces_whole_output(spark, sf001, scratch_dir):
    jobs.periodic_reports(_ew(spark, sf001), scratch_dir)
    full = sinks.read_output(spark, scratch_dir, "宿泊施設CVR分析").count()
    reg = read_registry(spark, os.path.join(sf001, "site_registry.parquet"))
    fewer = reg.withColumn("enabled", F.when(F.col("list_position") == 0, F.lit(False)).otherwise(F.col("enabled")))
    jobs.periodic_reports(_ew(spark, sf001, fewer), scratch_dir)
    after = sinks.read_output(spark, scratch_dir, "宿泊施設CVR分析")
    assert after.count() < full
    assert after.where(F.col("dataset_name") == "KB-001_湖畔ロッジ").count() == 0


def test_no_site_with_rows_fails(spark, sf001, scratch_dir):
    reg = read_registry(spark, os.path.join(sf001, "site_registry.parquet")).withColumn("enabled", F.lit(False))
    reg = reg.withColumn("enabled", F.when(F.col("list_position") == 13, F.lit(True)).otherwise(F.col("enabled")))
    try:
        jobs.periodic_reports(_ew(spark, sf001, reg), scratch_dir)
    except jobs.NoSiteDataError:
        return
    raise AssertionError("expected NoSiteDataError")


def test_per_site_outputs_leave_absent_sites_untouched(spark, sf001, scratch_dir):
    jobs.per_dataset_sink(_ew(spark, sf001), scratch_dir)
    before = sinks.read_site_output(spark, scratch_dir, 0, "CVR").count()
    reg = read_registry(spark, os.path.join(sf001, "site_registry.parquet"))
    only_one = reg.withColumn("enabled", F.col("list_position") == 1)
    written = {r.output_name: r.rows for r in jobs.per_dataset_sink(_ew(spark, sf001, only_one), scratch_dir).collect()}
    assert set(written) == {"Forest Cabin 北杜 (KB-002)_CVR", "Forest Cabin 北杜 (KB-002)_ファネル"}
    assert sinks.read_site_output(spark, scratch_dir, 0, "CVR").count() == before


def test_landing_rerun_never_doubles(spark, sf001, scratch_dir):
    raw = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    store = os.path.join(scratch_dir, "store")
    a = sorted(tuple(r) for r in land_events(raw, store).collect())
    b = sorted(tuple(r) for r in land_events(raw, store).collect())
    assert a == b
    daily = raw.where(F.col("table_suffix").rlike("^[0-9]{8}$")).count()
    landed = spark.read.parquet(store).where("origin = 'daily'").count()
    assert landed == daily


def test_coverage_fails_without_site_rows(spark, sf001):
    from sitepulse.operators import scan

    reg = read_registry(spark, os.path.join(sf001, "site_registry.parquet"))
    only_empty = reg.withColumn("enabled", F.col("list_position") == 13)
    cov = scan.dataset_coverage(_ew(spark, sf001, only_empty))
    assert {r.status for r in cov.collect()} == {"disabled", "no_data"}
    try:
        scan.require_site_rows(cov)
    except scan.NoSiteDataError:
        return
    raise AssertionError("expected NoSiteDataError")


def test_command_line_monthly_run_writes_the_eight_outputs(spark, data_root, scratch_dir):
    from sitepulse.plans import cli

    tables_dir = os.path.join(data_root, "sf0.001")
    cli.main(["monthly", "--tables", tables_dir, "--out", scratch_dir, "--as-of", "2025-03-15"])
    for name in jobs.PERIODIC_OUTPUTS:
        assert "row_no" in sinks.read_output(spark, scratch_dir, name).columns
    assert sinks.read_output(spark, scratch_dir, "宿泊施設一覧").count() == 24
