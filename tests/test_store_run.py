"""Reports from the partitioned store equal those from the raw export, and every exported row is accounted for."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sitepulse.config import trailing_window
from sitepulse.operators.scan import EventWindow
from sitepulse.plans import cli, jobs, sinks, tables
from sitepulse.plans.store_run import scheduled_store_run, unlanded_rows
from sitepulse.sources.events import read_events, read_landed_events, window_rows
from sitepulse.sources.registry import read_registry
from sitepulse.sources.sharded import SHARD_SCHEMA, read_sharded_export
from tests.builders import event, events_df, registry_df

WINDOW = trailing_window("2025-03-15")


def outputs(spark, root):
    return {n: sorted(map(str, sinks.read_output(spark, root, n).collect())) for n in jobs.PERIODIC_OUTPUTS}


def test_store_reports_equal_those_of_the_raw_export(spark, data_root, scratch_dir):
    where = os.path.join(data_root, "sf0.001")
    raw, registry = read_events(spark, f"{where}/ga_events.parquet"), read_registry(spark, f"{where}/site_registry.parquet")
    jobs.periodic_reports(EventWindow(raw, registry, WINDOW), f"{scratch_dir}/raw")
    run = [{r.output_name: r.rows for r in tables.scheduled_store_run(spark, where, f"{scratch_dir}/store", f"{scratch_dir}/out").collect()} for _ in range(2)]
    assert run[0] == run[1] and len(run[0]) == 11
    assert outputs(spark, f"{scratch_dir}/raw") == outputs(spark, f"{scratch_dir}/out")
    assert run[0]["landed"] + run[0]["superseded"] + run[0]["set_aside"] == raw.count()
    plan = window_rows(read_landed_events(spark, f"{scratch_dir}/store"), WINDOW)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard_date" in plan and "shard_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_row_is_landed_superseded_or_set_aside(spark):
    suffixes = ["20240401", "intraday_20240401", "intraday_20240401", "intraday_20240402", "20241301", "intraday_x", "", "intraday_20241301"]
    rows = [event("A", "20240401", "u", "page_view", 1, suffix=s or "x") for s in suffixes] + [event("B", "20240401", "u", "page_view", 1, suffix="intraday_20240401")]
    assert {r.output_name: r.rows for r in unlanded_rows(events_df(spark, rows)).collect()} == {"superseded": 2, "set_aside": 4}
    assert {r.rows for r in unlanded_rows(events_df(spark, [])).collect()} == {0}


def test_run_from_one_folder_per_dataset_and_shard(spark, scratch_dir):
    rows = [event("A", "20240401", "u", "purchase", 1), event("A", "20240501", "v", "page_view", 2), event("B", "20240401", "u", "first_visit", 3)]
    registry = registry_df(spark, [(0, "Inn", "A", "ga_", "", True), (1, "Hut", "B", None, "", True), (2, "New", "C", None, "", True)])
    for r in rows:
        shard = events_df(spark, [r]).select(*SHARD_SCHEMA.fieldNames())
        shard.write.parquet(f"{scratch_dir}/export/{r[0]}/{'ga_' if r[0] == 'A' else 'events_'}{r[1]}")
    raw = read_sharded_export(spark, f"{scratch_dir}/export", registry)
    got = {r.output_name: r.rows for r in scheduled_store_run(raw, registry, WINDOW, f"{scratch_dir}/store", f"{scratch_dir}/out").collect()}
    assert (got["landed"], got["superseded"], got["set_aside"], got["宿泊施設CVR分析"]) == (3, 0, 0, 3)
    days = {r.shard_date for r in spark.read.parquet(f"{scratch_dir}/store").where(F.col("dataset") == "A").collect()}
    assert days == {dt.date(2024, 4, 1), dt.date(2024, 5, 1)}
    registry.write.parquet(f"{scratch_dir}/tables/site_registry.parquet")
    where = ["--tables", f"{scratch_dir}/tables", "--shards", f"{scratch_dir}/export", "--store", f"{scratch_dir}/store2", "--out", f"{scratch_dir}/out2"]
    cli.main(["quarterly", *where, "--as-of", "2025-03-15"])
    assert {r.period for r in sinks.read_output(spark, f"{scratch_dir}/out2", "宿泊施設CVR分析").collect()} == {"2024-Q2"}
