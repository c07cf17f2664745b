"""Registry entries and users that are easily lost: repeated names, missing datasets, empty ids. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from sitepulse.config import ReportWindow
from sitepulse.operators.approx import approx_cvr
from sitepulse.operators.conversion import cvr
from sitepulse.operators.overlap import cross_site_audience_overlap
from sitepulse.operators.scan import EventWindow
from sitepulse.plans.pivots import cvr_pivot
from sitepulse.streaming.metrics import read_streaming_cvr
from tests.builders import event, events_df, registry_df


def window(spark, entries, rows):
    return EventWindow(events_df(spark, rows), registry_df(spark, entries), ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 2, 29)))


def test_pivot_keeps_entries_of_one_name(spark):
    rows = [event("A", "20240105", "u", "purchase", 1), event("B", "20240106", "u", "page_view", 2)]
    ew = window(spark, [(0, "Inn", "A", "events_", "", True), (1, "Inn", "B", "events_", "", True)], rows)
    assert [(r.row_no, r["2024-01"]) for r in cvr_pivot(cvr(ew)).orderBy("row_no").collect()] == [(1, "100.00%"), (2, "0.00%")]


def test_empty_user_id_is_estimated_like_any_other(spark):
    ew = window(spark, [(0, "Inn", "A", "events_", "", True)], [event("A", "20240105", "", "purchase", 1)])
    assert [(r.active_users_estimate, r.cvr_estimate) for r in approx_cvr(ew).collect()] == [(1.0, 1.0)]


def test_overlap_ignores_an_entry_without_dataset(spark):
    entries = [(0, "a", "A", "events_", "", True), (1, "b", "B", "events_", "", True), (2, "c", None, "events_", "", True)]
    ew = window(spark, entries, [event(s, "20240105", "u", "page_view", 1) for s in "AB"])
    assert [r.shared_users for r in cross_site_audience_overlap(ew).collect()] == [1]


def test_stream_without_rows_reads_as_empty(spark, scratch_dir):
    log = spark.createDataFrame([], "dataset string, period string, active_users long, purchase_users long").withColumn("batch", F.lit(0).cast("long"))
    log.write.partitionBy("batch").parquet(f"{scratch_dir}/cvr_log")
    assert read_streaming_cvr(spark, scratch_dir, registry_df(spark, [(0, "a", "A", "events_", "", True)])).count() == 0
