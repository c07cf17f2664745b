"""Streams resume from their checkpoints without double counting and end equal to the batch results."""

import os

from pyspark.sql import functions as F

from sitepulse.config import ReportWindow
from sitepulse.operators import attribution, conversion
from sitepulse.operators.scan import EventWindow
from sitepulse.schema import EVENT_SCHEMA
from sitepulse.sources.events import read_events
from sitepulse.sources.registry import read_registry
from sitepulse.streaming import dedup, metrics
from sitepulse.streaming.source import read_event_stream
from tests.builders import event, events_df
import datetime as dt


def _split_input(spark, sf001, folder):
    raw = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    first = raw.where(F.col("event_timestamp") % 2 == 0)
    second = raw.where(F.col("event_timestamp") % 2 == 1)
    first.write.mode("overwrite").parquet(os.path.join(folder, "part1"))
    return raw, second


def _all_time(raw, registry):
    return EventWindow(raw, registry, ReportWindow(dt.date(2000, 1, 1), dt.date(2099, 12, 31)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cvr_stream_resumes_without_double_counting(spark, sf001, scratch_dir):
    registry = read_registry(spark, os.path.join(sf001, "site_registry.parquet"))
    raw, second = _split_input(spark, sf001, os.path.join(scratch_dir, "in"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    src = os.path.join(scratch_dir, "in", "*")
    metrics.start_streaming_cvr(read_event_stream(spark, src), registry, out, ckpt).awaitTermination()
    second.write.mode("overwrite").parquet(os.path.join(scratch_dir, "in", "part2"))
    raw.limit(50).write.mode("overwrite").parquet(os.path.join(scratch_dir, "in", "part3"))
    metrics.start_streaming_cvr(read_event_stream(spark, src), registry, out, ckpt).awaitTermination()
    got = metrics.read_streaming_cvr(spark, out, registry)
    assert _rows(got) == _rows(conversion.cvr(_all_time(raw, registry)))


def test_first_touch_stream_takes_a_late_earlier_event(spark, sf001, scratch_dir):
    registry = read_registry(spark, os.path.join(sf001, "site_registry.parquet"))
    raw = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    late = raw.where(F.col("event_timestamp") < 1720000000000000)
    early = raw.where(F.col("event_timestamp") >= 1720000000000000)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    src = os.path.join(scratch_dir, "in", "*")
    early.write.parquet(os.path.join(scratch_dir, "in", "a"))
    metrics.start_streaming_first_touch(read_event_stream(spark, src), registry, out, ckpt).awaitTermination()
    late.write.parquet(os.path.join(scratch_dir, "in", "b"))
    metrics.start_streaming_first_touch(read_event_stream(spark, src), registry, out, ckpt).awaitTermination()
    got = metrics.read_streaming_first_touch(spark, out, registry)
    assert _rows(got) == _rows(attribution.first_touch(_all_time(raw, registry)))


def test_events_are_packed_without_loss(spark):
    """All values are made up, among them text that is no valid UTF-8."""
    odd = [("é\"\\\n\0", (None, None, float("nan"))), ("", ("", -(2**63), 0.1)), (None, None), ("k", (None, None, None)), ("inf", ("null", 0, float("-inf")))]
    rows = [event("A", "20240401", None, "n", 1, p) for p in (None, [], odd)] + [("A", "20240401", "20240401", 2, "n", "u", None, None, None, None)]
    events = events_df(spark, rows)
    events = events.unionByName(events.withColumn("user_pseudo_id", F.expr("cast(X'61FF' as string)"))).drop("table_suffix")
    small = dedup.packed(events)
    assert small.where("length(fp) = 16").select("fp").distinct().count() == events.count() == 8
    back = dedup.unpacked(small)
    assert back.exceptAll(events).count() == events.exceptAll(back).count() == 0
    assert small.where("whole is not null").count() == 4


def test_dedup_stream_keeps_each_event_once_across_restarts(spark, sf001, scratch_dir):
    raw = read_events(spark, os.path.join(sf001, "ga_events.parquet"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    src = os.path.join(scratch_dir, "in", "*")
    raw.write.parquet(os.path.join(scratch_dir, "in", "a"))
    dedup.start_streaming_dedup(read_event_stream(spark, src), out, ckpt).awaitTermination()
    raw.write.parquet(os.path.join(scratch_dir, "in", "b"))
    dedup.start_streaming_dedup(read_event_stream(spark, src), out, ckpt).awaitTermination()
    got = dedup.read_streaming_dedup(spark, out)
    assert got.count() == raw.drop("table_suffix").distinct().count()
    assert EVENT_SCHEMA["event_params"].dataType == got.schema["event_params"].dataType


