"""The streamed store after stops and restarts. All events are made up."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from sitepulse.sources.landing import land_events
from sitepulse.streaming import landing
from sitepulse.streaming.source import read_event_stream
from tests.builders import event, events_df

FIRST = [event("A", "20240401", u, "page_view", 1, suffix="intraday_20240401") for u in "ab"] + [event("A", "20240331", "a", "page_view", 0), event("B", "20240401", "x", "page_view", 1, suffix="intraday_20240401")]
SECOND = [event("A", "20240401", u, "page_view", 1) for u in "abc"] + [event("A", "20240330", "a", "page_view", 0, suffix="20240331"), event("A", "20240401", "z", "page_view", 1, suffix="junk")]
# Intraday rows that arrive after the day's own rows.
THIRD = [event("A", "20240401", "a", "page_view", 1, suffix="intraday_20240401")]


def land(spark, folder, *files):
    for name, rows in files:
        events_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/in/{name}")
    stream = read_event_stream(spark, f"{folder}/in/*")
    landing.start_streaming_landing(stream, f"{folder}/store", f"{folder}/progress").awaitTermination()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("step", ["write_batch", "commit_batch", "withdraw_superseded"])
def test_a_stop_within_a_batch_loses_and_doubles_nothing(spark, scratch_dir, monkeypatch, step):
    land(spark, scratch_dir, ("a", FIRST))
    before = rows(landing.stream_store_summary(spark, f"{scratch_dir}/store"))
    assert [r[2:] for r in before] == [("daily", 1), ("intraday", 2), ("intraday", 1)]
    whole = getattr(landing, step)

    def stopped(*args):
        if step != "commit_batch":
            whole(*args)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(landing, step, stopped)
    with pytest.raises(StreamingQueryException):
        land(spark, scratch_dir, ("b", SECOND))
    if step != "withdraw_superseded":
        assert rows(landing.stream_store_summary(spark, f"{scratch_dir}/store")) == before
    monkeypatch.setattr(landing, step, whole)
    land(spark, scratch_dir)
    land(spark, scratch_dir, ("c", THIRD))
    want = land_events(events_df(spark, FIRST + SECOND + THIRD), f"{scratch_dir}/batch")
    assert rows(landing.stream_store_summary(spark, f"{scratch_dir}/store")) == rows(want)


def test_later_batches_leave_the_files_of_earlier_ones(spark, scratch_dir):
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{scratch_dir}/store/rows") for f in names if f.endswith(".parquet") and "origin=daily" in d}

    land(spark, scratch_dir, ("a", FIRST))
    earlier = files()
    land(spark, scratch_dir, ("b", SECOND))
    assert earlier and earlier < files()
    left = landing.read_stream_store(spark, f"{scratch_dir}/store").where("origin = 'intraday'").collect()
    assert [(r.dataset, r.user_pseudo_id) for r in left] == [("B", "x")]
