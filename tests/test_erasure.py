"""Erasure from the landed store: exact, repeatable, and safe to stop. All visitors are made up."""

import pytest
from pyspark.sql import functions as F

from sitepulse.sources import erasure
from sitepulse.sources.landing import land_events, store_summary
from tests.builders import event, events_df

ROWS = [event("A", d, u, "page_view", i) for i, (d, u) in enumerate([("20240401", "a"), ("20240401", "a"), ("20240401", "b"), ("20240402", "a"), ("20240403", None), ("20240403", "b")])]
ROWS += [event("B", "20240401", "a", "page_view", 9), event("B", "20240405", "c", "page_view", 9, suffix="intraday_20240405"), event("A", "20240401", "a", "page_view", 9, suffix="junk")]


@pytest.fixture()
def store(spark, scratch_dir):
    land_events(events_df(spark, ROWS), f"{scratch_dir}/store", f"{scratch_dir}/aside")
    return f"{scratch_dir}/store"


def asked(spark, *pairs):
    return spark.createDataFrame([(*p, "x") for p in pairs], "dataset string, user_pseudo_id string, origin string")


def left(spark, store):
    rows = spark.read.parquet(store).where("origin is not null")
    return sorted((r.dataset, str(r.shard_date), r.user_pseudo_id or "") for r in rows.collect())


def report(df):
    return {r.dataset: tuple(r)[1:] for r in df.collect()}


REMAINING = [("A", "2024-04-01", "b"), ("A", "2024-04-03", ""), ("A", "2024-04-03", "b"), ("B", "2024-04-01", "a"), ("B", "2024-04-05", "c")]


def test_a_visitor_goes_from_one_dataset_only(spark, store, scratch_dir):
    requests = asked(spark, ("A", "a"), ("A", "a"), ("A", "unknown"), ("A", None))
    assert report(erasure.erase_visitors(spark, requests, store, f"{scratch_dir}/aside")) == {"A": (2, 3, 3, 2), "B": (0, 0, 2, 0)}
    assert left(spark, store) == REMAINING
    assert spark.read.parquet(f"{scratch_dir}/aside").count() == 0
    assert report(erasure.erase_visitors(spark, requests, store)) == {"A": (2, 0, 3, 0), "B": (0, 0, 2, 0)}
    everyone = [("B", "a"), ("B", "c")]
    assert report(erasure.erase_visitors(spark, asked(spark, *everyone), store))["B"] == (2, 2, 0, 2)
    assert {r.dataset: r.rows for r in store_summary(spark, store).where("shard_date = '2024-04-01'").collect()} == {"A": 1}
    assert spark.read.parquet(store).where("user_pseudo_id = 'a'").count() == 0


def test_stored_rows_are_not_shuffled(spark, store, monkeypatch):
    plans, write = [], erasure._write_days

    def planned(rows, path, mode):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path, mode)

    monkeypatch.setattr(erasure, "_write_days", planned)
    erasure.erase_visitors(spark, asked(spark, ("A", "a")), store)
    assert len(plans) == 3
    assert not any("partitioning(dataset" in p for p in plans)


def test_visitors_with_one_hash_are_told_apart(spark, store, monkeypatch):
    monkeypatch.setattr(erasure, "_visitor_hash", lambda: F.lit(7).cast("long"))
    erasure.erase_visitors(spark, asked(spark, ("A", "a")), store)
    assert left(spark, store) == REMAINING


def test_a_stop_while_days_are_replaced_loses_no_other_visitor(spark, store, monkeypatch):
    whole = erasure._write_days

    def stopped(rows, path, mode):
        if mode == "dynamic":  # one day has lost its rows and none has got its new ones
            whole(rows.where("shard_date = '2024-04-03'").limit(1).withColumn("origin", F.lit(None).cast("string")), path, mode)
            raise RuntimeError("stopped on purpose")
        whole(rows, path, mode)

    monkeypatch.setattr(erasure, "_write_days", stopped)
    with pytest.raises(RuntimeError):
        erasure.erase_visitors(spark, asked(spark, ("A", "a"), ("A", "b")), store)
    monkeypatch.setattr(erasure, "_write_days", whole)
    erasure.erase_visitors(spark, asked(spark, ("A", "a")), store)
    assert left(spark, store) == [r for r in REMAINING if r[:1] != ("A",) or r[2] == ""]
