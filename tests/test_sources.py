"""Per-dataset shard folders with table prefixes, and calendar-period windows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sitepulse.config import calendar_period
from sitepulse.sources.events import read_events
from sitepulse.sources.sharded import read_sharded_export
from tests.builders import registry_df


def test_sharded_layout_honours_prefixes_and_skips_missing(spark, data_root, scratch_dir):
    raw = read_events(spark, os.path.join(data_root, "sf0.001", "ga_events.parquet"))
    picks = raw.select("dataset", "table_suffix").distinct().orderBy("dataset", "table_suffix").collect()
    chosen = [(r.dataset, r.table_suffix) for r in picks if r.dataset in ("analytics_418230571", "analytics_418230994")][:6]
    prefixes = {"analytics_418230571": "events_", "analytics_418230994": "ga4_"}
    for ds, sfx in chosen:
        part = raw.where((F.col("dataset") == ds) & (F.col("table_suffix") == sfx)).drop("dataset", "table_suffix")
        part.write.parquet(os.path.join(scratch_dir, ds, f"{prefixes[ds]}{sfx}"))
    registry = registry_df(
        spark,
        [
            (0, "a", "analytics_418230571", None, "", True),
            (1, "b", "analytics_418230994", "ga4_", "", True),
            (2, "c", "analytics_missing", "events_", "", True),
            (3, "d", "analytics_418230994", "events_", "", False),
        ],
    )
    got = read_sharded_export(spark, scratch_dir, registry)
    want = raw.join(spark.createDataFrame(chosen, "dataset string, table_suffix string"), ["dataset", "table_suffix"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


@pytest.mark.parametrize(
    "day,period,which,start,end",
    [
        ("2024-02-10", "month", "current", "2024-02-01", "2024-02-29"),
        ("2024-01-10", "month", "previous", "2023-12-01", "2023-12-31"),
        ("2024-02-10", "quarter", "current", "2024-01-01", "2024-03-31"),
        ("2024-02-10", "quarter", "previous", "2023-10-01", "2023-12-31"),
        ("2024-02-10", "quarter", "last", "2023-10-01", "2023-12-31"),
    ],
)
def test_calendar_period(day, period, which, start, end):
    w = calendar_period(day, period, which)
    assert (w.start, w.end) == (dt.date.fromisoformat(start), dt.date.fromisoformat(end))


def test_calendar_period_rejects_unknown():
    with pytest.raises(ValueError):
        calendar_period("2024-02-10", "week")
