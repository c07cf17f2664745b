"""Stored day sketches: close to exact counts, merged across runs, replaced and never added to."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from sitepulse.config import ReportWindow
from sitepulse.operators.daily_sketches import estimated_users, read_day_sketches, update_day_sketches
from sitepulse.plans import tables
from tests.brute import is_day, window_by_entry
from tests.builders import event, events_df, registry_df

REGISTRY = [(0, "Inn", "A", "events_", "", True), (1, "Off", "B", "events_", "", False)]
DAYS = ReportWindow(dt.date(2024, 4, 1), dt.date(2024, 7, 31))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    users = defaultdict(lambda: (set(), set()))
    for entry, rows in window_by_entry(spark, where).items():
        for r in rows:
            if is_day(r.event_date):
                d = dt.datetime.strptime(r.event_date, "%Y%m%d").date()
                for period in (("day", str(d)), ("month", f"{d:%Y-%m}"), ("quarter", f"{d.year}-Q{(d.month + 2) // 3}")):
                    active, booked = users[(*entry, *period)]
                    active.add(r.user_pseudo_id)
                    if r.event_name == "purchase":
                        booked.add(r.user_pseudo_id)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in tables.daily_user_sketches(spark, where).collect()}
    assert got.keys() == users.keys()
    for key, sets in users.items():
        for estimate, exact in zip(got[key], (len(s - {None}) for s in sets), strict=True):
            assert abs(estimate - exact) <= 0.05 * exact, (key, estimate, exact)


def found(spark, table):
    rows = estimated_users(read_day_sketches(spark, table, DAYS), registry_df(spark, REGISTRY)).collect()
    return {(r.period_type, r.period): (round(r.active_users_estimate), round(r.purchase_users_estimate)) for r in rows}


def test_later_runs_add_days_and_replace_those_they_cover(spark, scratch_dir):
    table = os.path.join(scratch_dir, "sketches")
    april = [event("A", "20240402", u, "page_view", 1) for u in ("a", "b", "", None)] + [event("B", "20240402", "x", "purchase", 1)]
    may = [event("A", "20240501", "a", "purchase", 2), event("A", "20240430", "c", "page_view", 3, suffix="20240501")]
    update_day_sketches(events_df(spark, april), table, dt.date(2024, 4, 1), dt.date(2024, 4, 30))
    update_day_sketches(events_df(spark, may), table, dt.date(2024, 5, 1), dt.date(2024, 5, 31))
    both = found(spark, table)
    assert {k: v for k, v in both.items() if k[0] != "day"} == {("month", "2024-04"): (4, 0), ("month", "2024-05"): (1, 1), ("quarter", "2024-Q2"): (4, 1)}
    update_day_sketches(events_df(spark, may), table, dt.date(2024, 5, 1), dt.date(2024, 5, 31))
    assert found(spark, table) == both
    # The export of 2 April was corrected: its day now has one user, and later days still count.
    update_day_sketches(events_df(spark, april[:1]), table, dt.date(2024, 4, 2), dt.date(2024, 4, 2))
    assert found(spark, table)["month", "2024-04"] == (2, 0)
    update_day_sketches(events_df(spark, []), table, dt.date(2024, 4, 2), dt.date(2024, 4, 2))
    assert found(spark, table)["month", "2024-04"] == (1, 0)


def test_dashboards_read_only_the_days_of_their_window(spark, scratch_dir):
    table = os.path.join(scratch_dir, "sketches")
    update_day_sketches(events_df(spark, [event("A", "20240402", "a", "page_view", 1)]), table, DAYS.start, DAYS.end)
    plan = read_day_sketches(spark, table, ReportWindow(dt.date(2024, 5, 1), dt.date(2024, 5, 2)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard_date" in plan
