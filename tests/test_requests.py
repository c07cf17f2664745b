"""Figures of past report requests, and what later requests restate, against loops over every window."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from sitepulse.config import months_back
from sitepulse.operators.requests import request_figures
from sitepulse.plans import tables
from sitepulse.schema import RUNS_SCHEMA
from sitepulse.sources.events import read_events
from sitepulse.sources.registry import read_registry
from sitepulse.sources.runs import read_runs
from tests.brute import is_day


def by_loops(spark, where):
    """Per accepted run, in order of firing: its id, period type and {(entry, period): (active, purchasers)}."""
    rows = defaultdict(list)
    for r in read_events(spark, f"{where}/ga_events.parquet").select("dataset", "table_suffix", "event_date", "event_name", "user_pseudo_id").collect():
        if is_day(r.table_suffix) and is_day(r.event_date):
            rows[r.dataset].append(r)
    entries = [e for e in read_registry(spark, f"{where}/site_registry.parquet").collect() if e.enabled]
    found, known = [], {}
    for run in sorted(read_runs(spark, f"{where}/report_runs.parquet").selectExpr("*", "unix_seconds(fired_at) as at").collect(), key=lambda r: (r.fired_at, r.run_id)):
        command = run.command or "monthly"
        if command not in ("monthly", "all", "quarterly"):
            continue
        end = dt.date(1970, 1, 1) + dt.timedelta(days=run.at // 86400)
        window = (months_back(end, 12).strftime("%Y%m%d"), end.strftime("%Y%m%d"), command == "quarterly")
        if window not in known:
            figures = known[window] = {}
            for e in entries:
                users = defaultdict(lambda: (set(), set()))
                for r in rows[e.dataset]:
                    if window[0] <= r.table_suffix <= window[1]:
                        y, m = r.event_date[:4], int(r.event_date[4:6])
                        active, booked = users[f"{y}-Q{(m + 2) // 3}" if window[2] else f"{y}-{m:02d}"]
                        active.add(r.user_pseudo_id)
                        if r.event_name == "purchase":
                            booked.add(r.user_pseudo_id)
                figures.update({((e.list_position, e.name, e.description), p): tuple(len(s - {None}) for s in sets) for p, sets in users.items()})
        found.append((run.run_id, window[2], known[window]))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requests_and_restatements_equal_loops_over_every_window(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    runs = by_loops(spark, where)
    got = {(r.run_id, (r.list_position, r.dataset_name, r.dataset_description), r.period): (r.active_users, r.purchase_users) for r in tables.run_request_cvr(spark, where).collect()}
    assert got == {(run, *key): counts for run, _, figures in runs for key, counts in figures.items()}
    previous, want = {}, set()
    for run, kind, figures in runs:
        before, old = previous.get(kind, (None, {}))
        previous[kind] = run, figures
        for (entry, period), (active, booked) in figures.items():
            if old.get((entry, period), (active, booked)) != (active, booked):
                was = old[entry, period]
                want.add((run, before, *entry, period, was[0], active, was[1], booked))
    assert want and {tuple(r) for r in tables.report_restatements(spark, where).collect()} == want


def test_a_longer_log_of_equal_windows_counts_no_user_again(spark, data_root):
    where = os.path.join(data_root, "sf0.001")
    raw, registry = read_events(spark, f"{where}/ga_events.parquet"), read_registry(spark, f"{where}/site_registry.parquet")
    runs = read_runs(spark, f"{where}/report_runs.parquet")
    doubled = runs.unionByName(runs.selectExpr("run_id + 1000 as run_id", "fired_at", "origin", "command", "months"))
    once, twice = (request_figures(raw, registry, r) for r in (runs, doubled))
    assert once.counts.count() == twice.counts.count() and 2 * once.run_periods.count() == twice.run_periods.count()
    # Most periods lie whole in most windows and share one count.
    assert once.run_periods.select("period", "first_day", "last_day").distinct().count() < once.run_periods.count() / 2


def test_a_log_without_accepted_requests(spark, data_root):
    where = os.path.join(data_root, "sf0.001")
    raw, registry = read_events(spark, f"{where}/ga_events.parquet"), read_registry(spark, f"{where}/site_registry.parquet")
    figures = request_figures(raw, registry, spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "cli", "weekly", 12)], RUNS_SCHEMA))
    assert figures.run_periods.count() == figures.counts.count() == 0
