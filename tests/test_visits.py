"""Visits, unfinished bookings and tracking gaps against loops over the window rows."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from sitepulse.config import DEFAULT_FUNNEL_STAGES, trailing_window
from sitepulse.operators import visits
from sitepulse.operators.pages import page_path
from sitepulse.operators.scan import EventWindow
from sitepulse.plans import sinks, tables
from tests.brute import close, first_value, is_day, window_by_entry
from tests.builders import event, events_df, params, registry_df
from tests.test_journeys import by_user

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
STAGE = {n: s for s, _, names in DEFAULT_FUNNEL_STAGES for n in names}
SECOND = 1_000_000


def path_of(url):
    if url is None or "://" not in url:
        return None
    rest = url.split("://", 1)[1]
    host = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[host:]
    return path[: min([path.find(c) for c in "?#" if c in path], default=len(path))] or "/"


def pages(rows):
    return [(r.event_timestamp, p) for r in rows if (p := path_of(first_value(r, "page_location"))) is not None]


@FOLDERS
def test_visits_equal_loops_over_every_user(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    want = []
    for entry, rows in window_by_entry(spark, where).items():
        found = defaultdict(lambda: [0, 0, 0])
        for mine in by_user(rows).values():
            sessions, last = [], None
            for r in sorted(mine, key=lambda r: r.event_timestamp):
                if last is None or r.event_timestamp - last > 1800 * SECOND:
                    sessions.append([])
                sessions[-1].append(r)
                last = r.event_timestamp
            for s in sessions:
                days = [r.event_date for r in s if is_day(r.event_date)]
                if days:
                    counts = found[f"{min(days)[:4]}-{min(days)[4:6]}", min(pages(s), default=(0, ""))[1]]
                    for i, yes in enumerate((True, len({p for _, p in pages(s)}) <= 1, any(r.event_name == "purchase" for r in s))):
                        counts[i] += yes
        want += [(*entry, *key, *counts, counts[2] / counts[0]) for key, counts in found.items()]
    assert want and close([tuple(r) for r in tables.visit_sessions(spark, where).collect()], want)


def test_pieces_of_an_hour_are_joined_and_pauses_are_exact(spark):
    hour = 3600 * SECOND
    starts = [hour - 1, hour, hour + 1800 * SECOND, hour + 3601 * SECOND, hour + 5401 * SECOND + 1]
    rows = [event("A", "20240401", "u", "page_view", t, params(page_location=f"https://h.com/{i // 3}")) for i, t in enumerate(starts)]
    ew = EventWindow(events_df(spark, rows), registry_df(spark, [(0, "Inn", "A", "events_", "", True)]), trailing_window("2025-03-15"))
    got = sorted((r.started_at, r.ended_at, r.entry_page, r.single_page) for r in visits.visits(ew).collect())
    assert got == [(starts[0], starts[2], "/0", True), (starts[3], starts[3], "/1", True), (starts[4], starts[4], "/1", True)]


def test_page_ends_at_the_query_and_starts_after_the_host(spark):
    urls = ["https://h.com", "https://h.com?next=/a", "https://h.com#/a", "https://h.com/a?b://c/d", "https://h.com?u=http://x/y", "/a", "", None, "x://"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(page_path(visits.F.col("url"))).collect()
    assert [r[0] for r in got] == [path_of(u) for u in urls] == ["/", "/", "/", "/a", "/", None, None, None, "/"]


@FOLDERS
def test_unfinished_bookings_equal_loops_over_every_user(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    want = []
    for entry, rows in window_by_entry(spark, where).items():
        for user, mine in by_user(rows).items():
            done = max((r.event_timestamp for r in mine if STAGE.get(r.event_name) == 5), default=None)
            left = [r for r in mine if STAGE.get(r.event_name) in (3, 4) and (done is None or r.event_timestamp > done)]
            if left:
                want.append((*entry, user, max(r.event_timestamp for r in left), max(STAGE[r.event_name] for r in left), done is not None))
    assert want and close([tuple(r) for r in tables.abandoned_bookings(spark, where).collect()], want)


def test_a_site_without_unfinished_bookings_replaces_its_list(spark, scratch_dir):
    entries = registry_df(spark, [(0, "Inn", "A", "events_", "", True), (1, "Hut", "B", "events_", "", True)])
    begun = [event(d, "20240401", "u", "begin_checkout", 1) for d in "AB"]

    def write(rows, registry):
        ew = EventWindow(events_df(spark, rows), registry, trailing_window("2025-03-15"))
        found = visits.abandoned_bookings(ew)
        sinks.write_lists(found, ew.entries, "user_pseudo_id", scratch_dir, "lists")
        return sorted(r.list_position for r in sinks.read_lists(found, "user_pseudo_id", scratch_dir, "lists").collect())

    assert write(begun, entries) == [0, 1]
    assert write([*begun, event("A", "20240401", "u", "purchase", 1)], entries.where("list_position = 0")) == [1]


@FOLDERS
def test_tracking_gaps_equal_loops_over_every_day(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    end, want = dt.date(2025, 3, 15), []
    for entry, rows in window_by_entry(spark, where).items():
        seen, users, everyone = defaultdict(set), defaultdict(set), set()
        for r in rows:
            day = dt.datetime.strptime(r.table_suffix, "%Y%m%d").date()
            seen[None].add(day)
            users[day].add(r.user_pseudo_id)
            everyone.add(r.user_pseudo_id)
            if r.event_name in STAGE:
                seen[r.event_name].add(day)
                users[r.event_name].add(r.user_pseudo_id)
        for name in set(seen) - {None}:
            days = sorted(seen[name]) + [end + dt.timedelta(1)]
            for a, b in zip(days, days[1:], strict=False):
                gap = [a + dt.timedelta(i) for i in range(1, (b - a).days)]
                if len(gap) >= 7:
                    visitors = len(set().union(*(users.get(d, set()) for d in gap)) - {None})
                    total = len(everyone - {None})
                    expected = visitors * len(users[name] - {None}) / total if total else None
                    want.append((*entry, name, gap[0], gap[-1], len(gap), gap[-1] == end, sum(d in seen[None] for d in gap), visitors, expected))
    assert want and close([tuple(r) for r in tables.tracking_gaps(spark, where).collect()], want)
