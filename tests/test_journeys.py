"""Attribution over all channels and visitor cohorts against plain loops over the window rows."""

import os
from collections import defaultdict
from fractions import Fraction

import pytest

from sitepulse.config import trailing_window
from sitepulse.operators.journeys import booking_attribution, visitor_cohorts
from sitepulse.operators.scan import EventWindow
from sitepulse.plans import tables
from tests.brute import close, first_value, is_day, window_by_entry
from tests.builders import event, events_df, params, registry_df


def label_of(row):
    source = first_value(row, "source")
    medium = first_value(row, "medium")
    source = source if source is not None else row.traffic_source and row.traffic_source.source
    medium = medium if medium is not None else row.traffic_source and row.traffic_source.medium
    return source, medium


def text(pair):
    return f"{'(direct)' if pair[0] is None else pair[0]} / {'(none)' if pair[1] is None else pair[1]}"


def by_user(rows):
    users = defaultdict(list)
    for r in rows:
        if r.user_pseudo_id is not None:
            users[r.user_pseudo_id].append(r)
    return users


def credits_by_loops(rows):
    credit = defaultdict(list)
    for mine in by_user(rows).values():
        booked = min((r.event_timestamp for r in mine if r.event_name == "purchase"), default=None)
        if booked is None:
            continue
        tagged = [r for r in mine if r.event_timestamp <= booked and (first_value(r, "source") is not None or first_value(r, "medium") is not None)]
        first = min(mine, key=lambda r: (r.event_timestamp, *((x is not None, x or "") for x in label_of(r))))
        labels = {text(label_of(r)) for r in tagged or [first]}
        for label in labels:
            credit[label].append(Fraction(1, len(labels)))
    return credit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_booking_credit_equals_loops_over_every_user(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    want = []
    for entry, rows in window_by_entry(spark, where).items():
        credit = credits_by_loops(rows)
        bookers = sum(map(sum, credit.values()))
        want += [(*entry, label, len(c), float(sum(c)), float(sum(c) / bookers)) for label, c in credit.items()]
    assert want and close([tuple(r) for r in tables.booking_attribution(spark, where).collect()], want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_equal_loops_over_every_user(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    want = []
    for entry, rows in window_by_entry(spark, where).items():
        active, booked, size = defaultdict(int), defaultdict(list), defaultdict(int)
        for mine in by_user(r for r in rows if is_day(r.event_date)).values():
            months = {int(r.event_date[:4]) * 12 + int(r.event_date[4:6]) for r in mine}
            first = min(months)
            size[first] += 1
            for m in months:
                active[first, m - first] += 1
            bookings = [int(r.event_date[:4]) * 12 + int(r.event_date[4:6]) - first for r in mine if r.event_name == "purchase"]
            booked[first] += sorted(bookings)[:1]
        for (first, offset), n in active.items():
            cohort = f"{(first - 1) // 12}-{(first - 1) % 12 + 1:02d}"
            want.append((*entry, cohort, offset, size[first], n, n / size[first], sum(b <= offset for b in booked[first])))
    assert want and close([tuple(r) for r in tables.visitor_cohorts(spark, where).collect()], want)


def test_a_crawler_is_reduced_before_its_user_rows_meet(spark):
    """A made-up crawler with many tagged hits leaves one row per channel for the per-user step."""
    rows = [event("A", "20240401", "bot", "page_view", t, params(source=f"s{t % 3}")) for t in range(3000)]
    rows += [event("A", "20240402", "bot", "purchase", 5000), event("A", "20240402", "bot", "page_view", 6000, params(source="late"))]
    ew = EventWindow(events_df(spark, rows), registry_df(spark, [(0, "Inn", "A", "events_", "", True)]), trailing_window("2025-03-15"))
    got = {r.source_medium: (r.bookers, round(r.credited_bookings, 9)) for r in booking_attribution(ew).collect()}
    assert got == {f"s{i} / (none)": (1, round(1 / 3, 9)) for i in range(3)}


def test_a_month_without_bookings_keeps_the_running_total(spark):
    rows = [event("A", f"2024{m}05", u, n, i) for i, (m, u, n) in enumerate([("04", "a", "purchase"), ("04", "b", "page_view"), ("05", "b", "page_view"), ("07", "b", "purchase")])]
    ew = EventWindow(events_df(spark, rows), registry_df(spark, [(0, "Inn", "A", "events_", "", True)]), trailing_window("2025-03-15"))
    assert sorted((r.month_offset, r.active_users, r.booked_users) for r in visitor_cohorts(ew).collect()) == [(0, 2, 1), (1, 1, 1), (3, 1, 2)]
