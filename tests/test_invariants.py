"""Properties every result must keep, checked on the small table copy with nulls and repeats."""

import os

import pytest
from pyspark.sql import functions as F

from sitepulse.config import trailing_window
from sitepulse.operators import conversion, demographics, funnel, journeys, scan, visits
from sitepulse.sources.events import read_events
from sitepulse.sources.registry import read_registry
from tests.brute import close


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = os.path.join(data_root, "odd")
    events = read_events(spark, os.path.join(d, "ga_events.parquet"))
    registry = read_registry(spark, os.path.join(d, "site_registry.parquet"))
    return events, registry


def _window(events, registry):
    return scan.EventWindow(events, registry, trailing_window("2025-03-15"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_no_ads_counts_never_exceed_basic(odd):
    ew = _window(*odd)
    j = conversion.cvr(ew).join(conversion.cvr_excluding_ads(ew), ["list_position", "period"])
    for r in j.collect():
        assert r.active_users_no_ads <= r.active_users
        assert r.purchase_users_no_ads <= r.purchase_users


def test_adding_a_dataset_changes_no_other(odd):
    events, registry = odd
    extra = events.where(F.col("dataset") == "analytics_418230571").withColumn("dataset", F.lit("analytics_new"))
    reg2 = registry.unionByName(
        registry.limit(1).select(
            F.lit(99).alias("list_position"),
            F.lit("New").alias("name"),
            F.lit("analytics_new").alias("dataset"),
            "table_prefix",
            "description",
            F.lit(True).alias("enabled"),
        )
    )
    base = conversion.cvr(_window(events, registry))
    more = conversion.cvr(_window(events.unionByName(extra), reg2)).where(F.col("list_position") != 99)
    assert _rows(base) == _rows(more)


def test_repeated_events_change_no_journey_visit_or_gap(odd):
    events, registry = odd
    doubled = events.unionByName(events).repartition(7)
    a, b = _window(events, registry), _window(doubled, registry)
    for f in (journeys.booking_attribution, journeys.visitor_cohorts, visits.visits, visits.abandoned_bookings, visits.tracking_gaps):
        assert close([tuple(r) for r in f(a).collect()], [tuple(r) for r in f(b).collect()]), f


def test_credits_add_up_to_the_bookers_of_a_site(odd):
    ew = _window(*odd)
    bought = ew.window_events.where("event_name = 'purchase' and user_pseudo_id is not null").groupBy("dataset").agg(F.count_distinct("user_pseudo_id").alias("bookers"))
    want = {r.list_position: r.bookers for r in ew.tag(bought).collect()}
    sums = journeys.booking_attribution(ew).groupBy("list_position").agg(F.sum("credited_bookings").alias("credit"), F.sum("credit_share").alias("share"))
    assert {r.list_position: round(r.credit, 6) for r in sums.collect()} == want
    assert all(r.share == pytest.approx(1.0) for r in sums.collect())
