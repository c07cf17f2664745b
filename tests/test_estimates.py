"""Approximate, forecast and propensity queries against exact or brute-force computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.plans import tables


def test_approx_active_users_within_five_percent(spark, sf001):
    exact = {(r.list_position, r.period): r for r in tables.cvr(spark, sf001).collect()}
    est = tables.approx_cvr(spark, sf001).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[(r.list_position, r.period)]
        for got, want in ((r.active_users_estimate, e.active_users), (r.purchase_users_estimate, e.purchase_users)):
            if want == 0:
                assert got == 0
            else:
                assert abs(got - want) <= 0.05 * want
        if e.cvr is None:
            assert r.cvr_estimate is None
        elif e.cvr == 0:
            assert r.cvr_estimate == 0
        else:
            assert abs(r.cvr_estimate - e.cvr) <= 0.10 * e.cvr


def test_approx_top_pages_error_bounds(spark, sf001):
    ew = tables.event_window(spark, sf001)
    from sitepulse.operators.pages import page_views

    exact = page_views(ew).groupBy("dataset", "period", "page_path").count()
    exact = ew.tag(exact).collect()
    by_group = {}
    for r in exact:
        by_group.setdefault((r.list_position, r.period), {})[r.page_path] = r["count"]
    est = tables.approx_top_pages(spark, sf001).collect()
    got = {}
    for r in est:
        got.setdefault((r.list_position, r.period), {})[r.page_path] = r.page_views_estimate
    for key, counts in by_group.items():
        n = sum(counts.values())
        top = sorted(counts.values(), reverse=True)
        c20 = top[19] if len(top) >= 20 else 0
        g = got.get(key, {})
        assert len(g) <= 20
        for path, e in g.items():
            assert abs(e - counts[path]) <= 0.01 * n
        for path, c in counts.items():
            if c > c20 + 0.02 * n:
                assert path in g


def test_forecast_covers_every_site_by_one_formula(spark, sf001):
    import calendar

    history = {}
    for r in tables.cvr(spark, sf001).collect():
        year, month = int(r.period[:4]), int(r.period[5:])
        days = calendar.monthrange(year, month)[1]
        covered = {"2024-03": days - 14, "2025-03": 15}.get(r.period, days)
        history.setdefault(r.list_position, []).append((year * 12 + month - 1, r.active_users * days / covered))
    forecast = {r.list_position: r for r in tables.conversion_forecast(spark, sf001).collect()}
    assert set(forecast) == set(history)
    for position, points in history.items():
        x, y = np.array(points, float).T
        spread = ((x - x.mean()) ** 2).sum()
        slope = ((x - x.mean()) * (y - y.mean())).sum() / spread if spread else 0.0
        expected = y.mean() + spread / (spread + 10) * slope * (2025 * 12 + 2 - x.mean())
        assert forecast[position].forecast_period == "2025-03"
        assert forecast[position].active_users_forecast == pytest.approx(max(expected, 0.0))


def test_propensity_scores_every_window_user_once(spark, sf001):
    rows = tables.purchase_propensity(spark, sf001).collect()
    assert rows and all(0.0 <= r.propensity <= 1.0 for r in rows)
    assert len({(r.list_position, r.user_pseudo_id) for r in rows}) == len(rows) == tables.first_touch(spark, sf001).count()


def test_propensity_ranks_held_out_buyers_above_others(spark):
    from sitepulse.config import ReportWindow
    from sitepulse.operators import forecast
    from sitepulse.operators.scan import EventWindow
    from tests.builders import event, events_df, params, registry_df
    import datetime as dt

    # Made-up users: visitors who reach checkout in a month buy in the next one.
    rows, t = [], 0
    for month in range(1, 7):
        day = f"2024{month:02d}05"
        nxt = f"2024{month + 1:02d}06"
        for u in range(40):
            uid = f"m{month}u{u}"
            t += 1
            rows.append(event("A", day, uid, "page_view", t, params(x="1"), "mobile"))
            if u % 2 == 0:
                t += 1
                rows.append(event("A", day, uid, "begin_checkout", t, params(x="1"), "mobile"))
                t += 1
                rows.append(event("A", nxt, uid, "purchase", t, params(x="1"), "mobile"))
    ew = EventWindow(
        events_df(spark, rows),
        registry_df(spark, [(0, "A", "A", "events_", "a", True)]),
        ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 6, 30)),
    )
    scored = {r.user_pseudo_id: r.propensity for r in forecast.purchase_propensity(ew).collect()}
    buyers = [p for u, p in scored.items() if u.startswith("m6") and int(u.split("u")[1]) % 2 == 0]
    others = [p for u, p in scored.items() if u.startswith("m6") and int(u.split("u")[1]) % 2 == 1]
    assert buyers and others and min(buyers) > max(others)
