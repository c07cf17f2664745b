"""Hand-derived results for the edge cases of the metric definitions (two sites, Jan-Apr 2024)."""

import datetime as dt

import pytest

from sitepulse.config import ReportWindow
from sitepulse.operators import conversion, demographics, funnel, scan, trends
from tests.builders import event, events_df, params, registry_df

E = event
ROWS = [
    E("A", "20231231", "u3", "first_visit", 0, params(medium="cpm"), "tablet"),
    E("A", "20240105", "u1", "first_visit", 1, params(source="google", medium="cpm", age="25-34", gender="female"), "mobile"),
    E("A", "20240106", "u1", "view_item", 2, params(age="35-44"), "desktop"),
    E("A", "20240107", "u1", "purchase", 3, params(x="1"), "mobile"),
    E("A", "20240110", "u2", "first_visit", 4, params(source="google", medium="cpc"), "mobile"),
    E("A", "20240111", "u2", "プラン選択", 5, params(gender="male"), "mobile"),
    E("A", "20240112", "u2", "purchase", 6, [], "mobile"),
    E("A", "20240115", "u3", "view_item", 7, params(x="1"), "tablet", source="newsletter"),
    E("A", "20240116", "u3", "予約完了", 8, params(source="bing", medium="organic"), "tablet"),
    E("A", "20240201", "u2", "page_view", 9, params(x="1"), "mobile"),
    E("A", "20240202", "u4", "first_open", 10, params(medium="CPM"), None),
    E("A", "20240430", "u4", "purchase", 11, params(x="1"), "desktop"),
    E("B", "20240101", "u1", "first_visit", 12, params(x="1"), "desktop"),
    E("B", "20240121", "u1", "begin_checkout", 13, params(x="1"), "desktop"),
    E("B", "20240122", None, "purchase", 14, params(x="1"), "desktop"),
    E("B", "20240123", "u1", "purchase", 15, params(x="1"), "desktop"),
    E("B", "20240305", "u1", "purchase", 16, params(x="1"), "desktop"),
    E("B", "20240306", "u5", "page_view", 17, params(x="1"), "desktop"),
]
REGISTRY = [(0, "Site A", "A", "events_", "a", True), (1, "Site B", "B", "events_", "b", True)]


@pytest.fixture(scope="module")
def ew(spark):
    window = ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 4, 30), "month")
    return scan.EventWindow(events_df(spark, ROWS), registry_df(spark, REGISTRY), window)


def _by(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_cvr_and_no_ads(ew):
    c = _by(conversion.cvr(ew), "dataset_name", "period")
    assert {k: (r.active_users, r.purchase_users) for k, r in c.items()} == {
        ("Site A", "2024-01"): (3, 2),
        ("Site A", "2024-02"): (2, 0),
        ("Site A", "2024-04"): (1, 1),
        ("Site B", "2024-01"): (1, 1),
        ("Site B", "2024-03"): (2, 1),
    }
    n = _by(conversion.cvr_excluding_ads(ew), "dataset_name", "period")
    assert {k: (r.active_users_no_ads, r.purchase_users_no_ads) for k, r in n.items()} == {
        ("Site A", "2024-01"): (2, 1),
        ("Site A", "2024-02"): (2, 0),
        ("Site A", "2024-04"): (1, 1),
        ("Site B", "2024-01"): (1, 1),
        ("Site B", "2024-03"): (2, 1),
    }


def test_change_rate_skips_gaps_and_zeros(ew):
    ch = _by(trends.cvr_change(conversion.cvr(ew), conversion.cvr_excluding_ads(ew)), "dataset_name", "period")
    assert ch[("Site A", "2024-01")].change_rate is None
    assert ch[("Site A", "2024-02")].change_rate is None
    assert ch[("Site A", "2024-04")].change_rate is None
    assert ch[("Site B", "2024-03")].change_rate == pytest.approx(0.5)
    assert ch[("Site B", "2024-03")].change_rate_percentage == "-50.00%"


def test_funnel_is_open_and_counts_null_user(ew):
    f = _by(funnel.funnel(ew), "dataset_name", "period")
    cols = ["first_visit_users", "plan_selection_users", "booking_input_users", "personal_info_users", "completion_users"]
    got = {k: tuple(r[c] for c in cols) for k, r in f.items()}
    assert got == {
        ("Site A", "2024-01"): (2, 3, 0, 0, 3),
        ("Site A", "2024-02"): (1, 0, 0, 0, 0),
        ("Site A", "2024-04"): (0, 0, 0, 0, 1),
        ("Site B", "2024-01"): (1, 0, 1, 0, 2),
        ("Site B", "2024-03"): (0, 0, 0, 0, 1),
    }
    a = f[("Site A", "2024-01")]
    assert a.hp_to_plan_rate == pytest.approx(1.5)
    assert a.plan_to_booking_rate == 0.0
    assert a.booking_to_personal_rate is None and a.personal_to_completion_rate is None


def test_demographics_maximum_and_invisible_events(ew):
    d = _by(demographics.demographics(ew), "dataset_name", "period", "demographic_type", "demographic_value")
    got = {k: (r.total_users, r.purchase_users) for k, r in d.items()}
    assert got == {
        ("Site A", "2024-01", "age", "35-44"): (1, 1),
        ("Site A", "2024-01", "gender", "female"): (1, 1),
        ("Site A", "2024-01", "gender", "male"): (1, 0),
        ("Site A", "2024-01", "device", "mobile"): (2, 1),
        ("Site A", "2024-01", "device", "tablet"): (1, 0),
        ("Site A", "2024-02", "device", "mobile"): (1, 0),
        ("Site A", "2024-04", "device", "desktop"): (1, 1),
        ("Site B", "2024-01", "device", "desktop"): (1, 2),
        ("Site B", "2024-03", "device", "desktop"): (2, 1),
    }


def test_repeated_key_first_wins_and_ties(spark):
    rows = [
        E("A", "20240105", "u1", "first_visit", 5, params(medium="organic") + params(medium="cpm"), "mobile"),
        E("A", "20240105", "u2", "first_visit", 7, params(medium="cpm"), "mobile"),
        E("A", "20240105", "u2", "first_open", 7, None, "mobile"),
        E("A", "20240105", "u3", "page_view", 9, params(source="b"), "mobile"),
        E("A", "20240105", "u3", "page_view", 9, params(source="a"), "mobile"),
    ]
    w = scan.EventWindow(
        events_df(spark, rows),
        registry_df(spark, REGISTRY[:1]),
        ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    )
    from sitepulse.operators import attribution

    acq = _by(attribution.first_acquisition_medium(w), "user_pseudo_id")
    assert acq["u1"].first_medium == "organic"
    assert acq["u2"].first_medium is None
    assert attribution.ad_users(w).count() == 0
    ft = _by(attribution.first_touch(w), "user_pseudo_id")
    assert ft["u3"].first_source == "a"
    assert ft["u2"].first_source is None and ft["u2"].first_medium is None


def test_period_with_only_ad_users_has_no_row(spark):
    rows = [E("A", "20240105", "u1", "first_visit", 1, params(medium="display_cpm"), "mobile")]
    w = scan.EventWindow(
        events_df(spark, rows), registry_df(spark, REGISTRY[:1]), ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    )
    assert conversion.cvr(w).count() == 1
    assert conversion.cvr_excluding_ads(w).count() == 0


def test_latest_cvr_and_funnel_periods_may_differ_and_ties_keep_registry_order(spark):
    rows = [
        E("A", "20240105", "u1", "first_visit", 1, params(x="1"), "mobile"),
        E("A", "20240205", "u2", "page_view", 2, params(x="1"), "mobile"),
        E("B", "20240105", "u1", "page_view", 3, params(x="1"), "mobile"),
    ]
    w = scan.EventWindow(
        events_df(spark, rows), registry_df(spark, REGISTRY), ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    )
    s = _by(trends.comparison_summary(conversion.cvr(w), funnel.funnel(w)), "dataset_name")
    assert (s["Site A"].cvr_period, s["Site A"].funnel_period) == ("2024-02", "2024-01")
    assert s["Site B"].funnel_period is None and s["Site B"].funnel_completion_rate == 0.0
    board = _by(trends.cvr_leaderboard(trends.performance_tier(conversion.cvr(w))), "dataset_name")
    assert (board["Site A"].rank, board["Site B"].rank) == (1, 2)


def test_profile_takes_greatest_value_of_a_repeated_key(spark):
    rows = [
        E("A", "20240105", "u1", "page_view", 1, params(age="25-34") + params(age="45-54"), "mobile"),
        E("A", "20240105", "u2", "page_view", 2, params(age="45-54") + params(age=" 25-34"), "mobile"),
        E("A", "20240105", "u3", "page_view", 3, params(gender="male", age="18-24"), "mobile"),
    ]
    w = scan.EventWindow(
        events_df(spark, rows), registry_df(spark, REGISTRY[:1]), ReportWindow(dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    )
    got = {r.user_pseudo_id: r.age for r in demographics.user_profile(w).collect()}
    assert got == {"u1": "45-54", "u2": "45-54", "u3": "18-24"}


def test_duplicates_tell_null_lists_and_structs_from_empty_ones(spark):
    from sitepulse.operators.quality import event_quality_report

    base = E("A", "20240105", "u1", "page_view", 1, None, "mobile")
    empty = E("A", "20240105", "u1", "page_view", 1, [], "mobile")
    nulled = base[:7] + ((None, None, None),) + base[8:]
    rows = [base, base, empty, nulled]
    report = event_quality_report(events_df(spark, rows), registry_df(spark, REGISTRY[:1])).first()
    assert report.total_rows == 4 and report.duplicate_rows == 1
    assert report.null_params_rows == 3 and report.empty_params_rows == 1
