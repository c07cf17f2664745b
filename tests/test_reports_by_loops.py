"""Metrics, reports, pivots and both report runs, cell by cell, against loops over the window rows."""

import os
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sitepulse.plans import jobs, sinks, tables
from sitepulse.sources.events import read_events
from sitepulse.sources.registry import read_registry
from tests.brute import END, STAGES, START, SiteMetrics, close, first_value, is_day, ratio, window_by_entry
from tests.test_visits import path_of

STEPS = ("HP→プラン選択率", "プラン選択→予約内容率", "予約内容→個人情報率", "個人情報→完了率")


def fixed(x):
    return f"{Decimal(x).quantize(Decimal('0.01'), ROUND_HALF_UP)}%"


def shown(x, nothing="0.00%"):
    return fixed(x * 100.0) if x else nothing


def displayed(x):
    return Decimal(shown(x)[:-1])


def changes(rates):
    """Change strings by month against the month before that exists; '' where either is 0 or missing."""
    out, previous = {}, None
    for month in sorted(rates):
        now = rates[month][2]
        out[month] = fixed((now / previous - 1.0) * 100.0) if now and previous else ""
        previous = now
    return out


def month(row):
    return f"{row.event_date[:4]}-{row.event_date[4:6]}" if is_day(row.event_date) else None


def step_rates(counts):
    return [ratio(b, a) for a, b in zip(counts, counts[1:], strict=False)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def where(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def sites(spark, where):
    """(entry, metrics, window rows) in report order."""
    return [(e, SiteMetrics(rows), rows) for e, rows in sorted(window_by_entry(spark, where).items(), key=lambda s: s[0][0])]


def same(df, want):
    assert want and close([tuple(r) for r in df.collect()], want)


def test_conversion_and_users(spark, where, sites):
    same(tables.cvr(spark, where), [(*e, m, *v) for e, s, _ in sites for m, v in s.cvr.items()])
    same(tables.cvr_excluding_ads(spark, where), [(*e, m, *v) for e, s, _ in sites for m, v in s.no_ads.items()])
    same(tables.total_users(spark, where), [(*e, m, v[0], s.views[m]) for e, s, _ in sites for m, v in s.cvr.items()])


def test_funnel(spark, where, sites):
    same(tables.funnel_report_table(spark, where), [(*e, m, *n, *step_rates(n)) for e, s, _ in sites for m, n in s.funnel.items()])
    same(tables.funnel_overall_rate(spark, where), [(*e, m, n[0], n[4], ratio(n[4], n[0])) for e, s, _ in sites for m, n in s.funnel.items()])
    named = {n: i for i, names in enumerate(STAGES, 1) for n in names}
    same(tables.funnel_event_filter(spark, where), [(*e, month(r), r.event_timestamp, r.event_name, r.user_pseudo_id, named[r.event_name]) for e, _, rows in sites for r in rows if r.event_name in named])
    stages = {(*e, month(r), r.user_pseudo_id): [0] * 5 for e, _, rows in sites for r in rows if r.event_name in named and month(r)}
    for e, _, rows in sites:
        for r in rows:
            if r.event_name in named and month(r):
                stages[*e, month(r), r.user_pseudo_id][named[r.event_name] - 1] = 1
    same(tables.funnel_user_stages(spark, where), [(*k, *v) for k, v in stages.items()])


def test_groups_and_pages(spark, where, sites):
    cities = [(*e, k[0], "city", k[2], *n, ratio(n[1], n[0]), s.share(s.groups, k)) for e, s, _ in sites for k, n in s.groups.items() if k[1] == "city"]
    same(tables.region_breakdown(spark, where), cities)
    want = []
    for e, _, rows in sites:
        views = {}
        for r in rows:
            path = path_of(first_value(r, "page_location")) if r.event_name == "page_view" and is_day(r.event_date) else None
            if path is not None:
                views.setdefault(f"{r.event_date[:4]}-{r.event_date[4:6]}", {}).setdefault(path, []).append(r.user_pseudo_id)
        for month, pages in views.items():
            top = sorted(pages.items(), key=lambda p: (-len(p[1]), p[0]))[:20]
            want += [(*e, month, i, p, len(u), len(set(u) - {None})) for i, (p, u) in enumerate(top, 1)]
    same(tables.top_pages(spark, where), want)


def test_scans_and_coverage(spark, where, sites):
    flat = [(*e, r.event_timestamp, r.event_name, r.user_pseudo_id, i, p.key, p.value and p.value.string_value, p.value and p.value.int_value) for e, _, rows in sites for r in rows for i, p in enumerate(r.event_params or [])]
    same(tables.event_param_flatten(spark, where).drop("period"), flat)
    assert tables.multi_dataset_scan(spark, where).groupBy("list_position").count().count() == sum(bool(rows) for _, _, rows in sites)
    assert tables.multi_dataset_scan(spark, where).count() == sum(len(rows) for _, _, rows in sites)
    covered = {r.list_position: r for r in tables.dataset_coverage(spark, where).collect() if r.enabled}
    for e, _, rows in sites:
        days, users = [r.event_date for r in rows], {r.user_pseudo_id for r in rows} - {None}
        assert tuple(covered[e[0]])[4:] == (len(rows), len(users), min(days, default=None), max(days, default=None), "ok" if rows else "no_data")
    listed = [tuple(r) for r in read_registry(spark, f"{where}/site_registry.parquet").collect()]
    same(tables.dataset_registry(spark, where), [r[:5] for r in listed if r[5]])


def test_trend_and_scorecard(spark, where, sites):
    def change(now, before):
        return now / before if now and before else None

    trend, card = [], []
    for e, s, _ in sites:
        for label in {k[1] for k in s.traffic}:
            before = (None, None)
            for m in sorted(k[0] for k in s.traffic if k[1] == label):
                users, buyers = s.traffic[m, label]
                now = (users, ratio(buyers, users))
                trend.append((*e, m, label, users, change(users, before[0]), now[1], change(now[1], before[1])))
                before = now
        for m, v in s.cvr.items():
            top = min((-n[0], k[1]) for k, n in s.traffic.items() if k[0] == m)
            ends = s.funnel.get(m, (0,) * 5)
            card.append((*e, m, *v, s.no_ads.get(m, (0, 0, None))[2], ends[0], ends[4], top[1], -top[0]))
    same(tables.traffic_source_trend(spark, where), trend)
    same(tables.site_period_scorecard(spark, where), card)


def test_rows_set_aside_and_name_variants(spark, where):
    rows = read_events(spark, f"{where}/ga_events.parquet").collect()
    aside, variants = [], {}
    named = {n for names in STAGES for n in names}
    for r in rows:
        day = r.table_suffix.removeprefix("intraday_")
        checks = (("bad_suffix", not is_day(day)), ("bad_event_date", not is_day(r.event_date)), ("date_after_shard", r.event_date > day), ("null_event_name", r.event_name is None))
        reason = next((name for name, bad in checks if bad), None)
        if reason:
            aside.append((r.dataset, r.table_suffix, r.event_date, r.event_timestamp, r.event_name, r.user_pseudo_id, reason))
        plain = unicodedata.normalize("NFC", r.event_name or "").strip(" ").lower()
        if is_day(r.table_suffix) and START <= r.table_suffix <= END and plain in named and r.event_name not in named:
            variants.setdefault((r.dataset, r.event_name, plain), []).append(r.user_pseudo_id)
    assert close([tuple(r) for r in tables.event_quarantine(spark, where).collect()], aside)
    same(tables.funnel_name_variants(spark, where), [(*k, len(u), len(set(u) - {None})) for k, u in variants.items()])


def numbered(rows):
    return [(i, *r) for i, r in enumerate(rows, 1)]


def traffic_report(sites):
    rows = []
    for e, s, _ in sites:
        for k, n in sorted(sorted(s.traffic.items(), key=lambda x: (-x[1][0], x[0][1])), key=lambda x: x[0][0], reverse=True):
            rows.append((k[0], e[1], k[1], *n, shown(ratio(n[1], n[0])), shown(s.share(s.traffic, k)), e[2]))
    return numbered(rows)


def demographics_report(sites):
    rows = []
    for e, s, _ in sites:
        groups = [g for g in s.groups.items() if g[0][1] != "city"]
        for k, n in sorted(sorted(groups, key=lambda x: (x[0][1], -x[1][0], x[0][2])), key=lambda x: x[0][0], reverse=True):
            rows.append((k[0], e[1], k[1], k[2], *n, shown(ratio(n[1], n[0])), shown(s.share(s.groups, k)), e[2]))
    return numbered(rows)


def ranked(sites, row):
    """Rows of the sites with data, by displayed latest CVR and list position."""
    with_data = [(e, s, *max(s.cvr.items())) for e, s, _ in sites if s.cvr]
    return numbered([row(*site) for site in sorted(with_data, key=lambda x: (-displayed(x[3][2]), x[0][0]))])


def pivot(keys, cells, periods):
    return numbered([(*k[: len(k) - 1], *(cells(k, p) for p in periods)) for k in keys])


def read_back(spark, root, names, want):
    for name, rows in zip(names, want, strict=True):
        got = [tuple(r) for r in sinks.read_output(spark, root, name).orderBy("row_no").collect()]
        assert rows and got == rows, name


def test_every_output_of_the_monthly_run(spark, where, sites, scratch_dir):
    cvr_report, funnel_report = [], []
    for e, s, _ in sites:
        change, no_ads_change = changes(s.cvr), changes(s.no_ads)
        for m, (a, b, rate) in sorted(s.cvr.items()):
            cvr_report.append((m, e[1], a, b, shown(rate), shown(s.no_ads.get(m, (0, 0, None))[2], ""), change[m], no_ads_change.get(m, ""), e[2]))
        for m, n in sorted(s.funnel.items()):
            funnel_report += [(m, e[1], *map(str, n), e[2]), ("", "移行率", *map(shown, step_rates(n)), shown(ratio(n[4], n[0])), "")]
    by_name = sorted(sites, key=lambda x: (x[0][1], x[0][0]))
    months = [sorted({m for _, s, _ in sites for m in table(s)}) for table in (lambda s: s.cvr, lambda s: s.funnel)]
    cvr_pivot = pivot([(e[1], s) for e, s, _ in by_name if s.cvr], lambda k, m: shown(k[1].cvr[m][2]) if m in k[1].cvr else "", months[0])

    def funnel_cell(key, month):
        counts = key[2].funnel.get(month)
        if counts is None:
            return ""
        if key[0] == "HP訪問者":
            return str(counts[0])
        return shown(ratio(counts[4], counts[0]) if key[0] == "全体CVR" else step_rates(counts)[STEPS.index(key[0])])

    funnel_pivot = pivot([(label, e[1], s) for label in ("HP訪問者", "全体CVR", *STEPS) for e, s, _ in by_name if s.funnel], funnel_cell, months[1])
    registry = sorted(read_registry(spark, f"{where}/site_registry.parquet").collect())
    listing = numbered([(*(v or "" for v in r[1:5]), "有効" if r.enabled else "無効") for r in registry])

    def tier(e, s, month, v):
        rate = v[2] or 0
        return e[1], shown(rate), v[0], v[1], month, "High" if rate > 0.05 else "Low" if rate < 0.02 else "Average"

    want = [numbered(cvr_report), numbered(funnel_report), traffic_report(sites), demographics_report(sites), cvr_pivot, funnel_pivot, listing, ranked(sites, tier)]
    written = {r.output_name: r.rows for r in tables.periodic_reports_monthly(spark, where, out_root=scratch_dir).collect()}
    assert written == {n: len(w) for n, w in zip(jobs.PERIODIC_OUTPUTS, want, strict=True)}
    read_back(spark, scratch_dir, jobs.PERIODIC_OUTPUTS, want)


def test_every_output_of_the_comparison_run(spark, where, sites, scratch_dir):
    cvr_report = [(m, e[1], a, b, shown(rate), shown(s.no_ads.get(m, (0, 0, None))[2], ""), e[2]) for e, s, _ in sites for m, (a, b, rate) in sorted(s.cvr.items())]
    funnel_report = [(m, e[1], *n, *map(shown, step_rates(n)), e[2]) for e, s, _ in sites for m, n in sorted(s.funnel.items())]

    def summary(e, s, month, v):
        last = max(s.funnel.items())[1] if s.funnel else (0,) * 5
        return e[1], shown(v[2]), v[0], v[1], shown(ratio(last[4], last[3]))

    want = [numbered(cvr_report), numbered(funnel_report), traffic_report(sites), demographics_report(sites), ranked(sites, summary)]
    tables.comparison_reports(spark, where, out_root=scratch_dir)
    read_back(spark, scratch_dir, jobs.COMPARISON_OUTPUTS, want)
