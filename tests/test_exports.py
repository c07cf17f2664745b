"""Labelled files, site lists, own definitions, the summary and per-site outputs. Names and events are made up."""

import json
import os

import pytest

from sitepulse.config import AnalysisConfig, trailing_window
from sitepulse.operators.conversion import cvr, cvr_excluding_ads, definition_comparison
from sitepulse.operators.funnel import funnel
from sitepulse.operators.scan import EventWindow
from sitepulse.operators.trends import NO_FUNNEL_ADVICE, STEP_ADVICE, analysis_summary
from sitepulse.plans import cli, jobs, labelled, sinks, tables
from sitepulse.sources.registry import read_site_list, site_list_check
from tests.builders import event, events_df, params, registry_df

E = event
ODD_NAMES = ['a, "quoted" inn', "two\nlines\r\nhere", "  blanks  ", "", "#hash", "Inn", "Inn"]


def window(spark, rows, entries, config=None):
    return EventWindow(events_df(spark, rows), registry_df(spark, entries), trailing_window("2025-03-15"), config)


def odd_sites(spark):
    rows = [E(f"D{i}", "20240405", u, n, i) for i in range(len(ODD_NAMES)) for u, n in (("u", "purchase"), ("v", "first_visit"))]
    return window(spark, rows + [E("D0", "20240505", "u", "page_view", 9, params(source='x"y, z', medium="line\nbreak"))], [(i, n, f"D{i}", "events_", n or None, True) for i, n in enumerate(ODD_NAMES)])


def test_labelled_files_hold_every_cell_as_reported(spark, scratch_dir):
    ew = odd_sites(spark)
    reports = jobs.periodic_outputs(ew)
    written = {r.output_name: (r.header, r.rows) for r in jobs.labelled_reports(ew, scratch_dir).collect()}
    assert list(written) == list(jobs.PERIODIC_OUTPUTS)
    assert written["CVRピボットテーブル"] == ("施設名,2024-04,2024-05", 7)
    for name, report in reports.items():
        cells = [["" if v is None else str(v) for v in r[1:]] for r in sorted(report.collect(), key=lambda r: r.row_no)]
        back = labelled.read_labelled(spark, scratch_dir, name)
        assert [list(r) for r in back.collect()] == cells and ",".join(back.columns) == written[name][0]
        files = [f for f in os.listdir(f"{scratch_dir}/{name}") if f.endswith(".csv")]
        assert len(files) == 1
        with open(f"{scratch_dir}/{name}/{files[0]}", encoding="utf-8") as file:
            assert file.readline().rstrip("\n") == written[name][0]


def test_entries_of_one_name_or_none_keep_their_own_outputs(spark, scratch_dir):
    written = sorted(tuple(r) for r in jobs.per_dataset_sink(odd_sites(spark), scratch_dir).collect())
    assert written == sorted((f"{n}_{kind}", 2 if kind == "CVR" and n == ODD_NAMES[0] else 1) for n in ODD_NAMES for kind in ("CVR", "ファネル"))
    only = jobs.per_dataset_sink(window(spark, [E("D5", "20240405", "u", "page_view", 1)], [(5, "Inn", "D5", "events_", "", True)]), scratch_dir)
    assert sorted(tuple(r) for r in only.collect()) == [("Inn_CVR", 1), ("Inn_ファネル", 0)]
    assert [tuple(r) for r in sinks.read_site_output(spark, scratch_dir, 5, "CVR").collect()] == [("2024-04", 1, 0, 0.0)]
    assert [r.active_users for r in sinks.read_site_output(spark, scratch_dir, 6, "CVR").collect()] == [2]


SITES = [
    {"name": "Inn", "dataset": "A", "tablePrefix": "events_", "description": "x", "enabled": True},
    {"name": "Inn", "dataset": "", "enabled": False},
    {"dataset": "B", "tablePrefix": "", "description": "", "enabled": True},
    {"name": "", "other": 1},
]


def test_site_list_reports_missing_fields_and_repeated_names(spark, scratch_dir):
    path = f"{scratch_dir}/sites.json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump(SITES, file, indent=1)
    got = site_list_check(read_site_list(spark, path)).orderBy("position").collect()
    assert [(r.name, r.missing_fields, r.same_name_entries, r.reported) for r in got] == [
        ("Inn", "", 2, True),
        ("Inn", "dataset,tablePrefix", 2, False),
        (None, "name,tablePrefix", 0, True),
        ("", "name,dataset,tablePrefix", 0, False),
    ]


@pytest.mark.parametrize("text", ['[{"name": "Inn"}', "[] []", '{"name": "Inn"}', '["Inn"]', '[{"name": 1}]', '[{"enabled": "yes"}]', ""])
def test_a_broken_site_list_stops_the_run(spark, scratch_dir, text):
    with open(f"{scratch_dir}/sites.json", "w", encoding="utf-8") as file:
        file.write(text)
    with pytest.raises(ValueError):
        read_site_list(spark, f"{scratch_dir}/sites.json")


def test_command_line_run_with_own_sites_and_definitions(spark, scratch_dir):
    events_df(spark, [E("A", "20240405", "u", "Booked", 1), E("A", "20240405", "v", "page_view", 2)]).write.parquet(f"{scratch_dir}/ga_events.parquet")
    with open(f"{scratch_dir}/sites.json", "w", encoding="utf-8") as file:
        json.dump(SITES, file)
    cli.main(["monthly", "--tables", scratch_dir, "--out", f"{scratch_dir}/out", "--as-of", "2025-03-15", "--site-list", f"{scratch_dir}/sites.json", "--purchase-event", "Booked"])
    assert [(r.dataset_name, r.cvr_pct) for r in sinks.read_output(spark, f"{scratch_dir}/out", "宿泊施設CVR分析").collect()] == [("Inn", "50.00%")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_definitions_equal_their_own_runs(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    got = {(r.list_position, r.period): r for r in tables.custom_definition_run(spark, where).collect()}
    for prefix, config in (("", tables.WIDE_DEFINITIONS), ("default_", AnalysisConfig())):
        ew = tables.event_window(spark, where, config=config).materialise_activity()
        own = {(r.list_position, r.period): [r.purchase_users, r.cvr, None, 0] for r in cvr(ew).collect()}
        for r in cvr_excluding_ads(ew).collect():
            own[r.list_position, r.period][2] = r.cvr_no_ads
        for r in funnel(ew).collect():
            own[r.list_position, r.period][3] = r.completion_users
        assert own and {k: [r[prefix + c] for c in ("purchase_users", "cvr", "cvr_no_ads", "completion_users")] for k, r in got.items()} == own
    assert any(r.purchase_users > r.default_purchase_users for r in got.values())


def test_definitions_are_matched_exactly(spark):
    rows = [E("A", "20240405", "a", "first_visit", 1, params(medium="cpc")), E("A", "20240405", "a", "Purchase", 2), E("A", "20240405", "b", "purchase ", 3), E("A", "20240405", None, "purchase", 4)]
    r = definition_comparison(window(spark, rows, [(0, "Inn", "A", "events_", "", True)], tables.WIDE_DEFINITIONS)).first()
    assert (r.active_users, r.purchase_users, r.cvr, r.cvr_no_ads, r.completion_users) == (2, 2, 1.0, 1.0, 3)
    assert (r.default_purchase_users, r.default_cvr, r.default_cvr_no_ads, r.default_completion_users) == (0, 0.0, 0.0, 1)


def test_summary_names_trend_and_weakest_step(spark):
    steps = ["first_visit", "view_item", "begin_checkout", "add_payment_info", "purchase"]
    rows = [E("A", "20240405", f"u{i}", s, i) for s, n in zip(steps, (4, 4, 2, 1, 1), strict=True) for i in range(n)]
    rows += [E("A", "20240505", "u", "page_view", 1), E("B", "20240405", "u", "page_view", 1), E("B", "20240505", "u", "page_view", 1), E("C", "20240405", "u", "purchase", 1)]
    ew = window(spark, rows, [(i, d, d, "events_", "", True) for i, d in enumerate("ABC")])
    got = {r.dataset_name: tuple(r)[3:] for r in analysis_summary(cvr(ew), funnel(ew)).collect()}
    assert got == {
        "A": ("2024-05", 0.0, "Low", "down", "2024-04", "plan_to_booking_rate", 0.5, STEP_ADVICE["plan_to_booking_rate"]),
        "B": ("2024-05", 0.0, "Low", "flat", None, None, None, NO_FUNNEL_ADVICE),
        "C": ("2024-04", 1.0, "High", None, "2024-04", None, None, NO_FUNNEL_ADVICE),
    }
