"""Plain-Python views of the input tables, for tests that work out a result by loops."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from sitepulse.sources.events import read_events
from sitepulse.sources.registry import read_registry

START, END = "20240315", "20250315"


def is_day(text):
    try:
        return len(text) == 8 and text.isdigit() and bool(dt.datetime.strptime(text, "%Y%m%d"))
    except ValueError:
        return False


def first_value(row, key):
    """String value of the first parameter named `key`."""
    for p in row.event_params or []:
        if p.key == key:
            return p.value.string_value if p.value else None
    return None


def window_by_entry(spark, folder):
    """{(list_position, name, description): its window rows} for the enabled entries of a folder of tables."""
    rows = defaultdict(list)
    for r in read_events(spark, os.path.join(folder, "ga_events.parquet")).collect():
        if is_day(r.table_suffix) and START <= r.table_suffix <= END:
            rows[r.dataset].append(r)
    entries = read_registry(spark, os.path.join(folder, "site_registry.parquet")).collect()
    return {(e.list_position, e.name, e.description): rows[e.dataset] for e in entries if e.enabled}


def close(got, want):
    """Equal rows, with floats compared to nine places."""
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in sorted(got, key=str)] == [
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in sorted(want, key=str)
    ]


STAGES = [("first_visit", "first_open"), ("プラン選択", "view_item"), ("予約内容入力", "begin_checkout"), ("個人情報入力", "add_payment_info"), ("予約完了", "purchase")]


def ratio(a, b):
    return a / b if b else None


def least_first(*values):
    """Sort key with None before every text."""
    return tuple((v is not None, v or "") for v in values)


def touch(row):
    """Source and medium of an event, with the user-level fallback."""
    found = []
    for key in ("source", "medium"):
        value = first_value(row, key)
        found.append(value if value is not None or row.traffic_source is None else row.traffic_source[key])
    return found


def greatest(row, key):
    return max((p.value.string_value for p in row.event_params if p.key == key and p.value and p.value.string_value is not None), default=None)


class SiteMetrics:
    """Every metric of one entry by month, from loops over its window rows.

    cvr: {month: (active, buyers, rate)}; no_ads alike; funnel: {month: (five counts)};
    traffic: {(month, label): (users, buyers)}; groups: {(month, type, value): (users,
    buyers)} for age, gender, device and city; views: {month: page views}.
    """

    def __init__(self, rows):
        users, months = defaultdict(list), defaultdict(lambda: defaultdict(list))
        for r in rows:
            users[r.user_pseudo_id].append(r)
            if is_day(r.event_date):
                months[f"{r.event_date[:4]}-{r.event_date[4:6]}"][r.user_pseudo_id].append(r)
        ads, labels = set(), {None: "(direct) / (none)"}
        for user, mine in users.items():
            if user is None:
                continue
            new = [(r.event_timestamp, least_first(first_value(r, "medium"))) for r in mine if r.event_name in STAGES[0]]
            if new and "cpm" in min(new)[1][0][1]:
                ads.add(user)
            source, medium = touch(min(mine, key=lambda r: (r.event_timestamp, least_first(*touch(r)))))
            labels[user] = f"{'(direct)' if source is None else source} / {'(none)' if medium is None else medium}"
        self.cvr, self.no_ads, self.funnel, self.views = {}, {}, {}, {}
        self.traffic, self.groups = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
        for month, by_user in months.items():
            bought = {u for u, mine in by_user.items() if any(r.event_name == "purchase" for r in mine)}
            for into, there in ((self.cvr, set(by_user)), (self.no_ads, set(by_user) - ads)):
                if there:
                    a, b = len(there - {None}), len(there & bought - {None})
                    into[month] = (a, b, ratio(b, a))
            reached = [sum(any(r.event_name in names for r in mine) for mine in by_user.values()) for names in STAGES]
            if any(reached):
                self.funnel[month] = tuple(reached)
            self.views[month] = sum(r.event_name == "page_view" for mine in by_user.values() for r in mine)
            for user, mine in by_user.items():
                counts = self.traffic[month, labels[user]]
                counts[0] += user is not None
                counts[1] += user is not None and user in bought
                seen = [r for r in mine if r.event_params]
                kinds = {"age": [greatest(r, "age") for r in seen], "gender": [greatest(r, "gender") for r in seen]}
                kinds |= {"device": [r.device.category for r in seen], "city": [r.geo.city for r in seen]}
                for kind, values in kinds.items():
                    value = max((v for v in values if v is not None), default=None)
                    if value is not None:
                        self.groups[month, kind, value][0] += user is not None
                        self.groups[month, kind, value][1] += any(r.event_name == "purchase" for r in seen)

    def share(self, table, key):
        """A group's users over those of its month (and type)."""
        return ratio(table[key][0], sum(n for k, (n, _) in table.items() if k[:-1] == key[:-1]))
