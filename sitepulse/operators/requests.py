"""Report requests: which run each firing starts, its window, and the CVR it would report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import AnalysisConfig
from sitepulse.functions.dates import (
    month_bounds,
    previous_month_bounds,
    previous_quarter_bounds,
    quarter_bounds,
    utc_date,
    window_start_for,
)
from sitepulse.functions.periods import period_label
from sitepulse.schema import ENTRY_COLUMNS
from sitepulse.session import bounded_broadcast, reliable_checkpoint
from sitepulse.sources.events import event_scan
from sitepulse.sources.registry import site_entries

USER = "user_pseudo_id"
ENTRY_POINT_MONTHS = 12


def run_request_windows(runs: DataFrame, months: int = ENTRY_POINT_MONTHS) -> DataFrame:
    """Per request: as_of (UTC day of firing), status, period type and inclusive window.

    NULL or '' commands mean 'monthly'; 'monthly' and 'all' run months,
    'quarterly' quarters; any other command (case-sensitive) is rejected.
    Entry points always report `months` months whatever the request asks.
    """
    as_of = utc_date("fired_at")
    cmd = F.coalesce(F.nullif(F.col("command"), F.lit("")), F.lit("monthly"))
    period_type = F.when(cmd.isin("monthly", "all"), F.lit("month")).when(cmd == "quarterly", F.lit("quarter"))
    ok = period_type.isNotNull()
    return runs.select(
        "run_id",
        as_of.alias("as_of"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        period_type.alias("period_type"),
        F.when(ok, window_start_for(as_of, months)).alias("window_start"),
        F.when(ok, as_of).alias("window_end"),
    )


def calendar_period_filter(runs: DataFrame) -> DataFrame:
    """Per request: first and last days of the current and previous month and quarter of its UTC day."""
    day = utc_date("fired_at")
    cm, pm, cq, pq = month_bounds(day), previous_month_bounds(day), quarter_bounds(day), previous_quarter_bounds(day)
    return runs.select(
        "run_id",
        day.alias("day"),
        cm[0].alias("current_month_start"),
        cm[1].alias("current_month_end"),
        pm[0].alias("previous_month_start"),
        pm[1].alias("previous_month_end"),
        cq[0].alias("current_quarter_start"),
        cq[1].alias("current_quarter_end"),
        pq[0].alias("previous_quarter_start"),
        pq[1].alias("previous_quarter_end"),
    )


@dataclass(frozen=True)
class RequestFigures:
    """What accepted requests report, with equal figures worked out once.

    A run counts a period's users over the shard days in its window. Most windows cover
    all shard days that hold rows of the period, and share one count; only periods that
    a window cuts have counts of their own. `run_periods` says which shard days
    (`first_day` to `last_day`) of each period a run covers, `counts` gives the users
    per dataset, period and such stretch.
    """

    run_periods: DataFrame
    counts: DataFrame


STRETCH = ["period", "first_day", "last_day"]


def request_figures(raw: DataFrame, registry: DataFrame, runs: DataFrame, config: AnalysisConfig | None = None) -> RequestFigures:
    """Count the users of every distinct stretch of shard days that the accepted requests need."""
    cfg = config or AnalysisConfig()
    windows = run_request_windows(runs).where(F.col("status") == "ok")
    first, last = windows.agg(F.min("window_start"), F.max("window_end")).first()
    if first is None:  # no accepted request: an empty scan keeps the columns
        first = last = dt.date(1970, 1, 1)
    enabled = site_entries(registry).select("dataset").distinct()
    events = event_scan(raw, first, last).join(bounded_broadcast(enabled), "dataset", "left_semi")
    labels = F.array(*[F.struct(F.lit(p).alias("period_type"), period_label(p).alias("period")) for p in ("month", "quarter")])
    extents = events.groupBy("event_date").agg(F.min("shard_date").alias("lo"), F.max("shard_date").alias("hi"))
    extents = extents.select("lo", "hi", F.inline(labels)).where("period is not null")
    periods = bounded_broadcast(reliable_checkpoint(extents.groupBy("period_type", "period").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))))
    covered = windows.join(periods, "period_type").where("window_start <= hi and window_end >= lo")
    run_periods = covered.select("run_id", "period_type", "period", F.greatest("window_start", "lo").alias("first_day"), F.least("window_end", "hi").alias("last_day"))
    stretches = run_periods.select("period_type", *STRETCH).distinct()
    days = stretches.withColumn("shard_date", F.explode(F.sequence("first_day", "last_day")))
    user_days = events.groupBy("dataset", "shard_date", "event_date", USER).agg(F.max(F.when(F.col("event_name").isin(*cfg.purchase_events), 1).otherwise(0)).alias("p"))
    labelled = user_days.select("dataset", "shard_date", USER, "p", F.inline(labels))
    users = labelled.join(bounded_broadcast(days), ["period_type", "period", "shard_date"]).groupBy("dataset", *STRETCH, USER).agg(F.max("p").alias("p"))
    counts = users.groupBy("dataset", *STRETCH).agg(
        F.count(USER).alias("active_users"), F.count(F.when(F.col("p") == 1, F.col(USER))).alias("purchase_users")
    )
    return RequestFigures(run_periods, counts)


def run_request_cvr(raw: DataFrame, registry: DataFrame, runs: DataFrame, config: AnalysisConfig | None = None) -> DataFrame:
    """Replay every accepted request: the CVR rows its own window and period type give."""
    figures = request_figures(raw, registry, runs, config)
    out = figures.run_periods.join(figures.counts, STRETCH).join(bounded_broadcast(site_entries(registry)), "dataset")
    rate = F.try_divide(F.col("purchase_users").cast("double"), F.col("active_users").cast("double")).alias("cvr")
    return out.select("run_id", *ENTRY_COLUMNS, "period", "active_users", "purchase_users", rate)


def report_restatements(raw: DataFrame, registry: DataFrame, runs: DataFrame, config: AnalysisConfig | None = None) -> DataFrame:
    """Site figures that a run reports differently from the run before it of the same period type.

    Only periods of which the two runs cover other shard days can differ, so all others
    are dropped before any count is looked up.
    """
    figures = request_figures(raw, registry, runs, config)
    counts = reliable_checkpoint(figures.counts)
    accepted = run_request_windows(runs).where(F.col("status") == "ok").select("run_id", "period_type").join(runs.select("run_id", "fired_at"), "run_id")
    earlier = F.lag("run_id").over(Window.partitionBy("period_type").orderBy("fired_at", "run_id"))
    pairs = accepted.select("run_id", earlier.alias("previous_run_id"))
    now = figures.run_periods.select("run_id", *STRETCH)
    before = now.select(F.col("run_id").alias("previous_run_id"), "period", F.col("first_day").alias("first_before"), F.col("last_day").alias("last_before"))
    moved = pairs.join(now, "run_id").join(before, ["previous_run_id", "period"]).where("first_day <> first_before or last_day <> last_before")
    figures_before = counts.select(
        "dataset",
        "period",
        F.col("first_day").alias("first_before"),
        F.col("last_day").alias("last_before"),
        F.col("active_users").alias("previous_active_users"),
        F.col("purchase_users").alias("previous_purchase_users"),
    )
    both = moved.join(counts, STRETCH).join(figures_before, ["dataset", "period", "first_before", "last_before"])
    changed = both.where("active_users <> previous_active_users or purchase_users <> previous_purchase_users")
    return changed.join(bounded_broadcast(site_entries(registry)), "dataset").select(
        "run_id", "previous_run_id", *ENTRY_COLUMNS, "period", "previous_active_users", "active_users", "previous_purchase_users", "purchase_users"
    )
