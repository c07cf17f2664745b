"""Window events of enabled sites, and the per-event views built on them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import AnalysisConfig, ReportWindow
from sitepulse.functions.params import param_value
from sitepulse.functions.periods import event_day, month_label, quarter_label, with_period
from sitepulse.schema import ENTRY_COLUMNS, EVENT_COLUMNS
from sitepulse.session import fits_broadcast, reliable_checkpoint
from sitepulse.sources.events import read_events, window_rows
from sitepulse.sources.registry import read_registry, site_entries

USER = "user_pseudo_id"


class EventWindow:
    """The events of enabled sites inside one report window.

    `window_events` keeps the raw export columns plus `period` (label of
    event_date); `events` drops the rows whose event_date is not a valid date
    and so belong to no period (`event_quarantine` reports them). Per-user
    picks and event listings use every window row. Rows are restricted to datasets that
    have an enabled registry entry with a broadcast semi-join, so disabled and
    unregistered exports are dropped before any shuffle.
    """

    def __init__(
        self,
        raw_events: DataFrame,
        registry: DataFrame,
        window: ReportWindow,
        config: AnalysisConfig | None = None,
    ) -> None:
        self.raw_events = raw_events
        self.registry = registry
        self.window = window
        self.config = config or AnalysisConfig()

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        events_path: str,
        registry_path: str,
        window: ReportWindow,
        config: AnalysisConfig | None = None,
    ) -> "EventWindow":
        return cls(read_events(spark, events_path), read_registry(spark, registry_path), window, config)

    def with_period(self, period: str) -> "EventWindow":
        w = ReportWindow(self.window.start, self.window.end, period)
        return EventWindow(self.raw_events, self.registry, w, self.config)

    @cached_property
    def entries_fit_broadcast(self) -> bool:
        return fits_broadcast(site_entries(self.registry))

    @cached_property
    def entries(self) -> DataFrame:
        """Enabled entries (dataset, list_position, dataset_name, dataset_description), broadcast when checked small."""
        df = site_entries(self.registry)
        return F.broadcast(df) if self.entries_fit_broadcast else df

    @cached_property
    def enabled_datasets(self) -> DataFrame:
        """Distinct datasets of the entries: no larger than the checked entries."""
        df = site_entries(self.registry).select("dataset").distinct()
        return F.broadcast(df) if self.entries_fit_broadcast else df

    @cached_property
    def window_events(self) -> DataFrame:
        """Every window row of an enabled dataset; period is NULL when event_date is not a date."""
        rows = window_rows(self.raw_events, self.window)
        rows = rows.join(self.enabled_datasets, "dataset", "left_semi")
        return with_period(rows, self.window.period, self.window.start, self.window.end)

    @cached_property
    def events(self) -> DataFrame:
        """Window rows that belong to a period: the input of every per-period metric."""
        return self.window_events.where(F.col("period").isNotNull())

    def tag(self, df: DataFrame) -> DataFrame:
        """Attach the registry entry to rows keyed by dataset; entry columns come first."""
        out = df.join(self.entries, "dataset")
        rest = [c for c in df.columns if c != "dataset"]
        return out.select(*ENTRY_COLUMNS, *rest)

    def tag_keep_dataset(self, df: DataFrame) -> DataFrame:
        out = df.join(self.entries, "dataset")
        rest = [c for c in df.columns if c != "dataset"]
        return out.select(*ENTRY_COLUMNS, "dataset", *rest)

    # -- shared user-grain tables -------------------------------------------------

    @cached_property
    def activity(self) -> DataFrame:
        """One row per (dataset, period, user) with 0/1 flags; the NULL user is one row.

        All aggregates are numeric so Spark plans a hash aggregate with a
        map-side partial step, which collapses a hot user (a crawler cookie)
        before the shuffle. Distinct user counts downstream become plain counts
        over this table instead of an Expand-based distinct aggregate.
        """
        cfg = self.config
        name = F.col("event_name")
        aggs = [
            F.max(F.when(name.isin(*cfg.purchase_events), 1).otherwise(0)).alias("has_purchase"),
            F.sum(F.when(name == F.lit(cfg.page_view_event), 1).otherwise(0)).cast("long").alias("page_views"),
            F.count(F.lit(1)).alias("events"),
        ]
        for number, _, names in cfg.funnel_stages:
            aggs.append(F.max(F.when(name.isin(*names), 1).otherwise(0)).alias(f"stage_{number}"))
        return self.events.groupBy("dataset", "period", USER).agg(*aggs)

    def materialise_activity(self) -> "EventWindow":
        """Compute `activity` once for several metrics, instead of one pass over the events for each."""
        self.activity = reliable_checkpoint(self.activity)
        return self


def multi_dataset_scan(ew: EventWindow) -> DataFrame:
    """Window events of every enabled entry, tagged with its name and description.

    An event appears once per enabled entry naming its dataset.
    """
    ev = ew.window_events.select(*EVENT_COLUMNS)
    out = ev.join(ew.entries, "dataset")
    return out.select(*ENTRY_COLUMNS, *EVENT_COLUMNS)


def event_param_flatten(ew: EventWindow) -> DataFrame:
    """One row per event parameter, in list order; events without parameters vanish."""
    ev = ew.window_events.select(
        "dataset",
        "period",
        "event_timestamp",
        "event_name",
        USER,
        F.posexplode("event_params").alias("param_index", "param"),
    )
    ev = ev.select(
        "dataset",
        "period",
        "event_timestamp",
        "event_name",
        USER,
        F.col("param_index").cast("int").alias("param_index"),
        F.col("param.key").alias("key"),
        F.col("param.value.string_value").alias("string_value"),
        F.col("param.value.int_value").alias("int_value"),
    )
    return ew.tag(ev)


def event_param_values(ew: EventWindow) -> DataFrame:
    """Per window event: the first value of each parameter the reports read."""
    ev = ew.window_events.select(
        "dataset",
        "event_timestamp",
        "event_name",
        USER,
        *[param_value(k).alias(k) for k in ("source", "medium", "age", "gender", "page_location")],
    )
    return ew.tag(ev)


def funnel_event_filter(ew: EventWindow) -> DataFrame:
    """Window events whose name is exactly one of the funnel names, with their stage."""
    name = F.col("event_name")
    stage = None
    for number, _, names in ew.config.funnel_stages:
        cond = name.isin(*names)
        stage = F.when(cond, F.lit(number)) if stage is None else stage.when(cond, F.lit(number))
    ev = ew.window_events.where(name.isin(*ew.config.funnel_names)).select(
        "dataset", "period", "event_timestamp", "event_name", USER, stage.cast("int").alias("stage")
    )
    return ew.tag(ev)


def dataset_coverage(ew: EventWindow) -> DataFrame:
    """Per registry entry (enabled or not): window rows, users and date range of its dataset.

    status is 'disabled' unless enabled is true, then 'no_data' or 'ok'; a job
    uses it to skip empty sites visibly and to fail when no site has rows.
    """
    rows = window_rows(ew.raw_events, ew.window)
    user_days = rows.groupBy("dataset", USER, "event_date").agg(F.count(F.lit(1)).alias("n"))
    per_user = user_days.groupBy("dataset", USER).agg(F.sum("n").alias("n"), F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    per_ds = per_user.groupBy("dataset").agg(
        F.sum("n").alias("window_rows"),
        F.count(USER).alias("users"),
        F.min("lo").alias("first_event_date"),
        F.max("hi").alias("last_event_date"),
    )
    reg = ew.registry.select("list_position", "name", "dataset", "enabled")
    out = reg.join(per_ds, "dataset", "left")
    wr = F.coalesce(F.col("window_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("enabled").isNull() | ~F.col("enabled"), F.lit("disabled"))
        .when(wr == 0, F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "list_position",
        "name",
        "dataset",
        "enabled",
        wr.alias("window_rows"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        "first_event_date",
        "last_event_date",
        status.alias("status"),
    )


class NoSiteDataError(RuntimeError):
    """No enabled site has rows in the window; writing would blank every report."""


def require_site_rows(coverage: DataFrame) -> DataFrame:
    """Fail when no enabled entry of a coverage table has window rows; return it unchanged.

    The coverage table has one row per registry entry, so the check is a
    small action.
    """
    if coverage.where(F.col("status") == "ok").limit(1).count() == 0:
        raise NoSiteDataError("no enabled site has rows in the reporting window")
    return coverage


def period_bucket(raw_events: DataFrame) -> DataFrame:
    """Month and quarter labels for every distinct event_date in the export."""
    days = raw_events.select("event_date").distinct()
    day = event_day("event_date")
    return days.select(
        "event_date",
        day.alias("event_day"),
        month_label(day).alias("month_label"),
        quarter_label(day).alias("quarter_label"),
    )
