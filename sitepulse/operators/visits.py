"""Visits, unfinished bookings and gaps in tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.params import param_value
from sitepulse.operators.pages import page_path
from sitepulse.operators.scan import USER, EventWindow
from sitepulse.session import bounded_broadcast, reliable_checkpoint

SECOND = 1_000_000
# A pause longer than this ends a visit.
PAUSE_SECONDS = 30 * 60
# Events are first joined to pieces of visits within this much time, so a crawler's events spread over many tasks.
PIECE_SECONDS = 60 * 60

# Tracking gaps shorter than this are ordinary quiet days.
MIN_GAP_DAYS = 7


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add `visit`, which grows by 1 after every pause between `started_at` and the `ended_at` before it."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    fresh = (F.col("started_at") - F.lag("ended_at").over(in_order) > PAUSE_SECONDS * SECOND).cast("int")
    return rows.withColumn("fresh", F.coalesce(fresh, F.lit(0))).withColumn("visit", F.sum("fresh").over(in_order))


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min("period").alias("period"),
        F.min("entry").alias("entry"),
        F.min("least_page").alias("least_page"),
        F.max("greatest_page").alias("greatest_page"),
        F.max("booked").alias("booked"),
    )


def visits(ew: EventWindow) -> DataFrame:
    """One row per visit: a user's events at a dataset without a pause of over half an hour.

    Returns dataset, user, started_at, ended_at (microseconds), period (month of the least
    event date), entry_page ('' without any), single_page and booked. Users without an id
    have no visits.
    """
    page = page_path(param_value("page_location"))
    at = F.col("event_timestamp")
    events = ew.window_events.where(F.col(USER).isNotNull()).select(
        "dataset",
        USER,
        F.floor(at / (PIECE_SECONDS * SECOND)).alias("piece"),
        at.alias("started_at"),
        at.alias("ended_at"),
        "period",
        F.when(page.isNotNull(), F.struct(at.alias("at"), page.alias("page"))).alias("entry"),
        page.alias("least_page"),
        page.alias("greatest_page"),
        F.coalesce(F.col("event_name").isin(*ew.config.purchase_events), F.lit(False)).alias("booked"),
    )
    keys = ["dataset", USER]
    pieces = _joined(_numbered(events, [*keys, "piece"]), [*keys, "piece"])
    whole = _joined(_numbered(pieces.drop("visit"), keys), keys)
    return whole.select(
        *keys,
        "started_at",
        "ended_at",
        "period",
        F.coalesce("entry.page", F.lit("")).alias("entry_page"),
        F.coalesce(F.col("least_page") == F.col("greatest_page"), F.lit(True)).alias("single_page"),
        "booked",
    )


def entry_page_results(ew: EventWindow, found: DataFrame) -> DataFrame:
    """Per entry, month and entry page: visits, those that saw one page at most, and those that booked."""
    counts = found.where("period is not null").groupBy("dataset", "period", "entry_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("single_page").alias("single_page_sessions"), F.count_if("booked").alias("booked_sessions")
    )
    return ew.tag(counts.withColumn("booking_rate", F.col("booked_sessions") / F.col("sessions")))


def abandoned_bookings(ew: EventWindow) -> DataFrame:
    """Per entry and user: booking steps after their latest completed booking, if any.

    Booking steps are the two funnel stages before the last. Four numbers per user decide,
    so the events are aggregated once and never joined.
    """
    name, at = F.col("event_name"), F.col("event_timestamp")
    (third, _, details), (fourth, _, personal), (_, _, done) = ew.config.funnel_stages[-3:]
    latest = [F.max(F.when(name.isin(*names), at)).alias(c) for c, names in (("details_at", details), ("personal_at", personal), ("done_at", done))]
    users = ew.window_events.where(F.col(USER).isNotNull() & name.isin(*details, *personal, *done)).groupBy("dataset", USER).agg(*latest)
    finished = F.coalesce("done_at", F.lit(-(1 << 62)))
    last = F.greatest("details_at", "personal_at")
    return ew.tag(
        users.where(last > finished).select(
            "dataset",
            USER,
            last.alias("last_step_timestamp"),
            F.when(F.col("personal_at") > finished, fourth).otherwise(third).alias("furthest_stage"),
            F.col("done_at").isNotNull().alias("booked_before"),
        )
    )


def tracking_gaps(ew: EventWindow) -> DataFrame:
    """Stretches of a week or more without a funnel event that a site had before, and the visitors meanwhile.

    Gaps come from the days on which each event was seen. Visitors are counted once per
    distinct stretch of days, however many events were missing in it.
    """
    user_days = reliable_checkpoint(
        ew.window_events.groupBy("dataset", "shard_date", USER).agg(
            *[F.max(F.when(F.col("event_name") == n, 1).otherwise(0)).alias(f"has_{i}") for i, n in enumerate(ew.config.funnel_names)]
        )
    )
    names = F.array(*[F.struct(F.lit(n).alias("event_name"), F.col(f"has_{i}").alias("seen")) for i, n in enumerate(ew.config.funnel_names)])
    seen = user_days.select("dataset", "shard_date", USER, F.inline(names)).where("seen = 1")
    following = F.lead("shard_date").over(Window.partitionBy("dataset", "event_name").orderBy("shard_date"))
    end = F.date_add(F.lit(ew.window.end), 1)
    days = seen.select("dataset", "event_name", "shard_date").distinct().withColumn("next_day", F.coalesce(following, end))
    gaps = days.select("dataset", "event_name", F.date_add("shard_date", 1).alias("first_day"), F.date_sub("next_day", 1).alias("last_day"))
    gaps = gaps.withColumn("days", F.date_diff("last_day", "first_day") + 1).where(F.col("days") >= MIN_GAP_DAYS)
    stretch = ["dataset", "first_day", "last_day"]
    gap_days = gaps.select(*stretch).distinct().withColumn("shard_date", F.explode(F.sequence("first_day", "last_day")))
    meanwhile = user_days.select("dataset", "shard_date", USER).join(bounded_broadcast(gap_days), ["dataset", "shard_date"])
    visitors = meanwhile.groupBy(*stretch, USER).agg(F.lit(1).alias("one")).groupBy(*stretch).agg(F.count(USER).alias("visitors"))
    open_days = user_days.select("dataset", "shard_date").distinct().join(bounded_broadcast(gap_days), ["dataset", "shard_date"]).groupBy(*stretch).agg(F.count(F.lit(1)).alias("days_with_rows"))
    everyone = user_days.select("dataset", USER).distinct().groupBy("dataset").agg(F.count(USER).alias("users"))
    having = seen.select("dataset", "event_name", USER).distinct().groupBy("dataset", "event_name").agg(F.count(USER).alias("having"))
    out = gaps.join(visitors, stretch, "left").join(open_days, stretch, "left").join(everyone, "dataset").join(having, ["dataset", "event_name"])
    visitors_or_none = F.coalesce("visitors", F.lit(0))
    return ew.tag(
        out.select(
            "dataset",
            "event_name",
            "first_day",
            "last_day",
            "days",
            (F.col("last_day") == F.lit(ew.window.end)).alias("still_open"),
            F.coalesce("days_with_rows", F.lit(0)).cast("int").alias("days_with_rows"),
            visitors_or_none.alias("visitors"),
            F.try_divide(visitors_or_none * F.col("having").cast("double"), F.col("users")).alias("expected_users"),
        )
    )
