"""First-touch and first-acquisition attribution per site user.

Both pick one event per (dataset, user): the earliest by event_timestamp, ties
broken by the smallest (source, medium) with NULLs first. `min` over a struct
whose first field is the timestamp expresses exactly that. Events are first hashed
down to one row per user and source, with a map-side partial step, so a user with
millions of events (a crawler) is reduced before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import AnalysisConfig
from sitepulse.functions.params import param_value
from sitepulse.operators.scan import USER, EventWindow


def event_source() -> tuple[F.Column, F.Column]:
    """`source` and `medium` of an event: its parameters, else the user-level traffic source."""
    return tuple(F.coalesce(param_value(c), F.col(f"traffic_source.{c}")).alias(c) for c in ("source", "medium"))


def first_touch_by_dataset(events: DataFrame) -> DataFrame:
    """(dataset, user, first_event_timestamp, first_source, first_medium)."""
    # The texts are grouping keys and the aggregate is a number, so Spark hashes the events instead of sorting them.
    sources = events.where(F.col(USER).isNotNull()).groupBy("dataset", USER, *event_source()).agg(F.min("event_timestamp").alias("first_at"))
    touch = F.min(F.struct(F.col("first_at").alias("t"), F.col("source").alias("s"), F.col("medium").alias("m"))).alias("touch")
    out = sources.groupBy("dataset", USER).agg(touch)
    return out.select(
        "dataset",
        USER,
        F.col("touch.t").alias("first_event_timestamp"),
        F.col("touch.s").alias("first_source"),
        F.col("touch.m").alias("first_medium"),
    )


def first_touch(ew: EventWindow) -> DataFrame:
    """Per entry and user: source/medium of the earliest window event, with traffic_source fallback."""
    return ew.tag(first_touch_by_dataset(ew.window_events))


def first_acquisition_by_dataset(ew: EventWindow) -> DataFrame:
    """(dataset, user, first_acquisition_timestamp, first_medium) from acquisition events only."""
    acq = ew.window_events.where(F.col("event_name").isin(*ew.config.acquisition_events) & F.col(USER).isNotNull())
    m = F.min(F.struct(F.col("event_timestamp").alias("t"), param_value("medium").alias("m"))).alias("acq")
    out = acq.groupBy("dataset", USER).agg(m)
    return out.select(
        "dataset",
        USER,
        F.col("acq.t").alias("first_acquisition_timestamp"),
        F.col("acq.m").alias("first_medium"),
    )


def first_acquisition_medium(ew: EventWindow) -> DataFrame:
    """Per entry and user: the medium parameter of the earliest first_visit/first_open."""
    return ew.tag(first_acquisition_by_dataset(ew))


def is_ad_medium(medium: F.Column, config: AnalysisConfig) -> F.Column:
    """Whether a medium contains one of the configured ad markers; NULL for a NULL medium."""
    return reduce(or_, [medium.contains(m) for m in config.ad_media], F.lit(False))


def _ad_rows(ew: EventWindow) -> DataFrame:
    return first_acquisition_by_dataset(ew).where(is_ad_medium(F.col("first_medium"), ew.config))


def ad_user_keys(ew: EventWindow) -> DataFrame:
    """(dataset, user) of ad-acquired users, for anti-joins."""
    return _ad_rows(ew).select("dataset", USER)


def ad_users(ew: EventWindow) -> DataFrame:
    """Per entry: users whose first acquisition medium contains an ad marker ('cpm' by default)."""
    return ew.tag(_ad_rows(ew).select("dataset", USER, "first_medium", "first_acquisition_timestamp"))
