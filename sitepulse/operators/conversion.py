"""Conversion rate (CVR) per site and period, with and without ad-acquired users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import AnalysisConfig
from sitepulse.operators.attribution import ad_user_keys, first_acquisition_by_dataset, is_ad_medium
from sitepulse.operators.scan import USER, EventWindow


def _rate(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def cvr_by_dataset(activity: DataFrame, suffix: str = "") -> DataFrame:
    """Distinct active users, distinct purchasers and their ratio per (dataset, period)."""
    a, p, r = f"active_users{suffix}", f"purchase_users{suffix}", f"cvr{suffix}"
    out = activity.groupBy("dataset", "period").agg(
        F.count(USER).alias(a),
        F.count(F.when(F.col("has_purchase") == 1, F.col(USER))).alias(p),
    )
    return out.withColumn(r, _rate(p, a))


def cvr(ew: EventWindow) -> DataFrame:
    """Per entry and period: active_users, purchase_users, cvr.

    A purchaser has an event named exactly like the configured purchase event;
    the NULL user keeps a period present but counts as no user.
    """
    return ew.tag(cvr_by_dataset(ew.activity))


def cvr_excluding_ads(ew: EventWindow) -> DataFrame:
    """CVR after dropping every window row of users first acquired through an ad medium.

    The exclusion is an anti-join at user grain (dataset, period, user) against
    the ad users (dataset, user), never at event grain. NULL-user rows stay.
    A period left with no rows has no output row.
    """
    remaining = ew.activity.join(ad_user_keys(ew), ["dataset", USER], "left_anti")
    return ew.tag(cvr_by_dataset(remaining, "_no_ads"))


def total_users(ew: EventWindow) -> DataFrame:
    """Per entry and period: distinct active users and page_view rows (repeats counted)."""
    out = ew.activity.groupBy("dataset", "period").agg(
        F.count(USER).alias("active_users"),
        F.sum("page_views").cast("long").alias("page_views"),
    )
    return ew.tag(out)


def definition_comparison(ew: EventWindow, default: AnalysisConfig | None = None) -> DataFrame:
    """Conversion and completion under the window's own definitions, next to those of `default`.

    Both sets of definitions become flags of one aggregate over the events, and one look
    at each user's first acquisition medium serves both.
    """
    both = {"": ew.config, "default_": default or AnalysisConfig()}
    name = F.col("event_name")
    flags = []
    for prefix, cfg in both.items():
        for flag, names in (("purchased", cfg.purchase_events), ("completed", cfg.funnel_stages[-1][2])):
            flags.append(F.max(F.when(name.isin(*names), 1).otherwise(0)).alias(prefix + flag))
    users = ew.events.groupBy("dataset", "period", USER).agg(*flags)
    media = first_acquisition_by_dataset(ew).select("dataset", USER, *[is_ad_medium(F.col("first_medium"), cfg).alias(f"{p}is_ad") for p, cfg in both.items()])
    counts = []
    for prefix in both:
        purchaser, stays = F.col(f"{prefix}purchased") == 1, ~F.coalesce(f"{prefix}is_ad", F.lit(False))
        purchasers = F.count(F.when(purchaser, F.col(USER)))
        no_ads = F.try_divide(F.count(F.when(purchaser & stays, F.col(USER))).cast("double"), F.count(F.when(stays, F.col(USER))).cast("double"))
        counts += [
            purchasers.alias(f"{prefix}purchase_users"),
            F.try_divide(purchasers.cast("double"), F.count(USER).cast("double")).alias(f"{prefix}cvr"),
            no_ads.alias(f"{prefix}cvr_no_ads"),
            F.sum(f"{prefix}completed").alias(f"{prefix}completion_users"),
        ]
    joined = users.join(media, ["dataset", USER], "left")
    return ew.tag(joined.groupBy("dataset", "period").agg(F.count(USER).alias("active_users"), *counts))
