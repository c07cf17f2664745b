"""User profiles (age, gender, city, device) and breakdowns by each attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.params import param_values_max
from sitepulse.operators.scan import USER, EventWindow

DEMOGRAPHIC_TYPES = (("age", "age"), ("gender", "gender"), ("device", "device_category"))


def profile_by_dataset(ew: EventWindow) -> DataFrame:
    """(dataset, period, user) -> greatest age, gender, city, device; purchase flag.

    Only events with at least one parameter count, purchases included. Values
    are the greatest strings seen (code-point order), kept exactly as written.
    """
    ev = ew.events.where(F.size("event_params") > 0)
    ev = ev.select(
        "dataset",
        "period",
        USER,
        param_values_max("age").alias("age"),
        param_values_max("gender").alias("gender"),
        F.col("geo.city").alias("city"),
        F.col("device.category").alias("device_category"),
        F.when(F.col("event_name").isin(*ew.config.purchase_events), 1).otherwise(0).alias("p"),
    )
    # Spark sorts its input to find greatest texts, so events are first hashed down to a user's distinct values.
    values = ["age", "gender", "city", "device_category"]
    distinct = ev.groupBy("dataset", "period", USER, *values).agg(F.max("p").alias("p"))
    return distinct.groupBy("dataset", "period", USER).agg(*[F.max(v).alias(v) for v in values], F.max("p").cast("int").alias("has_purchase"))


def user_profile(ew: EventWindow) -> DataFrame:
    return ew.tag(profile_by_dataset(ew))


def breakdown(profile: DataFrame, types: tuple[tuple[str, str], ...]) -> DataFrame:
    """Turn each profile into one row per chosen attribute (demographic_type, demographic_value) and aggregate.

    total_users counts distinct non-null users; purchase_users sums the flag,
    the NULL user included; shares are within (dataset, period, type).
    """
    pairs = F.array(*[F.struct(F.lit(t).alias("demographic_type"), F.col(c).alias("demographic_value")) for t, c in types])
    stacked = profile.select("dataset", "period", USER, "has_purchase", F.inline(pairs)).where(F.col("demographic_value").isNotNull())
    out = stacked.groupBy("dataset", "period", "demographic_type", "demographic_value").agg(
        F.count(USER).alias("total_users"),
        F.sum("has_purchase").cast("long").alias("purchase_users"),
    )
    type_total = F.sum("total_users").over(Window.partitionBy("dataset", "period", "demographic_type"))
    return out.select(
        "dataset",
        "period",
        "demographic_type",
        "demographic_value",
        "total_users",
        "purchase_users",
        F.try_divide(F.col("purchase_users").cast("double"), F.col("total_users").cast("double")).alias("cvr"),
        F.try_divide(F.col("total_users").cast("double"), type_total.cast("double")).alias("percentage"),
    )


def demographics(ew: EventWindow, profile: DataFrame | None = None) -> DataFrame:
    """Per entry and period: users, purchasers, CVR and share by age, gender and device."""
    p = profile if profile is not None else profile_by_dataset(ew)
    return ew.tag(breakdown(p, DEMOGRAPHIC_TYPES))


def region_breakdown(ew: EventWindow, profile: DataFrame | None = None) -> DataFrame:
    """The same breakdown with the user's city as the only attribute."""
    p = profile if profile is not None else profile_by_dataset(ew)
    return ew.tag(breakdown(p, (("city", "city"),)))
