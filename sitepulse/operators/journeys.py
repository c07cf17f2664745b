"""What users do over time: the channels before a booking, and returns by month of first visit.

Both start from tables with at most a few rows per user, so a user with millions of
events is as cheap as any other once the events are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.params import param_value
from sitepulse.operators.attribution import event_source
from sitepulse.operators.scan import USER, EventWindow
from sitepulse.operators.traffic import source_medium_label


def channel_credit(ew: EventWindow) -> DataFrame:
    """(dataset, user, source_medium, credit): each booker's credit of 1, split over the channels before the booking.

    A channel counts when the user came through it, by a source or medium parameter of an
    event, no later than their earliest purchase. A booker without such an event is
    credited to the channel of their first touch.
    """
    tagged = param_value("source").isNotNull() | param_value("medium").isNotNull()
    purchase = F.when(F.col("event_name").isin(*ew.config.purchase_events), F.col("event_timestamp"))
    sources = ew.window_events.where(F.col(USER).isNotNull()).groupBy("dataset", USER, *event_source(), tagged.alias("tagged"))
    by_user = Window.partitionBy("dataset", USER)
    booked = sources.agg(F.min("event_timestamp").alias("first_at"), F.min(purchase).alias("booked_at"))
    booked = booked.withColumn("booked_at", F.min("booked_at").over(by_user)).where("booked_at is not null")
    before = F.col("tagged") & (F.col("first_at") <= F.col("booked_at"))
    judged = booked.withColumns(
        {
            "counts": before,
            "none_counts": ~F.max(before).over(by_user),
            "place": F.row_number().over(by_user.orderBy("first_at", "source", "medium")),
        }
    )
    label = source_medium_label(F.col("source"), F.col("medium")).alias("source_medium")
    channels = judged.where("counts or none_counts and place = 1").select("dataset", USER, label).distinct()
    return channels.withColumn("credit", F.lit(1.0) / F.count(F.lit(1)).over(by_user))


def booking_attribution(ew: EventWindow) -> DataFrame:
    """Per entry and channel: bookers that came through it, their credited bookings and its share of all bookers."""
    credit = channel_credit(ew).groupBy("dataset", "source_medium").agg(F.count(F.lit(1)).alias("bookers"), F.sum("credit").alias("credited_bookings"))
    bookers = F.round(F.sum("credited_bookings").over(Window.partitionBy("dataset")))
    return ew.tag(credit.withColumn("credit_share", F.col("credited_bookings") / bookers))


def visitor_cohorts(ew: EventWindow) -> DataFrame:
    """Per entry, month of first visit and months since: users who return, and users who have booked by then.

    Bookings are a running total over the cohort; a month appears when any of its users is active.
    """
    by_user = Window.partitionBy("dataset", USER)
    first_booked = F.min(F.when(F.col("has_purchase") == 1, F.col("period"))).over(by_user)
    months = ew.activity.where(F.col(USER).isNotNull()).select("dataset", "period", F.min("period").over(by_user).alias("cohort"), first_booked.alias("booked"))
    grid = months.groupBy("dataset", "cohort", "period").agg(
        F.count(F.lit(1)).alias("active_users"), F.count(F.when(F.col("booked") == F.col("period"), 1)).alias("new_bookers")
    )
    so_far = Window.partitionBy("dataset", "cohort").orderBy("period")
    size = F.first("active_users").over(so_far)  # everyone is active in the month of their first visit
    month = [F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") for c in ("period", "cohort")]
    return ew.tag(
        grid.select(
            "dataset",
            "cohort",
            (month[0] - month[1]).alias("month_offset"),
            size.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / size).alias("retention_rate"),
            F.sum("new_bookers").over(so_far).alias("booked_users"),
        )
    )
