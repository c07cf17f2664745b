"""The open, unordered five-stage booking funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import STEP_RATE_COLUMNS
from sitepulse.operators.scan import USER, EventWindow


def _stage_cols(ew: EventWindow) -> list[str]:
    return [f"stage_{n}" for n, _, _ in ew.config.funnel_stages]


def funnel_user_stages(ew: EventWindow) -> DataFrame:
    """Per entry, period and user (NULL user as one): 0/1 per stage reached, in any order."""
    stages = _stage_cols(ew)
    reached = ew.activity.where(F.greatest(*[F.col(s) for s in stages]) == 1)
    return ew.tag(reached.select("dataset", "period", USER, *[F.col(s).cast("int").alias(s) for s in stages]))


def funnel_by_dataset(ew: EventWindow) -> DataFrame:
    """Stage user counts and step rates per (dataset, period) with any funnel event."""
    stages = _stage_cols(ew)
    count_cols = [c for _, c, _ in ew.config.funnel_stages]
    reached = ew.activity.where(F.greatest(*[F.col(s) for s in stages]) == 1)
    out = reached.groupBy("dataset", "period").agg(
        *[F.sum(s).cast("long").alias(c) for s, c in zip(stages, count_cols)]
    )
    for rate, (prev, cur) in zip(STEP_RATE_COLUMNS, zip(count_cols, count_cols[1:])):
        out = out.withColumn(rate, F.try_divide(F.col(cur).cast("double"), F.col(prev).cast("double")))
    return out


def funnel(ew: EventWindow) -> DataFrame:
    """Per entry and period: five stage counts (NULL user counts as one) and four step rates."""
    return ew.tag(funnel_by_dataset(ew))


def with_overall_rate(funnel_df: DataFrame) -> DataFrame:
    return funnel_df.withColumn(
        "overall_conversion_rate",
        F.try_divide(F.col("completion_users").cast("double"), F.col("first_visit_users").cast("double")),
    )


def funnel_overall_rate(ew: EventWindow) -> DataFrame:
    """Per entry and period: completion users over first-visit users."""
    out = with_overall_rate(funnel_by_dataset(ew)).select(
        "dataset", "period", "first_visit_users", "completion_users", "overall_conversion_rate"
    )
    return ew.tag(out)
