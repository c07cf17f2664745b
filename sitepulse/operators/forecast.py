"""Next-month forecasts and purchase propensity from monthly site history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import PERIOD_MONTH
from sitepulse.operators.conversion import cvr_by_dataset
from sitepulse.operators.scan import USER, EventWindow

# Pull of the trend towards a flat line, in squared months: short histories get a small slope, long ones nearly the fitted one.
SLOPE_SHRINKAGE = 10.0
# Complete months before the last one whose users train the purchase model.
TRAINING_MONTHS = 3


def _month_index(period: F.Column) -> F.Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1


def _complete_months(ew: EventWindow) -> tuple[str, str]:
    """First and last calendar months lying wholly inside the window."""
    start, end = ew.window.start, ew.window.end
    first = start if start.day == 1 else (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    next_day = end + dt.timedelta(days=1)
    last_month_end = end if next_day.day == 1 else end.replace(day=1) - dt.timedelta(days=1)
    return first.strftime("%Y-%m"), last_month_end.strftime("%Y-%m")


def conversion_forecast(ew: EventWindow) -> DataFrame:
    """Per site with window rows: monthly active users and purchasers one month after the last complete month.

    Every month of the window counts; a month that the window cuts is scaled up
    by the days it covers. All sites share one formula: the mean, moved along a
    least-squares slope that is shrunk towards zero the shorter the history is.
    Forecasts never go below 0.
    """
    if ew.window.period != PERIOD_MONTH:
        ew = ew.with_period(PERIOD_MONTH)
    last = _complete_months(ew)[1]
    start = F.to_date(F.concat("period", F.lit("-01")))
    covered = F.datediff(F.least(F.last_day(start), F.lit(ew.window.end)), F.greatest(start, F.lit(ew.window.start))) + 1
    scale = F.dayofmonth(F.last_day(start)) / covered
    monthly = cvr_by_dataset(ew.activity).withColumns({"month": _month_index(F.col("period")).cast("double"), "scale": scale})
    target = int(last[:4]) * 12 + int(last[5:7])
    spread = F.count("month") * F.var_pop("month")
    keep = spread / (spread + SLOPE_SHRINKAGE)

    def predict(count: str) -> F.Column:
        value = F.col(count) * F.col("scale")
        slope = F.coalesce(F.regr_slope(value, F.col("month")), F.lit(0.0))
        return F.greatest(F.avg(value) + keep * slope * (F.lit(float(target)) - F.avg("month")), F.lit(0.0))

    out = monthly.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("int").alias("history_months"),
        predict("active_users").alias("active_users_forecast"),
        predict("purchase_users").alias("purchase_users_forecast"),
    )
    out = out.select(
        "dataset",
        F.lit(f"{target // 12:04d}-{target % 12 + 1:02d}").alias("forecast_period"),
        "history_months",
        "active_users_forecast",
        "purchase_users_forecast",
        F.try_divide(F.col("purchase_users_forecast"), F.col("active_users_forecast")).alias("cvr_forecast"),
    )
    return ew.tag(out)


FEATURES = ("log_events", "log_page_views", "stage_1", "stage_2", "stage_3", "stage_4", "stage_5", "has_purchase", "recent_checkout", "months_away")


def user_features(ew: EventWindow, references: list[int], until_end: bool = False) -> DataFrame:
    """What is known of each user at the end of each reference month (a month index), from all months up to it.

    With `until_end`, months after the last reference count as part of it.
    """
    known = ew.activity.where(F.col(USER).isNotNull()).withColumn("month", _month_index(F.col("period")))
    if until_end:
        known = known.withColumn("month", F.least("month", F.lit(max(references))))
    known = known.withColumn("reference", F.explode(F.filter(F.array(*map(F.lit, references)), lambda r: r >= F.col("month"))))
    now = F.col("month") >= F.col("reference")
    return known.groupBy("reference", "dataset", USER).agg(
        F.log1p(F.sum("events")).alias("log_events"),
        F.log1p(F.sum("page_views")).alias("log_page_views"),
        *[F.max(F.col(f"stage_{i}").cast("double")).alias(f"stage_{i}") for i in range(1, 6)],
        F.max(F.col("has_purchase").cast("double")).alias("has_purchase"),
        F.max(F.when(now, F.greatest(*[F.col(f"stage_{i}").cast("double") for i in range(3, 6)])).otherwise(0.0)).alias("recent_checkout"),
        (F.col("reference") - F.max("month")).cast("double").alias("months_away"),
    )


def purchase_propensity(ew: EventWindow, reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Per site user of the window: probability of purchasing in the month after the last complete one.

    Training rows describe every user known at the end of an earlier month and
    whether they purchased in the month after it. A logistic regression (Spark
    ML, trained with distributed gradient aggregation) then scores all users,
    long-absent ones too; months since the last visit are a feature.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    if ew.window.period != PERIOD_MONTH:
        ew = ew.with_period(PERIOD_MONTH)
    last = _complete_months(ew)[1]
    month = int(last[:4]) * 12 + int(last[5:7]) - 1
    bought = ew.activity.where(F.col(USER).isNotNull() & (F.col("has_purchase") == 1)).select(
        "dataset", (_month_index(F.col("period")) - 1).alias("reference"), USER, F.lit(1.0).alias("label")
    )
    earlier = user_features(ew, [month - i for i in range(1, TRAINING_MONTHS + 1)])
    train = earlier.join(bought, ["dataset", "reference", USER], "left").fillna(0.0, subset=["label"])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter).fit(
        assembler.transform(train)
    )
    scored = model.transform(assembler.transform(user_features(ew, [month], until_end=True))).select(
        "dataset",
        USER,
        F.lit(last).alias("scored_period"),
        vector_to_array("probability")[1].alias("propensity"),
    )
    return ew.tag(scored)
