"""Period-over-period change, latest periods, performance tiers and cross-site summaries.

These run on metric tables (one row per site and period), which are small
next to the events; windows partition by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import STEP_RATE_COLUMNS, AnalysisConfig
from sitepulse.functions.format import change_text, displayed_percent, percent_zero
from sitepulse.schema import ENTRY_COLUMNS


def _ratio_to_previous(value: str, order: str = "period", part: str = "list_position") -> F.Column:
    """value over the previous existing row's value; NULL when either is 0 or NULL."""
    prev = F.lag(value).over(Window.partitionBy(part).orderBy(order))
    cur = F.col(value)
    ok = cur.isNotNull() & (cur != 0) & prev.isNotNull() & (prev != 0)
    return F.when(ok, cur / prev)


def cvr_change(cvr_df: DataFrame, cvr_no_ads_df: DataFrame) -> DataFrame:
    """Per entry and period: cvr and no-ads cvr, each with its ratio to the previous existing period.

    Basic CVR rows decide which rows exist; the no-ads ratio runs over the
    entry's own sequence of no-ads rows, so each side skips its own gaps.
    """
    base = cvr_df.select(*ENTRY_COLUMNS, "period", "cvr").withColumn("change_rate", _ratio_to_previous("cvr"))
    no_ads = cvr_no_ads_df.select("list_position", "period", "cvr_no_ads").withColumn(
        "no_ads_change_rate", _ratio_to_previous("cvr_no_ads")
    )
    out = base.join(no_ads, ["list_position", "period"], "left")
    return out.select(
        *ENTRY_COLUMNS,
        "period",
        "cvr",
        "change_rate",
        F.when(F.col("change_rate").isNotNull(), change_text(F.col("change_rate"))).alias("change_rate_percentage"),
        "cvr_no_ads",
        "no_ads_change_rate",
    )


def latest_rows(df: DataFrame, part: str = "list_position") -> DataFrame:
    """The row with the greatest period per entry (a top-1 per group, planned as a group limit)."""
    w = Window.partitionBy(part).orderBy(F.col("period").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_period(cvr_df: DataFrame) -> DataFrame:
    return latest_rows(cvr_df).select(*ENTRY_COLUMNS, "period", "active_users", "purchase_users", "cvr")


def performance_tier(cvr_df: DataFrame, config: AnalysisConfig | None = None) -> DataFrame:
    """Latest CVR per entry graded High (> high_cvr), Low (< low_cvr) or Average; NULL counts as 0."""
    cfg = config or AnalysisConfig()
    latest = latest_period(cvr_df)
    c = F.coalesce(F.col("cvr"), F.lit(0.0))
    rank = F.when(c > cfg.high_cvr, "High").when(c < cfg.low_cvr, "Low").otherwise("Average")
    return latest.select(
        *ENTRY_COLUMNS,
        c.alias("latest_cvr"),
        F.col("active_users").alias("latest_users"),
        F.col("purchase_users").alias("latest_conversions"),
        F.col("period").alias("latest_period"),
        rank.alias("performance_rank"),
    )


def rank_by_display(df: DataFrame, ratio: str) -> F.Column:
    """1..n by the displayed two-decimal percent (descending), ties by list_position.

    One row per site, so the ordering window is bounded by the registry size.
    """
    w = Window.orderBy(displayed_percent(F.col(ratio)).desc(), F.col("list_position").asc())
    return F.row_number().over(w)


def cvr_leaderboard(tier_df: DataFrame) -> DataFrame:
    """Sites ranked by their latest displayed CVR."""
    return tier_df.select(
        *ENTRY_COLUMNS,
        rank_by_display(tier_df, "latest_cvr").cast("int").alias("rank"),
        percent_zero(F.col("latest_cvr")).alias("latest_cvr_display"),
        "latest_period",
        "performance_rank",
    )


def comparison_summary(cvr_df: DataFrame, funnel_df: DataFrame) -> DataFrame:
    """Latest CVR figures next to the completion step rate of the latest funnel period.

    The two latest periods are chosen separately and may differ.
    """
    lc = latest_rows(cvr_df).select(
        *ENTRY_COLUMNS,
        F.col("period").alias("cvr_period"),
        "cvr",
        "active_users",
        "purchase_users",
    )
    lf = latest_rows(funnel_df).select(
        "list_position", F.col("period").alias("funnel_period"), "personal_to_completion_rate"
    )
    out = lc.join(lf, "list_position", "left")
    return out.select(
        *ENTRY_COLUMNS,
        "cvr_period",
        "funnel_period",
        F.coalesce(F.col("cvr"), F.lit(0.0)).alias("latest_cvr"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("latest_users"),
        F.coalesce(F.col("purchase_users"), F.lit(0)).cast("long").alias("latest_conversions"),
        F.coalesce(F.col("personal_to_completion_rate"), F.lit(0.0)).alias("funnel_completion_rate"),
    )


def site_period_scorecard(
    cvr_df: DataFrame, cvr_no_ads_df: DataFrame, funnel_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """One row per site and period: CVR, no-ads CVR, funnel ends and the leading first-touch label."""
    no_ads = cvr_no_ads_df.select("list_position", "period", "cvr_no_ads")
    fun = funnel_df.select("list_position", "period", "first_visit_users", "completion_users")
    w = Window.partitionBy("list_position", "period").orderBy(F.col("total_users").desc(), F.col("source_medium"))
    top = (
        traffic_df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "list_position",
            "period",
            F.col("source_medium").alias("top_source_medium"),
            F.col("total_users").alias("top_source_users"),
        )
    )
    out = (
        cvr_df.join(no_ads, ["list_position", "period"], "left")
        .join(fun, ["list_position", "period"], "left")
        .join(top, ["list_position", "period"], "left")
    )
    return out.select(
        *ENTRY_COLUMNS,
        "period",
        "active_users",
        "purchase_users",
        "cvr",
        "cvr_no_ads",
        F.coalesce(F.col("first_visit_users"), F.lit(0)).cast("long").alias("first_visit_users"),
        F.coalesce(F.col("completion_users"), F.lit(0)).cast("long").alias("completion_users"),
        "top_source_medium",
        "top_source_users",
    )


# What to do about the step of the booking funnel that loses most users.
STEP_ADVICE = {
    "hp_to_plan_rate": "トップページからプラン選択への導線を見直し、おすすめプランを目立たせてください。",
    "plan_to_booking_rate": "プランの料金・写真・空室状況を分かりやすくし、予約ボタンを見つけやすくしてください。",
    "booking_to_personal_rate": "予約内容の入力項目を減らし、合計金額を早めに表示してください。",
    "personal_to_completion_rate": "個人情報と支払いの入力を簡単にし、入力エラーの有無を確認してください。",
}
NO_FUNNEL_ADVICE = "予約ファネルのデータがありません。計測タグの設定を確認してください。"


def analysis_summary(cvr_df: DataFrame, funnel_df: DataFrame, config: AnalysisConfig | None = None) -> DataFrame:
    """Per entry: tier, direction of the latest CVR, the weakest booking step of the latest funnel and advice on it.

    The weakest step has the lowest rate that can be computed, the earlier one of equals.
    """
    previous = F.lag("cvr").over(Window.partitionBy("list_position").orderBy("period"))
    trend = F.when(F.col("cvr") > previous, "up").when(F.col("cvr") < previous, "down").when(F.col("cvr") == previous, "flat")
    trends = latest_rows(cvr_df.withColumn("cvr_trend", trend)).select("list_position", "cvr_trend")
    steps = F.array(*[F.struct(F.col(c).alias("rate"), F.lit(i).alias("step"), F.lit(c).alias("name")) for i, c in enumerate(STEP_RATE_COLUMNS)])
    weakest = F.array_min(F.filter(steps, lambda s: s["rate"].isNotNull()))
    funnels = latest_rows(funnel_df).select("list_position", F.col("period").alias("funnel_period"), weakest.alias("weakest"))
    advice = F.lit(NO_FUNNEL_ADVICE)
    for step, text in STEP_ADVICE.items():
        advice = F.when(F.col("weakest.name") == step, text).otherwise(advice)
    out = performance_tier(cvr_df, config).join(trends, "list_position").join(funnels, "list_position", "left")
    return out.select(
        *ENTRY_COLUMNS,
        "latest_period",
        "latest_cvr",
        "performance_rank",
        "cvr_trend",
        "funnel_period",
        F.col("weakest.name").alias("weakest_step"),
        F.col("weakest.rate").alias("weakest_step_rate"),
        advice.alias("recommendation"),
    )
