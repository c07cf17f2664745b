"""Report tables: metric tables projected to display strings, in report order.

Each report carries `row_no`, its position in the report. Reports ordered by
site first are numbered per site (a per-site row_number plus an offset from
per-site row counts), so no single task sorts a whole report; the per-site
reports (performance, summary) have one row per site and rank globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import STEP_RATE_COLUMNS
from sitepulse.functions.format import change_text, percent_blank, percent_zero
from sitepulse.operators.trends import rank_by_display
from sitepulse.session import bounded_broadcast, reliable_checkpoint


def with_row_numbers(df: DataFrame, order_within: list[Column], site: str = "list_position", span: int = 1) -> DataFrame:
    """Add `_seq` = 1-based position of each row in (site, order_within) order, times `span`.

    Offsets come from a per-site count (one row per site), cumulated over the
    sites; rows are then numbered within their own site. The metric table is
    read for both, so it is materialised first instead of computed twice from
    the events.
    """
    df = reliable_checkpoint(df)
    counts = df.groupBy(site).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(site).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(site, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(site).orderBy(*order_within))
    out = df.join(bounded_broadcast(offsets), site).withColumn("_seq", (F.col("_offset") + within - F.lit(1)) * F.lit(span))
    return out.drop("_offset")


def report_cvr(cvr_df: DataFrame, change_df: DataFrame) -> DataFrame:
    """Monthly CVR report: counts, CVR (%z), no-ads CVR (%b) and both change strings."""
    ch = change_df.select("list_position", "period", "cvr_no_ads", "change_rate_percentage", "no_ads_change_rate")
    df = cvr_df.join(ch, ["list_position", "period"], "left")
    df = with_row_numbers(df, [F.col("period").asc()])
    no_ads_change = F.when(F.col("no_ads_change_rate").isNotNull(), change_text(F.col("no_ads_change_rate")))
    return df.select(
        (F.col("_seq") + 1).cast("int").alias("row_no"),
        "period",
        "dataset_name",
        "active_users",
        "purchase_users",
        percent_zero(F.col("cvr")).alias("cvr_pct"),
        percent_blank(F.col("cvr_no_ads")).alias("cvr_no_ads_pct"),
        F.coalesce(F.col("change_rate_percentage"), F.lit("")).alias("change_pct"),
        F.coalesce(no_ads_change, F.lit("")).alias("no_ads_change_pct"),
        "dataset_description",
    )


def report_funnel(funnel_df: DataFrame) -> DataFrame:
    """Funnel report: per site and period a counts row, then a rates row labelled 移行率."""
    df = with_row_numbers(funnel_df, [F.col("period").asc()], span=2)
    counts = F.struct(
        (F.col("_seq") + 1).alias("row_no"),
        F.col("period").alias("period"),
        F.col("dataset_name").alias("label"),
        F.col("first_visit_users").cast("string").alias("v1"),
        F.col("plan_selection_users").cast("string").alias("v2"),
        F.col("booking_input_users").cast("string").alias("v3"),
        F.col("personal_info_users").cast("string").alias("v4"),
        F.col("completion_users").cast("string").alias("v5"),
        F.col("dataset_description").alias("v6"),
    )
    overall = F.try_divide(F.col("completion_users").cast("double"), F.col("first_visit_users").cast("double"))
    rates = F.struct(
        (F.col("_seq") + 2).alias("row_no"),
        F.lit("").alias("period"),
        F.lit("移行率").alias("label"),
        *[percent_zero(F.col(r)).alias(f"v{i}") for i, r in enumerate(STEP_RATE_COLUMNS, start=1)],
        percent_zero(overall).alias("v5"),
        F.lit("").alias("v6"),
    )
    out = df.select(F.explode(F.array(counts, rates)).alias("r")).select("r.*")
    return out.withColumn("row_no", F.col("row_no").cast("int"))


def report_traffic(traffic_df: DataFrame) -> DataFrame:
    df = with_row_numbers(
        traffic_df, [F.col("period").desc(), F.col("total_users").desc(), F.col("source_medium").asc()]
    )
    return df.select(
        (F.col("_seq") + 1).cast("int").alias("row_no"),
        "period",
        "dataset_name",
        "source_medium",
        "total_users",
        "purchase_users",
        percent_zero(F.col("cvr_by_source")).alias("cvr_pct"),
        percent_zero(F.col("user_percentage")).alias("share_pct"),
        "dataset_description",
    )


def report_demographics(demo_df: DataFrame) -> DataFrame:
    df = with_row_numbers(
        demo_df,
        [
            F.col("period").desc(),
            F.col("demographic_type").asc(),
            F.col("total_users").desc(),
            F.col("demographic_value").asc(),
        ],
    )
    return df.select(
        (F.col("_seq") + 1).cast("int").alias("row_no"),
        "period",
        "dataset_name",
        "demographic_type",
        "demographic_value",
        "total_users",
        "purchase_users",
        percent_zero(F.col("cvr")).alias("cvr_pct"),
        percent_zero(F.col("percentage")).alias("share_pct"),
        "dataset_description",
    )


def report_performance(tier_df: DataFrame) -> DataFrame:
    return tier_df.select(
        rank_by_display(tier_df, "latest_cvr").cast("int").alias("row_no"),
        "dataset_name",
        percent_zero(F.col("latest_cvr")).alias("latest_cvr_pct"),
        "latest_users",
        "latest_conversions",
        "latest_period",
        "performance_rank",
    )


def report_compare_cvr(cvr_df: DataFrame, cvr_no_ads_df: DataFrame) -> DataFrame:
    na = cvr_no_ads_df.select("list_position", "period", "cvr_no_ads")
    df = with_row_numbers(cvr_df.join(na, ["list_position", "period"], "left"), [F.col("period").asc()])
    return df.select(
        (F.col("_seq") + 1).cast("int").alias("row_no"),
        "period",
        "dataset_name",
        "active_users",
        "purchase_users",
        percent_zero(F.col("cvr")).alias("cvr_pct"),
        percent_blank(F.col("cvr_no_ads")).alias("cvr_no_ads_pct"),
        "dataset_description",
    )


def report_compare_funnel(funnel_df: DataFrame) -> DataFrame:
    df = with_row_numbers(funnel_df, [F.col("period").asc()])
    names = ("hp_to_plan_pct", "plan_to_booking_pct", "booking_to_personal_pct", "personal_to_completion_pct")
    return df.select(
        (F.col("_seq") + 1).cast("int").alias("row_no"),
        "period",
        "dataset_name",
        "first_visit_users",
        "plan_selection_users",
        "booking_input_users",
        "personal_info_users",
        "completion_users",
        *[percent_zero(F.col(r)).alias(n) for r, n in zip(STEP_RATE_COLUMNS, names)],
        "dataset_description",
    )


def report_compare_summary(summary_df: DataFrame) -> DataFrame:
    return summary_df.select(
        rank_by_display(summary_df, "latest_cvr").cast("int").alias("row_no"),
        "dataset_name",
        percent_zero(F.col("latest_cvr")).alias("latest_cvr_pct"),
        "latest_users",
        "latest_conversions",
        percent_zero(F.col("funnel_completion_rate")).alias("completion_rate_pct"),
    )


def report_datasets(registry: DataFrame) -> DataFrame:
    """Every registry entry in list order, NULL text shown as '', enabled as 有効 / 無効."""
    status = F.when(F.col("enabled") == F.lit(True), F.lit("有効")).otherwise(F.lit("無効"))
    return registry.select(
        (F.col("list_position") + 1).cast("int").alias("row_no"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("dataset"), F.lit("")).alias("dataset"),
        F.coalesce(F.col("table_prefix"), F.lit("")).alias("table_prefix"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        status.alias("status"),
    )
