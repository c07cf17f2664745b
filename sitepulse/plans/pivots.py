"""Site-by-period pivot tables of formatted CVR and funnel metrics.

The period axis is collected (it is bounded by the window: about thirteen
months or five quarters) and passed to `pivot`, which saves Spark a job to
discover it. An absent cell is '' and a present NULL prints as 0.00%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import STEP_RATE_COLUMNS
from sitepulse.functions.format import percent_zero

# Funnel pivot metrics in report order: (label, value column or None for overall CVR).
FUNNEL_PIVOT_METRICS = (
    ("HP訪問者", "first_visit_users"),
    ("全体CVR", None),
    ("HP→プラン選択率", STEP_RATE_COLUMNS[0]),
    ("プラン選択→予約内容率", STEP_RATE_COLUMNS[1]),
    ("予約内容→個人情報率", STEP_RATE_COLUMNS[2]),
    ("個人情報→完了率", STEP_RATE_COLUMNS[3]),
)


def period_axis(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select("period").distinct().collect())


def _pivot(cells: DataFrame, keys: list[str], periods: list[str]) -> DataFrame:
    out = cells.groupBy(*keys).pivot("period", periods).agg(F.first("cell"))
    return out.fillna("", subset=periods)


def cvr_pivot(cvr_df: DataFrame) -> DataFrame:
    """One row per entry (sorted by name, then list position), one column per period, formatted CVR."""
    periods = period_axis(cvr_df)
    cells = cvr_df.select("dataset_name", "list_position", "period", percent_zero(F.col("cvr")).alias("cell"))
    out = _pivot(cells, ["dataset_name", "list_position"], periods)
    rn = F.row_number().over(Window.orderBy("dataset_name", "list_position"))
    return out.select(rn.cast("int").alias("row_no"), "dataset_name", *periods)


def funnel_pivot(funnel_df: DataFrame) -> DataFrame:
    """(metric, entry) rows by period, entries sorted by name and list position: visitors, overall CVR, then the four step rates."""
    periods = period_axis(funnel_df)
    overall = F.try_divide(F.col("completion_users").cast("double"), F.col("first_visit_users").cast("double"))
    parts = []
    for i, (label, col) in enumerate(FUNNEL_PIVOT_METRICS, start=1):
        if col == "first_visit_users":
            cell = F.coalesce(F.col(col), F.lit(0)).cast("string")
        else:
            cell = percent_zero(overall if col is None else F.col(col))
        parts.append(
            funnel_df.select(
                F.lit(i).alias("metric_no"), F.lit(label).alias("metric"), "dataset_name", "list_position", "period", cell.alias("cell")
            )
        )
    cells = reduce(DataFrame.unionByName, parts)
    out = _pivot(cells, ["metric_no", "metric", "dataset_name", "list_position"], periods)
    rn = F.row_number().over(Window.orderBy("metric_no", "dataset_name", "list_position"))
    return out.select(rn.cast("int").alias("row_no"), "metric", "dataset_name", *periods)
