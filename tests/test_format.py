"""Scalar cases: percent strings, tiers, period labels and calendar bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse.config import months_back, trailing_window
from sitepulse.functions.dates import month_bounds, previous_quarter_bounds, window_start_for
from sitepulse.functions.format import change_text, percent_blank, percent_zero
from sitepulse.functions.periods import period_label
from sitepulse.operators import trends


def _one(spark, col, schema="x double", value=None):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "num,den,expected",
    [(1, 32, "3.13%"), (201, 20000, "1.00%"), (1, 3, "33.33%"), (2, 3, "66.67%"), (5, 8, "62.50%"), (1, 1, "100.00%")],
)
def test_percent_rounds_binary_value_half_away_from_zero(spark, num, den, expected):
    assert _one(spark, percent_zero(F.col("x")), value=num / den) == expected


def test_zero_and_null_percent_forms(spark):
    assert _one(spark, percent_zero(F.col("x")), value=0.0) == "0.00%"
    assert _one(spark, percent_zero(F.col("x")), value=None) == "0.00%"
    assert _one(spark, percent_blank(F.col("x")), value=0.0) == ""
    assert _one(spark, percent_blank(F.col("x")), value=None) == ""


def test_change_string(spark):
    assert _one(spark, change_text(F.col("x")), value=0.5) == "-50.00%"
    assert _one(spark, change_text(F.col("x")), value=1.25) == "25.00%"


def test_tier_boundaries(spark):
    rows = [(i, f"s{i}", "d", "2024-01", 1, 1, c) for i, c in enumerate([0.0501, 0.05, 0.02, 0.0199, None])]
    cvr = spark.createDataFrame(
        rows,
        "list_position int, dataset_name string, dataset_description string, period string, "
        "active_users long, purchase_users long, cvr double",
    )
    got = [r.performance_rank for r in trends.performance_tier(cvr).orderBy("list_position").collect()]
    assert got == ["High", "Average", "Average", "Low", "Low"]


def test_quarter_labels(spark):
    df = spark.createDataFrame([("20240331",), ("20240401",), ("20241231",)], "event_date string")
    got = [r.q for r in df.select(period_label("quarter").alias("q")).collect()]
    assert got == ["2024-Q1", "2024-Q2", "2024-Q4"]


def test_window_start_rolls_missing_day_forward(spark):
    assert months_back(dt.date(2024, 2, 29), 12) == dt.date(2023, 3, 1)
    assert trailing_window("2025-03-15").start == dt.date(2024, 3, 15)
    got = _one(spark, window_start_for(F.col("x"), 12), "x date", dt.date(2024, 2, 29))
    assert got == dt.date(2023, 3, 1)


def test_month_and_previous_quarter_bounds(spark):
    s, e = month_bounds(F.col("x"))
    assert _one(spark, s, "x date", dt.date(2024, 2, 10)) == dt.date(2024, 2, 1)
    assert _one(spark, e, "x date", dt.date(2024, 2, 10)) == dt.date(2024, 2, 29)
    s, e = previous_quarter_bounds(F.col("x"))
    assert _one(spark, s, "x date", dt.date(2024, 2, 10)) == dt.date(2023, 10, 1)
    assert _one(spark, e, "x date", dt.date(2024, 2, 10)) == dt.date(2023, 12, 31)


def test_unknown_period_is_rejected():
    with pytest.raises(ValueError):
        trailing_window("2025-03-15", 12, "week")
