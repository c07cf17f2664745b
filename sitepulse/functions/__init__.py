"""Column expressions shared by the operators. All are built-in Spark expressions."""

from sitepulse.functions.dates import (
    daily_shard_date,
    month_bounds,
    previous_month_bounds,
    previous_quarter_bounds,
    quarter_bounds,
    utc_date,
    window_start_for,
)
from sitepulse.functions.format import percent_blank, percent_text, percent_zero, two_decimals
from sitepulse.functions.params import param_value, param_values_max
from sitepulse.functions.periods import month_label, period_label, quarter_label

__all__ = [
    "daily_shard_date",
    "month_bounds",
    "previous_month_bounds",
    "previous_quarter_bounds",
    "quarter_bounds",
    "utc_date",
    "window_start_for",
    "percent_blank",
    "percent_text",
    "percent_zero",
    "two_decimals",
    "param_value",
    "param_values_max",
    "month_label",
    "period_label",
    "quarter_label",
]
