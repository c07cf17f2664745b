"""Percent strings as the reports print them.

Reports show value*100 with two decimals, rounding the exact binary double half
away from zero, then '%'. `format_number(x, '0.00')` already rounds the exact
binary value, but resolves exact ties to even; a double whose percent value is
an exact tie is a multiple of 1/8 with an odd numerator, so those get a nudge
away from zero before formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """x with two decimals, ties away from zero on the exact binary value; NULL stays NULL."""
    tie = F.pmod(F.abs(x) * F.lit(8.0), F.lit(2.0)) == F.lit(1.0)
    nudged = F.when(tie, x + F.signum(x) * F.lit(0.001)).otherwise(x)
    return F.call_function("format_number", nudged, F.lit("0.00"))


def percent_text(ratio: Column) -> Column:
    """ratio as 'dd.dd%'; NULL when ratio is NULL."""
    return F.concat(two_decimals(ratio * F.lit(100.0)), F.lit("%"))


def percent_zero(ratio: Column) -> Column:
    """Percent string where NULL and 0 print as '0.00%'."""
    return F.when(ratio.isNull() | (ratio == 0), F.lit("0.00%")).otherwise(percent_text(ratio))


def percent_blank(ratio: Column) -> Column:
    """Percent string where NULL and 0 print as ''."""
    return F.when(ratio.isNull() | (ratio == 0), F.lit("")).otherwise(percent_text(ratio))


def change_text(rate: Column) -> Column:
    """(rate - 1) * 100 as a percent string; NULL when rate is NULL."""
    return F.concat(two_decimals((rate - F.lit(1.0)) * F.lit(100.0)), F.lit("%"))


def displayed_percent(ratio: Column) -> Column:
    """The number a percent string shows, for ranking by displayed value (NULL as 0)."""
    return F.coalesce(two_decimals(F.coalesce(ratio, F.lit(0.0)) * F.lit(100.0)).cast("double"), F.lit(0.0))
