"""Approximate counts for dashboards over very large exports.

Distinct users come from HyperLogLog sketches (Apache DataSketches, through
`hll_sketch_agg`) aggregated straight off the events, so no user-grain table
is shuffled: each task ships one small sketch per (site, period). These
sketches hold exact coupon lists while a group is small, so small sites are
counted exactly, and they merge, so daily sketches can be unioned into months. Top
pages come from frequent-item sketches (`approx_top_k`), which each task fills for its
own rows and Spark merges: while a site has no more paths than a sketch tracks, the
counts are exact, and beyond that they are off by a small share of the period's views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.pages import page_views
from sitepulse.operators.scan import USER, EventWindow

# log2 of the sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14
# Paths tracked per (site, period): counts are off by at most 3.5 / 4096 of the period's views.
TRACKED_PAGES = 4096


def _estimate(col: F.Column, lg_k: int) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def approx_active_users(ew: EventWindow, lg_k: int = SKETCH_LG_K) -> DataFrame:
    purchase = F.col("event_name").isin(*ew.config.purchase_events)
    user = F.concat(F.lit("u"), F.col(USER))  # sketches skip empty text, which is a user like any other
    out = ew.events.groupBy("dataset", "period").agg(
        _estimate(user, lg_k).alias("active_users_estimate"),
        _estimate(F.when(purchase, user), lg_k).alias("purchase_users_estimate"),
    )
    return ew.tag(out)


def approx_cvr(ew: EventWindow, lg_k: int = SKETCH_LG_K) -> DataFrame:
    est = approx_active_users(ew, lg_k)
    return est.withColumn(
        "cvr_estimate", F.try_divide(F.col("purchase_users_estimate"), F.col("active_users_estimate"))
    )


def approx_top_pages(ew: EventWindow, tracked: int = TRACKED_PAGES) -> DataFrame:
    """Up to `top_pages` paths per (site, period) with estimated views."""
    top = F.call_function("approx_top_k", F.col("page_path"), F.lit(ew.config.top_pages), F.lit(tracked))
    found = page_views(ew).groupBy("dataset", "period").agg(top.alias("top")).select("dataset", "period", F.inline("top"))
    return ew.tag(found.select("dataset", "period", F.col("item").alias("page_path"), F.col("count").cast("double").alias("page_views_estimate")))
