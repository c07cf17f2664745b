"""Top page paths per site and period, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.params import param_value
from sitepulse.operators.scan import USER, EventWindow


def page_path(location: F.Column) -> F.Column:
    """Path of a URL: from the end of its host up to the first '?' or '#'; '/' when empty.

    NULL when the location is NULL or has no '://'.
    """
    path = F.regexp_extract(location, r"://[^/?#]*(/[^?#]*)?", 1)
    return F.when(location.contains("://"), F.when(path == "", F.lit("/")).otherwise(path))


def page_views(ew: EventWindow) -> DataFrame:
    """(dataset, period, user, page_path) of every page_view window row with a path."""
    ev = ew.events.where(F.col("event_name") == F.lit(ew.config.page_view_event))
    ev = ev.select("dataset", "period", USER, page_path(param_value("page_location")).alias("page_path"))
    return ev.where(F.col("page_path").isNotNull())


def top_pages(ew: EventWindow) -> DataFrame:
    """Per entry and period: the most viewed paths, ranked by views then path, with distinct users.

    Views are first reduced to (path, user) grain with a map-side partial
    aggregate, then to path grain; the rank filter is planned as a per-group
    limit that also runs before the shuffle.
    """
    pv = page_views(ew)
    per_user = pv.groupBy("dataset", "period", "page_path", USER).agg(F.count(F.lit(1)).alias("n"))
    per_path = per_user.groupBy("dataset", "period", "page_path").agg(
        F.sum("n").cast("long").alias("page_views"), F.count(USER).alias("unique_users")
    )
    w = Window.partitionBy("dataset", "period").orderBy(F.col("page_views").desc(), F.col("page_path").asc())
    ranked = per_path.withColumn("page_rank", F.row_number().over(w)).where(F.col("page_rank") <= ew.config.top_pages)
    out = ranked.select(
        "dataset", "period", F.col("page_rank").cast("int").alias("page_rank"), "page_path", "page_views", "unique_users"
    )
    return ew.tag(out)
