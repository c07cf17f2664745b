"""Audience overlap between sites: user identifiers seen in the window events of both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.scan import USER, EventWindow


def cross_site_audience_overlap(ew: EventWindow) -> DataFrame:
    """Shared distinct users per pair of enabled entries with different datasets.

    Users are reduced to the set of datasets that they appear in, and users with equal
    sets are counted together. Pairs are formed only from these few distinct sets, so
    the work after the first aggregate grows with the sites and not with the users.
    """
    seen = ew.window_events.where(F.col(USER).isNotNull()).select("dataset", USER).distinct()
    sets = seen.groupBy(USER).agg(F.sort_array(F.collect_set("dataset")).alias("datasets")).where("size(datasets) > 1")
    members = sets.groupBy("datasets").agg(F.count(F.lit(1)).alias("users")).select("users", "datasets", F.explode("datasets").alias("a"))
    pairs = members.select("users", "a", F.explode("datasets").alias("b")).where("a <> b").groupBy("a", "b").agg(F.sum("users").alias("shared_users"))
    for side in ("a", "b"):
        names = {"list_position": f"list_position_{side}", "dataset_name": f"dataset_name_{side}"}
        pairs = pairs.join(ew.entries.select("dataset", *names).withColumnsRenamed({"dataset": side, **names}), side)
    ordered = pairs.where("list_position_a < list_position_b")
    return ordered.select("list_position_a", "list_position_b", "dataset_name_a", "dataset_name_b", "shared_users")
