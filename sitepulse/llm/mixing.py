"""Mixing sources to target weights by capped water-filling, in DataFrame operations only.

Each source is to supply a share of the mix in proportion to its weight, but no
more than `max_epochs` times its own size. Sources that would exceed that are
clamped and their excess is spread over the others by weight until none is
above its cap. Documents are then taken a whole number of times, plus once more
for a seeded selection that makes up the fractional rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored

# Documents of a source are dealt over this many slots; the fractional rest takes whole slots.
SLOTS = 1 << 16


def word_count(text: str = "text") -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab, form feed and return; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _slot(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLOTS)).cast("int")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give sources, in code-point order with null last, the weights in turn and over again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's target size to rows of source, source_size, weight (> 0).

    In ascending order of cap / weight, a source is clamped when its cap is at
    most what its weight would get from all that is left; the first source that
    is not clamped fixes the level for the rest. The table has one row per
    source, so its one global ordering stays small.
    """
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = sources.withColumns({"cap": cap, "level": left / F.sum("weight").over(onwards)})
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))
    settled = levels.withColumn("settled", F.min(free).over(everything)["level"])
    target = F.least("cap", F.coalesce(F.col("settled") * F.col("weight"), F.col("cap")))
    return settled.withColumn("target", target).select(*sources.columns, "target")


def plan(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """How often each source's documents are taken: source, source_size, weight, target, whole, slots.

    `sized` has doc_id, source and size. Every document is taken `whole` times,
    and once more if its seeded slot lies below `slots`.
    """
    by_slot = sized.groupBy("source", _slot(seed).alias("slot")).agg(F.sum("size").alias("slot_size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill(cycled_weights(sources, weights), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    so_far = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    reached = by_slot.withColumn("middle", F.sum("slot_size").over(so_far) - F.col("slot_size") / 2)
    renamed = targets.withColumnRenamed("source", "of")
    chosen = reached.join(renamed, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", *[c for c in renamed.columns if c != "of"])
    # With less than half a word to take nothing is, or empty texts could exceed the epochs.
    slots = F.max(F.when((F.col("middle") <= F.col("rest")) & (F.col("rest") >= 0.5), F.col("slot") + 1))
    return chosen.agg(F.coalesce(slots, F.lit(0)).alias("slots")).drop("rest").withColumnRenamed("of", "source")


def copies(plan_row: DataFrame, seed: int = 0) -> Column:
    """How often a document of the plan's source is taken."""
    return plan_row["whole"] + (_slot(seed) < plan_row["slots"]).cast("int")


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document, counted once and kept."""
    return stored(docs.select("doc_id", "source", word_count().alias("size")))


def taken(docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """What a mix takes from each document.

    Returns one row per input row: doc_id, size (words), source_size, target and
    weight of its source, copies (times taken) and taken (copies * size). A null
    source is a source of its own; a null or empty text has size 0; repeated
    rows of one doc_id are taken equally often; an empty table gives an empty
    result. The same seed gives the same mix.
    """
    sized = sizes(docs)
    of = plan(sized, weights, share, max_epochs, seed).withColumnRenamed("source", "of")
    joined = sized.join(of, sized["source"].eqNullSafe(of["of"])).withColumn("copies", copies(of, seed))
    return joined.select("doc_id", "size", "source_size", "target", "weight", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken, with all their columns."""
    of = plan(sizes(docs), weights, share, max_epochs, seed).withColumnRenamed("source", "of")
    times = F.explode(F.sequence(F.lit(1), copies(of, seed)))
    joined = docs.join(of, docs["source"].eqNullSafe(of["of"])).where(copies(of, seed) > 0)
    return joined.select(*[docs[c] for c in docs.columns], times.alias("time_taken")).select(*[F.col(f"`{c}`") for c in docs.columns])
