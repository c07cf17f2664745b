"""How corpus filters interact: what each removes in every order they could run in.

Five filters judge a document:

    A  fewer than 50 words
    B  distinct words are under 65 % of all words
    C  more than 5 % of the characters are A-Z
    D  holds one of # $ % & * |
    E  the text equals that of a document with a smaller id

A and B follow from the row sums and nonzero counts of a document-term matrix. Each
document becomes a set of failed filters; documents are counted per part, set and
label, and every order is worked out from these few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored
from sitepulse.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKS = "[#$%&*|]"

REPORT = pa.schema(
    [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())]
    + [(c, pa.int64()) for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]
)


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) per document; `failed` has bit 0 for filter A to bit 4 for E."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    flagged = texts.select(
        "doc_id",
        "part",
        "text",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.length(F.regexp_replace("text", "[^A-Z]+", "")) * 100 > F.length("text") * MAX_CAPITAL_PERCENT).alias("c"),
        F.col("text").rlike(MARKS).alias("d"),
    )
    rows = stored(row_totals(term_matrix(flagged)[0]))
    # Joined by id as well as text: a text that a third of all documents share would fill one task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    same = F.col("digest").eqNullSafe(F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    a = F.col("n_words") < MIN_WORDS
    b = F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT
    bits = [F.when(f, 1 << i).otherwise(0) for i, f in enumerate((a, b, F.col("c"), F.col("d"), F.col("first_digest").isNull()))]
    return rows.join(first, same, "left").select("doc_id", "part", sum(bits[1:], bits[0]).alias("failed"))


def _orders(part: str, counts: list[dict[str, int]]) -> Iterator[tuple]:
    """The report rows of one part from its at most 32 counts."""
    orders = factorial(len(FILTERS))
    shapley = {i: sum(c["n"] * orders // c["failed"].bit_count() for c in counts if c["failed"] >> i & 1) for i in range(len(FILTERS))}
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for step, i in enumerate(order, 1):
            failing = [c for c in counts if c["failed"] >> i & 1]
            removed = [c for c in failing if not c["failed"] & earlier]
            gone = sum(c["n"] for c in removed)
            redundant = sum(c["n"] for c in failing) - gone
            unique = sum(c["n"] for c in failing if c["failed"] == 1 << i)
            earlier |= 1 << i
            kept = sum(c["n"] for c in counts if not c["failed"] & earlier)
            lost = [sum(c[label] for c in removed) for label in ("good", "toxic")]
            yield part, "".join(FILTERS[f] for f in order), step, kept, gone, redundant, unique, *lost, shapley[i]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            columns = zip(*_orders(part["part"], part["counts"]), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, REPORT, strict=True)], schema=REPORT)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the five filters does to each source's documents.

    `docs` needs doc_id, text and source; `labels` doc_id, quality and toxic; other
    columns are ignored. Returns per part (source, null as ''), filter_order and step:
    documents kept after the step, removed by it, redundant (failing its filter but gone
    before), unique_fails (failing this filter only), removed ones labelled good and
    toxic, and shapley, the filter's removals summed over all orders.

    A null or empty text fails A only, and E if an earlier document is empty too. A null
    doc_id counts as larger than all others. Rows that repeat an id and its text are each
    counted and are no copies of each other. Of several labels for one id, the highest
    counts. An empty table gives an empty result.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    counts = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    names = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return parts.mapInArrow(_report, f"part string, filter_order string, step int, {names}")
