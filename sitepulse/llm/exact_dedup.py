"""Exact deduplication of texts through a Golomb-coded fingerprint exchange.

Blocks of documents exchange compressed fingerprints of their normalised texts;
only documents whose fingerprint occurs again move their text, and those texts
are grouped by their full bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import fingerprints as fp
from sitepulse.llm.stored import stored

# A fingerprint is the head of the text's SHA-256. A clash only costs a needless byte comparison.
FINGERPRINT_BITS = 40


def _normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; other letters keep their case."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(_normalised(t)).digest() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_normalised(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "normalised"])


def _heads(table: pa.Table) -> np.ndarray:
    raw = np.frombuffer(b"".join(d[:8] for d in table["digest"].to_pylist()), dtype=">u8").astype(np.uint64)
    return raw >> np.uint64(64 - FINGERPRINT_BITS)


def _sender(owners: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        return fp.send(table["block"][0].as_py(), np.unique(_heads(table)), owners, FINGERPRINT_BITS)

    return send


def _suspects(table: pa.Table, replies: pa.Table) -> pa.Table:
    """Ids of a block's rows whose fingerprint another row shares, in this block or elsewhere."""
    if not table.num_rows:
        return pa.table({"doc_id": pa.array([], pa.int64())})
    own, where, counts = np.unique(_heads(table), return_inverse=True, return_counts=True)
    again = (fp.repeated_elsewhere(own, replies) | (counts > 1))[where]
    return pa.table({"doc_id": table["doc_id"].filter(pa.array(again)).cast(pa.int64())})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    `docs` needs doc_id (integer) and text; other columns are ignored. Returns
    one row per input row: doc_id, keep_id (the group's largest doc_id),
    group_size, kept (doc_id = keep_id) and text_sha256 of the normalised text.

    A null text counts as empty, and all empty texts are one group. Rows with a
    null doc_id are counted in their group and never kept unless the whole group
    lacks ids (keep_id null, kept false). Repeated rows of one doc_id each count
    and share their flag. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    n = fp.parts(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    digests = stored(docs.mapInArrow(_digests, "doc_id long, digest binary"))
    blocks = digests.withColumn("block", fp.block_of("doc_id", n))
    sent = blocks.groupBy("block").applyInArrow(_sender(n), fp.SENT)
    suspects = blocks.groupBy("block").cogroup(fp.answers(sent).groupBy("block")).applyInArrow(_suspects, "doc_id long")
    groups = (
        docs.join(suspects.distinct(), docs.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
        .mapInArrow(_texts, "doc_id long, normalised binary")
        .groupBy("normalised")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("normalised", 256)).alias("digest"), "keep_id", "group_size")
    )
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.coalesce("keep_id", "doc_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
