"""Build a tokenised training corpus from a folder of tables.

The stages drop low-quality documents, exact copies and near copies, repeat or
thin out sources towards their target weights, and encode what remains. Each
stage is a function of (spark, docs, folder): `docs` is what the stage before it
kept, and `folder` holds the other tables. Between stages the documents are
written as Parquet below the shared checkpoint folder and read again.

Documents with a null doc_id are judged by their quality but cannot be named as a
copy, so the deduplication stages leave them in.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import exact_dedup, mixing, near_dedup, pieces, quality, queries
from sitepulse.session import bounded_broadcast, checkpoint_dir

log = logging.getLogger(__name__)

# Ids of dropped documents are broadcast up to this many (8 bytes each) and shuffled beyond it.
DROPPED_IDS = 2_000_000


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that `verdicts` (doc_id, kept) does not drop."""
    dropped = verdicts.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(bounded_broadcast(dropped, DROPPED_IDS), "doc_id", "left_anti").select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels to learn from, none is."""
    labels = queries.quality_labels(spark, folder)
    if labels.where("label is not null").isEmpty():
        log.warning("no quality labels: every document is kept")
        return docs
    own = {c: f"own {c}" for c in docs.columns if c == "score"}
    scored = quality.score_quality(docs.withColumnsRenamed(own), labels).where(F.col("score") >= queries.QUALITY_THRESHOLD)
    return scored.drop("score").withColumnsRenamed({new: old for old, new in own.items()})


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts, and one of repeated rows."""
    verdicts = exact_dedup.exact_duplicates(docs)
    kept = _without(docs, verdicts)
    repeated = bounded_broadcast(verdicts.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), DROPPED_IDS)
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs, 0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixing.mixed(docs, queries.SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document with merge-dropout."""
    return pieces.encode_pieces(docs, queries.tokenizer_file("piece_bpe_32k.model"), dropout=0.1, seed=1)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    into = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{into}/{number}")
        docs = spark.read.parquet(f"{into}/{number}")
    return docs
