"""The operators with production parameters over a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import decontamination, exact_dedup, filter_audit, licenses, mixing, near_dedup, pieces, quality, repeats, token_files, url_filter, vector_search

LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.7
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fixed quarter of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels that may be learned from."""
    return _table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    vectors = vector_search.quantised(_table(spark, folder, "embeddings"))
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and signatures of every document, with a confidence from 0 to 1."""
    found = licenses.detect_licenses(_table(spark, folder, "documents"), LICENSE_PHRASES)
    words = F.transform("phrases", lambda p: p["word"])
    base = F.transform("phrases", lambda p: p["label"])
    every = F.concat(base, F.transform("detections", lambda d: d["label"]))
    strongest = F.array_max(F.concat(F.transform("detections", lambda d: d["priority"]), F.transform("phrases", lambda _: F.lit(50))))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        (F.coalesce(strongest, F.lit(0)) / 100).cast("double").alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of 150 % of all words takes each document, at most twice."""
    return mixing.taken(_table(spark, folder, "documents"), SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to flat files and report what the files hold."""
    into = token_files.fresh_folder(spark)
    shards = token_files.write_token_files(_table(spark, folder, "documents"), into, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(shards, into)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the document of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which policy rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and prediction."""
    scored = quality.score_quality(_table(spark, folder, "documents").select("doc_id", "text"), quality_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids with merge-dropout, and whether they decode to its text."""
    return pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), dropout=0.1, seed=1)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose five-word shingles are at least 80 % alike."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), 0.8)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 bytes that an earlier document has are removed."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"), 50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, in runs of ten words or whole shorter items, and of which items."""
    found = decontamination.decontaminate(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    items = F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove from each source in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
