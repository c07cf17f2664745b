"""What each stage of the corpus pipeline keeps. All documents are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def frame(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, len(t or ""), f"s{i}") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture()
def folder(spark, scratch_dir):
    rows = [(i, i % 2, 0) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_quality_keeps_good_texts_and_every_column(spark, folder):
    docs = frame(spark, [prose(i) if i % 2 else "BUY NOW!!! $$$ click " * 20 for i in range(400)])
    kept = pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id: r.score for r in kept.collect()}
    assert ids == {i: f"s{i}" for i in range(1, 400, 2)}


def test_quality_without_labels_keeps_everything(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert pipeline.keep_quality(spark, frame(spark, ["a", None]), scratch_dir).count() == 2


def test_one_of_each_group_of_copies_stays(spark, folder):
    texts = [prose(1), prose(2), prose(1).upper(), prose(3), None, ""]
    assert sorted(r.doc_id for r in pipeline.drop_copies(spark, frame(spark, texts), folder).collect()) == [1, 2, 3, 5]
    near = prose(4, 200)
    kept = [r.doc_id for r in pipeline.drop_near_copies(spark, frame(spark, [near, near + " more words", prose(5), near[:-1]]), folder).collect()]
    assert 2 in kept and len(kept) == 2


def test_no_document_is_taken_more_than_twice_and_copies_are_cut_anew(spark, folder):
    docs = frame(spark, ["", None, *[prose(i) for i in range(30)]], "a").unionByName(frame(spark, [prose(99, 3000)], "b").selectExpr("doc_id + 100 as doc_id", "text", "lang", "source", "n_chars", "score"))
    mixed = pipeline.mix_sources(spark, docs, folder)
    taken = Counter(r.doc_id for r in mixed.collect())
    assert max(taken.values()) == 2 and mixed.columns == docs.columns
    mixed.write.parquet(f"{folder}/mixed")
    pieces = {}
    for r in pipeline.encode(spark, spark.read.parquet(f"{folder}/mixed"), folder).collect():
        assert r.lossless
        pieces.setdefault(r.doc_id, []).append(tuple(r.piece_ids))
    twice = [p for i, p in pieces.items() if len(p) == 2 and p[0]]
    assert twice and all(a != b for a, b in twice)
