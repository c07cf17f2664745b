"""The audit of filter orders against running every order, and the term matrix against plain counts. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from sitepulse.llm import term_matrix as matrix
from sitepulse.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, row int, failed string, n_words int"


def some_texts(n):
    rng = random.Random(5)
    texts = [None, "", " \n", "a b", "É" * 30]
    for _ in range(n):
        words = [rng.choice(["the", "The", "of", "ÉTÉ", "x#y", "LOUD", *(f"w{i}" for i in range(rng.choice([5, 300])))]) for _ in range(rng.choice([3, 49, 50, 80]))]
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(words))
    return texts + texts[:20]


def by_running_every_order(rows, labels):
    def fails(doc, text, every):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "A", len(words) < 50
        yield "B", 100 * len(set(words)) < 65 * len(words)
        yield "C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)
        yield "D", bool(re.search(r"[#$%&*|]", text))
        yield "E", any((t or "") == text and i < doc for i, t, _ in every)

    failed = [(i, s or "", {f for f, bad in fails(i, t, rows) if bad}) for i, t, s in rows]
    report, shares = {}, Counter()
    for part in {s for _, s, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, s, f in failed if s == part]
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                every = [f for _, s, f in failed if s == part and name in f]
                lost = [sum(labels.get(i, (0, 0))[k] for i, _ in gone) for k in (0, 1)]
                shares[part, name] += len(gone)
                report[part, order, step] = [len(left), len(gone), len(every) - len(gone), sum(f == {name} for f in every), *lost]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def test_equals_running_every_order(spark):
    rows = [(i, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(some_texts(60))]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    marks = spark.createDataFrame([(i, q, int(t), "x") for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int, part string")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert got == by_running_every_order(rows, labels)
    assert audit_filters(docs.where("false"), marks).count() == 0


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a", None), (1, "a", None), (1, "a", None)], "doc_id long, text string, source string")
    report = audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD'")
    assert {(r.step, r.removed, r.kept) for r in report.collect()} == {(1, 1, 2), (2, 2, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0)}


def test_matrix_holds_every_word_count(spark, monkeypatch):
    monkeypatch.setattr(matrix, "SHARD_BYTES", 500)
    plain = [Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in some_texts(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(some_texts(30))], "row long, text string, words string")
    shards, dictionary = (df.collect() for df in matrix.term_matrix(docs))
    words = {r.term: r.word for r in dictionary}
    assert sorted(words) == list(range(len(set().union(*plain)))) and len(dictionary) == len(words)
    found = {}
    for shard in shards:
        starts, terms, counts = (np.frombuffer(b, k).tolist() for b, k in ((shard.starts, "<u4"), (shard.terms, "<i8"), (shard.counts, "<u4")))
        for i, row in enumerate(shard.rows):
            entries = slice(starts[i], starts[i + 1])
            found[row.row] = {words[t]: n for t, n in zip(terms[entries], counts[entries], strict=True)}
    assert found == dict(enumerate(map(dict, plain)))
