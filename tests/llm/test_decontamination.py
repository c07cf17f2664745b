"""Benchmark text in documents against a search for every window. All texts are made up for the tests."""

import random
import re

import pytest

from sitepulse.llm.decontamination import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_search(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        test = words_of(item)
        size = min(window, len(test))
        for start in range(len(test) - size + 1 if test else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == test[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def phrase(rng, n, letters="abcÉ"):
    return " ".join(rng.choice(letters) for _ in range(n))


@pytest.mark.parametrize("block_words", [250_000, 20])
def test_equals_a_search_for_every_window(spark, block_words):
    rng = random.Random(3)
    items = [(i, phrase(rng, rng.choice([0, 1, 2, 3, 5, 9, 20]), "abcdefgÉ")) for i in range(12)] + [(12, None), (3, "b, C; a")]
    texts = [phrase(rng, rng.choice([0, 3, 30, 120]), "ABcdefgÉ") for _ in range(60)] + [None, "", "--", items[6][1] or "a"]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_hit int")
    tests = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, block int")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate(docs, tests, window=4, block_words=block_words).collect()}
    assert got == {i: by_search(t, items, 4) for i, t in enumerate(texts)}


def test_cuts_spans_and_drops_mostly_copied_texts(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it. {item.title()}! After it, there are enough other words to keep the rest of this text."), (2, f"so {item}"), (2, f"so {item}"), (None, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_hit, r.verdict, r.cut_text) for r in decontaminate(docs, spark.createDataFrame([(None, item)], "item_id long, text string")).collect()}
    left = "Before it. ! After it, there are enough other words to keep the rest of this text."
    assert got == {(1, 11, "cut", left), (2, 11, "drop", None), (None, 0, "keep", None)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontaminate(docs.where("false"), items).count() == 0
    assert [(r.n_words, r.n_hit) for r in decontaminate(docs, items.where("false")).collect()] == [(2, 0)]
