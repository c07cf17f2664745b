"""Exact copies, near copies and repeated passages against brute force. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sitepulse.llm.exact_dedup import exact_duplicates
from sitepulse.llm.fingerprints import decode_gaps, encode_gaps
from sitepulse.llm.near_dedup import components, dart_signatures, near_duplicates
from sitepulse.llm.repeats import ANCHOR_BITS, remove_repeats, runs_of_windows

SCHEMA = "doc_id long, text string, source string, kept int, block int, digest string"


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 7, 7, "x") for i, t in rows], SCHEMA)


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize("values", [[0], [5], [0, 1, 2, 3], [3, 3 + 2**39], list(range(0, 90_000, 7))])
def test_gap_code_round_trip(values):
    array = np.array(values, np.uint64)
    assert decode_gaps(len(array), *encode_gaps(array)).tolist() == values


def test_exact_groups(spark):
    rows = [(1, "Same Text"), (2, "same text"), (3, "SAME TEXT"), (4, "ÉCOLE"), (5, "éCOLE"), (6, None), (7, ""), (8, "alone"), (9, "x" * 300_000), (10, "X" * 300_000), (8, "alone")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(frame(spark, rows)).collect()}
    assert got == {
        (1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True), (5, 5, 1, True), (6, 7, 2, False),
        (7, 7, 2, True), (8, 8, 2, True), (9, 10, 2, False), (10, 10, 2, True),
    }


def test_exact_digest_and_missing_ids(spark):
    got = exact_duplicates(frame(spark, [(None, "A"), (4, "a"), (None, "b")])).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in got} == {(None, 4, False), (4, 4, True), (None, None, False)}
    assert {r.text_sha256 for r in got} == {hashlib.sha256(t).hexdigest() for t in (b"a", b"b")}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_duplicates(none).count() == near_duplicates(none).count() == remove_repeats(none).count() == 0


def test_signature_estimates_weighted_similarity():
    items = np.arange(1, 6, dtype=np.uint64) * np.uint64(10**15)
    a, b = np.array([3.0, 1.5, 2.0, 4.0, 0.25]), np.array([1.0, 1.5, 3.0, 2.0, 0.75])
    same = [np.equal(*dart_signatures(np.tile(items + np.uint64(i), 2), np.concatenate([a, b]), np.array([0, len(items), 2 * len(items)]))).mean() for i in range(100)]
    assert abs(np.mean(same) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_signatures_do_not_depend_on_the_sets_drawn_with_them():
    sizes = [1, 3, 400, 2]
    bounds = np.cumsum([0, *sizes])
    items = np.random.default_rng(5).integers(0, 1 << 63, bounds[-1]).astype(np.uint64)
    weights = np.random.default_rng(6).integers(1, 4, bounds[-1])
    together = dart_signatures(items, weights, bounds)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        assert (together[i] == dart_signatures(items[a:b], weights[a:b], np.array([0, b - a]))[0]).all()


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(90, 80), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert all(roots[i] == 1 for i in range(1, 10)) and roots[90] == roots[80] == 80


@pytest.mark.parametrize("weighted", [False, True])
def test_many_edits_of_one_text_lose_no_link(spark, weighted):
    """Most pairs of these edits are just below the similarity, and some edits have no partner."""
    rng = random.Random(11)
    base = prose(rng, 120).split() + ["again and again and again and again"]
    texts = []
    for _ in range(90):
        words = list(base)
        for place in rng.sample(range(120), rng.choice([1, 2, 2, 3, 3, 4])):
            words[place] = rng.choice(["new", "other", "changed", prose(rng, 1)])
        texts.append(" ".join(words))

    def bag(text):
        words = text.split()
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        return grams if weighted else Counter(set(grams))

    bags = [bag(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total() and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, list(enumerate(texts))), weighted=weighted).collect()}
    assert 1 < len(set(root)) < len(root)
    assert [got[i] for i in range(len(texts))] == root


def test_near_classes_match_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):
        words = prose(rng, 120).split()
        for _ in range(rng.choice([1, 2, 9])):
            changed = list(words)
            for at in rng.sample(range(120), rng.randint(0, 5)):
                changed[at] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(500, None), (501, ""), (502, "!!!"), (503, "one two"), (504, "One, two!"), (505, "one two three")]

    def sets(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    shingled = {i: sets(t) for i, t in rows}
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in shingled:
        for j in shingled:
            if i < j and shingled[i] and len(shingled[i] & shingled[j]) >= 0.8 * len(shingled[i] | shingled[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: find(i) for i in root}
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def removed_by_hand(rows, length=50):
    first, out = {}, {}
    coded = [(i, (t or "").encode()) for i, t in rows]
    for i, text in coded:
        for at in range(len(text) - length + 1):
            window = text[at : at + length]
            first[window] = min(first.get(window, i), i)
    for i, text in coded:
        gone = set()
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone |= set(range(at, at + length))
        out[i] = (len(text), len(gone), sum(at - 1 not in gone for at in gone), bytes(b for at, b in enumerate(text) if at not in gone))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    shared = [prose(rng, n) for n in (8, 9, 12, 30)]
    parts = [lambda: prose(rng, rng.randint(0, 20)), lambda: rng.choice(shared), lambda: "ab\0" * rng.randint(1, 60)]
    rows = [(i, " ".join(rng.choice(parts)() for _ in range(rng.randint(0, 5)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 50), (204, "x" * 51), (205, "\0" * 60), (206, "\0" * 60)]
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in remove_repeats(frame(spark, rows)).collect()}
    assert got == removed_by_hand(rows)


def test_anchors_spread_evenly_over_their_range():
    data = np.frombuffer(prose(random.Random(8), 5000).encode(), np.uint8)
    anchors = runs_of_windows(data, np.array([0, len(data)]), 50)[-1]
    assert np.histogram(anchors, 10, (0, 1 << ANCHOR_BITS))[0].max() < 0.2 * len(anchors)


def test_repeated_rows_do_not_empty_each_other(spark):
    text = "made up passage that is longer than fifty bytes in all"
    got = remove_repeats(frame(spark, [(1, text), (1, text), (2, text), (None, text)])).collect()
    assert sorted(((r.doc_id or 0), len(r.kept)) for r in got) == [(0, 0), (1, len(text)), (1, len(text)), (2, 0)]
