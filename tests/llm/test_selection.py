"""Source mixing, URL rules, licence rules and the quality classifier. All texts and addresses are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from sitepulse.llm import url_filter
from sitepulse.llm.license_signatures import RANKED
from sitepulse.llm.licenses import FAMILIES, detect_licenses, keywords, resolve, signature_rules
from sitepulse.llm.mixing import fill, mixed, taken
from sitepulse.llm.quality import score_quality
from sitepulse.llm.queries import URL_RULES
from sitepulse.llm.url_filter import judge_urls

PHRASES = {"gnu general public license": "gpl", "mit license": "mit", "cc by": "cc-by"}


def filled_by_hand(sizes, weights, share, most):
    """Clamp and share out again until no source is above its cap."""
    total, clamped = sum(sizes) * share, set()
    while True:
        free = [i for i in range(len(sizes)) if i not in clamped]
        left = total - sum(sizes[i] * most for i in clamped)
        targets = [sizes[i] * most if i in clamped else left * weights[i] / sum(weights[j] for j in free) for i in range(len(sizes))]
        over = {i for i in free if targets[i] > sizes[i] * most}
        if not over:
            return targets
        clamped |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 20, 5], [1, 1, 10_000], [0, 50, 50], [7]])
def test_water_filling(spark, sizes):
    weights = [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sizes))]
    rows = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))], "source string, source_size long, weight double")
    got = {r.source: r.target for r in fill(rows, 1.5, 2.0).collect()}
    for i, target in enumerate(filled_by_hand(sizes, weights, 1.5, 2.0)):
        assert got[f"s{i}"] == pytest.approx(target)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "", None]), 1, 2) for i in range(3000)] + [(3000, None, "a", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int, slots int")
    got = taken(docs, (3, 1, 2)).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    sums = got.groupby(["target", "source_size"])["taken"].sum().reset_index()
    assert len(sums) == 4 and (abs(sums["taken"] - sums["target"]) <= 40).all()
    assert mixed(docs, (3, 1, 2)).columns == docs.columns
    assert mixed(docs, (3, 1, 2)).count() == got["copies"].sum()
    assert got.sort_values("doc_id").equals(taken(docs.repartition(5), (3, 1, 2)).toPandas().sort_values("doc_id").set_index(got.sort_values("doc_id").index))
    assert taken(docs.limit(0), (3, 1, 2)).count() == 0


def test_url_rules(spark):
    urls = {
        "https://www.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://blog.example.com/en/1?x=/fr/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://example.com/de/1": ("example.com", "/de/1", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, None),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://h.com#/a://b": ("h.com", "", None, None),
        "no address": ("", "", None, None),
    }
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(99, None, "x")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), URL_RULES).collect()}
    assert len(got) == len(rows) and got[99].host == got[99].path == ""
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_url_rules_are_learned(spark):
    rows = [(i, f"http://s{i}.net/{'es' if i % 2 else 'de'}/{i}") for i in range(200)] + [(i, f"http://s{i}.com/de/{i}") for i in range(200, 400)]
    rows += [(1000, "http://new.org/es/1"), (1001, "http://new.org/de/1")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).where("page_id >= 1000").collect()}
    assert (got[1000].verdict, got[1000].learned) == ("block", True) and got[1001].verdict == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0


def test_mined_rules_are_all_frequent_combinations(spark):
    rng = random.Random(2)
    rows = [(sorted({"a", "b", *rng.sample("cdefghij", rng.randint(0, 5))}), rng.choice(["block", "block", "allow"])) for _ in range(120)]
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    items = url_filter.shared_items(labelled, 12)
    assert items == {t: "a" if t == "b" else t for t in items}
    want = {}
    for n in range(1, 8):
        for tokens in itertools.combinations(sorted(set(items.values())), n):
            fit = [v for have, v in rows if set(tokens) <= set(have)]
            for verdict in {"block", "allow"}:
                if fit.count(verdict) >= 12 and fit.count(verdict) >= 0.6 * len(fit):
                    want[tokens, verdict] = (round(fit.count(verdict) / len(fit), 9), round(fit.count(verdict) / 120, 9))
    got = {(tuple(sorted(r.tokens)), r.verdict): (round(r.confidence, 9), round(r.support, 9)) for r in url_filter.mine(labelled, items, 0.1, 0.6).collect()}
    assert want and got == want


def test_url_rules_use_every_label_folder_and_parameter(spark):
    long = "/".join(f"d{i}" for i in range(30))
    rows = [(i, f"http://www.pills.s{i}.net/es/{long}/casino/{i}?id=1&bonus=2") for i in range(100)]
    rows += [(i, f"http://www.shop.s{i}.com/es/{long}/news/{i}?id=1&page=2") for i in range(100, 200)]
    rows += [(1000 + i, f"http://www.{u}") for i, u in enumerate(["pills.new.org/es/a/1?id=1", "new.org/es/a/casino/1?id=1", "new.org/es/a/1?id=1&bonus=3", "new.org/es/a/1?id=1"])]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).where("page_id >= 1000").orderBy("page_id").collect()
    assert [(r.verdict, r.learned) for r in got] == [("block", True)] * 3 + [("allow", False)]


def test_contained_detections_are_suppressed():
    assert resolve([(0, 10, 60, "a"), (0, 20, 80, "b"), (5, 8, 80, "c"), (15, 30, 60, "d"), (0, 20, 80, "b")]) == [(0, 20, 80, "b"), (15, 30, 60, "d")]
    rng = random.Random(5)
    for _ in range(200):
        spans = {(a, a + rng.randint(1, 12), rng.choice([50, 60, 90]), rng.choice("xyz")) for a in (rng.randint(0, 30) for _ in range(25))}
        kept = []
        for d in sorted(spans, key=lambda d: (-d[2], d[0] - d[1], d[0], d[3])):
            if not any(k[0] <= d[0] and d[1] <= k[1] for k in kept):
                kept.append(d)
        assert resolve(list(spans)) == sorted(kept)


def wordings(expression):
    """Every text that an expression over words stands for."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|( )\?", expression)
    if not part:
        return [expression]
    group, optional, letters, blank = part.groups()
    options = [*(letters or blank or ""), *([] if group is None else group.split("|")), *([""] if optional or blank else [])]
    return [w for o in options for w in wordings(expression[: part.start()] + o + expression[part.end() :])]


WRITTEN = [(label, words) for _, kind in RANKED for label, signatures in kind.items() for words in signatures]


def test_keywords_stand_in_every_wording_of_wrapped_text():
    rules = signature_rules()
    assert len(WRITTEN) > 200
    for expression in [words for _, words in WRITTEN] + [f[0] for f in FAMILIES.values()]:
        pattern = next(r.pattern for r in rules if r.keywords == keywords(expression) and r.pattern.search(wordings(expression.replace("*", "the owners"))[0].encode()))
        for words in wordings(expression.replace("*", "the owners")):
            text = "\n * ".join(words.split()).encode()
            assert pattern.search(text) and keywords(expression) <= set(text.split()), text


def test_prefilter_and_blocks_change_no_detection(spark):
    """Every rule tried on every text finds the same as the keyword search over blocks of texts."""
    rng = random.Random(4)
    lines = [wordings(w.replace("*", "some owners"))[0] for _, w in WRITTEN] + ["GPLv2", "gpl-3.0", "LGPL v2.1 or later", "cc by-sa 4.0", "plain words", "mit", "SPDX-License-Identifier: MPL-2.0"]
    texts = ["\n".join(rng.choice([str.upper, str.title, str])(rng.choice(lines)).replace(" ", rng.choice([" ", ", ", "\n# "])) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    rows = detect_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), PHRASES).collect()
    rules = signature_rules()
    fold = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    for row in rows:
        text = texts[row.doc_id].encode().translate(fold)
        want = resolve([(m.start(), m.end(), r.priority, r.label) for r in rules for m in r.pattern.finditer(text)])
        assert [(d.start, d.end, d.priority, d.label) for d in row.detections] == want


def test_licence_bodies_without_their_titles(spark):
    bodies = {
        "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
        "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\")",
        "bsd-3-clause": "Neither the name of Made Up Works, Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without permission.",
        "mit": "The above copyright notice and this permission notice shall be included in all\n * copies or substantial portions of the Software.",
        "ncsa": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal with the Software without restriction",
        "apache-2.0": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
        "ofl": "The fonts and derivatives, however, cannot be released under any other type of license.",
    }
    rows = detect_licenses(spark.createDataFrame(list(bodies.items()), "doc_id string, text string"), PHRASES).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in rows} == {label: {label} for label in bodies}


def test_licence_detection(spark):
    texts = [
        "Under the GNU  General-Public LICENSE, version 3. GNU General Public License",
        "MIT License and mit licenses; the Mit license",
        "SPDX-License-Identifier: Apache-2.0",
        "CC BY-NC 4.0",
        None,
        "",
        "été gnu general public\nlicense",
        "w " * 100_000 + "mit license",
        "Under the X11 License",
        "in the public\ndomain",
    ]
    rows = detect_licenses(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, phrases int"), PHRASES).collect()
    got = {r.doc_id: (r.n_words, [(p.label, p.word) for p in r.phrases], {d.label for d in r.detections}) for r in rows}
    assert got[0] == (12, [("gpl", 2), ("gpl", 8)], {"gpl-3.0", "gpl"})
    assert got[1][:2] == (8, [("mit", 0), ("mit", 6)])
    assert got[2][2] == {"apache-2.0"} and got[3][1:] == ([("cc-by", 0)], {"cc-by-nc-4.0"})
    assert got[4] == got[5] == (0, [], set())
    assert got[6][:2] == (5, [("gpl", 1)]) and got[7][:2] == (100_002, [("mit", 100_000)])
    assert got[8][2] == {"mit"} and got[9][2] == {"public-domain"}


def test_quality_on_texts_not_learned_from(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    good = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(5, 80))).capitalize() + "."
    bad = lambda: " ".join(rng.choice(words).upper() + "!!" for _ in range(rng.randint(5, 80)))
    rows = [(i, bad() if i % 4 == 0 else good(), i) for i in range(800)] + [(900, None, 1), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.where("doc_id < 500").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label")).union(spark.sql("select null, 1 union all select 5, null"))
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(got) == len(rows) and got[3].label == 3 and got[900].score == got[901].score
    right = [(got[i].score >= 0.7) == (i % 4 != 0) for i in range(500, 800)]
    assert sum(right) / len(right) > 0.95
    assert score_quality(docs.limit(0), labels).count() == 0
    one_class = score_quality(docs, labels.where("label = 1"))
    assert one_class.where("score > 0.9").count() == len(rows)
