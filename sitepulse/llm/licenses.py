"""License detection with ordered signature rules.

A rule is a regular expression with a label, keywords that must all stand in the
text before the expression is tried, and a priority. Detections are resolved in
order: one that lies inside another of at least its priority is suppressed.
Plain phrases are reported besides, wherever their words stand consecutively.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitepulse.llm import textarrays as ta
from sitepulse.llm.license_signatures import RANKED

# Words are digits, a-z and non-ASCII characters; anything else parts them.
_WORD = np.zeros(256, dtype=bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_ANY_WORDS = rb"(?:[0-9a-z\x80-\xff]+" + _GAP + rb"){0,12}?"
_NOT_AFTER, _NOT_BEFORE = rb"(?<![0-9a-z\x80-\xff])", rb"(?![0-9a-z\x80-\xff])"

# Label: the licence's name, its short name, and the versions in use.
FAMILIES = {
    "gpl": ("gnu general public license", "gpl", "1.0 2.0 3.0"),
    "lgpl": ("gnu (?:lesser|library) general public license", "lgpl", "2.0 2.1 3.0"),
    "agpl": ("(?:gnu )?affero general public license", "agpl", "1.0 3.0"),
    "gfdl": ("gnu free documentation license", "gfdl", "1.1 1.2 1.3"),
    "apache": ("apache (?:software )?license", "apache", "1.0 1.1 2.0"),
    "mpl": ("mozilla public license", "mpl", "1.0 1.1 2.0"),
    "epl": ("eclipse public license", "epl", "1.0 2.0"),
    "cddl": ("common development and distribution license", "cddl", "1.0 1.1"),
    "eupl": ("european union public license", "eupl", "1.0 1.1 1.2"),
    "artistic": ("artistic license", "artistic", "1.0 2.0"),
    "osl": ("open software license", "osl", "1.0 2.0 2.1 3.0"),
    "afl": ("academic free license", "afl", "1.1 1.2 2.0 2.1 3.0"),
    "bsl": ("boost software license", "bsl", "1.0"),
    "odbl": ("open database license", "odbl", "1.0"),
    "cc-by": ("creative commons attribution", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-sa": ("creative commons attribution share ?alike", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nd": ("creative commons attribution no ?deriv(?:ative)?s", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc": ("creative commons attribution non ?commercial", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-sa": ("creative commons attribution non ?commercial share ?alike", "cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-nd": ("creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
}


class Rule(NamedTuple):
    """A signature: its label, words that must all occur, the expression and its priority (0 to 100)."""

    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern
    priority: int


def _compiled(words: str) -> re.Pattern:
    """An expression over words: a blank stands for any gap between words, ` ?` for a gap or none, `*` for any few words."""
    source = words.encode().replace(b" ?", b"\x01").replace(b" * ", b" \x02").replace(b" ", _GAP)
    return re.compile(_NOT_AFTER + b"(?:" + source.replace(b"\x01", b"(?:" + _GAP + b")?").replace(b"\x02", _ANY_WORDS) + b")" + _NOT_BEFORE)


def keywords(words: str) -> frozenset[bytes]:
    """Whole words that stand in every wording of an expression: those of five letters or more, or else the longest."""
    group = re.compile(r"\(\?:([^()]*)\)[?*]?")
    words = words.replace(" ?", "?")
    while group.search(words):
        words = group.sub(lambda g: " " if g[1].startswith(" ") or g[1].endswith(" ") else "?", words)
    plain = [w for w in words.split() if not re.search(r"[?*|\[]", w)]
    return frozenset(w.encode() for w in plain if len(w) >= 5) or frozenset({max(plain, key=len).encode()})


def rule(label: str, words: str, priority: int) -> Rule:
    return Rule(label, keywords(words), _compiled(words), priority)


def signature_rules() -> list[Rule]:
    """The rules in order of priority: the written signatures, and names, identifiers and addresses of versioned families."""
    rules = [rule(label, words, priority) for priority, kind in RANKED for label, signatures in kind.items() for words in signatures]
    for label, (name, short, versions) in FAMILIES.items():
        rules += [rule(label, name, 60), rule(label, f"spdx license identifier {short}", 90)]
        for version in versions.split():
            major, minor = version.split(".")
            number = f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?"
            exact, later = f"{label}-{version}", "(?: (?:or later|only|international))?"
            rules += [
                rule(exact, f"{name}(?: (?:international|unported|licen[sc]e|the))*(?: version| v)? v?{number}", 80),
                *(rule(exact, f"{short}{mark}{number}{later}", 75) for mark in (" v?", "v", "")),
                rule(exact, f"spdx license identifier {short} {number}", 95),
                rule(exact, f"licenses {short.removeprefix('cc ')} {number}", 85),
            ]
    return sorted(rules, key=lambda r: -r.priority)


def resolve(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Drop detections (start, end, priority, label) that lie inside one of at least their priority."""
    kept: list[tuple[int, int, int, str]] = []
    starts: list[int] = []  # kept spans that no other kept span contains: starts and ends both ascend
    ends: list[int] = []
    for start, end, priority, label in sorted(set(found), key=lambda d: (-d[2], d[0] - d[1], d[0], d[3])):
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        kept.append((start, end, priority, label))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:last], ends[first:last] = [start], [end]
    return sorted(kept)


def _words_held(hashes: np.ndarray, word_bounds: np.ndarray, known: dict[int, bytes]) -> list[set[bytes]]:
    """Which of the known words (by hash) each text of a block holds."""
    held: list[set[bytes]] = [set() for _ in range(len(word_bounds) - 1)]
    table = np.array(sorted(known), dtype=np.uint64)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    hits = np.flatnonzero(table[at] == hashes)
    rows = np.searchsorted(word_bounds, hits, side="right") - 1
    for pair in np.unique(rows * len(table) + at[hits]).tolist():
        held[pair // len(table)].add(known[int(table[pair % len(table)])])
    return held


def _detected(batches: Iterator[pa.RecordBatch], phrases: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    base = [rule(label, words, 50) for words, label in phrases.items()]
    by_word: dict[bytes, list[Rule]] = {}
    for signature in signature_rules():
        by_word.setdefault(max(signature.keywords, key=lambda w: (len(w), w)), []).append(signature)
    spelled = sorted({w for r in (*base, *(r for rules in by_word.values() for r in rules)) for w in r.keywords})
    ends = np.cumsum([len(w) for w in spelled])
    hashes = ta.span_hashes(np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    known = dict(zip(hashes.tolist(), spelled, strict=True))
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for batch in batches:
        data, offsets = ta.text_buffer(batch.column("text"))
        counts, places, hits = [], [], []
        for _, _, part, bounds in ta.blocks(data, offsets):
            part = lower[part]
            starts, stops = ta.word_spans(part, bounds, _WORD)
            word_bounds = np.searchsorted(starts, bounds)
            counts += np.diff(word_bounds).tolist()
            for row, held in enumerate(_words_held(ta.span_hashes(part, starts, stops), word_bounds, known)):
                named = [r for r in base if r.keywords <= held]
                tried = [r for w in held for r in by_word.get(w, ()) if r.keywords <= held]
                text = part[bounds[row] : bounds[row + 1]].tobytes() if named or tried else b""
                word_at = lambda at, row=row: int(np.searchsorted(starts, bounds[row] + at) - word_bounds[row])
                places.append([{"label": r.label, "word": word_at(m.start())} for r in named for m in r.pattern.finditer(text)])
                found = resolve([(m.start(), m.end(), r.priority, r.label) for r in tried for m in r.pattern.finditer(text)])
                hits.append([{"label": d[3], "start": d[0], "end": d[1], "priority": d[2]} for d in found])
        place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        hit = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("priority", pa.int32())]))
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, place), pa.array(hits, hit)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "detections"])


def detect_licenses(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Find licence phrases and signatures in every whole text.

    `docs` needs doc_id and text; `phrases` maps words to a label. Returns per
    input row doc_id, n_words, phrases (label and the index of the first word of
    every place) and detections (label, byte start and end in the UTF-8 text,
    priority) after suppression. Null and empty texts have no words and no
    detections; repeated rows are scanned alike; ties between detections of one
    span and priority go to the first label in order.
    """
    kind = dict(docs.dtypes)["doc_id"]
    out = f"doc_id {kind}, n_words long, phrases array<struct<label string, word long>>, detections array<struct<label string, start long, end long, priority int>>"
    return docs.select("doc_id", "text").mapInArrow(partial(_detected, phrases=dict(phrases)), out)
