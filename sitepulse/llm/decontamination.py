"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words of the items. A task streams a document's
words through it and knows after each word the longest run ending there that an
item also has. Runs as long as a window, and whole items shorter than one, are
benchmark text: they are cut out of the document, or the document is dropped when
too much of it is such text.

Items are dealt to blocks of about BLOCK_WORDS words with one automaton each, so a
task never holds more than one block, however large the benchmark is.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored

# Item words in one automaton: some 100 MB in a Python worker.
BLOCK_WORDS = 250_000

# Digits, letters and every byte of a non-ASCII character.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
PASSED = "doc_id long, text string, spans array<struct<first:long,end:long>>, item_ids array<string>"
JUDGED = "doc_id long, n_words long, n_hit long, item_ids array<string>, verdict string, cut_text string"


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


@dataclass
class ItemAutomaton:
    """Suffix automaton over the words of many items; state 0 is the empty run.

    `window_state` names, for states of at least a window's length, the state of
    their last `window` words; `whole_state` the nearest state on the suffix path
    that is a whole short item. `owners` gives the items of both kinds of state.
    """

    window: int
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    window_state: list[int] = field(default_factory=list)
    whole_state: list[int] = field(default_factory=list)
    owners: dict[int, set[str | None]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: Iterable[tuple[str | None, str | None]], window: int) -> ItemAutomaton:
        """The automaton of (item_id, text) pairs; items without words are ignored."""
        made = cls(window)
        known = []
        for name, text in items:
            words = [made.vocabulary.setdefault(w, len(made.vocabulary)) for w in WORD.findall(_folded(text))]
            if words:
                known.append((name, words))
                last = 0
                for word in words:
                    last = made._extend(last, word)
        made._index(known)
        return made

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of exactly `parent`'s run plus `word`, split off its longer companions if need be."""
        target = self.steps[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        split = self._state(self.length[parent] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = split
        while parent >= 0 and self.steps[parent].get(word) == target:
            self.steps[parent][word] = split
            parent = self.link[parent]
        return split

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _index(self, known: list[tuple[str | None, list[int]]]) -> None:
        n = len(self.length)
        by_length = sorted(range(1, n), key=self.length.__getitem__)
        self.window_state = [0] * n
        for state in by_length:
            if self.length[state] >= self.window:
                shorter = self.link[state]
                self.window_state[state] = state if self.length[shorter] < self.window else self.window_state[shorter]
        whole = set()
        for name, words in known:
            state = 0
            for word in words:
                state = self.steps[state][word]
                if self.window_state[state]:
                    self.owners.setdefault(self.window_state[state], set()).add(name)
            if len(words) < self.window:
                whole.add(state)
                self.owners.setdefault(state, set()).add(name)
        self.whole_state = [0] * n
        for state in by_length:
            self.whole_state[state] = state if state in whole else self.whole_state[self.link[state]]

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Maximal runs of hit words as (first, end), and the items they come from."""
        steps, link, length, whole_state, window = self.steps, self.link, self.length, self.whole_state, self.window
        spans: list[tuple[int, int]] = []
        seen = set()
        state = matched = 0
        for at, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = matched = 0
                continue
            following = steps[state].get(word)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = steps[state].get(word)
            state, matched = following, matched + 1
            if matched >= window:
                seen.add(self.window_state[state])
                _cover(spans, at + 1 - window, at + 1)
            whole = whole_state[state]
            if whole == state and matched < length[state]:
                whole = whole_state[link[state]]
            while whole:
                seen.add(whole)
                _cover(spans, at + 1 - length[whole], at + 1)
                whole = whole_state[link[whole]]
        return spans, set().union(*(self.owners[s] for s in seen))


def _cover(spans: list[tuple[int, int]], first: int, end: int) -> None:
    """Add first..end to ascending disjoint spans of which none ends later."""
    while spans and spans[-1][1] >= first:
        first = min(first, spans.pop()[0])
    spans.append((first, end))


def _builder(window: int) -> Callable[[pa.Table], pa.Table]:
    def build(items: pa.Table) -> pa.Table:
        pairs = zip(items["item_id"].to_pylist(), items["text"].to_pylist(), strict=True)
        return pa.table({"block": items["block"][:1], "automaton": pa.array([pickle.dumps(ItemAutomaton.of(pairs, window))], pa.binary())})

    return build


def _find(batches: Iterator[pa.RecordBatch], automaton: bytes) -> Iterator[pa.RecordBatch]:
    """Add one block's matches to those of earlier blocks."""
    items = pickle.loads(automaton)
    for batch in batches:
        every_span, every_item = [], []
        for text, earlier, names in zip(*(batch.column(c) for c in ("text", "spans", "item_ids")), strict=True):
            spans, found = items.matches(WORD.findall(_folded(text.as_py())))
            merged: list[tuple[int, int]] = []
            for first, end in sorted([*spans, *((s["first"], s["end"]) for s in earlier.as_py())], key=lambda s: s[1]):
                _cover(merged, first, end)
            every_span.append([{"first": a, "end": b} for a, b in merged])
            every_item.append(sorted({*names.as_py(), *(found - {None})}))
        columns = [batch.column("doc_id"), batch.column("text"), pa.array(every_span, SPANS), pa.array(every_item, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "spans", "item_ids"])


def _cut(text: str, spans: list[dict[str, int]]) -> str:
    """The text without the bytes from the first to the last word of each span."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at : places[span["first"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def _judge(batches: Iterator[pa.RecordBatch], max_share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            text = text.as_py()
            words = len(WORD.findall(_folded(text)))
            hit = sum(s["end"] - s["first"] for s in spans)
            verdict = "keep" if not hit else "drop" if hit > max_share * words else "cut"
            rows.append((words, hit, verdict, _cut(text, spans) if verdict == "cut" else None))
        words, hit, verdict, cut = zip(*rows, strict=True) if rows else ([],) * 4
        columns = [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(hit, pa.int64()), batch.column("item_ids"), pa.array(verdict, pa.string()), pa.array(cut, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "item_ids", "verdict", "cut_text"])


def _find_and_judge(batches: Iterator[pa.RecordBatch], automaton: bytes, max_share: float) -> Iterator[pa.RecordBatch]:
    return _judge(_find(batches, automaton), max_share)


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find and remove benchmark text in documents.

    `docs` needs doc_id (integer) and text, `items` item_id and text; other columns
    are ignored. Words are runs of ASCII letters and digits and of other characters,
    compared after lower-casing A-Z. A document word is hit when it lies in a run of
    `window` words that an item has, or in a whole item of fewer words. Returns one
    row per input row: doc_id, n_words, n_hit, item_ids (as text, ascending),
    verdict and cut_text. The verdict is 'keep' without hits, 'drop' when more than
    `max_share` of the words are hit, else 'cut' with the text that is left.

    A null or empty text has no words and is kept. Items without words match
    nothing; an item with a null id cleans texts but is not named. Repeated rows are
    judged alike. An empty table of items keeps every document.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = found.withColumns({"spans": F.array().cast("array<struct<first:long,end:long>>"), "item_ids": F.array().cast("array<string>")})
    tests = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    spaces = F.length("text") - F.length(F.translate("text", " ", ""))
    words = tests.agg(F.sum(spaces + 1)).first()[0] or 0
    dealt = tests.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(words // block_words + 1)).cast("int"))
    automata = stored(dealt.groupBy("block").applyInArrow(_builder(window), "block int, automaton binary"))
    blocks = sorted(r.block for r in automata.select("block").collect())
    for number, block in enumerate(blocks):
        automaton = bytes(automata.where(F.col("block") == block).first().automaton)
        if number == len(blocks) - 1:
            return found.mapInArrow(partial(_find_and_judge, automaton=automaton, max_share=max_share), JUDGED)
        found = stored(found.mapInArrow(partial(_find, automaton=automaton), PASSED))
    return found.mapInArrow(partial(_judge, max_share=max_share), JUDGED)
