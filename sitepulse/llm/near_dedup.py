"""Near-duplicate documents by DartMinHash signatures, banding and exact comparison.

A document is a weighted set of five-word shingles. Darts with random ranks are
thrown into each shingle's region, as wide as its weight; the earliest dart on
each of the signature's coordinates is kept. Two documents agree on a coordinate
with the probability of their (weighted) Jaccard similarity, and documents that
agree on all coordinates of a band become candidates.

Candidates of a band are not paired with each other. A few of them are compared
with the rest; what turns out to be linked becomes one class, and only documents
of different classes that no compared document has met go on to the next round.
So no link between candidates is lost and a band of n similar documents costs
about n comparisons. Pairs are also left out when counts of their shingles show
that they cannot be similar enough, which spares a large group of edits that are
often just below the similarity from meeting each other.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import textarrays as ta
from sitepulse.llm.stored import stored
from sitepulse.session import bounded_broadcast

SHINGLE_WORDS = 5
# A pair of similarity 0.8 misses all bands with probability (1 - 0.8^5)^20, about 4 in 10,000.
BANDS, BAND_ROWS = 20, 5
# Candidate ids are broadcast to the scan of the texts up to this many (8 bytes each), and shuffled beyond it.
CANDIDATE_ROWS = 2_000_000
# Signatures are drawn for this many documents, or documents with this many shingles, at once.
SIGNED_SETS, SIGNED_ITEMS = 256, 200_000
# Shingles are also counted in this many parts, by hash; the counts bound what two documents can share.
PARTS = 16
SIGNED = ["doc_id", "set_a", "set_b", "bands"]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingle hashes of each text and how often each occurs.

    Words are runs of letters and digits with A-Z in lower case. A text of fewer
    than five words is one shingle; a text without words has none.
    """
    data, offsets = ta.text_buffer(column)
    for first, end, part, bounds in ta.blocks(data, offsets):
        starts, ends = ta.word_spans(part, bounds)
        words = ta.span_hashes(part, starts, ends, ta.FOLDED_VALUES)
        cuts = np.searchsorted(starts, bounds)
        for i in range(end - first):
            mine = words[cuts[i] : cuts[i + 1]]
            yield np.unique(ta.sequence_hashes(mine, min(SHINGLE_WORDS, len(mine))), return_counts=True) if len(mine) else (mine, mine)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def dart_signatures(items: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Earliest dart on each of `size` coordinates for several weighted sets (weights > 0), one row per set.

    Set i holds items[bounds[i]:bounds[i + 1]]; none is empty. An item's region
    is cut into cells of weight 1. In each cell, darts arrive one after the other
    with exponential gaps in rank; a dart beyond the weight in the item's last
    cell misses. Ranks are drawn up to a limit at which all coordinates of a set
    are very likely hit, and the limit doubles for the sets where they are not.
    """
    cells = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(items)), cells)
    cell = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
    region = ta.mix64(items[of] + cell.astype(np.uint64) * _STEP)
    reach = (weights[of] - cell).clip(0, 1)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[of]
    limit = size * (np.log(size) + 4) / np.add.reduceat(weights, bounds[:-1])
    signatures = np.zeros((len(limit), size), np.uint64)
    open_sets = np.ones(len(limit), dtype=bool)
    while open_sets.any():
        live = np.flatnonzero(open_sets[owner])
        rank, state = np.zeros(len(live)), region[live]
        darts, ranks, owners = [], [], []
        while len(live):
            state = ta.mix64(state + _STEP)
            rank = rank - np.log(_uniform(state))
            near = rank <= limit[owner[live]]
            live, rank, state = live[near], rank[near], state[near]
            hit = _uniform(ta.mix64(state ^ _STEP)) < reach[live]
            darts.append(state[hit])
            ranks.append(rank[hit])
            owners.append(owner[live[hit]])
        dart, rank = np.concatenate(darts), np.concatenate(ranks)
        place = np.concatenate(owners) * size + (ta.mix64(dart + np.uint64(1)) % np.uint64(size)).astype(np.int64)
        earliest = np.full(signatures.size, np.inf)
        np.minimum.at(earliest, place, rank)
        first = rank == earliest[place]
        signatures.reshape(-1)[place[first]] = dart[first]
        open_sets &= ~np.isfinite(earliest.reshape(signatures.shape)).all(axis=1)
        limit = limit * 2
    return signatures


def _keys(sets: list[tuple[np.ndarray, np.ndarray]], weighted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two fingerprints of each whole set, and its band keys."""
    items, counts = (np.concatenate(x) for x in zip(*sets, strict=True))
    bounds = np.cumsum([0, *(len(s[0]) for s in sets)])
    weights = counts if weighted else np.ones(len(items), np.int64)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP
    for row in np.moveaxis(dart_signatures(items, weights, bounds).reshape(-1, BANDS, BAND_ROWS), 2, 0):
        bands = ta.mix64(bands + row)
    one, two = (np.add.reduceat(ta.mix64(items + np.uint64(i)) * weights.astype(np.uint64), bounds[:-1]) for i in (1, 2))
    return one.astype(np.int64), two.astype(np.int64), bands.astype(np.int64)


def _signer(weighted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def signed(ids: list[int], sets: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        one, two, bands = _keys(sets, weighted)
        listed = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(one), pa.array(two), listed], SIGNED)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, wordless, held = [], [], [], 0
            for doc, (items, counts) in zip(batch.column("doc_id").to_pylist(), shingles(batch.column("text")), strict=True):
                if not len(items):
                    wordless.append(doc)
                    continue
                ids.append(doc)
                sets.append((items, counts))
                held += len(items)
                if len(ids) == SIGNED_SETS or held >= SIGNED_ITEMS:
                    yield signed(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield signed(ids, sets)
            if wordless:
                empty = [pa.nulls(len(wordless), kind) for kind in (pa.int64(), pa.int64(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array(wordless, pa.int64()), *empty], SIGNED)

    return rows


def _packer(weighted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's shingles with their counts, sorted, as 32-bit integers, and their weight in each part."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, parts = [], []
            for items, counts in shingles(batch.column("text")):
                short = (items >> np.uint64(32)).astype("<u4")  # sorted, as the hashes are
                packed.append(np.concatenate([short, counts.astype("<u4")]).tobytes())
                parts.append(np.bincount(short % PARTS, counts if weighted else None, PARTS).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array(parts, pa.list_(pa.int64()))], ["doc_id", "shingles", "parts"])

    return rows


def jaccard(a: bytes, b: bytes, weighted: bool) -> float:
    """Similarity of two packed shingle sets."""
    (x, n), (y, m) = (np.frombuffer(s, "<u4").reshape(2, -1) for s in (a, b))
    if not weighted:
        shared = len(np.intersect1d(x, y))
        return shared / (len(x) + len(y) - shared)
    _, i, j = np.intersect1d(x, y, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (int(n.sum()) + int(m.sum()) - shared)


def _linker(similarity: float, weighted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("left_set").to_pylist(), batch.column("right_set").to_pylist(), strict=True)
            linked = pa.array([jaccard(a, b, weighted) >= similarity for a, b in pairs], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("a", "b")], ["a", "b"]).filter(linked)

    return rows


def components(edges: DataFrame) -> DataFrame:
    """The smallest node each node of `edges` (a, b) is connected to: node, root.

    Every node moves to its smallest neighbour and edges inside one node vanish,
    until none is left.
    """
    edges = stored(edges.where("a <> b"))
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).withColumnRenamed("a", "at"))
        roots = stored(roots.join(step, roots.root == step["at"], "left").select("node", F.coalesce("to", "root").alias("root")))
        left, right = step.select(F.col("at").alias("a"), F.col("to").alias("x")), step.select(F.col("at").alias("b"), F.col("to").alias("y"))
        moved = edges.join(left, "a").join(right, "b").where("x <> y")
        edges = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return roots


def _unpacked(weighted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, packed in zip(batch.column("doc").to_pylist(), batch.column("shingles").to_pylist(), strict=True):
                items, counts = np.frombuffer(packed, "<u4").reshape(2, -1).astype(np.int64)
                weights = counts if weighted else np.ones_like(counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(items), doc)), pa.array(items), pa.array(weights)], ["doc", "shingle", "weight"])

    return rows


def _total(values: Callable[[int], Column]) -> Column:
    return reduce(operator.add, (values(i) for i in range(PARTS)))


def _with_common(waiting: DataFrame, sets: DataFrame, weighted: bool) -> DataFrame:
    """Count in `parts` only shingles that another waiting document holds, too."""
    held = sets.join(waiting.select("doc").distinct(), sets.doc_id == F.col("doc"), "left_semi").withColumnRenamed("doc_id", "doc")
    items = held.select("doc", "shingles").mapInArrow(_unpacked(weighted), "doc long, shingle long, weight long")
    holders = items.groupBy("shingle").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"), F.sum("weight").alias("weight"))
    part = lambda i: F.sum(F.when(F.col("shingle") % PARTS == i, F.col("weight")).otherwise(0))
    lone = holders.where("doc = last").groupBy("doc").agg(F.array(*[part(i) for i in range(PARTS)]).alias("lone"))
    common = F.array(*[F.col("parts")[i] - F.coalesce(F.col("lone")[i], F.lit(0)) for i in range(PARTS)])
    return waiting.drop("parts").join(held.join(lone, "doc", "left").select("doc", common.alias("parts")), "doc")


def _may_link(similarity: float) -> Column:
    """Whether a pair can be similar enough: in no part it shares more than the smaller count.

    Where many edits of one text stay just below the similarity, this tells most pairs apart unseen.
    """
    needed = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity))
    return _total(lambda i: F.least(F.col("parts")[i], F.col("other_parts")[i])) >= needed - 1e-6


def _classes(bands: DataFrame, sets: DataFrame, similarity: float, weighted: bool) -> DataFrame:
    """Link the documents of each band (band, doc, n) and return doc and class for all of them."""
    # The document that shares the largest bands is likely the middle of its group, and is compared first.
    ties = bands.groupBy("doc").agg(F.sum("n").alias("ties"))
    classes = stored(ties.select("doc", F.col("doc").alias("class")))
    waiting = bands.select("band", "doc").join(ties, "doc").join(sets.select(F.col("doc_id").alias("doc"), "parts"), "doc")
    waiting = waiting.withColumn("class", F.col("doc")).withColumn("size", _total(lambda i: F.col("parts")[i]))
    more = 0  # documents that are compared with their whole band in one round, besides the first
    while True:
        counts = waiting.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(-F.col("ties"), "doc")).alias("head"))
        facts = counts.groupBy("band").agg(F.min("head").alias("head"), F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n"))
        facts = facts.where("n > main.n").select("band", F.col("head.doc").alias("first"), F.col("main.class").alias("main"), (F.col("n") - F.col("main.n")).alias("outside"))
        waiting = stored(waiting.join(facts, "band"))
        if waiting.isEmpty():
            return classes
        # Once all documents outside the band's largest class are compared, no pair of classes is left.
        draw = F.pmod(F.xxhash64("doc", F.lit(more)), F.lit(1 << 20)) / (1 << 20)
        chosen = (F.col("doc") == F.col("first")) | ((F.col("class") != F.col("main")) & (draw < F.lit(more) / F.col("outside")))
        others = waiting.select("band", F.col("doc").alias("b"), F.col("class").alias("other"), F.col("size").alias("other_size"), F.col("parts").alias("other_parts"))
        met = waiting.where(chosen).join(others.withColumnRenamed("band", "in_band"), (F.col("band") == F.col("in_band")) & (F.col("class") != F.col("other")) & _may_link(similarity))
        pairs = met.select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct()
        compared = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set")), "a").join(
            sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set")), "b"
        )
        links = compared.select("a", "b", "left_set", "right_set").mapInArrow(_linker(similarity, weighted), "a long, b long")
        of = lambda end, name: classes.select(F.col("doc").alias(end), F.col("class").alias(name))
        joined = components(links.join(of("a", "x"), "a").join(of("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        renamed = lambda rows: rows.join(joined, rows["class"] == joined.node, "left").withColumn("class", F.coalesce("root", "class")).drop("node", "root")
        classes = stored(renamed(classes))
        waiting = renamed(waiting.where(~chosen).drop("first", "main", "outside"))
        if not more:
            mixed = waiting.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
            waiting = stored(waiting.join(mixed.select("band"), "band", "left_semi"))
            waiting = _with_common(waiting, sets, weighted).where(_total(lambda i: F.col("parts")[i]) >= similarity * F.col("size") - 1e-6)
        more = 4 * more + 4


def near_duplicates(docs: DataFrame, similarity: float = 0.8, weighted: bool = False) -> DataFrame:
    """Classes of documents linked by a shingle similarity of at least `similarity`.

    `docs` needs doc_id (integer) and text; other columns are ignored. With
    `weighted`, repeated shingles count as often as they occur. Returns per input
    row doc_id, class_id (the smallest doc_id of its class), class_size and kept
    (doc_id = class_id).

    Texts without words (null and empty ones too) are classes of their own. Rows
    with a null doc_id stay apart, with class_id null and kept true. Repeated
    rows of one doc_id share a class and are all kept or all not. An empty table
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(docs.where("doc_id is not null").mapInArrow(_signer(weighted), "doc_id long, set_a long, set_b long, bands array<long>"))
    # Documents with equal shingles are one class from the start and compared as one.
    equal = signed.where("set_a is not null").groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    distinct = stored(equal.select("set_a", "set_b", F.col("first.doc_id").alias("doc"), "first.bands"))
    exploded = distinct.select("doc", F.explode("bands").alias("band")).distinct()
    shared = exploded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bands = stored(exploded.join(shared, "band").select("band", "doc", "n"))
    candidates = bounded_broadcast(bands.select(F.col("doc").alias("doc_id")).distinct(), CANDIDATE_ROWS)
    sets = stored(docs.join(candidates, "doc_id", "left_semi").mapInArrow(_packer(weighted), "doc_id long, shingles binary, parts array<long>").dropDuplicates(["doc_id"]))
    classes = _classes(bands, sets, similarity, weighted)
    placed = signed.select("doc_id", "set_a", "set_b").join(distinct.select("set_a", "set_b", "doc"), ["set_a", "set_b"], "left").join(classes, "doc", "left")
    placed = placed.select("doc_id", F.coalesce("class", "doc", "doc_id").alias("class_id"))
    sizes = placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    found = placed.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
    nameless = docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long"), F.lit(1).cast("long"), F.lit(True))
    return found.union(nameless)
