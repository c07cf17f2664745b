"""Removal of passages that repeat across documents, found with a Burrows-Wheeler transform.

A string of `length` bytes is removed from every document but the one with the
smallest id. To compare only what can repeat, the work runs in three steps over
blocks of documents:

1. Every window of `length` bytes is assigned its anchor, the k-mer with the
   least hash inside it. Equal windows have equal anchors, wherever they stand.
   Blocks exchange Golomb-coded anchors and learn which occur in other blocks.
2. Runs of windows with one repeated anchor travel to the task that owns it.
   It builds the Burrows-Wheeler transform of its distinct runs and derives common
   prefixes by doubling their length, stopping at `length`: what is still together
   then is a class of equal windows.
3. Each block gets back which of its windows stand in an earlier document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import fingerprints as fp
from sitepulse.llm import textarrays as ta

ANCHOR = 20  # bytes of an anchor
ANCHOR_BITS = 48
RUN = 32  # windows in one run at most
CUT_BYTES = 1 << 18  # texts are cut into runs together up to this many bytes, so that the work stays in a processor cache
BUCKETS = 32  # an owner builds one transform for each share of its anchors, small enough for a processor cache

MESSAGE = "owner int, block int, text binary, sizes binary, buckets binary, docs binary, rows binary, starts binary, seen binary"
REPLY = "block int, rows binary, starts binary, marks binary"
CLEANED = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def runs_of_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all windows within texts into runs of one anchor: first byte, number of windows and anchor."""
    windows = len(data) - length + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    least = ta.span_hashes(data, at, at + ANCHOR)
    width, covered = length - ANCHOR + 1, 1
    while covered < width:  # minimum over the anchors of each window, by doubling
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    inside = np.zeros(len(data) + 1, np.int32)  # a window may not run over the end of a text
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    valid = np.cumsum(inside[:windows]) > 0
    fresh = valid.copy()
    fresh[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    edges = offsets[:-1][(offsets[:-1] > 0) & long]
    fresh[edges] = True
    starts = np.flatnonzero(fresh)
    stops = np.flatnonzero(fresh | ~valid)
    ends = np.append(stops, windows)[np.searchsorted(stops, starts, side="right")]
    pieces = -(-(ends - starts) // RUN)
    first = np.repeat(starts, pieces) + RUN * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    # A least hash is small; scrambled, anchors spread evenly over the ranges of their owners.
    return first, np.minimum(first + RUN, np.repeat(ends, pieces)) - first, ta.mix64(least[first]) >> np.uint64(64 - ANCHOR_BITS)


def _ordered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """A block's bytes, offsets, ids and rows in order of id and text, so that every step numbers rows alike."""
    keyed = table.select(["doc_id", "text"]).append_column("place", pc.fill_null(table["doc_id"], np.iinfo(np.int64).max))
    rows = keyed.take(pc.sort_indices(keyed, sort_keys=[("place", "ascending"), ("text", "ascending")])).combine_chunks()
    data, offsets = ta.text_buffer(rows["text"])
    return data, offsets, np.asarray(rows["place"]), rows


def _block_runs(table: pa.Table, length: int) -> tuple:
    """All runs of a block with the row each stands in and its first byte within that row's text."""
    data, offsets, docs, _ = _ordered(table)
    found = []
    for first, _, part, bounds in ta.blocks(data, offsets, CUT_BYTES):
        starts, counts, anchors = runs_of_windows(part, bounds, length)
        row = first + np.searchsorted(bounds, starts, side="right") - 1
        found.append((row, starts + offsets[first], counts, anchors))
    row, starts, counts, anchors = (np.concatenate(x) for x in zip(*found, strict=True))
    return data, offsets, docs, row, starts, counts, anchors


def _run_hashes(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each run's bytes and size; runs are in order of their starts."""
    found = []
    for first, end, part, _ in ta.blocks(data, offsets, CUT_BYTES):
        a, b = np.searchsorted(starts, offsets[[first, end]])
        begins = starts[a:b] - offsets[first]
        found.append(ta.mix64(ta.span_hashes(part, begins, begins + sizes[a:b]) + sizes[a:b].astype(np.uint64)))
    return np.concatenate(found)


def _anchor_sender(owners: int, length: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        anchors = np.sort(_block_runs(table, length)[-1])
        return fp.send(table["block"][0].as_py(), anchors[np.diff(anchors, prepend=~anchors[:1]) != 0], owners, ANCHOR_BITS)

    return send


def _packed(arrays: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array(values, kinds[name]) for name, values in arrays.items()})


def _run_sender(owners: int, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Send the runs whose anchor occurs in more than one document, one message per owner."""
    names = ("owner", "block", "text", "sizes", "buckets", "docs", "rows", "starts", "seen")
    kinds = dict.fromkeys(names, pa.binary()) | {"owner": pa.int32(), "block": pa.int32()}

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        out: dict[str, list] = {n: [] for n in names}
        if not table.num_rows:
            return _packed(out, kinds)
        data, offsets, docs, row, starts, counts, anchors = _block_runs(table, length)
        distinct, which = np.unique(anchors, return_inverse=True)
        low, high = np.full(len(distinct), len(docs)), np.full(len(distinct), -1)
        np.minimum.at(low, which, row)
        np.maximum.at(high, which, row)
        chosen = (fp.repeated_elsewhere(distinct, replies) | (low < high))[which]
        row, starts, counts, anchors = row[chosen], starts[chosen], counts[chosen], anchors[chosen]
        sizes = counts + length - 1
        bucket, owner = np.divmod(ta.mix64(anchors) % np.uint64(owners * BUCKETS), np.uint64(owners))
        # Of equal runs only the earliest document's travels with its text; later ones are known to repeat it.
        text_hash = _run_hashes(data, offsets, starts, sizes)
        order = np.lexsort((starts, docs[row], text_hash, owner))
        row, starts, counts, sizes, owner, bucket, text_hash = (x[order] for x in (row, starts, counts, sizes, owner.astype(np.int64), bucket, text_hash))
        new = np.ones(len(row), dtype=bool)
        new[1:] = (text_hash[1:] != text_hash[:-1]) | (owner[1:] != owner[:-1])
        group = np.cumsum(new) - 1
        seen = docs[row] > docs[row[np.flatnonzero(new)]][group] if len(row) else new
        block = table["block"][0].as_py()
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(owner)), strict=True):
            part = slice(a, b)
            own = ~seen[part]
            text = data[_spread(starts[part][own], sizes[part][own])].tobytes()
            values = (sizes[part][own].astype("<u1"), bucket[part][own].astype("<u1"), docs[row[part]].astype("<i8"), row[part].astype("<i4"), (starts - offsets[row])[part].astype("<i4"), (seen[part] * counts[part]).astype("<u1"))
            for name, value in zip(names, (int(owner[a]), block, pa.compress(text, "zstd", asbytes=True), *(v.tobytes() for v in values)), strict=True):
                out[name].append(value)
        return _packed(out, kinds)

    return send


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _sorted_places(key: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ascending order of key, later ones first where keys are equal, and where a new key begins."""
    n, bits = len(key), len(key).bit_length()
    back = np.arange(n - 1, -1, -1, dtype=np.uint64)
    new = np.ones(n, dtype=bool)
    if key_bits + bits > 64:
        order = np.lexsort((back, key))
        new[1:] = key[order[1:]] != key[order[:-1]]
        return order, new
    packed = np.sort((key << np.uint64(bits)) | back)  # several times faster than sorting places by key
    ranked = packed >> np.uint64(bits)
    new[1:] = ranked[1:] != ranked[:-1]
    return n - 1 - (packed & np.uint64((1 << bits) - 1)).astype(np.int64), new


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the first `depth` bytes from each on, later ones first where these are equal."""
    n, bits = len(text), len(text).bit_length()
    used = np.bincount(text, minlength=256) > 0
    symbols = np.cumsum(used, dtype=np.uint64)  # from 1; 0 stands after the end of the text
    width = int(symbols[-1]).bit_length()
    known = min(depth, (64 - bits) // width)  # as many symbols as a key holds beside a place
    padded = np.concatenate([symbols[text], np.zeros(known, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(known):
        key <<= np.uint64(width)
        key |= padded[i : i + n]
    order, new = _sorted_places(key, known * width)
    while known < depth and not new.all():
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new, dtype=np.uint64)
        key = rank << np.uint64(bits)
        key[: max(0, n - known)] |= rank[known:]
        order, new = _sorted_places(key, 2 * bits)
        known *= 2
    return order


def equal_windows(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of a text, the empty one first, and number the classes that share their first `length` bytes.

    The transform maps each row to that of the suffix one byte later; applied again and
    again, to that of the suffix any number of bytes later. Neighbours that share l bytes
    share s <= l more exactly if the suffixes s bytes later share l bytes too, so every
    step up to doubles the common prefix; rows still together at `length` are equal.
    """
    order = np.concatenate([[len(text)], suffix_order(text, length)])
    ended = np.append(text.astype(np.uint16) + np.uint16(1), np.uint16(0))  # a symbol of its own ends the text
    transform = ended[order - 1]  # the symbol before each suffix
    later = [np.argsort(transform, kind="stable").astype(np.int32)]  # rows of the suffixes 1, 2, 4, ... bytes later
    boundary = np.ones(len(order), dtype=bool)
    boundary[1:] = np.diff(ended[order]) != 0
    shared = 1
    while shared < length:
        step = min(shared, length - shared)
        together = np.flatnonzero(~boundary)
        if not len(together):
            break
        mine, above = together, together - 1
        for i, rows in enumerate(later):
            if step >> i & 1:
                mine, above = rows[mine], rows[above]
        interval = np.cumsum(boundary, dtype=np.int32)
        boundary[together[interval[mine] != interval[above]]] = True
        shared += step
        later.append(later[-1][later[-1]])
    return order, np.cumsum(boundary) - 1


def _later_windows(text: np.ndarray, size: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each run in a text of runs, a bit per window that also stands in a run of a smaller document."""
    counts, begins = size - length + 1, np.cumsum(size) - size
    windows, docs = _spread(begins, counts), np.repeat(docs, counts)
    earliest = np.full(len(text) + 1, np.iinfo(np.int64).max)
    earliest[windows] = docs
    order, group = equal_windows(text, length)
    least = np.minimum.reduceat(earliest[order], np.flatnonzero(np.diff(group, prepend=-1)))
    at = np.empty(len(text) + 1, np.int64)
    at[order] = group
    later = least[at[windows]] < docs
    place = windows - np.repeat(begins, counts)
    return np.add.reduceat(later.astype(np.uint64) << place.astype(np.uint64), np.cumsum(counts) - counts)


def _repeated_windows(text: np.ndarray, size: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """As _later_windows, with equal runs compared once: all windows of a later document's copy stand in the earliest one."""
    begins = np.cumsum(size) - size
    text_hash = _run_hashes(text, np.append(begins, len(text)), begins, size)
    order = np.lexsort((docs, text_hash))
    new = np.ones(len(order), dtype=bool)
    new[1:] = text_hash[order[1:]] != text_hash[order[:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    own = np.flatnonzero(first == np.arange(len(first)))
    masks = np.zeros(len(size), np.uint64)
    masks[own] = _later_windows(text[_spread(begins[own], size[own])], size[own], docs[own], length)
    return np.where(docs > docs[first], _all_windows(size - length + 1), masks[first])


def _all_windows(counts: np.ndarray) -> np.ndarray:
    """A set bit for each window of a run."""
    return (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)


def _judge(length: int) -> Callable[[pa.Table], pa.Table]:
    """Mark, for all runs one owner got, the windows that stand in an earlier document too."""

    def mark(table: pa.Table) -> pa.Table:
        messages = sorted(table.to_pylist(), key=lambda m: m["block"])
        sizes = [np.frombuffer(m["sizes"], "<u1").astype(np.int64) for m in messages]
        text = np.concatenate([np.frombuffer(pa.decompress(m["text"], int(s.sum()), "zstd"), np.uint8) for m, s in zip(messages, sizes, strict=True)])
        docs = [np.frombuffer(m["docs"], "<i8") for m in messages]
        seen = [np.frombuffer(m["seen"], "<u1") for m in messages]
        size, bucket = np.concatenate(sizes), np.concatenate([np.frombuffer(m["buckets"], "<u1") for m in messages])
        owner_doc = np.concatenate([d[s == 0] for d, s in zip(docs, seen, strict=True)])
        begins = np.cumsum(size) - size
        masks = np.zeros(len(size), np.uint64)
        for part in np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket))[:-1]):
            if len(part):
                masks[part] = _repeated_windows(text[_spread(begins[part], size[part])], size[part], owner_doc[part], length)
        out: dict[str, list] = {"block": [], "rows": [], "starts": [], "marks": []}
        used = 0
        for m, s in zip(messages, seen, strict=True):
            marks = _all_windows(s)  # those of a run that repeats within its block
            own = int((s == 0).sum())
            marks[s == 0] = masks[used : used + own]
            used += own
            hit = marks > 0
            if hit.any():
                values = (m["block"], np.frombuffer(m["rows"], "<i4")[hit].tobytes(), np.frombuffer(m["starts"], "<i4")[hit].tobytes(), marks[hit].astype("<u4").tobytes())
                for name, value in zip(out, values, strict=True):
                    out[name].append(value)
        return _packed(out, {"block": pa.int32(), "rows": pa.binary(), "starts": pa.binary(), "marks": pa.binary()})

    return mark


def _cleaner(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Cut the marked windows out of a block's texts."""
    spans = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def clean(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "spans": pa.array([], pa.list_(spans)), "kept": pa.array([], pa.binary())})
        data, offsets, _, rows = _ordered(table)
        begins = np.zeros(len(data) + 1, dtype=bool)
        for r in replies.select(["rows", "starts", "marks"]).to_pylist():
            first = offsets[np.frombuffer(r["rows"], "<i4")] + np.frombuffer(r["starts"], "<i4")
            marks = np.frombuffer(r["marks"], "<u4")
            for i in range(RUN):
                begins[first[(marks >> np.uint32(i)) & np.uint32(1) == 1] + i] = True
        begun = np.cumsum(begins[: len(data)], dtype=np.int32)
        removed = begun > 0
        removed[length:] = begun[length:] > begun[:-length]
        edge = removed.copy()
        edge[1:] &= ~removed[:-1]
        starts_at = offsets[:-1][np.diff(offsets) > 0]
        edge[starts_at] = removed[starts_at]
        start = np.flatnonzero(edge)
        stop = removed.copy()
        stop[:-1] &= ~removed[1:]
        ends_at = offsets[1:][np.diff(offsets) > 0] - 1
        stop[ends_at] = removed[ends_at]
        end = np.flatnonzero(stop) + 1
        cuts = np.searchsorted(start, offsets)
        base = np.repeat(offsets[:-1], np.diff(cuts))
        listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"]))
        left = data[~removed]
        left_bounds = np.concatenate([[0], np.cumsum(~removed)])[offsets]
        kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left_bounds.astype(np.int64)), pa.py_buffer(left)])
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": pa.array(np.diff(offsets)), "spans": listed, "kept": kept.cast(pa.binary())})

    return clean


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts in a document with a smaller id.

    `docs` needs doc_id (integer) and text; other columns are ignored. Texts are
    compared as UTF-8 bytes, as they were before any removal. Returns per input
    row doc_id, n_bytes, spans (start and end of each maximal removed run) and
    kept (the bytes that remain; a cut may part a character).

    A null text is empty. A null doc_id counts as larger than any other. Rows of
    one doc_id do not remove from each other, so repeated rows are treated alike.
    `length` is from 20 to 224. An empty table gives an empty result.
    """
    n = fp.parts(docs.sparkSession)
    texts = docs.select(fp.block_of("doc_id", n).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = texts.groupBy("block")
    repeated = fp.answers(blocks.applyInArrow(_anchor_sender(n, length), fp.SENT))
    runs = blocks.cogroup(repeated.groupBy("block")).applyInArrow(_run_sender(n, length), MESSAGE)
    marks = runs.groupBy("owner").applyInArrow(_judge(length), REPLY)
    return blocks.cogroup(marks.groupBy("block")).applyInArrow(_cleaner(length), CLEANED)
