"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Byte-pair merges are taken from an agenda, best score first. A keyed hash of the
seed, the document, the word's place in it and the candidate skips a share of the
candidates, so a word is cut anew wherever it stands while every run gives the
same ids. Decoding gives the original text back whatever was skipped.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import textarrays as ta

SPACE = "▁"  # stands for a blank inside pieces
# Texts are encoded together up to this many characters; a longer text is encoded alone.
GROUP_CHARACTERS = 500_000
# Words longer than this are merged one by one instead of together with all others.
LONG_WORD = 48
# Shorter words are merged side by side, up to so many whose lengths lie between the same two of these numbers.
SIDE_BY_SIDE, WIDTHS = 1 << 15, (0, 4, 6, 8, 11, 16, 26, LONG_WORD)
_ROWS = 64  # more than the symbols of such a word and its two edges
_NONE = np.iinfo(np.int32).max
_LEFT = 1 << 32  # a pair of symbols is one number: left * _LEFT + right
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_CHAR_VALUES = ta.mix64(np.arange(1, 0x110001, dtype=np.uint64))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PieceCodec:
    """Encodes and decodes with the vocabulary and merge scores of a SentencePiece BPE model."""

    def __init__(self, model_file: str, dropout: float = 0.0, seed: int = 0) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.limit, self.seed = np.uint64(int(dropout * (1 << 24))), seed
        ids, self.bytes, self.byte_ids = {}, [], np.zeros(256, np.int64)
        self.order = np.zeros(self.size, np.int32)  # merges with a lower value come first
        for i in range(self.size):
            piece = model.id_to_piece(i).replace(SPACE, " ")
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes.append(b"")
            else:
                ids[piece], self.order[i] = i, round(-model.get_score(i))
                self.bytes.append(piece.encode())
        if any(len(p) > 1 and ("\n" in p or re.search("[^ ] ", p)) for p in ids):
            raise ValueError("the model has pieces that span words or lines")
        # Characters without a piece keep their code point above all ids until the end.
        self.characters = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.order = np.append(np.unique(self.order, return_inverse=True)[1], _NONE).astype(np.int32)
        merges = {ids[p[:k]] * _LEFT + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        # Open addressing: a pair stands in the first slot from its hash on that was free.
        self.shift = np.uint64(64 - (8 * len(merges) + 1).bit_length())
        self.pairs = np.full((1 << 64 - int(self.shift)) + len(merges), -1)
        self.merged = np.full(len(self.pairs), self.size, np.int32)
        codes, pieces = np.array(list(merges), np.int64), np.array(list(merges.values()), np.int32)
        slots = self._slots(codes)
        while len(codes):
            free = self.pairs[slots] == -1
            self.pairs[slots[free]] = codes[free]
            placed = self.pairs[slots] == codes
            self.merged[slots[placed]] = pieces[placed]
            codes, pieces, slots = codes[~placed], pieces[~placed], slots[~placed] + 1

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes.astype(np.uint64) * _SCATTER >> self.shift).astype(np.int64)

    def _skips(self, key: np.ndarray, place: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the word with this key skips the merge that gives this piece at this place."""
        return ta.mix64(key + (place.astype(np.uint64) << np.uint64(20)) + piece.astype(np.uint64)) >> np.uint64(40) < self.limit

    def _offers(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, key: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Piece that each pair of symbols would give and its order; no order if there is none or its draw skips it.

        Without a key nothing is skipped.
        """
        code = left.astype(np.int64) * _LEFT + right
        slot = self._slots(code)
        there = self.pairs[slot]
        piece = np.where(there == code, self.merged[slot], np.int32(self.size))
        look = np.flatnonzero((there != code) & (there != -1))
        while len(look):
            slot[look] += 1
            there = self.pairs[slot[look]]
            found = there == code[look]
            piece[look[found]] = self.merged[slot[look[found]]]
            look = look[~found & (there != -1)]
        order = self.order[piece]
        if key is not None:
            open_ = np.flatnonzero(order != _NONE)
            order[open_[self._skips(np.broadcast_to(key, len(piece))[open_], place[open_], piece[open_])]] = _NONE
        return piece, order

    def _merge_long(self, symbols: np.ndarray, key: np.ndarray | None) -> np.ndarray:
        """The agenda for one long word: pop the best candidate, merge it, offer its new neighbours."""
        symbols, n = symbols.copy(), len(symbols)
        after, before, span = np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, np.int64)
        pieces, orders = self._offers(symbols[:-1], symbols[1:], np.arange(n - 1), key)
        found = np.flatnonzero(orders != _NONE)
        agenda = list(zip(orders[found].tolist(), found.tolist(), [2] * len(found), pieces[found].tolist(), strict=True))
        heapq.heapify(agenda)
        while agenda:
            _, left, length, piece = heapq.heappop(agenda)
            if not span[left] or (right := after[left]) >= n or span[left] + span[right] != length:
                continue
            symbols[left], span[left], span[right], after[left] = piece, length, 0, after[right]
            if after[left] < n:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < n:
                    (piece,), (order,) = self._offers(symbols[[a]], symbols[[b]], np.array([a]), key)
                    if order != _NONE:
                        heapq.heappush(agenda, (int(order), int(a), int(span[a] + span[b]), int(piece)))
        return symbols[span > 0]

    def _merge_short(self, symbols: np.ndarray, keys: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge words side by side, each by its own agenda; yields word, place and piece of the merges.

        Each column of `symbols` is a word between two edges, padded with -1; so are symbols merged into the one before.
        """
        height, n = symbols.shape
        flat, row = symbols.reshape(-1), np.arange(height)[:, None]
        after, before = (np.repeat(row + step, n) for step in (1, -1))
        pieces, agenda = np.zeros(height * n, np.int32), np.full((height, n), _NONE, np.int32)

        def offer(rows: np.ndarray, words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            piece, order = self._offers(left, right, rows - 1, None if keys is None else keys[words])
            pieces[rows * n + words] = piece
            return np.where(order != _NONE, order * np.int32(_ROWS) + rows.astype(np.int32), np.int32(_NONE))

        at = np.flatnonzero(symbols[1:] >= 0) + n
        at = at[flat[at - n] >= 0]
        agenda.reshape(-1)[at - n] = offer(at // n - 1, at % n, flat[at - n], flat[at])
        words = np.arange(n)
        while True:
            best = agenda.min(axis=0)
            going = np.flatnonzero(best != _NONE)
            if not len(going):
                return
            if len(going) < 0.7 * len(words):
                agenda, words, best, going = agenda[:, going], words[going], best[going], np.arange(len(going))
            word, left = words[going], (best[going] % _ROWS).astype(np.int64)
            at = left * n + word
            right, previous, piece = after[at], before[at], pieces[at]
            follows = after[right * n + word]
            flat[at], flat[right * n + word] = piece, -1
            after[at], before[follows * n + word] = follows, left
            agenda[right, going] = _NONE
            yield word, left - 1, piece
            agenda[left, going] = offer(left, word, piece, flat[follows * n + word])
            agenda[previous, going] = offer(previous, word, flat[previous * n + word], piece)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray | None, taken: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words; the symbols left and their number per word.

        The merges of words up to LONG_WORD are added to `taken` as arrays of word, place and piece.
        """
        starts = np.cumsum(lengths) - lengths
        counts, begins, left, total = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), [symbols[:0]], 0

        def add(words: np.ndarray, sizes: np.ndarray, merged: np.ndarray) -> None:
            nonlocal total
            counts[words], begins[words] = sizes, total + np.cumsum(sizes) - sizes
            left.append(merged)
            total += len(merged)

        for w in np.flatnonzero(lengths > LONG_WORD).tolist():
            merged = self._merge_long(symbols[starts[w] : starts[w] + lengths[w]], None if keys is None else keys[w : w + 1])
            add(np.array([w]), np.array([len(merged)]), merged)
        for least, most in pairwise(WIDTHS):
            alike = np.flatnonzero((lengths > least) & (lengths <= most))
            for words in np.split(alike, range(SIDE_BY_SIDE, len(alike), SIDE_BY_SIDE)):
                columns = np.full((most + 2, len(words)), -1, np.int32)
                for i in range(most):
                    held = slice(None) if i <= least else np.flatnonzero(lengths[words] > i)
                    columns[i + 1, held] = symbols[starts[words[held]] + i]
                for word, place, piece in self._merge_short(columns, None if keys is None else keys[words]):
                    if taken is not None:
                        taken.append((words[word], place, piece))
                rows = np.ascontiguousarray(columns.T)
                add(words, (rows >= 0).sum(axis=1), rows[rows >= 0])
        return np.concatenate(left)[_ragged(begins, counts)], counts

    def _departs(self, which: np.ndarray, keys: np.ndarray, taken: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        """Places whose draws skip a merge that their word takes without dropout; all others are cut as without it."""
        if not taken:
            return np.zeros(len(which), dtype=bool)
        word, place, piece = (np.concatenate(x) for x in zip(*taken, strict=True))
        order = np.argsort(word, kind="stable")
        place, piece = place[order], piece[order]
        merges = np.bincount(word, minlength=n)
        at = _ragged((np.cumsum(merges) - merges)[which], merges[which])
        of = np.repeat(np.arange(len(which)), merges[which])
        departs = np.zeros(len(which), dtype=bool)
        departs[of[self._skips(keys[of], place[at], piece[at])]] = True
        return departs

    def _as_bytes(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, counts
        kinds, which = np.unique(symbols[odd], return_inverse=True)
        coded = [self.byte_ids[np.frombuffer(chr(c - self.size).encode(), np.uint8)] for c in kinds.tolist()]
        widths = np.array([len(c) for c in coded])
        out_of = np.ones(len(symbols), np.int64)
        out_of[odd] = widths[which]
        total = np.concatenate([[0], np.cumsum(out_of)])
        out = np.repeat(symbols, out_of)
        out[_ragged(total[odd], widths[which])] = np.concatenate(coded)[_ragged((np.cumsum(widths) - widths)[which], widths[which])]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return out, np.diff(total[ends])

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts one after the other, and how many each text has.

        `keys` holds a 64-bit key per text that decides which merges are skipped.
        A blank is put before each text that is not empty, as the model expects.
        """
        spaced = [" " + t if t else "" for t in texts]
        text = np.frombuffer("".join(spaced).encode("utf-32-le"), "<u4")
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in spaced])])
        # Words start at blanks. A line feed is a word, and so is the blank's own sign where a text holds it.
        blank, alone = text == 32, (text == 10) | (text == ord(SPACE))
        begins = alone | blank
        begins[1:] = alone[1:] | alone[:-1] | blank[1:] & ~blank[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(text))
        of = np.searchsorted(bounds, starts, side="right") - 1
        merged = lambda at, *more: self._merge(self.characters[text[_ragged(starts[at], (ends - starts)[at])]], (ends - starts)[at], *more)
        # Equal words are merged once without dropout; then every place that skips one of those merges is merged by itself.
        shared = np.flatnonzero(ends - starts <= LONG_WORD) if self.limit else np.arange(len(starts))
        _, example, same = np.unique(ta.span_hashes(text, starts[shared], ends[shared], _CHAR_VALUES), return_index=True, return_inverse=True)
        taken: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        symbols, counts = merged(shared[example], None, taken)
        which = np.full(len(starts), -1)
        which[shared] = same
        if self.limit:
            word_keys = ta.mix64(ta.mix64(ta.mix64(keys) + np.uint64(self.seed))[of] + (starts - bounds[of]).astype(np.uint64))
            which[shared[self._departs(same, word_keys[shared], taken, len(example))]] = -1
            own = np.flatnonzero(which < 0)
            which[own] = len(counts) + np.arange(len(own))
            own_symbols, own_counts = merged(own, word_keys[own])
            symbols, counts = np.concatenate([symbols, own_symbols]), np.concatenate([counts, own_counts])
        symbols, counts = self._as_bytes(symbols, counts)
        ids = symbols.astype(np.int32)[_ragged((np.cumsum(counts) - counts)[which], counts[which])]
        return ids, np.bincount(of, weights=counts[which], minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text that gave these ids."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


def _copy_keys(keys: np.ndarray) -> np.ndarray:
    """Different keys for copies of a document that follow one another; the first copy keeps its key."""
    place = np.arange(len(keys))
    fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    copy = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return np.where(copy > 0, ta.mix64(keys + copy.astype(np.uint64)), keys)


def _coded(model_file: str, dropout: float, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file, dropout, seed)
        for batch in batches:
            keys = _copy_keys(np.asarray(batch.column("key")).astype(np.uint64))
            room = np.concatenate([[0], np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0), dtype=np.int64)])
            for first, end, _, _ in ta.blocks(room, room, GROUP_CHARACTERS):
                texts = [t or "" for t in batch.column("text").slice(first, end - first).to_pylist()]
                ids, counts = codec.encode(texts, keys[first:end])
                cuts = np.concatenate([[0], np.cumsum(counts)])
                whole = [codec.decode(ids[a:b]) == t for a, b, t in zip(cuts[:-1], cuts[1:], texts, strict=True)]
                listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), listed, pa.array(whole)], ["doc_id", "piece_ids", "lossless"])

    return rows


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Encode every whole text and decode it again.

    `docs` needs doc_id and text; executors read `model_file` from the same
    path. Returns per input row doc_id, piece_ids (array of int) and lossless
    (whether decoding the ids gives the text). A null or empty text has no
    pieces; a null doc_id is a key like any other. Rows of one doc_id that follow one
    another, as a mix makes them, are each cut anew.
    With dropout 0 the ids are those of the sentencepiece library.
    """
    kind = dict(docs.dtypes)["doc_id"]
    coded = _coded(model_file, dropout, seed)
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("key")).mapInArrow(coded, f"doc_id {kind}, piece_ids array<int>, lossless boolean")
