"""Golomb-coded fingerprint exchange: which fingerprints occur in more than one block of rows.

Each block of documents sorts its distinct fingerprints, cuts them into one
range per owner and sends every range as Golomb-Rice coded gaps (about
log2(range / count) + 1.5 bits each). An owner decodes what all blocks sent for
its range and answers each block with a bitmap: bit i says whether some other
block also sent the i-th fingerprint. No text moves before that answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENT = "owner int, block int, n int, shift int, low_bits binary, gap_bits binary"
ANSWERED = "block int, owner int, n int, repeated binary"


def parts(spark: SparkSession) -> int:
    """Blocks and owners follow the session's shuffle partitions, so they grow as the job is sized up."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def encode_gaps(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rice-code a non-empty ascending array: the shift, the gaps' low bits and their unary high parts."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    shift = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values)))))
    high = (gaps >> np.uint64(shift)).astype(np.int64)
    stops = np.cumsum(high + 1) - 1
    unary = np.zeros(stops[-1] + 1, dtype=np.uint8)
    unary[stops] = 1
    low = np.empty((len(gaps), shift), dtype=np.uint8)
    for bit in range(shift):
        low[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    return shift, np.packbits(low).tobytes(), np.packbits(unary).tobytes()


def decode_gaps(n: int, shift: int, low_bits: bytes, gap_bits: bytes) -> np.ndarray:
    """The ascending array that encode_gaps coded."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(gap_bits, np.uint8)))[:n]
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(shift)
    low = np.unpackbits(np.frombuffer(low_bits, np.uint8), count=n * shift).reshape(n, shift)
    for bit in range(shift):
        gaps |= low[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def _edges(owners: int, bits: int) -> np.ndarray:
    """First fingerprint of each owner's range, and the end of the last range."""
    return np.array([(i << bits) // owners for i in range(owners + 1)], dtype=np.uint64)


def send(block: int, fingerprints: np.ndarray, owners: int, bits: int) -> pa.Table:
    """One coded message per owner for a block's ascending distinct fingerprints."""
    edges = _edges(owners, bits)
    cuts = np.searchsorted(fingerprints, edges)
    rows = []
    for owner in np.flatnonzero(np.diff(cuts)):
        mine = fingerprints[cuts[owner] : cuts[owner + 1]] - edges[owner]
        rows.append((int(owner), block, len(mine), *encode_gaps(mine)))
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    names = ("owner", "block", "n", "shift", "low_bits", "gap_bits")
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _answer(sent: pa.Table) -> pa.Table:
    """Mark, for every message to one owner, the fingerprints that another block sent too."""
    messages = sorted(sent.to_pylist(), key=lambda m: m["block"])
    decoded = [decode_gaps(m["n"], m["shift"], m["low_bits"], m["gap_bits"]) for m in messages]
    together = np.concatenate(decoded)
    order = np.argsort(together, kind="stable")
    ranked = together[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(ranked), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    marks = np.empty(len(ranked), dtype=bool)
    marks[order] = repeated
    ends = np.cumsum([len(d) for d in decoded])
    bitmaps = [np.packbits(part).tobytes() for part in np.split(marks, ends[:-1])]
    return pa.table(
        {
            "block": pa.array([m["block"] for m in messages], pa.int32()),
            "owner": pa.array([m["owner"] for m in messages], pa.int32()),
            "n": pa.array([m["n"] for m in messages], pa.int32()),
            "repeated": pa.array(bitmaps, pa.binary()),
        }
    )


def answers(sent: DataFrame) -> DataFrame:
    """Every owner's bitmaps for the messages in `sent`."""
    return sent.groupBy("owner").applyInArrow(_answer, ANSWERED)


def repeated_elsewhere(fingerprints: np.ndarray, replies: pa.Table) -> np.ndarray:
    """For a block's ascending distinct fingerprints: does another block hold the same one?"""
    if not replies.num_rows:
        return np.zeros(len(fingerprints), dtype=bool)
    rows = sorted(replies.select(["owner", "n", "repeated"]).to_pylist(), key=lambda r: r["owner"])
    marks = np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["n"]) for r in rows])
    return marks.astype(bool)


def block_of(column: str, n: int) -> F.Column:
    """Deal rows to n blocks by a hash of their id."""
    return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
