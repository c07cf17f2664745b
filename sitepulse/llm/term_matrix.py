"""A sparse document-term matrix in CSR shards, with words encoded by a global dictionary.

A task turns a run of documents into one shard: for each document the words it has
and how often, words numbered within the shard. Every word has an owner by its hash.
A shard sends each owner its distinct words in one message; the owner numbers them
and answers with the numbers. Neither texts nor matrix entries are grouped by word, so
a word that every document has is sent once per shard.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored

# Text in one shard; a longer document has a shard of its own.
SHARD_BYTES = 16 << 20


def _messages(words: dict[bytes, int], owners: int) -> tuple[list[tuple[int, bytes]], np.ndarray]:
    """The words joined by blanks per owner, and each word's place when messages are read in order of owner."""
    names = list(words)
    owner = np.fromiter((zlib.crc32(w) % owners for w in names), np.int64, len(names))
    order = np.argsort(owner, kind="stable")
    place = np.empty(len(names), "<u4")
    place[order] = np.arange(len(names))
    cuts = np.flatnonzero(np.diff(owner[order], prepend=-1)).tolist()
    return [(int(owner[order[a]]), b" ".join([names[i] for i in order[a:b]])) for a, b in zip(cuts, [*cuts[1:], len(names)], strict=True)], place


def _shards(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    rows, starts, terms, counts, words, size = [], [0], array("I"), array("I"), {}, 0

    def shard(kind: pa.DataType) -> pa.RecordBatch:
        messages, place = _messages(words, owners)
        binaries = [np.array(starts, "<u4"), place[np.array(terms, "<u4")], np.array(counts, "<u4")]
        values = [uuid.uuid4().hex, rows, *(b.tobytes() for b in binaries), messages]
        kinds = [pa.string(), pa.list_(kind), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.struct([("owner", pa.int32()), ("words", pa.binary())]))]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["shard", "rows", "starts", "terms", "counts", "messages"])

    for batch in batches:
        kind = batch.schema.field("row").type
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
            if rows and size + len(raw) > SHARD_BYTES:
                yield shard(kind)
                rows, starts, terms, counts, words, size = [], [0], array("I"), array("I"), {}, 0
            found = Counter(raw.split())
            terms.extend([words.setdefault(w, len(words)) for w in found])
            counts.extend(found.values())
            rows.append(row)
            starts.append(len(terms))
            size += len(raw)
    if rows:
        yield shard(kind)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer messages, which come sorted by owner: each word's number at its owner, and the words not seen before."""
    owner, known = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["owner"] != owner:
                owner, known = row["owner"], {}
            before = len(known)
            words = row["words"].split(b" ")
            numbers = np.array([known.setdefault(w, len(known)) for w in words], "<u4")
            fresh = b" ".join([words[i] for i in np.flatnonzero(numbers >= before)])
            values = [owner, row["shard"], numbers.tobytes(), before, len(known) - before, fresh]
            kinds = [pa.int32(), pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["owner", "shard", "numbers", "before", "n_fresh", "fresh"])


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each shard's own word numbers by the global ones."""
    for batch in batches:
        for i in range(batch.num_rows):  # one shard at a time, as all of a batch can be large
            shard = batch.slice(i, 1)
            numbers = [np.frombuffer(a["numbers"], "<u4").astype("<i8") + a["base"] for a in shard.column("answers")[0].as_py() or []]
            terms = np.concatenate(numbers)[np.frombuffer(shard.column("terms")[0].as_buffer(), "<u4")].tobytes() if numbers else b""
            columns = [shard.column("rows"), shard.column("starts"), pa.array([terms], pa.binary()), shard.column("counts")]
            yield pa.RecordBatch.from_arrays(columns, ["rows", "starts", "terms", "counts"])


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CSR shards of the documents' word counts, and the dictionary (word, term).

    `docs` needs text; its other columns come back unread. Words are maximal runs of
    other characters than ASCII white space; upper and lower case differ. Terms count
    from 0 without gaps. A shard has the other columns of its documents as `rows`;
    `starts` (32-bit) says where each document's entries begin and the last one ends;
    `terms` (64-bit) and `counts` (32-bit) are the entries. A null text is empty and has
    no entries. An empty table has no shards and an empty dictionary.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    matrix = f"rows array<{rows.schema['row'].dataType.simpleString()}>, starts binary, terms binary, counts binary"
    shards = stored(rows.mapInArrow(partial(_shards, owners=owners), f"shard string, {matrix}, messages array<struct<owner:int,words:binary>>"))
    messages = shards.select("shard", F.inline("messages")).repartition(owners, "owner").sortWithinPartitions("owner", "shard")
    answers = stored(messages.mapInArrow(_numbered, "owner int, shard string, numbers binary, before long, n_fresh long, fresh binary"))
    earlier = Window.orderBy("owner").rowsBetween(Window.unboundedPreceding, -1)
    sizes = answers.groupBy("owner").agg(F.sum("n_fresh").alias("size"))
    bases = sizes.select("owner", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    based = answers.join(F.broadcast(bases), "owner")  # one row per shuffle partition
    by_owner = F.sort_array(F.collect_list(F.struct("owner", "base", "numbers")))
    joined = shards.drop("messages").join(based.groupBy("shard").agg(by_owner.alias("answers")), "shard", "left")
    fresh = based.where("n_fresh > 0").select((F.col("base") + F.col("before")).alias("first"), F.posexplode(F.split(F.col("fresh").cast("string"), " ")))
    return joined.drop("shard").mapInArrow(_encoded, matrix), fresh.select(F.col("col").alias("word"), (F.col("first") + F.col("pos")).alias("term"))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, counts in zip(*(batch.column(c) for c in ("rows", "starts", "counts")), strict=True):
            places = np.frombuffer(starts.as_py(), "<u4").astype(np.int64)
            before = np.concatenate([[0], np.cumsum(np.frombuffer(counts.as_py(), "<u4"), dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([rows.values, pa.array(np.diff(before[places])), pa.array(np.diff(places))], ["row", "n_words", "n_distinct"])


def row_totals(matrix: DataFrame) -> DataFrame:
    """Row sums and nonzero counts of a term matrix: each document's n_words and n_distinct, after its own columns."""
    row = matrix.schema["rows"].dataType.elementType.simpleString()
    totals = matrix.select("rows", "starts", "counts").mapInArrow(_totals, f"row {row}, n_words long, n_distinct long")
    return totals.select("row.*", "n_words", "n_distinct")
