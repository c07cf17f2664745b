"""Token files: every document's token ids in flat unsigned integer files with 64-bit offsets.

Documents are range-partitioned by id, so that the files, read in order, hold
them in ascending order. A shard is three flat little-endian files:

    <shard>.ids      token ids, 16 or 32 bits wide as the vocabulary needs
    <shard>.offsets  64-bit position in the whole corpus where each document starts, then the end
    <shard>.docs     64-bit document ids

Tasks write files under fresh names and report them through Spark; only files of
tasks that Spark counts as done are listed in the returned table, so a task that
is lost or repeated leaves nothing that readers see.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored
from sitepulse.session import checkpoint_dir

SHARD = "shard int, file string, docs binary, lengths binary, n_tokens long"

# Encoded chunks that a Python worker remembers, over all its tasks: some 200 MB.
REMEMBERED_CHUNKS = 1_000_000


class ChunkEncoder:
    """Token ids of whole texts from those of their chunks between white space, each encoded once.

    The tokenizer must treat white space only as a border between words, as those do
    that drop it; then a text's ids are its chunks' ids one after another.
    """

    def __init__(self, tokenizer_file: str, width: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = width
        self.known: dict[bytes, bytes] = {}

    def _learn(self, chunks: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in chunks], add_special_tokens=False)
        self.known.update((c, np.array(e.ids, dtype=self.width).tobytes()) for c, e in zip(chunks, encoded, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as flat bytes; null is empty."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        fresh = set().union(*split).difference(self.known)
        # A comma or full stop after a letter is a word of its own, so the chunk before it will do.
        ended = {c for c in fresh if c[-1:] in (b",", b".") and _ends_in_letter(c[:-1])}
        self._learn(list((fresh - ended).union({c[:-1] for c in ended}, (b",", b".")).difference(self.known)))
        for chunk in ended:
            self.known[chunk] = self.known[chunk[:-1]] + self.known[chunk[-1:]]
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]


def _ends_in_letter(chunk: bytes) -> bool:
    """Whether the last character is a letter of the Latin blocks, on which all Unicode versions agree."""
    if chunk[-1:] < b"\x80":
        return chunk[-1:].isalpha()
    last = chunk[-2:].decode("utf-8", "ignore")
    return len(last) == len(last.lower()) == 1 and last < "\u0250" and last.isalpha()


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, width: str) -> ChunkEncoder:
    """The worker's encoder, kept from task to task with what it remembers."""
    return ChunkEncoder(tokenizer_file, width)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; 'file:/x' and '/x' are local."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _read(folder: str, name: str, kind: str) -> np.ndarray:
    """A flat file as an array, memory-mapped where the file system is local."""
    files, root = _open(folder)
    if isinstance(files, fs.LocalFileSystem):
        at = f"{root}/{name}"
        return np.memmap(at, dtype=kind, mode="r") if os.path.getsize(at) else np.zeros(0, kind)
    with files.open_input_file(f"{root}/{name}") as source:
        return np.frombuffer(source.read(), dtype=kind)


def _write(folder: str, name: str, content: bytes) -> None:
    files, root = _open(folder)
    with files.open_output_stream(f"{root}/{name}") as sink:
        sink.write(content)


def _encoded(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int, width: str) -> Iterator[pa.RecordBatch]:
    """Write one shard's ids as they are encoded, then report the shard."""
    encoder = _encoder(tokenizer_file, width)
    end = np.array([end_id], dtype=width).tobytes()
    files, root = _open(folder)
    shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
    docs, lengths = [], []
    with files.open_output_stream(f"{root}/{name}.ids") as sink:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            docs.append(np.asarray(batch.column("doc_id"), dtype="<i8"))
            for first in range(0, len(texts), 256):
                part = [ids + end for ids in encoder.encode(texts[first : first + 256])]
                lengths += [len(ids) // len(end) for ids in part]
                sink.write(b"".join(part))
    if lengths:
        row = [shard, name, np.concatenate(docs).tobytes(), np.array(lengths, "<i8").tobytes(), int(sum(lengths))]
        kinds = [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], ["shard", "file", "docs", "lengths", "n_tokens"])
    else:
        files.delete_file(f"{root}/{name}.ids")


def _indexed(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write each shard's offsets and document ids."""
    for batch in batches:
        for row in batch.to_pylist():
            offsets = np.concatenate([[0], np.cumsum(np.frombuffer(row["lengths"], "<i8"))]) + row["base"]
            _write(folder, f"{row['file']}.offsets", offsets.astype("<u8").tobytes())
            _write(folder, f"{row['file']}.docs", row["docs"])
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("shard", "file", "base", "n_tokens")], ["shard", "file", "base", "n_tokens"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, vocabulary: int = 1 << 16) -> DataFrame:
    """Tokenise every whole text and write it to flat files in `folder`, which executors share.

    `docs` needs doc_id (integer) and text. Each document ends with `end_id`.
    Returns the shards in order: shard, file, base (tokens in all shards before
    it) and n_tokens. The tokenizer must drop white space (see ChunkEncoder). A null
    text is encoded as empty. Rows with a null doc_id
    cannot be addressed and are left out. Rows of one doc_id stand next to each
    other. An empty table writes no file.
    """
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    encode = partial(_encoded, folder=folder, tokenizer_file=tokenizer_file, end_id=end_id, width=width)
    shards = stored(ordered.mapInArrow(encode, SHARD))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    placed = shards.join(bases, "shard")
    return stored(placed.mapInArrow(partial(_indexed, folder=folder), "shard int, file string, base long, n_tokens long"))


def read_shard(folder: str, file: str, vocabulary: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's token ids, document offsets (within the corpus) and document ids."""
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    return _read(folder, f"{file}.ids", width), _read(folder, f"{file}.offsets", "<u8"), _read(folder, f"{file}.docs", "<i8")


def _summed(folder: str, vocabulary: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                ids, offsets, docs = read_shard(folder, file, vocabulary)
                local = (offsets - offsets[0]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(local[:-1], local[1:], strict=True)]
                columns = [pa.array(docs), pa.array(offsets[:-1].astype(np.int64)), pa.array(np.diff(local)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows


def read_token_files(shards: DataFrame, folder: str, vocabulary: int = 1 << 16) -> DataFrame:
    """What the files hold per document: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit integers."""
    spread = shards.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard")
    return spread.mapInArrow(_summed(folder, vocabulary), "doc_id long, start long, n_tokens long, ids_crc32 long")


def fresh_folder(spark: SparkSession) -> str:
    """A new folder for token files below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
