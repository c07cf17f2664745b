"""Token files, pieces and vector search against the libraries and brute force. All texts are made up."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sitepulse.llm import pieces
from sitepulse.llm.pieces import PieceCodec, encode_pieces
from sitepulse.llm.token_files import fresh_folder, read_shard, read_token_files, write_token_files
from sitepulse.llm.vector_search import PAGE, build, quantised, search, top_products

TEXTS = ["", "a", " a  b", "hello\nworld  ", "ﬁne é", "\0x", "日本語 テキスト", " ", "\r\n", "x" * 5000, "ab" * 40 + " the", "🙂 ok🙂", "the cat sat on the mat " * 500]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def split(codec, texts):
    ids, counts = codec.encode(texts, np.arange(len(texts), dtype=np.uint64))
    return np.split(ids, np.cumsum(counts)[:-1])


def test_pieces_without_dropout_are_the_librarys(model):
    from sentencepiece import SentencePieceProcessor

    assert [i.tolist() for i in split(PieceCodec(model), TEXTS)] == SentencePieceProcessor(model_file=model).encode(TEXTS)


def test_dropout_varies_repeats_and_is_lossless(model):
    texts = [*TEXTS, "a▁b ▁", "the cat sat on the mat"] + ["different documents cut the same words differently"] * 20
    codec = PieceCodec(model, 0.3, 1)
    first = split(codec, texts)
    assert [codec.decode(i) for i in first] == texts
    assert all((a == b).all() for a, b in zip(first, split(PieceCodec(model, 0.3, 1), texts), strict=True))
    assert len({i.tobytes() for i in first[-20:]}) > 1
    assert any(len(a) != len(b) for a, b in zip(first, split(PieceCodec(model, 0.3, 2), texts), strict=True))


def test_dropout_draws_anew_at_every_place(model):
    codec = PieceCodec(model, 0.3, 1)
    alone = split(codec, ["differently"] * 300)
    assert len({i.tobytes() for i in alone}) > 8
    (ids,) = split(codec, ["differently " * 300])
    words = b"|".join(codec.bytes[i] for i in ids.tolist()).split(b"| d")
    assert len(set(words)) > 8


def test_shared_merges_equal_merging_every_place(model, monkeypatch):
    texts = [*TEXTS, *["different documents cut the same words differently"] * 20]
    shared = split(PieceCodec(model, 0.1, 1), texts)
    monkeypatch.setattr(PieceCodec, "_departs", lambda self, which, *_: np.ones(len(which), dtype=bool))
    assert [i.tolist() for i in split(PieceCodec(model, 0.1, 1), texts)] == [i.tolist() for i in shared]


def test_merging_side_by_side_equals_one_agenda_per_word(model, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choice("aeinorst🙂") for _ in range(rng.randint(1, 50))) for _ in range(60)) for _ in range(10)] + TEXTS
    together = split(PieceCodec(model, 0.2, 1), texts)
    monkeypatch.setattr(pieces, "LONG_WORD", 0)
    monkeypatch.setattr(pieces, "WIDTHS", ())
    assert [i.tolist() for i in split(PieceCodec(model, 0.2, 1), texts)] == [i.tolist() for i in together]


def test_only_merges_are_drawn(model, monkeypatch):
    drawn, skips = [], PieceCodec._skips
    monkeypatch.setattr(PieceCodec, "_skips", lambda self, key, place, piece: drawn.append(len(piece)) or skips(self, key, place, piece))
    split(PieceCodec(model, 0.3, 1), ["🙂" * 100])
    assert sum(drawn) == 0


def test_memory_of_encoding_is_bounded(model):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(700)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts, "key": range(len(texts))})
    rows = pieces._coded(model, 0.1, 1)
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in rows(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()


def test_encode_pieces(spark, model):
    docs = spark.createDataFrame([*enumerate([*TEXTS, None]), (None, "no id")], "doc_id long, text string").selectExpr("*", "1 as key", "2 as lossless")
    got = encode_pieces(docs, model).collect()
    assert len(got) == len(TEXTS) + 2 and all(r.lossless for r in got)
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_remembered_chunks_change_no_id(monkeypatch):
    from sitepulse.llm import token_files

    encoder = token_files.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "<u2")
    rng = random.Random(1)
    odd = [*"abXY é,.,.#'-12\t\n\x0b\x0c\r\x1c\x1f\x85\xa0\u2028\u3000\u0327\u0301Σσİß…日½", "<|endoftext|>", "'re", " don't, "]
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x250, 0xD7FF)])) for _ in range(30)) + "." for _ in range(5000)]
    plain = [np.array(e.ids, "<u2").tobytes() for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == plain
    monkeypatch.setattr(token_files, "REMEMBERED_CHUNKS", 50)
    assert [encoder.encode([t])[0] for t in texts] == plain


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 7 % 50, TEXTS[i % len(TEXTS)] or None, 1) for i in range(50)] + [(3, "again", 1), (None, "no id", 1)]
    folder = fresh_folder(spark)
    shards = write_token_files(spark.createDataFrame(rows, "doc_id long, text string, shard int"), folder, file, 2)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, {}
    got = read_token_files(shards, folder).orderBy("start").collect()
    texts = {}
    for i, t, _ in rows:
        texts.setdefault(i, set()).add(t)
    assert [r.doc_id for r in got] == sorted(i for i, _, _ in rows if i is not None)
    for r in got:
        assert r.start == start
        start += r.n_tokens
        expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts[r.doc_id]]
        assert (r.n_tokens, r.ids_crc32) in [(len(e), zlib.crc32(np.array(e, "<u4").tobytes())) for e in expected]
    ids, offsets, docs = read_shard(folder, shards.orderBy("shard").first().file)
    assert isinstance(ids, np.memmap) and offsets.dtype == np.uint64 and len(offsets) == len(docs) + 1
    none = fresh_folder(spark)
    assert read_token_files(write_token_files(spark.createDataFrame([], "doc_id long, text string"), none, file, 2), none).count() == 0


@pytest.mark.parametrize("kind", ["spread", "equal", "few"])
def test_tree_finds_what_a_scan_finds(kind):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (10 if kind == "few" else 20 * PAGE, 4))
    if kind == "equal":
        vectors[: 15 * PAGE] = vectors[0]
    ids = rng.permutation(len(vectors))
    tree = build(vectors, ids)
    for i in range(0, len(vectors), 37):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:15]
        assert search(tree, vectors[i], int(ids[i]), 15) == [(scores[j], ids[j]) for j in order]


def test_top_products_over_odd_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-0.001, 1.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    vectors = quantised(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, shard int"))
    got = [tuple(r) for r in top_products(vectors, vectors, 5).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 32768), (1, 2, 3, 32640), (2, 1, 1, 32768), (2, 2, 3, 32640), (3, 1, 1, 32640), (3, 2, 2, 32640)]
    assert top_products(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [x, 1.0]) for i, x in enumerate([1e7, -1e7, 0.5, 9_999_999.75, 0.25, 1e6])]
    found = top_products(*[quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))] * 2, 2)
    whole = {i: (int(x * 256), 256) for i, (x, _) in rows}
    for i, (a, b) in whole.items():
        best = sorted(((-(a * c + b * d), j) for j, (c, d) in whole.items() if j != i))[:2]
        assert [(-r.score, r.vec_id) for r in found.where(f"query_id = {i}").orderBy("rank").collect()] == best
