"""Quality classifier: a linear support vector machine over Naive Bayes scaled n-gram indicators.

Every text becomes a set of hashed n-grams: byte pairs, n-grams of its shape
(runs of capitals, small letters, digits, and punctuation as it is) and which of
four consecutive words are equal. These families did best in cross-validation on
labelled texts. Class log-count ratios over all labelled texts scale the
indicators; dual coordinate descent then fits a hinge-loss model on a bounded
labelled sample, and a logistic curve turns its margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import textarrays as ta
from sitepulse.session import bounded_broadcast

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
# Labelled texts the linear model is fitted on at most; the class counts cover all labelled texts.
FIT_TEXTS = 8_000
# Labelled ids are broadcast up to this many rows (16 bytes each) and joined by a shuffle beyond it.
LABEL_ROWS = 2_000_000

# A byte's shape: capital, small letter (or part of a non-ASCII character), digit, white space, or itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = ord("A"), ord("a"), ord("a"), ord("0")
_SHAPE[9:14] = ord(" ")
_NOT_SPACE = _SHAPE != ord(" ")


class Model(NamedTuple):
    """Weight of each hashed n-gram, bias, and the logistic curve's slope and offset."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _hashed(data: np.ndarray, n: int, kind: int) -> np.ndarray:
    """The feature of every n-gram of bytes."""
    if len(data) < n:
        return np.zeros(0, np.uint16)
    code = np.full(len(data) - n + 1, kind, dtype=np.uint64)
    for i in range(n):
        code = (code << np.uint64(8)) | data[i : len(data) - n + 1 + i]
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint16)


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The ascending distinct features of each text."""
    data, offsets = ta.text_buffer(column)
    for first, end, part, bounds in ta.blocks(data, offsets):
        letters = _hashed(part, 2, 1)
        shape = _SHAPE[part]
        new = np.ones(len(shape), dtype=bool)
        new[1:] = shape[1:] != shape[:-1]
        runs, run_bounds = shape[new], np.concatenate([[0], np.cumsum(new)])[bounds]
        shapes = [_hashed(runs, n, 10 + n) for n in (2, 4, 6)]
        starts, ends = ta.word_spans(part, bounds, _NOT_SPACE)
        words = ta.span_hashes(part, starts, ends)
        word_bounds = np.searchsorted(starts, bounds)
        places = max(0, len(words) - 3)
        equal = np.zeros(places, dtype=np.uint16)  # one bit for each pair among the four words from a place on
        for bit, (i, j) in enumerate(combinations(range(4), 2)):
            equal |= (words[i : i + places] == words[j : j + places]).astype(np.uint16) << np.uint16(bit)
        for i in range(end - first):
            seen = np.zeros(FEATURES, dtype=bool)
            seen[letters[bounds[i] : max(bounds[i], bounds[i + 1] - 1)]] = True
            for n, grams in zip((2, 4, 6), shapes, strict=True):
                seen[grams[run_bounds[i] : max(run_bounds[i], run_bounds[i + 1] - n + 1)]] = True
            a, b = word_bounds[i], word_bounds[i + 1]
            seen[equal[a : max(a, b - 3)]] = True
            yield np.flatnonzero(seen)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
    for batch in batches:
        for label, found in zip(batch.column("label").to_pylist(), text_features(batch.column("text")), strict=True):
            counts[label][found] += 1
            texts[label] += 1
    if texts.any():
        ids = np.append(np.arange(FEATURES), -1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.append(counts[0], texts[0])), pa.array(np.append(counts[1], texts[1]))], ["feature", "low", "high"])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [f.astype(np.uint16).tobytes() for f in text_features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "features"])


def log_count_ratios(low: np.ndarray, high: np.ndarray, texts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each feature is in high-quality texts, as a log ratio of text shares."""
    return np.log((high + smoothing) / (texts[1] + 2 * smoothing)) - np.log((low + smoothing) / (texts[0] + 2 * smoothing))


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: np.ndarray, rounds: int = 12, seed: int = 0) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 / 2 + sum(cost * hinge) over rows scaled to unit length; labels are -1 or 1."""
    w, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    norms = np.array([np.sqrt((scale[r] ** 2).sum()) or 1.0 for r in rows])
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            x = scale[rows[i]] / norms[i]
            gradient = labels[i] * (w[rows[i]] @ x + bias) - 1
            changed = min(max(alpha[i] - gradient / 2, 0.0), cost[i])  # |x|^2 + 1 for the bias
            step = (changed - alpha[i]) * labels[i]
            if step:
                w[rows[i]] += step * x
                bias += step
                alpha[i] = changed
    return w * scale, bias


def _margins(rows: list[np.ndarray], scale: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return np.array([weights[r].sum() / (np.sqrt((scale[r] ** 2).sum()) or 1.0) + bias for r in rows])


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, slightly drawn towards slope 1."""
    x, y, p = np.column_stack([margins, np.ones(len(margins))]), (labels > 0).astype(float), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
        pull = np.array([0.01, 0.01])
        p = p - np.linalg.solve((x.T * (chance * (1 - chance))) @ x + np.diag(pull), x.T @ (chance - y) + pull * (p - [1.0, 0.0]))
    return float(max(p[0], 1e-3)), float(p[1])


def train(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> tuple[Model, np.ndarray]:
    """Fit the classifier on documents that `labels` (doc_id, label 0 or 1) marks.

    Returns the model and the n-gram scale. Null ids and labels are left out. If
    either class is missing the model scores every text by the share of label 1.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    texts = docs.select("doc_id", "text")
    counted = texts.join(bounded_broadcast(labels, LABEL_ROWS), "doc_id").select("label", "text").mapInArrow(_class_counts, "feature long, low long, high long")
    table = counted.groupBy("feature").agg(F.sum("low").alias("low"), F.sum("high").alias("high")).toPandas().sort_values("feature")
    if not len(table):
        return Model(np.zeros(FEATURES), 0.0, 1.0, 0.0), np.ones(FEATURES)
    low, high = table["low"].to_numpy(), table["high"].to_numpy()
    number = np.array([low[0], high[0]], dtype=float)
    scale = log_count_ratios(low[1:], high[1:], number)
    if not number.all():
        return Model(np.zeros(FEATURES), 0.0, 1.0, float(np.log((number[1] + 0.5) / (number[0] + 0.5)))), scale
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_texts)
    fitted = texts.join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(_sampled, "label int, features binary").toPandas()
    fitted = fitted.sort_values(["label", "features"], kind="stable").sample(frac=1, random_state=0)
    rows = [np.frombuffer(f, np.uint16) for f in fitted["features"]]
    marks = np.where(fitted["label"].to_numpy() == 1, 1.0, -1.0)
    cost = np.where(marks > 0, len(marks) / (2 * max(1, (marks > 0).sum())), len(marks) / (2 * max(1, (marks < 0).sum())))
    held = len(rows) // 4
    weights, bias = dual_coordinate_descent(rows[held:], marks[held:], scale, cost[held:])
    slope, offset = _logistic(_margins(rows[:held], scale, weights, bias), marks[:held]) if held else (1.0, 0.0)
    return Model(weights, bias, slope, offset), scale


def _scored(batches: Iterator[pa.RecordBatch], model: Model, scale: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins = _margins(list(text_features(batch.column("text"))), scale, model.weights, model.bias)
        scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])


def score_quality(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> DataFrame:
    """Score every whole text from 0 to 1; higher means that label 1 is likelier.

    `docs` needs doc_id and text; `labels` has doc_id and label. Returns all
    columns of `docs` and score (a column of that name is replaced). Only the
    text is an input of the score. Null and empty texts get the score of a text
    without n-grams; repeated rows score alike; an empty table gives an empty
    result.
    """
    model, scale = train(docs, labels, fit_texts)
    rows = docs.drop("score")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(partial(_scored, model=model, scale=scale), f"{kinds}, score double")
