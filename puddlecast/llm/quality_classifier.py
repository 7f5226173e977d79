"""Document quality from random-indexing word vectors and a small network.

1. Word vectors.  Each word hashes to one of ``ROWS`` rows, and each row has a
   sparse random index vector.  A row's word vector is the sum of the index
   vectors of all its neighbours in the whole corpus.  Every task sums its own
   texts; the sums, of fixed size, are added up by block.
2. A document is the mean of its words' vectors.
3. A two-layer network is fitted to a bounded sample of labelled documents.
   A part of the sample is set aside to find the temperature that makes the
   scores calibrated probabilities.
4. All documents are scored where they are; only the vectors and the network,
   about a megabyte, are sent to the tasks.

Words are runs of letters and digits, or of other signs, with their case kept.
A word that repeats the one before it counts as a word of its own, so that
stuttering text has a vector too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import SPACE, span_hashes, text_slices

ROW_BITS = 13
ROWS = 1 << ROW_BITS
DIMENSIONS = 32
MARKS = 2
BLOCK_ROWS = 512
HIDDEN = 16

_random = np.random.default_rng(11)
_MARK_AT = _random.integers(0, DIMENSIONS, (ROWS, MARKS))
_MARK_SIGN = _random.choice([-1.0, 1.0], (ROWS, MARKS))
_ECHO = 0

_KIND = np.full(256, 2, np.uint8)
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[SPACE] = 0


def word_rows(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every word in a slice, and each text's first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _KIND[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = edge[0] = edge[-1] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    cuts = np.flatnonzero(edge)
    words = kind[cuts[:-1]] > 0
    starts, ends = cuts[:-1][words], cuts[1:][words]
    hashes = span_hashes(data, starts, ends)
    rows = (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64)
    rows[1:][hashes[1:] == hashes[:-1]] = _ECHO
    return rows, np.searchsorted(starts, offsets)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(ROWS * DIMENSIONS)
    for batch in batches:
        for _, _, offsets, data in text_slices(batch.column(0)):
            rows, first = word_rows(offsets, data)
            joined = np.ones(max(len(rows) - 1, 0), bool)
            inner = first[(first > 0) & (first < len(rows))]
            joined[inner - 1] = False
            left, right = rows[:-1][joined], rows[1:][joined]
            for word, near in ((left, right), (right, left)):
                for mark in range(MARKS):
                    total += np.bincount(word * DIMENSIONS + _MARK_AT[near, mark], _MARK_SIGN[near, mark],
                                         ROWS * DIMENSIONS)
    blocks = total.astype(np.float32).reshape(-1, BLOCK_ROWS * DIMENSIONS)
    used = np.flatnonzero(blocks.any(axis=1))
    yield _block_batch(used, blocks[used])


def _block_batch(numbers: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()),
                                       pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "sums"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[number] = sums.get(number, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
    if sums:
        yield _block_batch(np.array(list(sums)), np.array(list(sums.values()), np.float32))


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors from the neighbours of every word in a one-column table of texts."""
    schema = "block int, sums binary"
    parts = (texts.mapInArrow(_neighbours, schema).repartition(ROWS // BLOCK_ROWS, "block")
             .mapInArrow(_add_blocks, schema))
    vectors = np.zeros((ROWS // BLOCK_ROWS, BLOCK_ROWS * DIMENSIONS), np.float32)
    for row in parts.collect():
        vectors[row["block"]] = np.frombuffer(row["sums"], np.float32)
    vectors = vectors.reshape(ROWS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pooled(column: pa.Array, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for row, last, offsets, data in text_slices(column, 1 << 19):
        rows, first = word_rows(offsets, data)
        counts = np.diff(first)
        means = np.zeros((last - row, DIMENSIONS), np.float32)
        full = counts > 0
        if full.any():
            means[full] = np.add.reduceat(vectors[rows], first[:-1][full]) / counts[full, None]
        yield row, last, means, full


@dataclass
class Network:
    """A fitted two-layer network with its input scale and temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray, full: np.ndarray) -> np.ndarray:
        inputs = np.where(full[:, None], (pooled - self.mean) / self.scale, 0)
        first, shift, second, last = self.weights
        return np.tanh(inputs @ first + shift) @ second + last[0]

    def scores(self, pooled: np.ndarray, full: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(pooled, full) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(pooled: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02,
                decay: float = 1e-4) -> Network:
    """Fit by Adam on four fifths of the rows and calibrate on the rest.

    Without both labels among the rows there is nothing to tell apart; every
    document then scores the share of good labels (one half without any row).
    """
    random = np.random.default_rng(5)
    weights = [random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    held = np.arange(len(labels)) % 5 == 4
    if len(np.unique(labels[~held])) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        flat = [np.zeros_like(w) for w in weights[:3]] + [np.array([np.log(share / (1 - share))])]
        return Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), flat, 1.0)
    network = Network(pooled[~held].mean(axis=0), pooled[~held].std(axis=0) + 1e-6, weights, 1.0)
    x, y = (pooled[~held] - network.mean) / network.scale, labels[~held]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ weights[0] + weights[1])
        wrong = (_sigmoid(hidden @ weights[2] + weights[3][0]) - y) / len(y)
        back = wrong[:, None] * weights[2] * (1 - hidden**2)
        gradients = [x.T @ back, back.sum(axis=0), hidden.T @ wrong, np.array([wrong.sum()])]
        for w, g, m in zip(weights, gradients, moments):
            g = g + decay * w
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g**2
            w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        logits, truth = network.logits(pooled[held], np.ones(held.sum(), bool)), labels[held]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
        network.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return network


def _pool(batches: Iterator[pa.RecordBatch], vectors) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, means, full in _pooled(batch.column(1), vectors.value):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, last - row), pa.array([m.tobytes() for m in means], pa.binary()),
                 pa.array(full)], ["doc_id", "pooled", "full"])


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    vectors, network = model.value
    for batch in batches:
        for row, last, means, full in _pooled(batch.column(1), vectors):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, last - row), pa.array(network.scores(means, full), pa.float64())],
                ["doc_id", "score"])


def in_fold(doc_id: Column, fold: int, folds: int) -> Column:
    """Whether an id belongs to a fold, by the checksum of its text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
          most_labels: int) -> tuple[np.ndarray, Network]:
    """Word vectors of all texts, and the network fitted to at most about ``most_labels`` of the labels."""
    vectors = word_vectors(docs.select(docs[text_col].alias("text")))
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].alias("label")).dropna()
    share = min(1.0, most_labels / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    drawn = stored(drawn.dropDuplicates(["doc_id"]), "drawn-labels")
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    spark = docs.sparkSession
    pooled = (texts.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi")
              .mapInArrow(partial(_pool, vectors=spark.sparkContext.broadcast(vectors)),
                          f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, pooled binary, full boolean")
              .where("full").join(drawn, "doc_id").select("doc_id", "pooled", "label").collect())
    pooled.sort(key=lambda row: (row["doc_id"], row["pooled"]))
    inputs = np.array([np.frombuffer(row["pooled"], np.float32) for row in pooled], float).reshape(-1, DIMENSIONS)
    return vectors, fit_network(inputs, np.array([float(row["label"] > 0) for row in pooled]))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", most_labels: int = 20_000) -> DataFrame:
    """Score every document from 0 to 1: how likely label 1 is.

    Returns ``doc_id`` and ``score`` for each row of ``docs``.  ``labels`` are
    the rows to learn from; rows with a null id or label teach nothing, and of
    repeated ids one row counts.  If there are more than ``most_labels``, about
    that many are drawn by id.  Null and empty texts get the score of an average
    document.  Null and repeated ids are scored row by row.  An empty table
    gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, id_col, text_col, label_col, most_labels))
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return texts.mapInArrow(partial(_score, model=model),
                            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
