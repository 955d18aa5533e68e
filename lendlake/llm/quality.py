"""Quality scores of texts from random-indexing word vectors and a small network.

Every word has a fixed random index vector; a word's own vector is the sum of the
index vectors of its neighbours over all texts.  A text is the mean and the
spread of its words' vectors; a two-layer network with a calibrated temperature
turns them into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import blocks, summed_matrix, texts_of
from lendlake.llm.runs import bucket, runs_of, symbol_kinds
from lendlake.llm.toxicity import training_texts

WORD_BITS = 13
WIDTH = 32
MARKS = 4
HIDDEN = 24
# Labelled texts that the network learns from, at most.
TRAINING_ROWS = 12_000
KINDS = symbol_kinds()


class Network(NamedTuple):
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket and text number of every run of letters, digits or punctuation."""
    runs = runs_of(texts, KINDS, lower=False)
    return bucket(runs.hashes, WORD_BITS), runs.owner


def index_marks(seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the ``MARKS`` non-zero entries of each index vector."""
    rng = np.random.default_rng(seed)
    places = np.argsort(rng.random((1 << WORD_BITS, WIDTH)), axis=1)[:, :MARKS]
    return places, rng.choice([-1.0, 1.0], places.shape)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vector of every word bucket, from the neighbours of all its occurrences."""
    places, signs = index_marks()

    def neighbours(batches):
        size = (1 << WORD_BITS) * WIDTH
        total = np.zeros(size)
        for block in blocks(batches):
            words, owner = words_of(texts_of(block))
            same = owner[1:] == owner[:-1]
            left, right = words[:-1][same], words[1:][same]
            for word, other in ((left, right), (right, left)):
                for k in range(MARKS):
                    total += np.bincount(word * WIDTH + places[other, k], signs[other, k], size)
        return total.reshape(-1, WIDTH)

    found = summed_matrix(docs.select("text"), 1 << WORD_BITS, WIDTH, neighbours)
    found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    found -= found.mean(axis=0)
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the words' vectors, and the logarithm of the
    number of words, for every text; zeros for a text without words."""
    words, owner = words_of(texts)
    count = np.bincount(owner, minlength=len(texts)).astype(np.float64)
    columns = np.ascontiguousarray(vectors.T)
    sums, squares = (np.stack([np.bincount(owner, c[words], len(texts)) for c in m], axis=1)
                     for m in (columns, columns ** 2))
    mean = sums / np.maximum(count, 1)[:, None]
    spread = np.sqrt(np.maximum(squares / np.maximum(count, 1)[:, None] - mean ** 2, 0))
    return np.concatenate([mean, spread, np.log1p(count)[:, None]], axis=1)


def _hidden(x, w1, b1):
    return np.tanh(x @ w1 + b1)


def fit_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, steps: int = 1500) -> Network:
    """Adam over random batches of four fifths of the rows; the temperature is the one
    that fits the other fifth best."""
    rng = np.random.default_rng(9)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z, kept = (x - center) / scale, rng.random(len(x)) < 0.8
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    p = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
         np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
    first, second = [np.zeros_like(v) for v in p], [np.zeros_like(v) for v in p]
    rows = np.flatnonzero(kept) if kept.any() else np.arange(len(x))
    for step in range(1, steps + 1):
        part = rng.choice(rows, 256)
        h = _hidden(z[part], p[0], p[1])
        error = (1 / (1 + np.exp(-(h @ p[2] + p[3]))) - y[part]) / len(part)
        back = np.outer(error, p[2]) * (1 - h ** 2)
        for k, g in enumerate((z[part].T @ back + 1e-4 * p[0], back.sum(0), h.T @ error, error.sum(keepdims=True))):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g ** 2
            p[k] = p[k] - 0.01 * (1 - step / (steps + 1)) * first[k] / (np.sqrt(second[k]) + 1e-8)
    test = ~kept if (~kept).any() else kept
    logits, truth = _hidden(z[test], p[0], p[1]) @ p[2] + p[3], y[test]
    grid = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean() for t in grid]
    return Network(vectors, center, scale, p[0], p[1], p[2], float(p[3][0]), float(grid[int(np.argmin(loss))]))


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Network:
    """Word vectors of all of ``docs`` and a network fitted on at most ``rows`` labelled
    texts outside the held-out fold.  Without any, every text scores one half."""
    vectors = word_vectors(docs)

    def pool(batches):
        for block in blocks(batches):
            yield pa.RecordBatch.from_pydict({"x": pa.array(list(pooled(texts_of(block), vectors))),
                                              "y": block.column("y")})

    table = training_texts(docs, labels, label, rows).mapInArrow(pool, "x array<double>, y int").toArrow()
    if not table.num_rows:
        width = 2 * WIDTH + 1
        return Network(vectors, np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN),
                       np.zeros(HIDDEN), 0.0, 1.0)
    order = np.lexsort(np.stack(table["x"].to_numpy()).T)
    return fit_network(np.stack(table["x"].to_numpy())[order], table["y"].to_numpy()[order].astype(float), vectors)


def quality_score(model: Network):
    """Column function: score (0 to 1) of a whole text; NULL scores as an empty text."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for block in blocks([pa.RecordBatch.from_arrays([column], names=["text"])]):
            x = (pooled(texts_of(block), model.vectors) - model.center) / model.scale
            logits = (_hidden(x, model.w1, model.b1) @ model.w2 + model.b2) / model.temperature
            out.append(1 / (1 + np.exp(-np.clip(logits, -30, 30))))
        return pa.array(np.concatenate(out), pa.float64())

    return score
