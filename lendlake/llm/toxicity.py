"""Toxicity scores from a linear classifier over character n-grams.

Features are hashed n-grams of three to five characters that a text holds at
least once, those that mark toxic texts most, each scaled by its naive Bayes log-count ratio between toxic and
other texts; a logistic regression learns the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import blocks, texts_of

BUCKETS = 1 << 18
ORDERS = (3, 4, 5)
# Bounds of what training gathers: labelled rows, and features among all buckets.
TRAINING_ROWS = 12_000
FEATURES = 6_000
WINDOW = 1 << 20


def ngram_buckets(text: str):
    """Hash buckets of all n-grams of the lower-cased text, in arrays; white
    space is added at both ends, so every text has some."""
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes) - 2, WINDOW):
        part = codes[start:start + WINDOW + ORDERS[-1] - 1]
        mixed = part
        for order in range(2, ORDERS[-1] + 1):
            mixed = mixed[:-1] * np.uint32(0x01000193) + part[order - 1:]
            if order in ORDERS and len(mixed):
                spread = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1)
                yield (spread >> np.uint32(14)).astype(np.int64)


def held_out(doc_id: str, folds: int = 5) -> Column:
    """True for the ids kept out of training; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``y`` of at most ``rows`` labelled documents outside the held-out
    fold, chosen by a hash of their ids."""
    chosen = (labels.where(~held_out("doc_id") & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")


def _count_buckets(batches):
    """Texts of each label that hold each bucket; bucket -1 counts the texts."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for block in blocks(batches):
        for text, y in zip(texts_of(block), block.column("y").to_pylist()):
            counts[y, np.unique(np.concatenate(list(ngram_buckets(text))))] += 1
            counts[y, -1] += 1
    found = np.nonzero(counts.sum(axis=0))[0]
    for part in np.array_split(found, len(found) // 50_000 + 1):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(part == BUCKETS, -1, part)), pa.array(counts[0, part]),
             pa.array(counts[1, part])], names=["bucket", "clean", "toxic"])


def logistic_regression(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray,
                        rounds: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept for binary rows (arrays of feature numbers) whose
    features are multiplied by ``scale``; full gradients with Adam steps."""
    columns = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    w, b = np.ones(len(scale)) * 0.1, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        z = np.bincount(owner, (w * scale)[columns], len(rows)) + b
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        grad = np.append(np.bincount(columns, error[owner], len(w)) * scale + penalty * w, error.sum())
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
        move = 0.03 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return w * scale, b


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weight of every n-gram bucket and the intercept.

    Without any labelled row of one of the classes nothing can be learnt: all
    weights are zero and the intercept follows the labels seen.
    """
    sample = training_texts(docs, labels, label, rows)
    counts = (sample.mapInArrow(_count_buckets, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = counts.where("bucket = -1").first()
    weights = np.zeros(BUCKETS, np.float32)
    if total is None or not total.clean or not total.toxic:
        return weights, 0.0 if total is None else (4.0 if total.toxic else -4.0)
    share = (F.col("clean") + F.col("toxic")) / (total.clean + total.toxic)
    gap = F.col("toxic") / total.toxic - F.col("clean") / total.clean
    chosen = (counts.where("bucket >= 0 and clean + toxic >= 3")
              .orderBy(F.desc(gap / F.sqrt(share * (1.0001 - share))), "bucket")
              .limit(FEATURES).toPandas())
    ratio = np.log((chosen.toxic + 1) / (total.toxic + 2)) - np.log((chosen.clean + 1) / (total.clean + 2))
    number = np.full(BUCKETS, -1, np.int32)
    number[chosen.bucket] = np.arange(len(chosen))

    def features(batches):
        for block in blocks(batches):
            rows = [np.unique(np.concatenate([number[b] for b in ngram_buckets(t)])) for t in texts_of(block)]
            yield pa.RecordBatch.from_arrays([pa.array([r[r >= 0] for r in rows], pa.list_(pa.int32())),
                                              block.column("y")], names=["found", "y"])

    table = sample.mapInArrow(features, "found array<int>, y int").toArrow()
    rows_found = [np.asarray(r.values) for r in table["found"]]
    w, intercept = logistic_regression(rows_found, ratio.to_numpy(), table["y"].to_numpy())
    weights[chosen.bucket] = w
    return weights, float(intercept)


def toxicity_score(model: tuple[np.ndarray, float]):
    """Column function: score (0 to 1) of a whole text; NULL scores as an empty text."""
    weights, intercept = model

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = []
        for block in blocks([pa.RecordBatch.from_arrays([column], names=["text"])]):
            for text in texts_of(block):
                hits = np.unique(np.concatenate([b[weights[b] != 0] for b in ngram_buckets(text)]))
                z = float(weights[hits].sum(dtype=np.float64)) + intercept
                out.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))))
        return pa.array(out, pa.float64())

    return score
