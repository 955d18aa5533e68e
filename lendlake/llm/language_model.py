"""Log-probabilities of texts under a maximum-entropy word model.

A word's probability is factored: a softmax over word classes (the commonest
word endings), whose features are the previous word, the one before it and both
together; then choices between halves of the class, down to a few words, whose
features are the previous word and the previous two; then the word's share of those
few.  Features are hashed into weight rows.  The number of choices grows with the
vocabulary and the rows behind them with the text, up to ``LEVELS`` and
``MOST_WEIGHT_BITS``, as every task holds all weights.  Every training document is
learnt from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import blocks, checkpointed, summed_matrix, texts_of
from lendlake.llm.runs import bucket, runs_of, word_kinds

CLASSES = 32
FEATURE_BITS = 13
ROUNDS = 1
RATE = 0.3
STEP_TOKENS = 16_384
# Choices within a class at most, and weight rows behind them (4 bytes each).
LEVELS = 8
WEIGHT_BITS, MOST_WEIGHT_BITS = 16, 21
TOKENS_PER_WEIGHT = 16
# How strongly the weights of choices are held at zero.
CAUTION = 2.0
# Tasks that learn from fewer tokens than this are joined.
TASK_TOKENS = 1 << 19
# Counted words that tasks merge before they hand them on.
MERGED_TOKENS = 4_000_000
# The most frequent words, 16 bytes each, go to all tasks; the rest is joined.
HEAD_WORDS = 1 << 18
END = np.uint64(0xE2D)
KINDS = word_kinds()


class Tokens(NamedTuple):
    """Words and one end per text, in order."""

    hashes: np.ndarray
    endings: np.ndarray
    sizes: np.ndarray


class Choices(NamedTuple):
    """Log-odds of the second half at every choice within every class, and the
    weights that a context adds to them."""

    levels: int
    odds: np.ndarray
    weights: np.ndarray


class Model(NamedTuple):
    class_of: np.ndarray
    weights: np.ndarray
    choices: Choices


def tokens_of(texts: list[str]) -> Tokens:
    runs = runs_of(texts, KINDS, lower=True)
    sizes = np.bincount(runs.owner, minlength=len(texts))
    ends = np.cumsum(sizes)
    return Tokens(np.insert(runs.hashes, ends, END), np.insert(runs.endings, ends, 0), sizes + 1)


def contexts(hashes: np.ndarray) -> np.ndarray:
    """For every token the one before it, the one before that, and both together.
    An end stands before each text."""
    last = np.append(END, hashes[:-1])
    skip = np.where(last == END, END, np.append(END, last[:-1]))
    return np.stack([last, skip, last * np.uint64(31) + skip])


def features(before: np.ndarray) -> np.ndarray:
    """Three weight rows of the class softmax for every token."""
    return np.stack([bucket(c, FEATURE_BITS, k + 1) for k, c in enumerate(before)])


def class_shares(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probability of each class; the last weight row always counts."""
    z = weights.take(rows[0], axis=0)
    z += weights.take(rows[1], axis=0)
    z += weights.take(rows[2], axis=0)
    z += weights[-1]
    np.exp(np.clip(z, -60, 60, out=z), out=z)
    z /= (z @ np.ones(z.shape[1], np.float32))[:, None]
    return z


def paths(hashes: np.ndarray) -> np.ndarray:
    """The halves that lead to each word: its hash's first ``LEVELS`` bits."""
    return (hashes >> np.uint64(64 - LEVELS)).astype(np.int64)


def choice_odds(masses: np.ndarray) -> np.ndarray:
    """Log-odds of the second half at every choice, from the ``masses`` (class, path)."""
    classes, leaves = masses.shape
    odds, below = np.zeros((classes, leaves), np.float32), masses
    while below.shape[1] > 1:
        first, second = below[:, ::2], below[:, 1::2]
        size = first.shape[1]
        odds[:, size:2 * size] = np.log(second / first)
        below = first + second
    return odds.ravel()


def choices_of(choices: Choices, path: np.ndarray, classes: np.ndarray,
               before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every choice on the way to every token: the log-odds of the second half
    in its context, whether the word is there, and the two weight rows used."""
    levels, odds, weights = choices
    path = path >> (LEVELS - levels)
    level = np.arange(levels)[:, None]
    node = classes.astype(np.int64) << levels | 1 << level | path >> (levels - level)
    mixed = (node + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    bits = len(weights).bit_length() - 1
    rows = np.stack([bucket(before[0] ^ mixed, bits, 4), bucket(before[2] ^ mixed, bits, 5)])
    z = odds.take(node) + weights.take(rows[0]) + weights.take(rows[1])
    return z, (path >> (levels - 1 - level) & 1).astype(bool), rows


def choice_logs(choices: Choices, path: np.ndarray, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Log10 probability of every token's path within its class."""
    z, second, _ = choices_of(choices, path, classes, before)
    odds_against = np.exp(np.where(second, -z, z))
    return -np.log10(np.prod(1 + odds_against, axis=0, dtype=np.float64))


def learn_choices(choices: Choices, curvature: np.ndarray, path: np.ndarray, classes: np.ndarray,
                  before: np.ndarray) -> None:
    """One gradient step on the weights, each scaled by the ``curvature`` it has met so far."""
    z, second, rows = choices_of(choices, path, classes, before)
    chance = 1 / (1 + np.exp(-z))
    error, bend = second - chance, (chance * (1 - chance)).ravel()
    for r in rows:
        np.add.at(curvature, r.ravel(), bend)
    for r in rows:
        np.add.at(choices.weights, r.ravel(), (error / (len(rows) * curvature.take(r))).ravel())


def word_counts(docs: DataFrame) -> DataFrame:
    """``token``, ``ending``, ``n`` of every distinct token of ``docs``."""
    def count(batches):
        kept, size = [], 0
        for block in blocks(batches):
            tokens = tokens_of(texts_of(block))
            kept.append(_merged(tokens.hashes, tokens.endings, np.ones(len(tokens.hashes), np.int64)))
            size += len(kept[-1][0])
            if size > MERGED_TOKENS:
                kept = [_merged(*map(np.concatenate, zip(*kept)))]
                size = len(kept[0][0])
                if size > MERGED_TOKENS // 2:
                    yield from _counted(kept[0])
                    kept, size = [], 0
        if kept:
            yield from _counted(_merged(*map(np.concatenate, zip(*kept))))

    return (docs.select("text").mapInArrow(count, "token long, ending int, n long")
            .groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _merged(hashes, endings, counts):
    order = np.argsort(hashes)
    hashes, endings = hashes[order], endings[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[first], endings[first], np.add.reduceat(counts[order], first)


def _counted(merged):
    token, ending, n = merged
    table = pa.table({"token": token.view(np.int64), "ending": ending.astype(np.int32), "n": n})
    return table.to_batches(max_chunksize=100_000)


def train_model(docs: DataFrame, class_of: np.ndarray, totals: np.ndarray, choices: Choices,
                rounds: int = ROUNDS) -> Model:
    """Weights of classes and of choices within them after ``rounds`` passes over all of ``docs``.

    In a pass every task takes gradient steps from the same weights over its own
    texts.  Then each row of class weights moves by the mean of the tasks' moves,
    weighted by how often they used it, and each weight of a choice as if one task
    had met all the tasks' errors.
    """
    rows, width = (1 << FEATURE_BITS) + 1, CLASSES + 1
    weights = np.zeros((rows, CLASSES), np.float32)
    weights[-1] = np.log((totals + 1) / (totals.sum() + CLASSES))
    size = len(choices.weights)
    all_rows = rows - (-2 * size // width)

    def moves(batches, start, within, rate):
        own, speed, used = start.copy(), np.full(rows, 1e-2), np.zeros(rows)
        within = within._replace(weights=within.weights.copy())
        begun, curvature = within.weights.copy(), np.full(size, CAUTION, np.float32)
        for block in blocks(batches):
            tokens = tokens_of(texts_of(block))
            before, path, wanted = contexts(tokens.hashes), paths(tokens.hashes), class_of[tokens.endings]
            found = features(before)
            for k in range(0, len(wanted), STEP_TOKENS):
                at = slice(k, k + STEP_TOKENS)
                part, y = found[:, at], wanted[at]
                error = class_shares(own, part)
                error[np.arange(len(y)), y] -= 1
                slope = np.stack([sum(np.bincount(f, e, rows) for f in part)
                                  for e in np.ascontiguousarray(error.T)])
                n = sum(np.bincount(f, minlength=rows) for f in part)
                used += n
                slope /= np.sqrt(np.maximum(n, 1))
                speed += (slope ** 2).mean(axis=0)
                own -= (rate * slope / np.sqrt(speed)).T.astype(np.float32)
                learn_choices(within, curvature, path[at], y, before[:, at])
        # Both kinds of weights travel as one matrix.
        sums = np.zeros((all_rows, width), np.float32)
        sums[:rows] = np.concatenate([(own - start) * used[:, None], used[:, None]], axis=1)
        sums[rows:].reshape(-1)[:2 * size] = np.concatenate(
            [(within.weights - begun) * curvature, curvature - np.float32(CAUTION)])
        return sums

    for k in range(rounds):
        total = summed_matrix(docs.select("text"), all_rows, width,
                              lambda b, start=weights, within=choices, rate=RATE / (k + 1):
                              moves(b, start, within, rate))
        move, bend = total[rows:].reshape(-1)[:2 * size].reshape(2, size)
        total = total[:rows]
        weights = (weights + total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)
        choices = choices._replace(weights=(choices.weights + move / (bend + CAUTION)).astype(np.float32))
    return Model(class_of, weights, choices)


def score_texts(docs: DataFrame, training: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that ``training``
    holds), ``train_tokens``, ``base_score`` (sum of the tokens' log10 frequencies with one
    added to every count) and ``score`` (log10 probability of the whole text).

    Tokens are the white-space separated words, A-Z in lower case, and one end.
    A NULL or empty text is an end alone.  Repeated rows and NULL ids are kept,
    other columns ignored; without training text all words are equally unknown.
    """
    counts = checkpointed(word_counts(training))
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("token").alias("words")).toPandas()
    common = endings[endings.ending > 0].sort_values(["n", "ending"], ascending=False).ending[:CLASSES - 2]
    class_of = np.ones(1 << 16, np.uint8)
    class_of[0] = 0
    class_of[common] = np.arange(2, 2 + len(common))
    totals, words = (np.bincount(class_of[endings.ending], endings[c], CLASSES) for c in ("n", "words"))
    train_tokens, vocabulary = int(totals.sum()), int(words.sum())

    levels = min(max(vocabulary // 128, 1).bit_length() - 1, LEVELS)
    names = F.array(*[F.lit(int(c)) for c in common]).cast("array<int>")
    kind = F.when(F.col("ending") == 0, 0).otherwise(F.array_position(names, F.col("ending")) + 1)
    leaves = (counts.groupBy(kind.alias("kind"), F.shiftrightunsigned("token", 64 - levels).alias("leaf")
                             if levels else F.lit(0).alias("leaf"))
              .agg(F.sum(F.col("n") + 1).alias("mass")).toPandas())
    masses = np.ones((CLASSES, 1 << levels))
    masses[leaves.kind, leaves.leaf] += leaves.mass
    bits = min(max((train_tokens // TOKENS_PER_WEIGHT).bit_length() - 1, WEIGHT_BITS), MOST_WEIGHT_BITS)
    choices = Choices(levels, choice_odds(masses), np.zeros(1 << bits, np.float32))
    model = train_model(training.coalesce(max(8, train_tokens // TASK_TOKENS)), class_of, totals, choices, rounds)
    share = np.log10(masses)

    step = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    within = [r.step for r, n in zip(sizes, np.cumsum([r["count"] for r in sizes])) if n <= HEAD_WORDS]
    least = min(within, default=1 << 30)
    head = counts.where(step >= least).select("token", "n").toPandas()
    order = np.argsort(head.token.to_numpy())
    head_tokens, head_logs = head.token.to_numpy()[order], np.log10(head.n.to_numpy()[order] + 1)

    def score(batches):
        for block in blocks(batches):
            hashes, ends, sizes = tokens_of(texts_of(block))
            before, path, classes = contexts(hashes), paths(hashes), class_of[ends]
            rows, logs = features(before), np.empty(len(hashes))
            for k in range(0, len(hashes), STEP_TOKENS):
                at = slice(k, k + STEP_TOKENS)
                shares = class_shares(model.weights, rows[:, at])[np.arange(len(classes[at])), classes[at]]
                logs[at] = np.log10(shares) + choice_logs(model.choices, path[at], classes[at], before[:, at])
            logs -= share[classes, path >> (LEVELS - levels)]
            tokens = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(head_tokens, tokens), max(len(head_tokens) - 1, 0))
            known = head_tokens[at] == tokens if len(head_tokens) else np.zeros(len(tokens), bool)
            counted = np.where(known, head_logs[at], 0) if len(head_tokens) else np.zeros(len(tokens))
            first = np.cumsum(sizes) - sizes
            rare = np.append(0, np.cumsum(np.add.reduceat((~known).astype(np.int64), first)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "n_tokens": sizes.astype(np.int64),
                "head_known": np.add.reduceat(known.astype(np.int64), first),
                "head_logs": np.add.reduceat(counted, first),
                "class_score": np.add.reduceat(logs, first),
                "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~known]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = checkpointed(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, head_known long, head_logs double, class_score double, "
        "rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("token"))
            .join(counts.where(step < least).select("token", "n"), "token")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.col("head_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary + 1))).alias("base_score"),
        (logs + F.col("class_score")).alias("score"))
