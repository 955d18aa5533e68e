"""Language of texts, also of mixed ones.

The script of a word narrows the languages that it may be in, and the n-grams of
its characters score these.  A Viterbi pass over all words of a text finds the best
sequence of languages when every switch costs a penalty; runs of one language are
the text's spans.
"""

from __future__ import annotations

import functools
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import blocks, summed_matrix, texts_of

# First code point of ranges whose letters belong to one script; each ends where the next begins.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0700: "Syriac", 0x0750: "Arabic", 0x0780: "Thaana", 0x07C0: "Nko",
    0x08A0: "Arabic", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati",
    0x0B00: "Oriya", 0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam",
    0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao", 0x0F00: "Tibetan", 0x1000: "Myanmar",
    0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "Other", 0x1780: "Khmer",
    0x1800: "Mongolian", 0x18B0: "Other", 0x1C80: "Cyrillic", 0x1C90: "Georgian", 0x1CC0: "Other",
    0x1D00: "Latin", 0x1F00: "Greek", 0x2000: "Latin", 0x2C00: "Other", 0x2C60: "Latin",
    0x2C80: "Other", 0x2DE0: "Cyrillic", 0x2E80: "Han", 0x3040: "Kana", 0x3100: "Han",
    0x3130: "Hangul", 0x3190: "Han", 0x31F0: "Kana", 0x3200: "Han", 0xA000: "Other",
    0xA640: "Cyrillic", 0xA6A0: "Other", 0xA720: "Latin", 0xA800: "Other", 0xAC00: "Hangul",
    0xD800: "Other", 0xF900: "Han", 0xFB00: "Latin", 0xFB13: "Armenian", 0xFB1D: "Hebrew",
    0xFB50: "Arabic", 0xFE00: "Other", 0xFE70: "Arabic", 0xFF00: "Latin", 0xFF65: "Kana",
    0xFFA0: "Hangul", 0xFFE0: "Other", 0x20000: "Han",
}
NAMES = sorted(set(SCRIPTS.values()))
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
# Rows of the counts: n-gram buckets, letters by script, and one row that stays zero.
NOTHING = BUCKETS + len(NAMES)
ROWS = NOTHING + 1
# Labelled texts of each language that training learns from, about.
TEXTS_PER_LANGUAGE = 3_000
# A language uses a script if at least this share of its letters are in it.
SCRIPT_SHARE = 0.01
SWITCH = 12.0


class Words(NamedTuple):
    """Words of several texts in order.  ``grams`` holds the n-gram buckets of every
    character of every word (one column per order), ``first`` each word's first row there."""

    grams: np.ndarray
    first: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: kind (2 letter, 1 mark, 0 other), lower case, and script number."""
    size = max(SCRIPTS) + 1
    kinds, lower = np.zeros(size, np.uint8), np.arange(size, dtype=np.uint32)
    for code in range(size):
        kinds[code] = {"L": 2, "M": 1}.get(unicodedata.category(chr(code))[0], 0)
        small = chr(code).lower()
        lower[code] = ord(small) if len(small) == 1 else code
    kinds[-1] = 2  # stands for all rarer ideographs
    begins = np.array(list(SCRIPTS))
    scripts = np.array([NAMES.index(s) for s in SCRIPTS.values()])
    return kinds, lower, scripts[np.searchsorted(begins, np.arange(size), side="right") - 1]


def words_of(texts: list[str]) -> Words:
    """Runs of letters and marks with at least one letter, and their hashed n-grams,
    which include the blank before and after the word."""
    kinds, lower, scripts = _characters()
    data = (" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass")
    codes = np.minimum(np.frombuffer(data, np.uint32), len(kinds) - 1)
    kind = kinds[codes]
    inside = kind > 0
    edges = np.flatnonzero(np.diff(inside)) + 1
    start, end = edges[::2], edges[1::2]
    letters = np.concatenate([[0], np.cumsum(kind == 2)])
    kept = letters[end] > letters[start]
    start, end = start[kept], end[kept]
    # Characters of the words and the blank behind each, with their place in the word.
    size = end - start + 1
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    at = np.repeat(start, size) + place
    folded = np.where(inside, lower[codes], 32).astype(np.uint32)
    grams = np.empty((len(at), len(ORDERS)), np.int32)
    mixed = folded[at]
    for k, order in enumerate(ORDERS):
        if k:
            mixed = mixed * np.uint32(0x01000193) + folded[np.maximum(at - k, 0)]
        spread = ((mixed + np.uint32(order)) ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1)
        whole = place >= order - 2 if order > 1 else folded[at] != 32
        grams[:, k] = np.where(whole, spread >> np.uint32(16), NOTHING)
    begins = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    owner = np.searchsorted(begins, start, side="right") - 1
    return Words(grams, first, letters[end] - letters[start], scripts[codes[start]], owner,
                 start - begins[owner], end - begins[owner])


class Model(NamedTuple):
    """Languages, log-probabilities of the n-gram buckets in each, and whether a script is used by it."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray


def labelled_texts(docs: DataFrame, counts: dict[str, int], most: int) -> DataFrame:
    """About ``most`` of the rows (``doc_id``, ``text``, ``lang``) of every language, or all where it has
    no more.  A hash of the id decides each row on its own, so no language is gathered anywhere."""
    parts = 1 << 30
    share = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, min(parts, most * parts // n))])
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share[F.col("lang")]).select("text", "lang")


def train_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, doc_id: str = "doc_id",
                    text: str = "text", lang: str = "lang") -> Model:
    """Count n-grams and scripts in about ``texts_per_language`` whole texts of every
    language among ``docs``.  Rows without id, text or language teach nothing."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((ROWS, 0), np.float32), np.zeros((len(NAMES), 0), bool))

    def count(batches):  # rows by n-gram, columns by language
        total = np.zeros((len(languages), ROWS))
        for block in blocks(batches):
            words = words_of(texts_of(block))
            spoken = np.array([languages.index(name) for name in block.column("lang").to_pylist()])[words.owner]
            by_row = np.repeat(spoken, np.diff(np.append(words.first, len(words.grams))))
            for k in range(len(ORDERS)):
                total += np.bincount(by_row * ROWS + words.grams[:, k], minlength=total.size).reshape(total.shape)
            total += np.bincount(spoken * ROWS + BUCKETS + words.script, words.letters, total.size).reshape(total.shape)
        return total.T

    found = summed_matrix(labelled_texts(docs, counts, texts_per_language), ROWS, len(languages), count)
    grams, letters = found[:BUCKETS], found[BUCKETS:NOTHING]
    # Every language counts as if it had as many n-grams as the average one, so
    # unknown n-grams speak for none of them.
    share = grams / np.maximum(grams.sum(axis=0), 1) * max(grams.sum() / len(languages), 1)
    weights = np.zeros((ROWS, len(languages)), np.float32)
    weights[:BUCKETS] = np.log(share + 0.5)
    weights[:BUCKETS] -= weights[:BUCKETS].mean(axis=1, keepdims=True)
    return Model(languages, weights / np.float32(len(ORDERS)), letters > SCRIPT_SHARE * letters.sum(axis=0))


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Score of every word in every language; languages that don't use its script get
    the lowest, unless none uses it: then the word says nothing."""
    total = sum(model.weights[words.grams[:, k]] for k in range(len(ORDERS)))
    scores = np.add.reduceat(total, words.first, axis=0)
    uses = model.uses[words.script]
    known = uses.any(axis=1, keepdims=True)
    return np.where(known, np.where(uses, scores, scores.min(axis=1, keepdims=True) - SWITCH), 0)


def best_languages(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language number of every word: for each text (``sizes`` words in a row) the sequence
    with the highest sum of scores less ``switch`` per change of language.

    All texts advance word by word together, longest first, so each step handles
    those that still have words.
    """
    by_size = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[by_size]
    active = np.searchsorted(-sizes[by_size], -np.arange(sizes.max(initial=0)), side="left")
    stay = np.ones(scores.shape, bool)
    top = np.zeros(len(scores), np.int32)
    value = np.zeros((len(sizes), scores.shape[1]), np.float64)
    for step, n in enumerate(active):
        at, now = first[:n] + step, value[:n]
        if step:
            best = now.argmax(axis=1)
            other = now[np.arange(n), best][:, None] - switch
            top[at], stay[at] = best, now >= other
            now = np.maximum(now, other)
        value[:n] = now + scores[at]
    out = np.zeros(len(scores), np.int64)
    current = value.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        out[at] = current[:n]
        current[:n] = np.where(stay[at, current[:n]], current[:n], top[at])
    return out


def _labelled(texts: list[str], model: Model) -> tuple[list, list, list]:
    """Language, score and spans of every text."""
    words = words_of(texts)
    names, shares, spans = ["und"] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
    if not len(words.first) or not model.languages:
        return names, shares, spans
    sizes = np.bincount(words.owner, minlength=len(texts))
    spoken = best_languages(word_scores(words, model), sizes)
    width = len(model.languages)
    letters = np.bincount(words.owner * width + spoken, words.letters, len(texts) * width).reshape(-1, width)
    found = letters.argmax(axis=1)
    sure = model.uses[words.script, found[words.owner]] & (spoken == found[words.owner])
    shares = np.bincount(words.owner, words.letters * sure, len(texts)) / np.maximum(letters.sum(axis=1), 1)
    change = np.flatnonzero((np.diff(words.owner, prepend=-1) != 0) | (np.diff(spoken, prepend=-1) != 0))
    for a, b in zip(change, np.append(change[1:], len(spoken)) - 1):
        spans[words.owner[a]].append({"lang": model.languages[spoken[a]], "start": words.start[a], "end": words.end[b]})
    for k in np.flatnonzero(sizes):
        names[k] = model.languages[found[k]]
    return names, shares, spans


def document_languages(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists the runs of one language as (lang, start, end) in code points.
    ``lang_pred`` has most letters in its spans, the first by name of equals, and ``score``
    is its share of all letters; words in a script that no known language uses don't
    count for it.  A text that is NULL or without letters is ``und`` with score 0, as
    is every text when nothing was learnt.  Rows that repeat an id keep a row each, and
    other columns are ignored.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for block in blocks(batches):
            names, shares, spans = _labelled(texts_of(block), model)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names), pa.array(shares, pa.float64()), pa.array(spans, span)],
                names=["doc_id", "lang_pred", "score", "spans"])

    return source.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, "
                                  "spans array<struct<lang: string, start: long, end: long>>")
