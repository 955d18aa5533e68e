"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual spellings.  A character tagger (bidirectional LSTM
with CRF transitions), trained on the spans that the patterns find and on
respelt copies of them, adds spellings that the patterns miss.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import map_texts
from lendlake.llm.tagger import PAD, Tagger, encode

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Only stretches around these are tagged: every kind holds a digit, an @ or "dot".
TRIGGER = re.compile(r"[0-9@]+|\b(?:dot|DOT|Dot)\b")
WINDOW, OVERLAP = 64, 32
# Documents whose spans the tagger learns from.
TRAINING_DOCS = 250
TRAINING_CHARS = 200_000
TRAINING_SPANS = 8

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = _digits(found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans by fixed patterns: leftmost, non-overlapping within a kind.  Each
    pattern takes time in proportion to the text, whatever it holds."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            spans.append(("email", start, end))
        at = text.find("@", at + 1)
    for kind, pattern in PATTERNS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def respell(kind: str, found: str, rng: np.random.Generator) -> str:
    """The same data in a spelling that the patterns don't know."""
    digits = _digits(found)
    if kind == "email":
        at, dot = [(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", ".")][rng.integers(4)]
        return found.replace("@", at).replace(".", dot)
    if kind == "phone":
        ten = digits[-10:].zfill(10)
        style = ["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"][rng.integers(4)]
        return style.format(ten[:3], ten[3:6], ten[6:])
    if kind == "card":
        return [".", "/", "  ", "_"][rng.integers(4)].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return found.replace(".", [" . ", "[.]"][rng.integers(2)])


def training_windows(texts: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and labels of windows that hold a span as found, a respelt one or,
    as a counterexample, some other number in its place."""
    rng = np.random.default_rng(seed)
    xs, ys = [], []
    for text in texts:
        for kind, start, end in pattern_spans(text)[:TRAINING_SPANS]:
            number = "".join(map(str, rng.integers(0, 10, rng.integers(1, 8))))
            for made, label in ((text[start:end], kind), (respell(kind, text[start:end], rng), kind),
                                (respell(kind, text[start:end], rng), kind), (number, None)):
                lead = int(rng.integers(4, WINDOW // 2))
                before = text[max(0, start - lead):start]
                window = (before + made + text[end:end + WINDOW])[:WINDOW]
                y = np.zeros(WINDOW, np.int64)
                if label:
                    y[len(before):len(before) + len(made)] = KINDS.index(label) + 1
                for other, a, b in pattern_spans(window):
                    if not y[a:b].any():
                        y[a:b] = KINDS.index(other) + 1
                xs.append(np.pad(encode(window), (0, WINDOW - len(window)), constant_values=PAD))
                ys.append(y)
    return np.array(xs).reshape(-1, WINDOW), np.array(ys).reshape(-1, WINDOW)


def train_tagger(docs: DataFrame, rows: int = TRAINING_DOCS) -> Tagger | None:
    """A tagger fitted on the pattern spans of at most ``rows`` documents, chosen by
    a hash of their ids; None if there are none to learn from.  Of a document that it learns
    from it takes the first ``TRAINING_SPANS`` spans of the first ``TRAINING_CHARS`` characters;
    tagging reads whole texts."""
    key = F.xxhash64("doc_id", "text")
    chosen = (docs.where(F.col("text").rlike(r"@|[0-9]{3}")).select(key.alias("h")).distinct()
              .orderBy("h").limit(rows))
    sample = (docs.select(key.alias("h"), F.substring("text", 1, TRAINING_CHARS).alias("text"))
              .join(F.broadcast(chosen), "h").distinct().orderBy("h"))
    x, y = training_windows([r.text for r in sample.collect()])
    if not len(x):
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(x, y)
    return tagger


def _stretches(text: str) -> list[tuple[int, int]]:
    """Merged surroundings of all triggers."""
    found: list[tuple[int, int]] = []
    for m in TRIGGER.finditer(text):
        start, end = max(0, m.start() - OVERLAP), min(len(text), m.end() + OVERLAP)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def _plausible(kind: str, found: str) -> bool:
    if kind == "email":
        return bool(re.search(r"@|\bat\b", found, re.I) and re.search(r"\.|\bdot\b", found, re.I))
    if re.search(r"[^\W\d_]", found):
        return False
    if kind == "phone":
        return 10 <= len(_digits(found)) <= 15
    parts = re.findall(r"[0-9]+", found)
    return len(parts) == 4 and valid("ip", ".".join(parts)) if kind == "ip" else valid(kind, found)


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans and added spans of every whole text.

    Stretches are cut into overlapping windows; the label scores of windows that
    cover a character are averaged, those near a window's edge with less weight,
    and one best path runs over the whole stretch.
    """
    result = [(pattern_spans(t), []) for t in texts]
    if tagger is None:
        return result
    places = [(k, a, b) for k, t in enumerate(texts) for a, b in _stretches(t)]
    for some in _batches(places):
        for (k, start, _), path in zip(some, _labels([texts[k][a:b] for k, a, b in some], tagger)):
            result[k][1].extend(_added(texts[k], start, path, result[k][0]))
    return result


def _batches(places: list[tuple[int, int, int]], most: int = 32_768):
    """Runs of stretches with about ``most`` characters in all."""
    some, size = [], 0
    for place in places:
        some.append(place)
        size += place[2] - place[1]
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


def _labels(stretches: list[str], tagger: Tagger) -> list[np.ndarray]:
    """The best label path of every stretch."""
    step = WINDOW - OVERLAP
    counts = [max(1, -(-(len(s) - OVERLAP) // step)) for s in stretches]
    symbols = [np.pad(encode(s), (0, n * step + OVERLAP - len(s)), constant_values=PAD)
               for s, n in zip(stretches, counts)]
    windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(s, WINDOW)[::step] for s in symbols])
    scores = np.concatenate([tagger.scores(windows[i:i + 512]) for i in range(0, len(windows), 512)])
    edge = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW)).astype(np.float32)[:, None]
    paths, first = [], 0
    for text, n in zip(stretches, counts):
        total = np.zeros((n * step + OVERLAP, scores.shape[2]), np.float32)
        weight = np.zeros((len(total), 1), np.float32)
        for k in range(n):
            total[k * step:k * step + WINDOW] += scores[first + k] * edge
            weight[k * step:k * step + WINDOW] += edge
        first += n
        paths.append(tagger.best_path((total / weight)[:len(text)]))
    return paths


def _added(text: str, start: int, path: np.ndarray, base: list[Span]) -> list[Span]:
    """Labelled pieces of one stretch that are plausible and overlap no pattern span."""
    found = []
    cuts = [0, *(np.nonzero(np.diff(path))[0] + 1).tolist(), len(path)]
    for a, b in zip(cuts, cuts[1:]):
        if path[a]:
            kind, piece = KINDS[path[a] - 1], text[start + a:start + b]
            first, last = start + b - len(piece.lstrip()), start + a + len(piece.rstrip())
            if _plausible(kind, piece) and not any(x < last and first < y for _, x, y in base):
                found.append((kind, first, last))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Per document: ``doc_id``, the number of pattern spans of each kind, the SHA-256
    of their list, and ``spans``, the list of all spans as ``kind:start:end``.

    Positions count code points, ends are exclusive.  NULL and empty texts have
    no spans; repeated rows and NULL ids are kept; other columns are ignored.
    """
    def spans(texts):
        found = all_spans(texts, tagger)
        counts = {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in found] for k in KINDS}
        return counts | {
            "base_sha256": [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found],
            "spans": [_joined(base + added) for base, added in found]}

    schema = ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return map_texts(docs, ["doc_id"], "text", schema, spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping
    spans are replaced together, by the kind of the first."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def redacted_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` (NULL becomes empty)."""
    others = [c for c in docs.columns if c != "text"]
    renamed = docs.withColumnRenamed("text", "whole_text")
    made = map_texts(renamed, others, "whole_text", "redacted string", lambda texts: {
        "redacted": [redact(t, base + added) for t, (base, added) in zip(texts, all_spans(texts, tagger))]})
    return made.withColumnRenamed("redacted", "text").select(docs.columns)
