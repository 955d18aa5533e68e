"""Languages, clusters and fill-in-the-middle on small made-up rows, odd ones included."""

import hashlib
import math

import numpy as np
import pytest

from lendlake.llm import clusters, fill_middle, languages

ODD = [None, "", " \n\t ", "12 + 3!", "one", "word " * 3000, "Ünïcode ß 漢字 🙂", "same text here", "same text here", "🙂é" * 5000]


def plain_middle(doc_id, text):
    """The rearranged text by slices of code points."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (n, "plain", None, None, text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return (n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
    return (n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_middles_equal_plain_slices_and_restore(spark):
    rng = np.random.default_rng(1)
    letters = list("ab <>PSM\n") + ["é", "漢", "🙂", "<S", "<M>", "́"]
    texts = ODD + ["".join(rng.choice(letters[:9 + 6 * (k % 2)], rng.integers(0, 40))) for k in range(400)]
    rows = [(None if k == 7 else k // 2 if k % 50 == 1 else k, t, "x", 1) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = fill_middle.fill_in_middle(df)
    got = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output",
                      fill_middle.restored_text().alias("restored")).collect()
    assert sorted(map(repr, (tuple(r)[1:6] for r in got))) == sorted(repr(plain_middle(i, t or "")) for i, t, _, _ in rows)
    assert sorted(r.restored for r in got) == sorted(t or "" for t in texts)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(df.limit(0)).count() == 0


def plain_clusters(rows, k=16, rounds=3):
    """Every distance compared, with Python's whole numbers."""
    x = {i: [math.floor(64 * c) for c in v] for i, v in rows}
    order = sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centers = [x[i] for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers)) for i, v in x.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centers)):
            own = [x[i] for i in x if found[i][1] == n]
            if own:
                centers[n] = [sum(c) // len(own) for c in zip(*own)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return {i: (n, d, digests[n]) for i, (d, n) in assign().items()}


@pytest.mark.parametrize("n", [0, 1, 9, 400])
def test_clusters_equal_plain_arithmetic(spark, n):
    rng = np.random.default_rng(n)
    centers = rng.standard_normal((8, 64))
    x = centers[rng.integers(0, 8, n)] + 0.3 * rng.standard_normal((n, 64))
    x[n // 2:] = np.round(x[n // 2:])  # many ties and repeated rows
    good = [(i, v.tolist()) for i, v in enumerate(x)] + [(500 + i, good) for i, good in enumerate([[0.5] * 64] * (n // 3))]
    odd = [None, [], [1.0] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63, [None] + [1.0] * 63, [1e300] * 64]
    rows = [(i, v, 1, "x") for i, v in good + [(900 + i, v) for i, v in enumerate(odd)]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, distance string")
    got = clusters.cluster_vectors(df).collect()
    want = plain_clusters(good)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == want and len(got) == len(good)
    for r in got:
        assert r.inertia == sum(d for _, d, _ in want.values())
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def speech(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(words))


SPEECH = {"aa": ["the", "ing", "on", "wh"], "bb": ["ung", "ich", "on", "sch"], "cc": ["бы", "ла", "не"], "dd": ["ци", "ла", "њи"]}


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = np.random.default_rng(5)
    said = [(i, speech(rng, SPEECH[name], 1 + i % 40), name) for i in range(400) for name in [list(SPEECH)[i % 4]]]
    docs = spark.createDataFrame([(i, t, name, "x", 1) for i, t, name in said] + [(400, None, "aa", "x", 1), (401, "one", None, "x", 1)],
                                 "doc_id long, text string, lang string, score string, start int")
    model = languages.train_languages(docs.where("doc_id % 4 < 4 AND doc_id >= 80"))
    assert model.languages == list(SPEECH)
    found = {r.doc_id: r for r in languages.document_languages(docs, model).collect()}
    tested = [(found[i].lang_pred, name) for i, _, name in said[:80]]
    assert sum(a == b for a, b in tested) >= 76 and len(found) == 402
    assert (found[400].lang_pred, found[400].score, found[400].spans) == ("und", 0, [])

    parts = [speech(rng, SPEECH[name], 30) for name in ("aa", "bb", "cc")]
    mixed = [" - ".join(parts), *ODD, "漢字"]
    df = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    got = languages.document_languages(df, model).orderBy("doc_id").collect()
    spans = got[0].spans
    assert [s.lang for s in spans] == ["aa", "bb", "cc"]
    for s, part in zip(spans, parts):
        begin = mixed[0].index(part)
        assert abs(s.start - begin) <= 12 and abs(s.end - begin - len(part)) <= 12
    assert all((r.lang_pred, r.score) == ("und", 0) for r in got[1:5])
    assert all(r.lang_pred in SPEECH and 0 <= r.score <= 1 for r in got[5:]) and got[-1].score == 0
    assert languages.document_languages(df.limit(0), model).count() == 0
    untaught = languages.train_languages(docs.where("lang IS NULL"))
    assert {r.lang_pred for r in languages.document_languages(df, untaught).collect()} == {"und"}


def test_language_sequence_is_the_best_of_all(spark):
    rng = np.random.default_rng(6)
    sizes = np.array([4, 0, 1, 5, 3])
    scores = rng.normal(0, 4, (sizes.sum(), 3))
    got = languages.best_languages(scores, sizes, switch=3.0)
    for first, size in zip(np.cumsum(sizes) - sizes, sizes):
        part = scores[first:first + size]

        def total(path):
            return sum(part[t, k] for t, k in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))

        paths = [[p // 3 ** t % 3 for t in range(size)] for p in range(3 ** size)]
        assert total(got[first:first + size]) == pytest.approx(max(map(total, paths)))
