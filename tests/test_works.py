"""Books that mean the same, and books closest to a request, against comparisons of all with all."""

import math
import random
import re
from collections import Counter

import pytest

from lendlake.operators import works

from builders import library, rows

# Made-up titles: few words, so that many differ in one or two of them.
WORDS = "the of and river stone night Élan 2001 garden house glass winter song crow ß map".split()


def plain_words(*texts):
    return {w.lower() for t in texts for w in re.findall(r"[^\W_]+", t or "")}


def plain_number(isbn):
    text = re.sub(r"[\s-]", "", isbn)
    if re.fullmatch(r"[0-9]{13}", text):
        return text[:12]
    return "978" + text[:9] if re.fullmatch(r"[0-9]{9}[0-9Xx]", text) else None


@pytest.fixture(scope="module")
def books():
    rng = random.Random(3)
    found = []
    for k in range(160):
        words = rng.choices(WORDS, k=rng.choice([0, 2, 5, 6, 8, 12]))
        if found and rng.random() < 0.6:  # another spelling of an earlier book, or one word more
            words = re.findall(r"\w+", rng.choice(found)["title"]) + rng.choices(WORDS, k=rng.choice([0, 0, 1]))
            rng.shuffle(words)
        digits = f"{rng.randrange(130):09d}"
        isbn = rng.choice([f"978{digits}{k % 10}", f"978-{digits}-{k % 10}", f"{digits}X", f"{digits[:3]} {digits[3:]}{k % 10}", f"n{k}"])
        if isbn not in {b["isbn"] for b in found}:
            found.append({"isbn": isbn, "title": rng.choice([" ", ", ", "-"]).join(rng.choice([w, w.upper()]) if w != "ß" else w for w in words),
                          "author": "", "availability_status": rng.choice(["Available", "Loaned", None])})
    return found


def test_works_equal_a_comparison_of_all_books(spark, books):
    about = [(b["isbn"], plain_words(b["title"], b["author"]), plain_number(b["isbn"])) for b in books]
    linked = {i: {j for j, w, m in about if (v and len(v & w) > 0.8 * len(v | w)) or (n and n == m)} for i, v, n in about}
    want, status = {}, {b["isbn"]: b["availability_status"] for b in books}
    for i in linked:
        reach, new = {i}, {i}
        while new:
            new = {k for j in new for k in linked[j]} - reach
            reach |= new
        want[i] = (min(reach), len(reach), sum(status[j] == "Available" for j in reach))
    got = {r["isbn"]: (r["work_id"], r["copies"], r["available_copies"]) for r in rows(works.group_works(library(spark, books=books)))}
    assert got == want and len({w for w, _, _ in want.values()}) > 20


def test_similar_sets_are_found_without_comparing_most_sets(spark):
    rng = random.Random(9)
    sets = []
    for size in (5, 6, 9, 10, 11, 18, 19, 25, 26, 31, 50, 52, 63) * 4:  # each set with others that differ in a few words
        base = rng.sample(range(90), size)
        for _ in range(4):
            kept = rng.sample(base, size - rng.randrange(size // 8 + 2))
            sets.append(sorted({*kept, *rng.sample(range(90), rng.randrange(size // 8 + 2))}))
    frame = spark.createDataFrame([(f"{i:03d}", [f"w{x}" for x in s]) for i, s in enumerate(sets)], "node STRING, words ARRAY<STRING>")
    want = {frozenset((f"{i:03d}", f"{j:03d}")) for j, b in enumerate(sets) for i, a in enumerate(sets[:j])
            if len(a) > 4 and 5 * len({*a} & {*b}) > 4 * len({*a, *b})}
    got = works.similar_word_sets(frame)
    assert {frozenset((r["a"], r["b"])) for r in rows(got)} == want and len(want) > 60


def test_titles_by_one_author_are_not_all_compared(spark):
    # Two words of the author and two of the title, which other titles have too.
    sets = [(f"{a:02d}{b:02d}", ["ann", "lee", "the", f"x{a}", f"y{b}"]) for a in range(30) for b in range(40)]
    sets.append(("more", ["ann", "lee", "the", "x1", "y2", "new"]))
    frame = spark.createDataFrame(sets, "node STRING, words ARRAY<STRING>")
    assert works.comparable_word_sets(frame).count() < len(sets)
    assert [(r["a"], r["b"]) for r in rows(works.similar_word_sets(frame))] == [("0102", "more")]


def test_references_are_repaired_once(spark, books):
    rng = random.Random(5)
    ids = [b["isbn"] for b in books]
    respelt = [i.replace("-", "").replace(" ", "") for i in ids] + [f"{i} " for i in ids] + ["unknown", "978000"]
    refs = [rng.choice(ids + respelt) for _ in range(200)]
    lib = library(spark, books=books, loans=[{"loan_id": k, "book_id": r, "member_id": 1} for k, r in enumerate(refs)],
                  book_reviews=[{"review_id": 7, "book_id": ids[0], "member_id": 1}])
    numbers = Counter(filter(None, map(plain_number, ids)))
    by_number = {plain_number(i): i for i in ids}
    want = {k: by_number[plain_number(r)] for k, r in enumerate(refs) if r not in ids and numbers[plain_number(r)] == 1}
    repaired, lost, tables = works.repair_isbn_references(lib)
    assert {r["row_id"]: r["new_book_id"] for r in rows(repaired)} == want and want
    assert {r["row_id"] for r in rows(lost)} == {k for k, r in enumerate(refs) if r not in ids and k not in want}
    assert {r["loan_id"]: r["book_id"] for r in rows(tables["loans"])} == {k: want.get(k, r) for k, r in enumerate(refs)}
    again, _, _ = works.repair_isbn_references(lib.replace(**tables))
    assert again.count() == 0


def test_closest_works_equal_a_full_scan(spark, books):
    rng = random.Random(6)
    asked = [(k, " ".join(rng.choices([*WORDS, "unheard"], k=rng.choice([0, 1, 3, 6]))), rng.choice([None, "The Map"])) for k in range(40)]
    asked += [(90, None, None), (91, asked[0][1], asked[0][2])]
    first = {}
    for b in books:
        first[b["title"], b["author"]] = min(b["isbn"], first.get((b["title"], b["author"]), "~"))
    known = {w: plain_words(*w) for w in first}
    seen = Counter(w for ws in known.values() for w in ws)
    want = {}
    for number, title, author in asked:
        words = plain_words(title, author)
        scores = [(-round(sum(math.log(len(known) / seen[x]) for x in words & ws), 6), *w) for w, ws in known.items()]
        for rank, (score, t, a) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1):
            want[number, rank] = (t, a, first[t, a], pytest.approx(-score, abs=2e-6))
    got = rows(works.closest_works(library(spark, books=books), spark.createDataFrame(
        asked, "request_id BIGINT, title STRING, author STRING")))
    assert {(r["request_id"], r["rank"]): (r["title"], r["author"], r["isbn"], r["score"]) for r in got} == want


def test_works_are_looked_up_by_two_words(spark):
    # Each word is in 30 works, each two words in one.
    works_ = spark.createDataFrame([(30 * a + b, [a, 100 + b, 200 + (a + b) % 30]) for a in range(30) for b in range(30)],
                                   "work BIGINT, hashes ARRAY<BIGINT>")
    asks = spark.createDataFrame([(a, [(3.0, a), (2.0, 100 + a), (1.0, 200 + 2 * a % 30)]) for a in range(30)],
                                 "ask BIGINT, terms ARRAY<STRUCT<weight: DOUBLE, hash: BIGINT>>")
    met = rows(works.works_by_two_words(works_, asks, 0, 3), ["ask", "score"])
    assert len(met) == 30 and all((r["work"], r["score"]) == (31 * r["ask"], 6.0) for r in met)
