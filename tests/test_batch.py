"""Batch jobs against sequential models.

Each batch operator must give the same result as applying its requests one
at a time in seq order.  The models below do exactly that in plain Python on
small random inputs in which one key is hot (a large share of requests).
"""

import datetime as dt
import decimal
import random

import pytest

from lendlake.operators import accounts, fines, imports, lending, reservations
from lendlake.operators.batch import assign_ids, rank_within, running

from builders import D, library, rows

AS_OF = "2024-07-01 12:00:00"
TODAY = dt.date(2024, 7, 1)
SEEDS = [1, 2, 3]


def hot_keys(rng, n, keys, hot="K0", share=0.35):
    return [hot if rng.random() < share else rng.choice(keys) for _ in range(n)]


@pytest.mark.parametrize("seed", SEEDS)
def test_rank_within_matches_sorted_positions(spark, seed):
    rng = random.Random(seed)
    keys = hot_keys(rng, 400, [f"K{i}" for i in range(12)])
    seqs = rng.sample(range(10_000), len(keys))
    df = spark.createDataFrame(list(zip(keys, seqs)), "k STRING, seq BIGINT").repartition(7)
    got = {(r["k"], r["seq"]): r["pos"] for r in rows(rank_within(df, ["k"], "seq", "pos"))}
    expected = {}
    for k in set(keys):
        for i, s in enumerate(sorted(s for kk, s in zip(keys, seqs) if kk == k), start=1):
            expected[(k, s)] = i
    assert got == expected
    base = spark.createDataFrame([(41,)], "id BIGINT")
    ids = rows(assign_ids(df, "seq", base, "id", "new_id"), ["seq"])
    assert [r["new_id"] for r in ids] == list(range(42, 42 + len(keys)))


def _books(isbns, loaned=()):
    return [{"isbn": i, "title": f"T{i}", "author": "A",
             "availability_status": "Loaned" if i in loaned else "Available"} for i in isbns]


@pytest.mark.parametrize("seed", SEEDS)
def test_checkout_matches_sequential_model(spark, seed):
    rng = random.Random(seed)
    isbns = [f"K{i}" for i in range(10)]
    loaned = set(rng.sample(isbns, 3))
    members_ = [{"member_id": m, "name": f"M{m}"} for m in range(1, 6)]
    reqs = [(s, i, rng.randint(1, 7)) for s, i in
            zip(rng.sample(range(1000), 120), hot_keys(rng, 120, isbns + ["missing"]))]
    lib = library(spark, books=_books(isbns, loaned), members=members_,
                  loans=[{"loan_id": 500, "book_id": "K1", "member_id": 1}])
    req_df = spark.createDataFrame(reqs, "seq BIGINT, isbn STRING, member_id BIGINT")
    result = lending.checkout_books(lib, req_df, AS_OF)
    got = {r["seq"]: (r["ok"], r["reason"]) for r in rows(result.outcomes)}

    status = {i: ("Loaned" if i in loaned else "Available") for i in isbns}
    expected = {}
    for seq, isbn, member in sorted(reqs):
        if isbn not in status:
            expected[seq] = (False, "book_not_found")
        elif member > 5:
            expected[seq] = (False, "member_not_found")
        elif status[isbn] != "Available":
            expected[seq] = (False, "not_available")
        else:
            expected[seq] = (True, None)
            status[isbn] = "Loaned"
    assert got == expected
    new_ids = sorted(r["loan_id"] for r in rows(result.outcomes) if r["ok"])
    assert new_ids == list(range(501, 501 + len(new_ids)))
    books_after = {r["isbn"]: r["availability_status"] for r in rows(result.replaced["books"])}
    assert books_after == status


@pytest.mark.parametrize("seed", SEEDS)
def test_return_by_isbn_matches_sequential_model(spark, seed):
    rng = random.Random(seed)
    isbns = [f"K{i}" for i in range(6)]
    loans = []
    for lid in rng.sample(range(1, 5000), 150):
        isbn = hot_keys(rng, 1, isbns)[0]
        returned = D("2024-06-01") if rng.random() < 0.4 else None
        loans.append({"loan_id": lid, "book_id": isbn, "member_id": 1,
                      "return_date": returned})
    reqs = list(zip(rng.sample(range(10_000), 130), hot_keys(rng, 130, isbns + ["none"])))
    lib = library(spark, books=_books(isbns, loaned=set(isbns)), loans=loans)
    req_df = spark.createDataFrame(reqs, "seq BIGINT, isbn STRING")
    result = lending.return_by_isbn(lib, req_df, AS_OF)
    got = {r["seq"]: (r["ok"], r["reason"], r["loan_id"]) for r in rows(result.outcomes)}

    open_by = {}
    for ln in sorted(loans, key=lambda r: r["loan_id"]):
        if ln["return_date"] is None:
            open_by.setdefault(ln["book_id"], []).append(ln["loan_id"])
    expected = {}
    for seq, isbn in sorted(reqs):
        queue = open_by.get(isbn, [])
        expected[seq] = (True, None, queue.pop(0)) if queue else (False, "no_open_loan", None)
    assert got == expected
    closed = {v[2] for v in expected.values() if v[0]}
    after = {r["loan_id"]: r["return_date"] for r in rows(result.replaced["loans"])}
    assert all(after[c] == TODAY for c in closed)


@pytest.mark.parametrize("seed", SEEDS)
def test_create_reservations_matches_sequential_model(spark, seed):
    rng = random.Random(seed)
    isbns = [f"K{i}" for i in range(8)]
    held = set(rng.sample(isbns, 2))
    stored = [{"reservation_id": i + 1, "book_id": b, "member_id": 1, "status": "active"}
              for i, b in enumerate(sorted(held))]
    stored.append({"reservation_id": 10, "book_id": "K7", "member_id": 1, "status": "cancelled"})
    reqs = [(s, i, 2) for s, i in zip(rng.sample(range(1000), 60), hot_keys(rng, 60, isbns))]
    lib = library(spark, book_reservations=stored)
    req_df = spark.createDataFrame(reqs, "seq BIGINT, isbn STRING, member_id BIGINT")
    result = reservations.create_reservations(lib, req_df, AS_OF)
    new_rows = result.appended["book_reservations"]
    got = {r["seq"]: r["ok"] for r in rows(result.outcomes)}
    active = set(held)
    expected = {}
    for seq, isbn, _ in sorted(reqs):
        expected[seq] = isbn not in active
        active.add(isbn)
    assert got == expected
    made = rows(new_rows)
    assert len(made) == sum(expected.values())
    assert {r["expiry_date"] for r in made} <= {TODAY + dt.timedelta(days=3)}


def test_import_book_batches_matches_model_and_is_idempotent(spark):
    lines = [
        (1, 2, " 111 ", "Title", "Auth", "", "1999"),
        (1, 2, " 111 ", "Title", "Auth", "", "1999"),       # shipped twice
        (1, 3, "111", "Again", "Auth", "Drama", ""),        # same isbn later: duplicate_in_run
        (1, 4, "222", "  ", "Auth", None, "1999"),          # missing_title
        (1, 5, "333", "T", "A", None, "n.d."),              # bad_year
        (1, 6, "stored", "T", "A", None, "-50"),            # duplicate_stored
        (2, 2, "444", "T", "A", None, "1987.0"),            # bad_year
        (2, 3, "444", "T", "A", None, "1987"),              # valid after a rejected line
        (2, 4, "", "T", "A", None, "1987"),                 # missing_isbn
        (2, 5, "555", "T", None, None, "2001"),             # missing_author
    ]
    cols = ["batch_id", "line_no", "isbn", "title", "author", "genre", "publication_year"]
    raw = [dict(zip(cols, v)) for v in lines]
    lib = library(spark, book_imports=raw, books=[{"isbn": "stored", "title": "x", "author": "y"}])
    got = {(r["batch_id"], r["line_no"]): (r["isbn"], r["ok"], r["reason"])
           for r in rows(imports.import_book_batches(lib))}
    assert got == {
        (1, 2): ("111", True, None), (1, 3): ("111", False, "duplicate_in_run"),
        (1, 4): ("222", False, "missing_title"), (1, 5): ("333", False, "bad_year"),
        (1, 6): ("stored", False, "duplicate_stored"), (2, 2): ("444", False, "bad_year"),
        (2, 3): ("444", True, None), (2, 4): ("", False, "missing_isbn"),
        (2, 5): ("555", False, "missing_author"),
    }
    decided = imports.validate_book_lines(lib)
    added = rows(imports.accepted_books(decided), ["isbn"])
    assert [(r["isbn"], r["publication_year"], r["genre"]) for r in added] == [
        ("111", 1999, None), ("444", 1987, None)]
    counts = {r["batch_id"]: (r["added"], r["duplicates"], r["errors"])
              for r in rows(imports.batch_counts(decided))}
    assert counts == {1: (1, 2, 2), 2: (1, 0, 3)}
    again = lib.replace(books=lib.books.unionByName(imports.accepted_books(decided)))
    assert imports.validate_book_lines(again).filter("ok").count() == 0


def test_daily_fine_runs_equal_day_by_day_replay(spark):
    rng = random.Random(7)
    loans = [{"loan_id": i, "book_id": "1", "member_id": 1 + i % 3,
              "due_date": D("2024-05-25") + dt.timedelta(days=rng.randint(0, 12))}
             for i in range(1, 40)]
    loans.append({"loan_id": 99, "book_id": "1", "member_id": 1, "due_date": D("2024-06-03"),
                  "return_date": D("2024-06-02")})
    members_ = [{"member_id": 1, "name": "a", "membership_tier": 1},
                {"member_id": 2, "name": "b", "membership_tier": 2},
                {"member_id": 3, "name": "c", "membership_tier": 3}]
    tiers = [{"tier_id": 1, "tier_name": "S", "fine_per_day": decimal.Decimal("0.50")},
             {"tier_id": 2, "tier_name": "P", "fine_per_day": decimal.Decimal("0.25")},
             {"tier_id": 3, "tier_name": "N", "fine_per_day": None}]
    stored = [{"fine_id": 1, "member_id": 1, "loan_id": 3, "fine_type": "overdue",
               "amount": decimal.Decimal("1.00"), "status": "paid"}]
    lib = library(spark, loans=loans, members=members_, member_tiers=tiers, fines=stored)
    start, end = dt.date(2024, 6, 1), dt.date(2024, 6, 6)
    closed = {(r["loan_id"], r["run_date"], r["amount"])
              for r in rows(fines.daily_fine_runs(lib, start, end))}
    replay, fine_rows = set(), list(stored)
    day = start
    while day <= end:
        # The model keeps its (small) fines table as plain rows between runs.
        state = library(spark, loans=loans, members=members_, member_tiers=tiers,
                        fines=fine_rows)
        new = rows(fines.new_fine_rows(
            fines.assess_overdue_fines(state, dt.datetime(day.year, day.month, day.day, 12))))
        for r in new:
            replay.add((r["loan_id"], day, r["amount"]))
        fine_rows += new
        day += dt.timedelta(days=1)
    assert closed == replay and len(closed) > 5


def test_remove_members_checks_in_order(spark):
    members_ = [{"member_id": m, "name": f"M{m}", "status": "inactive"} for m in (1, 2, 3)]
    loans = [{"loan_id": 1, "book_id": "x", "member_id": 1}]
    fine_rows = [{"fine_id": 1, "member_id": 1, "fine_type": "manual",
                  "amount": decimal.Decimal("2.00"), "status": "unpaid"},
                 {"fine_id": 2, "member_id": 2, "fine_type": "manual",
                  "amount": decimal.Decimal("2.00"), "status": "unpaid"},
                 {"fine_id": 3, "member_id": 2, "fine_type": "manual",
                  "amount": decimal.Decimal("-2.00"), "status": "unpaid"}]
    users = [{"user_id": 9, "username": "u", "user_type": "student", "member_id": 2, "name": "U"},
             {"user_id": 8, "username": "v", "user_type": "librarian", "member_id": 2,
              "name": "V"}]
    lib = library(spark, members=members_, loans=loans, fines=fine_rows, users=users)
    req = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4)], "seq BIGINT, member_id BIGINT")
    result = accounts.remove_members(lib, req)
    got = {r["seq"]: (r["ok"], r["reason"], r["users_deactivated"])
           for r in rows(result.outcomes)}
    assert got == {1: (False, "has_open_loans", 0), 2: (True, None, 1), 3: (True, None, 0),
                   4: (False, "not_found", 0)}
    user_types = {r["user_id"]: r["user_type"] for r in rows(result.replaced["users"])}
    assert user_types == {9: "inactive_student", 8: "librarian"}
    assert result.appended["audit_logs"].count() == 2


def test_last_request_wins_and_first_name_wins(spark):
    members_ = [{"member_id": 1, "name": "a", "membership_tier": None},
                {"member_id": 2, "name": "b", "membership_tier": 2}]
    lib = library(spark, members=members_)
    req = spark.createDataFrame([(5, 1, 3), (2, 1, 7), (9, 9, 1)],
                                "seq BIGINT, member_id BIGINT, tier_id BIGINT")
    got = {r["member_id"]: r["membership_tier"]
           for r in rows(accounts.update_member_tiers(lib, req))}
    assert got == {1: 3, 2: 2}
    cats = library(spark, book_categories=[{"category_id": 4, "category_name": "Fiction"}])
    req = spark.createDataFrame([(1, "Poetry", None), (2, "Fiction", None), (3, "Poetry", None),
                                 (4, "fiction", None)],
                                "seq BIGINT, category_name STRING, description STRING")
    res = accounts.add_categories(cats, req)
    assert {r["seq"]: r["ok"] for r in rows(res.outcomes)} == {1: True, 2: False, 3: False,
                                                               4: True}
    assert sorted(r["category_id"] for r in rows(res.appended["book_categories"])) == [5, 6]


def test_empty_batches(spark):
    lib = library(spark, books=_books(["K1"]), members=[{"member_id": 1, "name": "a"}],
                  loans=[{"loan_id": 3, "book_id": "K1", "member_id": 1}])
    none = spark.createDataFrame([], "seq BIGINT, isbn STRING, member_id BIGINT")
    assert lending.checkout_books(lib, none, AS_OF).outcomes.count() == 0
    assert lending.return_by_isbn(lib, none.select("seq", "isbn"), AS_OF).outcomes.count() == 0
    assert reservations.create_reservations(lib, none, AS_OF).outcomes.count() == 0
    base = spark.createDataFrame([], "id BIGINT")
    assert assign_ids(none, "seq", base, "id", "new_id").count() == 0
    one = spark.createDataFrame([(5, "K1", 1)], "seq BIGINT, isbn STRING, member_id BIGINT")
    assert [r["new_id"] for r in rows(assign_ids(one, "seq", base, "id", "new_id"))] == [1]


@pytest.mark.parametrize("seed", SEEDS)
def test_first_and_last_per_key_match_model(spark, seed):
    from lendlake.operators.batch import first_per_key, last_per_key

    rng = random.Random(seed)
    keys = hot_keys(rng, 300, [f"K{i}" for i in range(9)])
    seqs = rng.sample(range(100_000), len(keys))
    df = spark.createDataFrame(list(zip(keys, seqs)), "k STRING, seq BIGINT").repartition(5)
    firsts = {r["seq"] for r in rows(first_per_key(df, ["k"]).filter("is_first"))}
    lasts = {r["seq"] for r in rows(last_per_key(df, ["k"]))}
    by_key = {}
    for k, s in zip(keys, seqs):
        by_key.setdefault(k, []).append(s)
    assert firsts == {min(v) for v in by_key.values()}
    assert lasts == {max(v) for v in by_key.values()}


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_rank_within_keeps_all_rows_over_many_partitions(spark, keys):
    settings = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.range(4000, numPartitions=7).selectExpr(
            "id * 7919 % 4001 AS seq", "id % 3 AS k", "repeat(cast(id AS string), 20) AS payload")
        got = rows(rank_within(df, keys, "seq", "pos"))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    groups = {}
    for r in sorted(got, key=lambda r: r["seq"]):
        groups.setdefault(r["k"] if keys else 0, []).append(r["pos"])
    assert len(got) == 4000
    assert all(g == list(range(1, len(g) + 1)) for g in groups.values())


def test_return_request_without_isbn_gets_an_outcome(spark):
    lib = library(spark, books=[{"isbn": "a", "title": "a", "author": "x"}],
                  loans=[{"loan_id": 1, "book_id": "a", "member_id": 1}])
    req = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "seq BIGINT, isbn STRING")
    got = rows(lending.return_by_isbn(lib, req, "2024-07-01 12:00:00").outcomes, ["seq"])
    assert [(r["seq"], r["reason"]) for r in got] == [(1, "no_open_loan"), (2, None), (3, "no_open_loan")]


def test_running_values_over_many_partitions(spark, many_parts):
    rng = random.Random(8)
    data = [(None if rng.random() < 0.1 else "hot" if rng.random() < 0.5 else f"k{rng.randrange(5)}", s,
             rng.choice([None, rng.randrange(9)])) for s in range(300)]
    df = spark.createDataFrame(data, "k STRING, seq BIGINT, v INT")
    got = rows(running(df, ["k"], ["seq"], sums={"total": df.v}, lasts={"latest": df.v}), ["seq"])
    total, latest = {}, {}
    for row, (k, _, v) in zip(got, data):
        assert (row["total"], row["latest"]) == (total.get(k, 0), latest.get(k))
        if v is not None:
            total[k], latest[k] = total.get(k, 0) + v, v
