"""Mixed desk requests against a model that takes them one at a time."""

import datetime as dt
import random

import pytest

from lendlake.operators import batch, desk

from builders import library, rows

DAY = dt.date(2024, 1, 1)


def one_at_a_time(books, members, loans, held, requests):
    """Outcomes, the open loan of every copy, and the loans with their return days."""
    lent = {b: min(i for i, c, _ in loans if c == b) for b in {c for _, c, _ in loans}}
    back, held, outcomes = {i: None for i, _, _ in loans}, set(held), {}
    order = ["return", "checkout", "hold"]
    for kind, number, isbn, member, day in sorted(requests, key=lambda r: (r[4], order.index(r[0]), r[1])):
        reason = closed = None
        if kind == "return":
            closed = lent.pop(isbn, None)
            if closed is None:
                reason = "no_open_loan"
            else:
                back[closed] = day
        elif kind == "hold":
            reason = "already_reserved" if isbn in held else None
            held.add(isbn)
        elif isbn not in books:
            reason = "book_not_found"
        elif member not in members:
            reason = "member_not_found"
        elif isbn in lent:
            reason = "not_available"
        else:
            lent[isbn], back[number] = number, None
        outcomes[kind, number] = (reason, closed)
    return outcomes, lent, back


@pytest.mark.parametrize("seed", [1, 2])
def test_mixed_requests_in_order(spark, many_parts, seed):
    rng = random.Random(seed)
    loans = [(1, "b0", 1), (2, "b1", 2), (3, "b1", 1)]
    lib = library(spark, books=[{"isbn": f"b{i}", "title": "t", "author": "a", "availability_status": "Available"} for i in range(6)],
                  members=[{"member_id": i, "name": "n"} for i in range(4)],
                  loans=[{"loan_id": i, "book_id": b, "member_id": m} for i, b, m in loans],
                  book_reservations=[{"reservation_id": 1, "book_id": "b2", "member_id": 1, "status": "active"}])
    requests = [(rng.choice(["return", "return", "checkout", "checkout", "hold"]), 10 + i,
                 "b3" if rng.random() < 0.4 else f"b{rng.randrange(7)}", rng.randrange(5), DAY + dt.timedelta(rng.randrange(12)))
                for i in range(150)]
    res = desk.desk_batch(lib, spark.createDataFrame(requests, "kind STRING, id BIGINT, isbn STRING, member_id BIGINT, day DATE"))
    outcomes, lent, back = one_at_a_time({f"b{i}" for i in range(6)}, set(range(4)), loans, {"b2"}, requests)
    got = rows(res.outcomes)
    assert {(r["kind"], r["id"]): (r["reason"], r["closed_loan_id"]) for r in got} == outcomes
    assert all(r["ok"] == (r["reason"] is None) for r in got)
    assert {r["loan_id"]: r["return_date"] for r in rows(res.replaced["loans"]) + rows(res.appended["loans"])} == back
    status = {r["isbn"]: r["availability_status"] for r in rows(res.replaced["books"])}
    assert {b for b, s in status.items() if s == "Loaned"} == set(lent)


def test_busy_copies_in_order(spark, many_parts, monkeypatch):
    """The copy with 40 % of the requests is spread over tasks, the others are not."""
    monkeypatch.setattr(batch, "LARGE_GROUP", 45)
    test_mixed_requests_in_order(spark, many_parts, 3)


def test_requests_are_shuffled_once(spark, monkeypatch):
    plans, write = [], batch.materialize

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(batch, "materialize", watched)
    monkeypatch.setattr(desk, "materialize", watched)
    lib = library(spark, books=[{"isbn": "b1", "title": "t", "author": "a"}], members=[{"member_id": 1, "name": "n"}],
                  loans=[], book_reservations=[])
    requests = [("checkout", 1, "b1", 1, DAY), ("return", 1, "b1", 1, DAY + dt.timedelta(1))]
    res = desk.desk_batch(lib, spark.createDataFrame(requests, "kind STRING, id BIGINT, isbn STRING, member_id BIGINT, day DATE"))
    assert all(r["ok"] for r in rows(res.outcomes))
    # Member ids asked for and stored; requests and stored books by ISBN.
    assert sum(plan.count(" Exchange ") for plan in plans) <= 4, plans
