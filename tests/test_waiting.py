"""Waiting lists against a model that hands out one copy after the other."""

import datetime as dt
import random

import pytest

from lendlake.operators import waiting

from builders import library, rows

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("holds,longest", [(90, 9), (400, 40)])
def test_copies_go_to_the_longest_wait(spark, many_parts, holds, longest):
    rng = random.Random(holds)
    books = {f"b{i}": "hot" if i < 4 else f"t{i // 2}" for i in range(12)}

    def day():
        return DAY + dt.timedelta(rng.randrange(120))

    reserved = [{"reservation_id": i, "book_id": rng.choice(["b1", f"b{rng.randrange(13)}"]), "member_id": 1,
                 "status": rng.choice(["active"] * 5 + ["cancelled"]), "reservation_date": rng.choice([day()] * 9 + [None])} for i in range(holds)]
    for r in reserved:
        if r["reservation_date"] and rng.random() < 0.95:
            r["expiry_date"] = r["reservation_date"] + dt.timedelta(rng.randrange(-1, longest))
    loans = [{"loan_id": i, "book_id": rng.choice(["b0", f"b{rng.randrange(13)}"]), "member_id": 1,
              "return_date": rng.choice([day(), None])} for i in range(holds)]
    open_ = {r["reservation_id"]: r for r in reserved if r["status"] == "active" and r["reservation_date"] and r["book_id"] in books}
    want = {i: (None, None, None) for i in open_}
    for loan in sorted((x for x in loans if x["return_date"] and x["book_id"] in books), key=lambda x: (x["return_date"], x["loan_id"])):
        back = loan["return_date"]
        waits = [(r["reservation_date"], i) for i, r in open_.items() if want[i][0] is None and books[r["book_id"]] == books[loan["book_id"]]
                 and r["reservation_date"] <= back <= (r.get("expiry_date") or back)]
        if waits:
            want[min(waits)[1]] = (back, loan["book_id"], loan["loan_id"])
    lib = library(spark, books=[{"isbn": b, "title": t, "author": "a"} for b, t in books.items()], book_reservations=reserved, loans=loans)
    got = rows(waiting.serve_waiting_lists(lib))
    assert {r["reservation_id"]: (r["served_date"], r["isbn"], r["loan_id"]) for r in got} == want
    assert len(got) == len(want) and sum(w[0] is not None for w in want.values()) > 10
