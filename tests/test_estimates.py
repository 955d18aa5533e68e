"""Approximate statistics stay within their stated bounds of the exact
values, computed here by brute force in DuckDB."""

import pytest

from lendlake.plans import jobs

from oracle import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_active_borrowers_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(
        "SELECT date_trunc('month', loan_date)::DATE, count(DISTINCT member_id) FROM loans "
        "WHERE loan_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r["month"]: r["borrowers"] for r in jobs.monthly_active_borrowers(spark, path).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loan_duration_quantiles_rank_bounds(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    durations = {}
    for genre, days in con.execute(
            "SELECT b.genre, l.return_date - l.loan_date FROM loans l JOIN books b "
            "ON b.isbn = l.book_id WHERE l.loan_date IS NOT NULL "
            "AND l.return_date IS NOT NULL").fetchall():
        durations.setdefault(genre, []).append(days)
    got = {r["genre"]: r for r in jobs.loan_duration_quantiles(spark, path).collect()}
    assert set(got) == set(durations)
    for genre, values in durations.items():
        n = len(values)
        assert got[genre]["loans"] == n
        for q, v in ((0.5, got[genre]["p50"]), (0.9, got[genre]["p90"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    total = con.execute("SELECT count(*) FROM loans").fetchone()[0]
    exact = dict(con.execute("SELECT book_id, count(*) FROM loans GROUP BY 1").fetchall())
    got = {r["book_id"]: r["est_loans"] for r in jobs.heavy_hitter_books(spark, path).collect()}
    for book, n in exact.items():
        if n >= 0.001 * total:
            assert book in got
        if n < 0.0005 * total:
            assert book not in got
    for book, est in got.items():
        assert abs(est - exact[book]) <= 0.0005 * total
