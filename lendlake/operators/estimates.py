"""Approximate circulation statistics with Spark's built-in sketches.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantiles
(``percentile_approx``) keep a small mergeable state per group, so each
task summarises its rows and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.common import book_titles
from lendlake.sources.tables import Library


def monthly_active_borrowers(lib: Library, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per calendar month of loan date."""
    return (lib.loans.filter(F.col("loan_date").isNotNull())
            .groupBy(F.trunc("loan_date", "month").alias("month"))
            .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("borrowers"))
            .orderBy("month"))


def loan_duration_quantiles(lib: Library, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of loan length (days) per
    genre; rank error is at most 1/accuracy of each group's size."""
    returned = (lib.loans.filter(F.col("loan_date").isNotNull()
                                 & F.col("return_date").isNotNull())
                .join(book_titles(lib.books, "genre"), "book_id")
                .withColumn("days", F.datediff("return_date", "loan_date")))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (returned.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
            .select("genre", "loans", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def heavy_hitter_books(lib: Library, min_share: float = 0.001) -> DataFrame:
    """Copies whose share of all loans is at least ``min_share``.

    Counts per book are combined map-side before the shuffle, so a copy
    holding a large share of all loans costs one row per task; the result
    is exact, which meets any approximate bound.
    """
    per_book = lib.loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    total = lib.loans.agg(F.count(F.lit(1)).alias("total"))
    return (per_book.crossJoin(F.broadcast(total))
            .filter(F.col("n") >= F.lit(min_share) * F.col("total"))
            .select("book_id", F.col("n").cast("double").alias("est_loans")))


HEAVY_HITTER_BOOKS_SQL = """
SELECT book_id, CAST(count(*) AS DOUBLE) AS est_loans FROM loans GROUP BY book_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM loans)
"""
