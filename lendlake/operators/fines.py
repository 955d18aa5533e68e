"""Fines: overdue assessment, listings, summaries and payments.

Money is computed exactly: elapsed seconds x daily rate / 86400 in decimal
arithmetic, rounded half-up to cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import SECONDS_PER_DAY, AsOf
from lendlake.functions.text import extract_email
from lendlake.operators.batch import assign_ids
from lendlake.operators.common import book_titles, member_names, zero_if_null
from lendlake.sources.tables import Library


def _priced_candidates(lib: Library) -> DataFrame:
    """Open loans of known members whose tier has a daily rate and that carry
    no overdue fine yet (paid or not).  Not yet filtered by date."""
    rates = (lib.member_tiers.filter(F.col("fine_per_day").isNotNull())
             .select(F.col("tier_id").alias("membership_tier"), "fine_per_day"))
    members = lib.members.select("member_id", "membership_tier").join(rates, "membership_tier")
    fined = (lib.fines.filter((F.col("fine_type") == "overdue") & F.col("loan_id").isNotNull())
             .select("loan_id"))
    return (lib.loans.filter(F.col("return_date").isNull() & F.col("due_date").isNotNull())
            .select("loan_id", "member_id", "due_date")
            .join(members, "member_id")
            .join(fined, "loan_id", "left_anti"))


def _price(df: DataFrame, as_of_seconds, as_of_days) -> DataFrame:
    """Add days_overdue and amount for an as-of given as columns."""
    seconds = (as_of_seconds - F.unix_date("due_date").cast("long") * SECONDS_PER_DAY)
    amount = F.round(seconds.cast("decimal(20,0)") * F.col("fine_per_day")
                     / F.lit(SECONDS_PER_DAY).cast("decimal(10,0)"), 2).cast("decimal(10,2)")
    days = as_of_days - F.unix_date("due_date").cast("double")
    return df.withColumn("days_overdue", days).withColumn("amount", amount)


def _describe() -> F.Column:
    return F.format_string("Overdue fine for %.2f days at $%.2f/day", F.col("days_overdue"),
                           F.col("fine_per_day").cast("double"))


def assess_overdue_fines(lib: Library, as_of=None) -> DataFrame:
    """One new unpaid overdue fine per overdue loan that has none yet.

    Fines are priced by the member's tier rate; members without a tier
    that has a rate are skipped and existing fines are never topped up.
    Re-running with the same ``as_of`` over the updated fines adds nothing.
    """
    a = AsOf.of(as_of)
    due = _priced_candidates(lib).filter(F.col("due_date") < a.today_col())
    priced = _price(due, F.lit(a.epoch_seconds), F.lit(a.epoch_days))
    with_ids = assign_ids(priced, "loan_id", lib.fines, "fine_id", "fine_id")
    return with_ids.select(
        "loan_id", "member_id", "fine_id", "days_overdue", "amount",
        F.lit("overdue").alias("fine_type"), F.lit("unpaid").alias("status"),
        a.today_col().alias("issue_date"), _describe().alias("description"))


def new_fine_rows(assessed: DataFrame) -> DataFrame:
    """Assessment output shaped as rows of the fines table."""
    return assessed.select("fine_id", "member_id", "loan_id", "fine_type", "amount",
                           "issue_date", F.lit(None).cast("date").alias("due_date"),
                           F.lit(None).cast("date").alias("paid_date"), "status", "description")


ASSESS_OVERDUE_FINES_SQL = """
SELECT l.loan_id, l.member_id,
       (DATE '2024-07-01' - l.due_date) + 0.5 AS days_overdue,
       round(((DATE '2024-07-01' - l.due_date) * 86400 + 43200)::DECIMAL(20,0) * t.fine_per_day / 86400, 2)::DECIMAL(10,2) AS amount,
       'overdue' AS fine_type, 'unpaid' AS status, DATE '2024-07-01' AS issue_date
FROM loans l JOIN members m ON m.member_id = l.member_id
JOIN member_tiers t ON t.tier_id = m.membership_tier AND t.fine_per_day IS NOT NULL
WHERE l.return_date IS NULL AND l.due_date < DATE '2024-07-01'
  AND NOT EXISTS (SELECT 1 FROM fines f WHERE f.loan_id = l.loan_id AND f.fine_type = 'overdue')
"""


def overdue_letters(lib: Library, new_fines: DataFrame, as_of=None) -> DataFrame:
    """What every member with overdue loans owes, ``new_fines`` (rows of the fines
    table made by this run) included, and the address for the letter."""
    a = AsOf.of(as_of)
    late = (lib.loans.filter(F.col("return_date").isNull() & (F.col("due_date") < a.today_col()))
            .groupBy("member_id").agg(F.count(F.lit(1)).alias("overdue_loans")))
    fresh = new_fines.groupBy("member_id").agg(F.count(F.lit(1)).alias("new_fines"),
                                               F.sum("amount").alias("new_amount"))
    owed = (lib.fines.unionByName(new_fines).filter(F.col("status") == "unpaid")
            .groupBy("member_id").agg(F.sum("amount").alias("unpaid_amount")))

    def money(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)").alias(c)

    return (lib.members.select("member_id", "name", "contact_info").join(late, "member_id")
            .join(fresh, "member_id", "left").join(owed, "member_id", "left")
            .select("member_id", "overdue_loans", zero_if_null("new_fines"), money("new_amount"),
                    money("unpaid_amount"), extract_email(F.col("contact_info")).alias("email"),
                    "name"))


def letter_text() -> F.Column:
    """Text of the letter to one borrower."""
    return F.format_string(
        "%s,\n\nbooks still to bring back: %d\nfines open on your account: $%s\n\n"
        "The desk takes both during opening hours.", F.col("name"), F.col("overdue_loans"),
        F.col("unpaid_amount").cast("string"))


def daily_fine_runs(lib: Library, start="2024-06-01", end="2024-07-01") -> DataFrame:
    """Replay the assessment at noon UTC of every day from ``start`` to ``end``.

    Each run sees the fines of earlier runs, and loan states are as stored,
    so a loan is fined exactly once: by the first run whose day is after its
    due date, i.e. on max(start, due_date + 1) if that is not after ``end``.
    That closed form gives the same fines as running the days in order,
    in one pass over the loans.
    """
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    run_date = F.greatest(F.lit(start_d), F.date_add("due_date", 1))
    runs = (_priced_candidates(lib).withColumn("run_date", run_date)
            .filter(F.col("run_date") <= F.lit(end_d)))
    noon_seconds = F.unix_date("run_date").cast("long") * SECONDS_PER_DAY + SECONDS_PER_DAY // 2
    noon_days = F.unix_date("run_date").cast("double") + 0.5
    return (_price(runs, noon_seconds, noon_days)
            .select("loan_id", "run_date", "member_id", "days_overdue", "amount"))


DAILY_FINE_RUNS_SQL = """
WITH c AS (SELECT l.loan_id, l.member_id, l.due_date, t.fine_per_day,
                  greatest(DATE '2024-06-01', l.due_date + 1) AS run_date
           FROM loans l JOIN members m ON m.member_id = l.member_id
           JOIN member_tiers t ON t.tier_id = m.membership_tier AND t.fine_per_day IS NOT NULL
           WHERE l.return_date IS NULL AND l.due_date IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM fines f WHERE f.loan_id = l.loan_id
                             AND f.fine_type = 'overdue'))
SELECT loan_id, run_date, member_id, (run_date - due_date) + 0.5 AS days_overdue,
       round(((run_date - due_date) * 86400 + 43200)::DECIMAL(20,0) * fine_per_day / 86400, 2)
         ::DECIMAL(10,2) AS amount
FROM c WHERE run_date <= DATE '2024-07-01'
"""


def _titles_of_loans(lib: Library) -> DataFrame:
    return (lib.loans.select("loan_id", "book_id")
            .join(book_titles(lib.books), "book_id").select("loan_id", "title"))


def member_fines(lib: Library, member_id: int | None = None) -> DataFrame:
    """Every fine (orphans included) with the title of its loan's book."""
    fines = lib.fines
    if member_id is not None:
        fines = fines.filter(F.col("member_id") == member_id)
    return (fines.join(_titles_of_loans(lib), "loan_id", "left")
            .select("fine_id", "member_id", "loan_id", "fine_type", "amount", "issue_date",
                    "status", "paid_date", "title")
            .orderBy(F.desc("issue_date"), "fine_id"))


MEMBER_FINES_SQL = """
SELECT f.fine_id, f.member_id, f.loan_id, f.fine_type, f.amount, f.issue_date, f.status,
       f.paid_date, b.title
FROM fines f LEFT JOIN loans l ON l.loan_id = f.loan_id LEFT JOIN books b ON b.isbn = l.book_id
"""


def unpaid_fines(lib: Library) -> DataFrame:
    """Unpaid fines of known members with the book title, newest first."""
    return (lib.fines.filter(F.col("status") == "unpaid")
            .join(member_names(lib.members), "member_id")
            .join(_titles_of_loans(lib), "loan_id", "left")
            .select("fine_id", "member_id", "member_name", "fine_type", "amount", "issue_date",
                    "title")
            .orderBy(F.desc("issue_date"), "fine_id"))


UNPAID_FINES_SQL = """
SELECT f.fine_id, f.member_id, m.name AS member_name, f.fine_type, f.amount, f.issue_date, b.title
FROM fines f JOIN members m ON m.member_id = f.member_id
LEFT JOIN loans l ON l.loan_id = f.loan_id LEFT JOIN books b ON b.isbn = l.book_id
WHERE f.status = 'unpaid'
"""


def unpaid_fines_summary(lib: Library) -> DataFrame:
    """Sum, count and mean of unpaid fines owed by known members."""
    owed = (lib.fines.filter(F.col("status") == "unpaid")
            .join(lib.members.select("member_id"), "member_id", "left_semi"))
    return owed.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("fine_count"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("mean_amount"))


UNPAID_FINES_SUMMARY_SQL = """
SELECT COALESCE(sum(amount), 0)::DECIMAL(20,2) AS total_amount, count(*) AS fine_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean_amount
FROM fines f WHERE status = 'unpaid' AND member_id IN (SELECT member_id FROM members)
"""


def revenue_overview(lib: Library) -> DataFrame:
    """Collected and pending amounts and the number of fines."""
    return lib.fines.agg(
        F.coalesce(F.sum(F.when(F.col("status") == "paid", F.col("amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("collected"),
        F.coalesce(F.sum(F.when(F.col("status") == "unpaid", F.col("amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("pending"),
        F.count(F.lit(1)).alias("fine_count"))


REVENUE_OVERVIEW_SQL = """
SELECT COALESCE(sum(amount) FILTER (WHERE status = 'paid'), 0)::DECIMAL(20,2) AS collected,
       COALESCE(sum(amount) FILTER (WHERE status = 'unpaid'), 0)::DECIMAL(20,2) AS pending,
       count(*) AS fine_count FROM fines
"""


def pay_fines(lib: Library, requests: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Mark requested fines paid today (even if already paid).

    ``requests`` has a ``fine_id`` column.  Returns (outcomes, new fines):
    one outcome per distinct requested id, unknown ids rejected 'not_found'.
    """
    a = AsOf.of(as_of)
    ids = requests.select("fine_id").distinct()
    known = lib.fines.select("fine_id").withColumn("_known", F.lit(True))
    outcomes = (ids.join(known, "fine_id", "left")
                .select("fine_id", F.col("_known").isNotNull().alias("ok"),
                        F.when(F.col("_known").isNull(), "not_found").alias("reason"),
                        F.when(F.col("_known").isNotNull(), a.today_col()).alias("paid_date")))
    hit = ids.withColumn("_hit", F.lit(True))
    fines = (lib.fines.join(hit, "fine_id", "left")
             .withColumn("status", F.when(F.col("_hit"), "paid").otherwise(F.col("status")))
             .withColumn("paid_date", F.when(F.col("_hit"), a.today_col())
                         .otherwise(F.col("paid_date")))
             .select(*lib.fines.columns))
    return outcomes, fines
