"""Loan reports: open, overdue and due-soon loans, histories and trends.

A loan is open while ``return_date`` is NULL and overdue when open with
``due_date`` before today.  Joins to books (on the exact ISBN text) and to
members are inner unless a report says otherwise, so orphan loans drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf, days_since
from lendlake.operators.common import book_titles, member_names, top_n, top_per, zero_if_null
from lendlake.sources.tables import Library



def is_open():
    return F.col("return_date").isNull()



def _overdue(a: AsOf):
    return is_open() & (F.col("due_date") < a.today_col())


def active_loans(lib: Library, as_of=None) -> DataFrame:
    """Open loans with book and borrower, labelled Overdue or Active."""
    a = AsOf.of(as_of)
    return (lib.loans.filter(is_open())
            .join(book_titles(lib.books, "author"), "book_id")
            .join(member_names(lib.members), "member_id")
            .select("loan_id", "title", "author", "member_name", "loan_date", "due_date",
                    F.when(F.col("due_date") < a.today_col(), "Overdue")
                    .otherwise("Active").alias("status"))
            .orderBy("due_date", "loan_id"))


ACTIVE_LOANS_SQL = """
SELECT l.loan_id, b.title, b.author, m.name AS member_name, l.loan_date, l.due_date,
       CASE WHEN l.due_date < DATE '2024-07-01' THEN 'Overdue' ELSE 'Active' END AS status
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
WHERE l.return_date IS NULL
"""


def overdue_loans(lib: Library, as_of=None) -> DataFrame:
    """Overdue loans with book, borrower contact and fractional days overdue,
    oldest due date first."""
    a = AsOf.of(as_of)
    return (lib.loans.filter(_overdue(a))
            .join(book_titles(lib.books, "author"), "book_id")
            .join(member_names(lib.members, "contact_info"), "member_id")
            .select("loan_id", "title", "author", "member_name", "contact_info", "due_date",
                    days_since(F.col("due_date"), a).alias("days_overdue"))
            .orderBy("due_date", "loan_id"))


OVERDUE_LOANS_SQL = """
SELECT l.loan_id, b.title, b.author, m.name AS member_name, m.contact_info, l.due_date,
       (DATE '2024-07-01' - l.due_date) + 0.5 AS days_overdue
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
WHERE l.return_date IS NULL AND l.due_date < DATE '2024-07-01'
"""


def loans_due_soon(lib: Library, as_of=None, days_ahead: int = 3) -> DataFrame:
    """Open loans due from today to today + days_ahead, both inclusive."""
    a = AsOf.of(as_of)
    return (lib.loans.filter(is_open() & F.col("due_date").between(
                a.today_col(), F.date_add(a.today_col(), days_ahead)))
            .join(book_titles(lib.books, "author"), "book_id")
            .join(member_names(lib.members, "contact_info"), "member_id")
            .select("loan_id", "member_name", "contact_info", "title", "author", "due_date")
            .orderBy("due_date", "loan_id"))


LOANS_DUE_SOON_SQL = """
SELECT l.loan_id, m.name AS member_name, m.contact_info, b.title, b.author, l.due_date
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
WHERE l.return_date IS NULL AND l.due_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-04'
"""


def borrowing_history(lib: Library, as_of=None, renewal_cap: int = 3,
                      member_id: int | None = None) -> DataFrame:
    """Every loan with book, return state, overdue flag and renewals left."""
    a = AsOf.of(as_of)
    loans = lib.loans
    if member_id is not None:
        loans = loans.filter(F.col("member_id") == member_id)
    used = F.coalesce(F.col("renewals_used"), F.lit(0))
    return (loans.join(book_titles(lib.books, "author"), "book_id")
            .select("loan_id", "member_id", F.col("book_id").alias("isbn"), "title", "author",
                    "loan_date", "due_date", "return_date",
                    F.col("return_date").isNotNull().alias("returned"),
                    F.coalesce(_overdue(a), F.lit(False)).alias("is_overdue"),
                    used.cast("int").alias("renewals_used"),
                    F.when(is_open(), F.lit(renewal_cap) - used).otherwise(0)
                    .cast("int").alias("renewals_left"))
            .orderBy(F.desc("loan_date"), "loan_id"))


BORROWING_HISTORY_SQL = """
SELECT l.loan_id, l.member_id, l.book_id AS isbn, b.title, b.author, l.loan_date, l.due_date,
       l.return_date, l.return_date IS NOT NULL AS returned,
       COALESCE(l.return_date IS NULL AND l.due_date < DATE '2024-07-01', false) AS is_overdue,
       CAST(COALESCE(l.renewals_used, 0) AS INTEGER) AS renewals_used,
       CAST(CASE WHEN l.return_date IS NULL THEN 3 - COALESCE(l.renewals_used, 0) ELSE 0 END
            AS INTEGER) AS renewals_left
FROM loans l JOIN books b ON b.isbn = l.book_id
"""


def member_loans(lib: Library, member_id: int | None = None, as_of=None) -> DataFrame:
    """A member's (or every member's) loans with title and an overdue flag,
    newest first."""
    return (borrowing_history(lib, as_of, member_id=member_id)
            .select("loan_id", "member_id", "title", "author", "loan_date", "due_date",
                    "return_date", "is_overdue"))


MEMBER_LOANS_SQL = """
SELECT l.loan_id, l.member_id, b.title, b.author, l.loan_date, l.due_date, l.return_date,
       COALESCE(l.return_date IS NULL AND l.due_date < DATE '2024-07-01', false) AS is_overdue
FROM loans l JOIN books b ON b.isbn = l.book_id
"""


def renewal_status(lib: Library, as_of=None, renewal_cap: int = 3) -> DataFrame:
    """Open loans: whole days until due (toward zero), renewability, status."""
    a = AsOf.of(as_of)
    until = F.coalesce((-days_since(F.col("due_date"), a)).cast("int"), F.lit(0))
    overdue = F.coalesce(F.col("due_date") < a.today_col(), F.lit(False))
    used = F.coalesce(F.col("renewals_used"), F.lit(0))
    left = F.lit(renewal_cap) - used
    return (lib.loans.filter(is_open())
            .join(book_titles(lib.books), "book_id")
            .select("loan_id", "member_id", "title", "due_date",
                    until.alias("days_until_due"), overdue.alias("is_overdue"),
                    used.cast("int").alias("renewals_used"), left.cast("int").alias("renewals_left"),
                    ((left > 0) & ~overdue).alias("can_renew"),
                    F.when(overdue, "Overdue").when(until <= 3, "Due Soon")
                    .otherwise("Active").alias("status"))
            .orderBy("due_date", "loan_id"))


RENEWAL_STATUS_SQL = """
SELECT l.loan_id, l.member_id, b.title, l.due_date,
       COALESCE(CAST(trunc(epoch(l.due_date::TIMESTAMP) / 86400.0
                - epoch(TIMESTAMP '2024-07-01 12:00:00') / 86400.0) AS INTEGER), 0) AS days_until_due,
       COALESCE(l.due_date < DATE '2024-07-01', false) AS is_overdue,
       CAST(COALESCE(l.renewals_used, 0) AS INTEGER) AS renewals_used,
       CAST(3 - COALESCE(l.renewals_used, 0) AS INTEGER) AS renewals_left,
       (3 - COALESCE(l.renewals_used, 0)) > 0 AND NOT COALESCE(l.due_date < DATE '2024-07-01', false)
         AS can_renew,
       CASE WHEN COALESCE(l.due_date < DATE '2024-07-01', false) THEN 'Overdue'
            WHEN COALESCE(CAST(trunc(epoch(l.due_date::TIMESTAMP) / 86400.0
                 - epoch(TIMESTAMP '2024-07-01 12:00:00') / 86400.0) AS INTEGER), 0) <= 3
            THEN 'Due Soon' ELSE 'Active' END AS status
FROM loans l JOIN books b ON b.isbn = l.book_id
WHERE l.return_date IS NULL
"""


def member_recent_returns(lib: Library, n: int = 5) -> DataFrame:
    """Each member's latest returned loans, up to ``n``."""
    returned = (lib.loans.filter(F.col("return_date").isNotNull())
                .join(book_titles(lib.books, "author"), "book_id"))
    return (top_per(returned, "member_id", [F.desc("return_date"), F.asc("loan_id")], n)
            .select("member_id", "rank", "loan_id", "title", "author", "return_date"))


MEMBER_RECENT_RETURNS_SQL = """
SELECT * FROM (
  SELECT l.member_id,
         CAST(row_number() OVER (PARTITION BY l.member_id
              ORDER BY l.return_date DESC, l.loan_id) AS INTEGER) AS rank,
         l.loan_id, b.title, b.author, l.return_date
  FROM loans l JOIN books b ON b.isbn = l.book_id WHERE l.return_date IS NOT NULL)
WHERE rank <= 5
"""


def _latest(lib: Library, loans: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` loans of known books and members; titles and names are looked up
    for those alone."""
    known = (loans.join(book_titles(lib.books).select("book_id"), "book_id", "left_semi")
             .join(lib.members.select("member_id"), "member_id", "left_semi"))
    return (top_n(known, order, n).join(book_titles(lib.books), "book_id")
            .join(member_names(lib.members), "member_id").orderBy("rank"))


def recent_returns(lib: Library, n: int = 10) -> DataFrame:
    """The latest returns across the library."""
    returned = lib.loans.filter(F.col("return_date").isNotNull())
    return (_latest(lib, returned, [F.desc("return_date"), F.asc("loan_id")], n)
            .select("rank", "loan_id", "title", "member_name", "loan_date", "return_date"))


RECENT_RETURNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l.return_date DESC, l.loan_id) AS INTEGER) AS rank,
       l.loan_id, b.title, m.name AS member_name, l.loan_date, l.return_date
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
WHERE l.return_date IS NOT NULL
ORDER BY rank LIMIT 10
"""


def recent_loans(lib: Library, n: int = 10) -> DataFrame:
    """The latest loans across the library (undated loans last)."""
    return (_latest(lib, lib.loans, [F.desc_nulls_last("loan_date"), F.asc("loan_id")], n)
            .select("rank", "loan_id", F.col("book_id").alias("isbn"), "title", "member_name",
                    "loan_date", "due_date"))


RECENT_LOANS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l.loan_date DESC NULLS LAST, l.loan_id) AS INTEGER) AS rank,
       l.loan_id, l.book_id AS isbn, b.title, m.name AS member_name, l.loan_date, l.due_date
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
ORDER BY rank LIMIT 10
"""


def recent_activity(lib: Library, as_of=None, days: int = 7, n: int = 10) -> DataFrame:
    """The latest loans of the past week, tagged as loan activity."""
    a = AsOf.of(as_of)
    joined = (lib.loans.filter(F.col("loan_date") >= a.days_ago(days))
              .join(book_titles(lib.books), "book_id")
              .join(member_names(lib.members), "member_id"))
    return (top_n(joined, [F.desc("loan_date"), F.asc("loan_id")], n)
            .select("rank", F.lit("loan").alias("activity_type"), "loan_id", "title",
                    "member_name", "loan_date"))


RECENT_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l.loan_date DESC, l.loan_id) AS INTEGER) AS rank,
       'loan' AS activity_type, l.loan_id, b.title, m.name AS member_name, l.loan_date
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
WHERE l.loan_date >= DATE '2024-06-24'
ORDER BY rank LIMIT 10
"""


def loan_history(lib: Library) -> DataFrame:
    """All loans labelled Active, Returned Late or Returned On Time."""
    status = (F.when(is_open(), "Active")
              .when(F.col("return_date") > F.col("due_date"), "Returned Late")
              .otherwise("Returned On Time"))
    return (lib.loans.join(book_titles(lib.books, "author"), "book_id")
            .join(member_names(lib.members), "member_id")
            .select("loan_id", "title", "author", "member_name", "loan_date", "due_date",
                    "return_date", status.alias("status"))
            .orderBy(F.desc("loan_date"), "loan_id"))


LOAN_HISTORY_SQL = """
SELECT l.loan_id, b.title, b.author, m.name AS member_name, l.loan_date, l.due_date,
       l.return_date,
       CASE WHEN l.return_date IS NULL THEN 'Active'
            WHEN l.return_date > l.due_date THEN 'Returned Late'
            ELSE 'Returned On Time' END AS status
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
"""


def loan_trends(lib: Library, as_of=None, days: int = 30, last: int | None = None) -> DataFrame:
    """Loans per day from today - days (no upper bound, no gap filling), with
    the busiest day's count of the period for scaling a chart; ``last``
    keeps only the latest days while still scaling by the whole period."""
    a = AsOf.of(as_of)
    daily = (lib.loans.filter(F.col("loan_date") >= a.days_ago(days))
             .groupBy(F.col("loan_date").alias("loan_day"))
             .agg(F.count(F.lit(1)).alias("loans")))
    peak = daily.agg(F.max("loans").alias("period_max"))
    out = daily.crossJoin(F.broadcast(peak))
    if last is not None:
        out = top_n(out, [F.desc("loan_day")], last).drop("rank")
    return out.orderBy("loan_day")


LOAN_TRENDS_SQL = """
SELECT loan_day, loans, max(loans) OVER () AS period_max FROM (
  SELECT loan_date AS loan_day, count(*) AS loans FROM loans
  WHERE loan_date >= DATE '2024-06-01' GROUP BY loan_date)
"""


def avg_loan_days(lib: Library) -> DataFrame:
    """Mean whole days from loan to return over returned loans."""
    both = lib.loans.filter(F.col("loan_date").isNotNull() & F.col("return_date").isNotNull())
    return both.agg(
        F.avg(F.datediff("return_date", "loan_date")).cast("double").alias("avg_loan_days"),
        F.count(F.lit(1)).alias("returned_loans"))


AVG_LOAN_DAYS_SQL = """
SELECT CAST(avg(return_date - loan_date) AS DOUBLE) AS avg_loan_days, count(*) AS returned_loans
FROM loans WHERE loan_date IS NOT NULL AND return_date IS NOT NULL
"""


def open_loans_audit(lib: Library) -> DataFrame:
    """All open loans, orphans kept, with fallback labels for missing rows."""
    books = book_titles(lib.books).withColumn("_book", F.lit(True))
    members = member_names(lib.members).withColumn("_member", F.lit(True))
    return (lib.loans.filter(is_open())
            .join(books, "book_id", "left")
            .join(members, "member_id", "left")
            .select("loan_id",
                    F.coalesce("title", "book_id").alias("title"),
                    F.coalesce("member_name", F.format_string("Member %d", "member_id"))
                    .alias("member_name"),
                    "due_date",
                    F.col("_book").isNotNull().alias("book_found"),
                    F.col("_member").isNotNull().alias("member_found")))


OPEN_LOANS_AUDIT_SQL = """
SELECT l.loan_id, COALESCE(b.title, l.book_id) AS title,
       COALESCE(m.name, 'Member ' || CAST(l.member_id AS VARCHAR)) AS member_name, l.due_date,
       b.isbn IS NOT NULL AS book_found, m.member_id IS NOT NULL AS member_found
FROM loans l LEFT JOIN books b ON b.isbn = l.book_id
LEFT JOIN members m ON m.member_id = l.member_id
WHERE l.return_date IS NULL
"""


DATE_RANGE_REPORT_SQL = """
SELECT b.title AS item, 'Borrowed by ' || m.name AS details, l.loan_date AS date,
       CASE WHEN l.return_date IS NULL THEN 'Active' ELSE 'Returned' END AS status
FROM loans l JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
"""


def date_range_report(lib: Library, report_type: str = "loans", start=None,
                      end=None) -> DataFrame:
    """A custom report as (item, details, date, status) rows between optional
    dates (inclusive).  Books filter on their publication year."""
    import datetime as dt

    start_d = dt.date.fromisoformat(str(start)) if start else None
    end_d = dt.date.fromisoformat(str(end)) if end else None
    if report_type == "loans":
        df = (lib.loans.join(book_titles(lib.books), "book_id")
              .join(member_names(lib.members), "member_id")
              .select(F.col("title").alias("item"),
                      F.concat(F.lit("Borrowed by "), F.col("member_name")).alias("details"),
                      F.col("loan_date").alias("date"),
                      F.when(is_open(), "Active").otherwise("Returned").alias("status")))
    elif report_type == "books":
        df = lib.books.select(
            F.col("title").alias("item"),
            F.concat_ws(" - ", "author", "genre").alias("details"),
            F.make_date(F.col("publication_year"), F.lit(1), F.lit(1)).alias("date"),
            F.col("availability_status").alias("status"))
        if start_d is not None:
            df = df.filter(F.col("date") >= F.lit(dt.date(start_d.year, 1, 1)))
        if end_d is not None:
            df = df.filter(F.col("date") <= F.lit(dt.date(end_d.year, 1, 1)))
        return df
    elif report_type == "members":
        df = lib.members.select(
            F.col("name").alias("item"), F.col("contact_info").alias("details"),
            F.col("registration_date").alias("date"), F.col("status"))
    elif report_type == "fines":
        df = (lib.fines.join(member_names(lib.members), "member_id")
              .select(F.col("member_name").alias("item"),
                      F.format_string("%s fine of %s", F.col("fine_type"),
                                      F.col("amount").cast("string")).alias("details"),
                      F.col("issue_date").alias("date"), F.col("status")))
    else:
        raise ValueError(f"unknown report type: {report_type}")
    if start_d is not None:
        df = df.filter(F.col("date") >= F.lit(start_d))
    if end_d is not None:
        df = df.filter(F.col("date") <= F.lit(end_d))
    return df


def daily_circulation(lib: Library, start="2018-01-01", end="2024-06-30") -> DataFrame:
    """Per calendar day: copies lent and returned, and copies out and overdue at its close.

    A loan changes these figures on at most four days: when it is lent, falls
    overdue and comes back.  The changes are summed per day and then added up
    over the days, so the work grows with the loans, not with loans times days.
    Changes from before ``start`` count on ``start`` for the two running figures.
    """
    first, last = (F.lit(str(d)).cast("date") for d in (start, end))
    lent, back = F.col("loan_date"), F.col("return_date")
    out = lent.isNotNull() & (back.isNull() | (back > lent))
    late = F.when(F.col("due_date").isNotNull(), F.greatest(lent, F.date_add("due_date", 1)))
    overdue = out & late.isNotNull() & (back.isNull() | (back > late))

    def change(day: Column, **counts: Column | int) -> Column:
        names = ("lent", "returned", "on_loan", "overdue")
        return F.struct(day.alias("day"),
                        *[F.lit(counts.get(n, 0)).cast("long").alias(n) for n in names])

    changes = (lib.loans.select(F.inline(F.array(
        change(lent, lent=1, on_loan=out.cast("int")),
        change(F.when(overdue, late), overdue=1),
        change(back, returned=1, on_loan=-F.coalesce(out, F.lit(False)).cast("int"),
               overdue=-F.coalesce(overdue, F.lit(False)).cast("int")))))
        .filter(F.col("day") <= last))
    inside = F.col("day") >= first
    daily = (changes.select(F.greatest("day", first).alias("day"), "on_loan", "overdue",
                            *[F.when(inside, F.col(c)).alias(c) for c in ("lent", "returned")])
             .groupBy("day").agg(*[F.sum(c).alias(c)
                                   for c in ("lent", "returned", "on_loan", "overdue")]))
    days = lib.spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    running = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("on_loan", "overdue")]
    return days.join(daily, "day", "left").select(
        "day", zero_if_null("lent"), zero_if_null("returned"), *running)


DAILY_CIRCULATION_SQL = """
SELECT d.day::DATE AS day, count(*) FILTER (WHERE loan_date = d.day) AS lent,
       count(*) FILTER (WHERE return_date = d.day) AS returned,
       count(*) FILTER (WHERE loan_date <= d.day AND (return_date IS NULL OR return_date > d.day)) AS on_loan,
       count(*) FILTER (WHERE loan_date <= d.day AND (return_date IS NULL OR return_date > d.day)
                        AND due_date < d.day) AS overdue
FROM generate_series(DATE '2018-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS d(day) CROSS JOIN loans
GROUP BY d.day
"""
