"""Batch circulation changes: checkouts, returns by loan id and by ISBN.

Each function takes a request DataFrame with a unique ``seq`` and returns
the outcome rows plus the changed tables, with the meaning of applying the
requests one at a time in ``seq`` order.  Nothing is written here; the
caller publishes the changed tables together (see ``lendlake.plans.apply``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.operators.audit import audit_rows
from lendlake.operators.batch import assign_ids, first_per_key, materialize, rank_within
from lendlake.operators.messaging import user_of_member
from lendlake.sources.tables import Library


@dataclass
class BatchResult:
    """Outcome rows and the tables a batch changes (new full tables or rows
    to append, as named)."""

    outcomes: DataFrame
    replaced: dict[str, DataFrame]
    appended: dict[str, DataFrame]


def _set_status(books: DataFrame, isbns: DataFrame, status: str) -> DataFrame:
    hit = isbns.select(F.col("isbn")).distinct().withColumn("_hit", F.lit(True))
    return (books.join(hit, "isbn", "left")
            .withColumn("availability_status",
                        F.when(F.col("_hit"), F.lit(status))
                        .otherwise(F.col("availability_status")))
            .select(*books.columns))


def checkout_books(lib: Library, requests: DataFrame, as_of=None, loan_days: int = 14,
                   check_member: bool = True) -> BatchResult:
    """Lend books (requests: seq, isbn, member_id).

    A request is refused 'book_not_found' when no copy has that exact ISBN,
    'member_not_found' for an unknown member, and 'not_available' when the
    copy is not Available at that point.  Validity does not depend on other
    requests, so per copy only the first valid request can succeed, and only
    if the copy is stored as Available.  Tiers, holds and member status are
    not checked.
    """
    a = AsOf.of(as_of)
    books = lib.books.select("isbn", F.col("availability_status").alias("_status"))
    members = lib.members.select("member_id").distinct().withColumn("_member", F.lit(True))
    r = requests.join(books, "isbn", "left").join(members, "member_id", "left")
    book_seen = lib.books.select("isbn").distinct().withColumn("_known", F.lit(True))
    r = r.join(book_seen, "isbn", "left")
    pre = (F.when(F.col("_known").isNull(), "book_not_found")
           .when(F.lit(check_member) & F.col("_member").isNull(), "member_not_found"))
    r = r.withColumn("_pre", pre)
    valid = first_per_key(r.filter(F.col("_pre").isNull()), ["isbn"])
    valid = valid.withColumn(
        "reason", F.when(~F.col("is_first") | F.coalesce(F.col("_status") != "Available",
                                                         F.lit(True)), "not_available"))
    decided = (valid.drop("is_first")
               .unionByName(r.filter(F.col("_pre").isNotNull()).withColumn("reason", F.col("_pre")))
               .withColumn("ok", F.col("reason").isNull()))
    lent = materialize(assign_ids(materialize(decided).filter("ok"), "seq", lib.loans,
                                  "loan_id", "loan_id"))
    outcomes = (decided.filter(~F.col("ok")).withColumn("loan_id", F.lit(None).cast("long"))
                .unionByName(lent).select("seq", "ok", "reason", "loan_id"))
    new_loans = lent.select("loan_id", F.col("isbn").alias("book_id"), "member_id",
                            a.today_col().alias("loan_date"),
                            F.date_add(a.today_col(), loan_days).alias("due_date"),
                            F.lit(None).cast("date").alias("return_date"),
                            F.lit(None).cast("int").alias("renewals_used"))
    return BatchResult(outcomes, {"books": _set_status(lib.books, lent, "Loaned")},
                       {"loans": new_loans})


def return_loans(lib: Library, requests: DataFrame, as_of=None,
                 librarian_id: int | None = None) -> BatchResult:
    """Return loans by id (requests: seq, loan_id).

    Unknown ids are refused 'loan_not_found'.  Otherwise the return date
    becomes today (also when already returned), the copy becomes Available,
    the member's login (lowest user_id) gets a return confirmation, and an
    audit row is appended.
    """
    a = AsOf.of(as_of)
    loans = lib.loans.select("loan_id", "book_id", "member_id").withColumn("_known", F.lit(True))
    titles = lib.books.select(F.col("isbn").alias("book_id"), "title", "author")
    names = lib.members.select("member_id", F.col("name").alias("member_name"))
    r = (requests.join(loans, "loan_id", "left")
         .join(user_of_member(lib).withColumnRenamed("user_id", "confirmed_user_id"),
               "member_id", "left")
         .join(titles, "book_id", "left").join(names, "member_id", "left"))
    ok = F.col("_known").isNotNull()
    decided = materialize(r.withColumn("ok", ok).withColumn(
        "confirmed_user_id", F.when(ok, F.col("confirmed_user_id"))))
    outcomes = decided.select("seq", "ok", F.when(~ok, "loan_not_found").alias("reason"),
                              "confirmed_user_id")
    done = decided.filter("ok")
    hit = done.select("loan_id").distinct().withColumn("_hit", F.lit(True))
    new_loans = (lib.loans.join(hit, "loan_id", "left")
                 .withColumn("return_date", F.when(F.col("_hit"), a.today_col())
                             .otherwise(F.col("return_date")))
                 .select(*lib.loans.columns))
    new_books = _set_status(lib.books, done.select(F.col("book_id").alias("isbn")), "Available")
    title = F.coalesce("title", "book_id")
    notes = done.filter(F.col("confirmed_user_id").isNotNull())
    notes = assign_ids(notes, "seq", lib.messages, "message_id", "message_id").select(
        "message_id", F.lit(librarian_id).cast("long").alias("from_user_id"),
        F.col("confirmed_user_id").alias("to_user_id"),
        F.lit(None).cast("string").alias("to_user_type"),
        F.concat(F.lit("Book Return Confirmation: "), title).alias("subject"),
        F.format_string("Checked in on %s: copy %s of \"%s\". It no longer counts towards the "
                        "loans of %s.", F.lit(a.today.isoformat()), "book_id", title,
                        F.coalesce("member_name", F.lit("this account"))).alias("message"),
        a.ts().alias("sent_date"), F.lit(False).alias("is_read"),
        F.lit("return_confirmation").alias("message_type"), F.lit("normal").alias("priority"))
    audits = audit_rows(lib, done.select(
        "seq", F.lit(librarian_id).cast("long").alias("user_id"),
        F.format_string("Book returned: %s by %s (LoanID %d)", title,
                        F.coalesce("member_name", F.format_string("Member %d", "member_id")),
                        "loan_id").alias("action"),
        F.lit("Loans").alias("table_name"), F.col("loan_id").cast("string").alias("record_id"),
        F.lit(None).cast("string").alias("old_values"),
        F.lit(None).cast("string").alias("new_values")), a)
    return BatchResult(outcomes, {"loans": new_loans, "books": new_books},
                       {"messages": notes, "audit_logs": audits})


def return_by_isbn(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Return copies by ISBN (requests: seq, isbn).

    In ``seq`` order each request closes the open loan of that exact ISBN
    with the lowest loan_id not closed by an earlier request, so the k-th
    request for a copy closes its k-th open loan; requests beyond the open
    loans are refused 'no_open_loan'.  Both sides are numbered per ISBN with
    a skew-safe ranking and paired by an equi-join on (isbn, k).
    """
    a = AsOf.of(as_of)
    req = rank_within(requests.select("seq", "isbn"), ["isbn"], "seq", "_k")
    open_loans = rank_within(
        lib.loans.filter(F.col("return_date").isNull())
        .select("loan_id", F.col("book_id").alias("isbn"))
        .join(requests.select("isbn"), "isbn", "left_semi"), ["isbn"], "loan_id", "_k")
    paired = materialize(req.join(open_loans, ["isbn", "_k"], "left"))
    ok = F.col("loan_id").isNotNull()
    outcomes = paired.select("seq", ok.alias("ok"),
                             F.when(~ok, "no_open_loan").alias("reason"), "loan_id")
    closed = paired.filter(ok).select("loan_id").withColumn("_hit", F.lit(True))
    new_loans = (lib.loans.join(closed, "loan_id", "left")
                 .withColumn("return_date", F.when(F.col("_hit"), a.today_col())
                             .otherwise(F.col("return_date")))
                 .select(*lib.loans.columns))
    new_books = _set_status(lib.books, paired.filter(ok), "Available")
    return BatchResult(outcomes, {"loans": new_loans, "books": new_books}, {})
