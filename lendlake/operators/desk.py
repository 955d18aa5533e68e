"""A day at the desk: returns, checkouts and holds in one batch, in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.batch import materialize, running, split_large
from lendlake.operators.lending import BatchResult
from lendlake.sources.tables import Library

ORDER = ["day", "_step", "id"]
STORED_LOAN, RETURN, CHECKOUT, HOLD, STORED_HOLD = range(-1, 4)


def desk_batch(lib: Library, requests: DataFrame, loan_days: int = 14) -> BatchResult:
    """Apply requests (kind, id, isbn, member_id, day and optionally due_date,
    expiry_date) by day, then returns before checkouts before holds, then id.

    * ``return`` closes the copy's open loan, whoever has it, or is refused
      'no_open_loan'; of several stored open loans it closes the lowest id.
    * ``checkout`` lends the copy, its id becoming the loan's, or is refused
      'book_not_found', 'member_not_found' or 'not_available' (the copy is lent).
    * ``hold`` reserves the copy, its id becoming the reservation's, or is refused
      'already_reserved'; neither book nor member is checked, and holds don't
      keep a copy from being lent.

    What came before a request matters only in two ways: how many returns of
    the copy there were, and which checkout was the first one since the last of them.
    All requests for a copy meet in one shuffle, and windows over them find both;
    the requests for very busy copies are spread over many tasks instead.
    """
    events = _events(lib, requests, loan_days)
    books = lib.books.select("isbn").distinct().withColumn("_book", F.lit(True))
    few, many = split_large(events, ["isbn"])
    placed = _placed(few.join(books, "isbn", "left"))
    if many is not None:
        placed = placed.unionByName(_placed_in_ranges(many.join(books, "isbn", "left")))
    decided = materialize(_decided(placed))

    asked = decided.filter(F.col("_step") >= RETURN)
    is_loan = F.col("ok") & F.col("_step").isin(STORED_LOAN, CHECKOUT)
    lent = decided.filter(is_loan)
    back = lent.filter((F.col("_step") == STORED_LOAN) & F.col("_back").isNotNull()).select(
        F.col("id").alias("loan_id"), F.col("_back.day").alias("_day"))
    loans = lib.loans.join(back, "loan_id", "left").withColumn(
        "return_date", F.coalesce("return_date", "_day")).select(*lib.loans.columns)
    new_loans = lent.filter(F.col("_step") == CHECKOUT).select(
        F.col("id").alias("loan_id"), F.col("isbn").alias("book_id"), "member_id", F.col("day").alias("loan_date"),
        F.col("_until").alias("due_date"), F.lit(None).cast("int").alias("renewals_used"),
        F.col("_back.day").alias("return_date"))
    new_holds = asked.filter("kind = 'hold' AND ok").select(
        F.col("id").alias("reservation_id"), F.col("isbn").alias("book_id"), "member_id",
        F.col("day").alias("reservation_date"), F.col("_until").alias("expiry_date"), F.lit("active").alias("status"))
    status = F.when(is_loan, F.when(F.col("_back").isNull(), "Loaned").otherwise("Available"))
    changed = (decided.groupBy("isbn").agg(F.max(status).alias("_status"),  # 'Loaned' is later by name
                                           F.max("_step").alias("_last"))
               .filter((F.col("_last") >= RETURN) & F.col("_status").isNotNull()))
    new_books = lib.books.join(changed, "isbn", "left").withColumn(
        "availability_status", F.coalesce("_status", "availability_status")).select(*lib.books.columns)
    return BatchResult(asked.select("kind", "id", "ok", "reason", "closed_loan_id"),
                       {"books": new_books, "loans": loans}, {"loans": new_loans, "book_reservations": new_holds})


def _events(lib: Library, requests: DataFrame, loan_days: int) -> DataFrame:
    """The requests, and before them the stored open loans and active holds.

    Few requests name a member that isn't stored, so the unknown members are
    listed and looked up, not the stored ones.
    """
    def date(name: str) -> Column:
        return (F.col(name) if name in requests.columns else F.lit(None)).cast("date")

    step = F.when(F.col("kind") == "return", RETURN).when(F.col("kind") == "checkout", CHECKOUT).otherwise(HOLD)
    until = (F.when(F.col("_step") == CHECKOUT, F.coalesce(date("due_date"), F.date_add("day", loan_days)))
             .when(F.col("_step") == HOLD, date("expiry_date")))
    asked = requests.withColumn("_step", step).select("kind", "id", "isbn", "member_id", "day", "_step",
                                                      until.alias("_until"))
    unknown = materialize(asked.filter(F.col("_step") == CHECKOUT).select("member_id").distinct()
                          .join(lib.members, "member_id", "left_anti")).withColumn("_unknown", F.lit(True))
    asked = asked.join(unknown, "member_id", "left").withColumn(
        "_member", F.col("member_id").isNotNull() & F.col("_unknown").isNull()).drop("_unknown")
    loans = lib.loans.filter("return_date IS NULL AND book_id IS NOT NULL").select(
        F.col("loan_id").alias("id"), F.col("book_id").alias("isbn"), F.lit(STORED_LOAN).alias("_step"))
    holds = lib.book_reservations.filter("status = 'active'").select(
        F.col("book_id").alias("isbn"), F.lit(STORED_HOLD).alias("_step"))
    return (asked.unionByName(loans, allowMissingColumns=True)
            .unionByName(holds, allowMissingColumns=True))


def _at() -> Column:
    return F.struct(*ORDER)


def _loan() -> Column:
    """Place in the order of a loan that is open or may be made."""
    known = (F.col("_step") == CHECKOUT) & F.col("_book") & F.col("_member")
    return F.when((F.col("_step") == STORED_LOAN) | known, _at())


def _return() -> Column:
    return F.when(F.col("_step") == RETURN, F.struct("day"))


def _hold() -> Column:
    """Place in the order of a hold; stored ones come first."""
    return F.when(F.col("isbn").isNotNull() & (F.col("_step") >= HOLD),
                  F.struct((F.col("_step") == HOLD).alias("new"), "day", "id"))


def _placed(events: DataFrame) -> DataFrame:
    """Add the loan that is open between two returns of the copy (``_lent``, the first one
    asked for), the return that ends it (``_back``) and the copy's first hold (``_held``)."""
    copy = Window.partitionBy("isbn")
    earlier = copy.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    between = Window.partitionBy("isbn", "_returns")
    return (events.withColumn("_returns", F.coalesce(F.count(_return()).over(earlier), F.lit(0)))
            .select("*", F.min(_loan()).over(between).alias("_lent"), F.max(_return()).over(between).alias("_back"),
                    F.min(_hold()).over(copy).alias("_held")))


def _placed_in_ranges(events: DataFrame) -> DataFrame:
    """The same for copies with very many requests: returns are added up over ranges of
    requests, and the first loans and holds are minima, so no task takes a whole copy."""
    events = materialize(running(events, ["isbn"], ORDER, sums={"_returns": _return().isNotNull().cast("long")}))
    between = events.groupBy("isbn", "_returns").agg(F.min(_loan()).alias("_lent"), F.max(_return()).alias("_back"))
    held = events.groupBy("isbn").agg(F.min(_hold()).alias("_held"))
    return events.join(between, ["isbn", "_returns"], "left").join(held, "isbn", "left")


def _decided(placed: DataFrame) -> DataFrame:
    """Every request and stored open loan with its outcome."""
    step, first = F.col("_step"), F.col("_lent").eqNullSafe(_at())
    reason = (F.when(step == RETURN, F.when(F.col("_lent").isNull(), "no_open_loan"))
              .when(step == HOLD, F.when(_hold().isNull() | ~F.col("_held").eqNullSafe(_hold()), "already_reserved"))
              .when((step == CHECKOUT) & F.col("_book").isNull(), "book_not_found")
              .when((step == CHECKOUT) & ~F.col("_member"), "member_not_found")
              .when(~first, "not_available"))
    return placed.filter(step < STORED_HOLD).select(
        "kind", "id", "isbn", "member_id", "day", "_until", "_step", "_back", reason.alias("reason"),
        reason.isNull().alias("ok"), F.when(step == RETURN, F.col("_lent.id")).alias("closed_loan_id"))
