"""Holds: listings, expiry labels and batch placement, cancellation and
extension.  No job expires a hold by itself, so an active hold whose expiry
has passed still counts as active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.functions.text import contains_folded
from lendlake.operators.batch import assign_ids, first_per_key, materialize
from lendlake.operators.common import book_titles, member_names
from lendlake.operators.lending import BatchResult
from lendlake.sources.tables import Library


def _active(lib: Library) -> DataFrame:
    return lib.book_reservations.filter(F.col("status") == "active")


def active_reservations(lib: Library, text: str = "") -> DataFrame:
    """Active holds with book and member, optionally filtered by a text found
    in the title, member name or ISBN (ignoring case), newest first."""
    df = (_active(lib).join(book_titles(lib.books), "book_id")
          .join(member_names(lib.members), "member_id"))
    if text:
        df = df.filter(contains_folded(F.col("title"), text)
                       | contains_folded(F.col("member_name"), text)
                       | contains_folded(F.col("book_id"), text))
    return (df.select("reservation_id", F.col("book_id").alias("isbn"), "title", "member_id",
                      "member_name", "reservation_date", "expiry_date")
            .orderBy(F.desc("reservation_date"), "reservation_id"))


ACTIVE_RESERVATIONS_SQL = """
SELECT r.reservation_id, r.book_id AS isbn, b.title, r.member_id, m.name AS member_name,
       r.reservation_date, r.expiry_date
FROM book_reservations r JOIN books b ON b.isbn = r.book_id JOIN members m ON m.member_id = r.member_id
WHERE r.status = 'active'
"""


def member_holds(lib: Library, member_id: int | None = None) -> DataFrame:
    """Each member's active holds with the book; queue position is always 1."""
    df = _active(lib)
    if member_id is not None:
        df = df.filter(F.col("member_id") == member_id)
    return (df.join(book_titles(lib.books, "author"), "book_id")
            .select("reservation_id", "member_id", "title", "author", "reservation_date",
                    "expiry_date", F.lit(1).alias("position"))
            .orderBy(F.desc("reservation_date"), "reservation_id"))


MEMBER_HOLDS_SQL = """
SELECT r.reservation_id, r.member_id, b.title, b.author, r.reservation_date, r.expiry_date,
       1 AS position
FROM book_reservations r JOIN books b ON b.isbn = r.book_id WHERE r.status = 'active'
"""


def reservation_expiry(lib: Library, as_of=None) -> DataFrame:
    """Label active holds expired, expiring (1 day left), ok or no_expiry."""
    a = AsOf.of(as_of)
    left = F.datediff("expiry_date", a.today_col())
    return _active(lib).select(
        "reservation_id", "expiry_date", left.alias("days_left"),
        F.when(F.col("expiry_date").isNull(), "no_expiry").when(left <= 0, "expired")
        .when(left == 1, "expiring").otherwise("ok").alias("label"))


RESERVATION_EXPIRY_SQL = """
SELECT reservation_id, expiry_date, CAST(expiry_date - DATE '2024-07-01' AS INTEGER) AS days_left,
       CASE WHEN expiry_date IS NULL THEN 'no_expiry'
            WHEN expiry_date - DATE '2024-07-01' <= 0 THEN 'expired'
            WHEN expiry_date - DATE '2024-07-01' = 1 THEN 'expiring' ELSE 'ok' END AS label
FROM book_reservations WHERE status = 'active'
"""


def reservation_expiry_counts(lib: Library, as_of=None) -> DataFrame:
    """Number of active holds per expiry label; all four labels present."""
    labels = lib.spark.createDataFrame([(x,) for x in ("expired", "expiring", "ok", "no_expiry")],
                                       "label STRING")
    counts = reservation_expiry(lib, as_of).groupBy("label").agg(
        F.count(F.lit(1)).alias("holds"))
    return (labels.join(counts, "label", "left")
            .select("label", F.coalesce("holds", F.lit(0)).cast("long").alias("holds")))


RESERVATION_EXPIRY_COUNTS_SQL = """
WITH l(label) AS (VALUES ('expired'), ('expiring'), ('ok'), ('no_expiry')),
     r AS (SELECT CASE WHEN expiry_date IS NULL THEN 'no_expiry'
                       WHEN expiry_date - DATE '2024-07-01' <= 0 THEN 'expired'
                       WHEN expiry_date - DATE '2024-07-01' = 1 THEN 'expiring' ELSE 'ok' END AS label
           FROM book_reservations WHERE status = 'active')
SELECT l.label, (SELECT count(*) FROM r WHERE r.label = l.label) AS holds FROM l
"""


def create_reservations(lib: Library, requests: DataFrame, as_of=None,
                        days_to_hold: int = 3) -> BatchResult:
    """Place holds in ``seq`` order (requests: seq, isbn, member_id).

    A request is refused 'already_reserved' when its book has an active hold,
    stored or placed earlier in the batch.  Only the first request per book
    can succeed, so the batch reduces to: the lowest seq per book wins unless
    the book is already held.
    """
    a = AsOf.of(as_of)
    held = _active(lib).select(F.col("book_id").alias("isbn")).distinct() \
        .withColumn("_held", F.lit(True))
    ranked = first_per_key(requests, ["isbn"]).join(held, "isbn", "left")
    ok = F.col("is_first") & F.col("_held").isNull()
    decided = materialize(ranked.withColumn("ok", ok))
    outcomes = decided.select("seq", "ok", F.when(~ok, "already_reserved").alias("reason"))
    created = assign_ids(decided.filter("ok"), "seq", lib.book_reservations,
                         "reservation_id", "reservation_id")
    new_rows = created.select(
        "reservation_id", F.col("isbn").alias("book_id"), "member_id",
        a.today_col().alias("reservation_date"),
        F.date_add(a.today_col(), days_to_hold).alias("expiry_date"),
        F.lit("active").alias("status"))
    return BatchResult(outcomes, {}, {"book_reservations": new_rows})


def cancel_reservations(lib: Library, requests: DataFrame) -> DataFrame:
    """Set status 'cancelled' on requested reservation ids; the whole
    resulting reservations table is returned."""
    hit = requests.select("reservation_id").distinct().withColumn("_hit", F.lit(True))
    return (lib.book_reservations.join(hit, "reservation_id", "left")
            .withColumn("status", F.when(F.col("_hit"), "cancelled").otherwise(F.col("status")))
            .select(*lib.book_reservations.columns))


def extend_reservations(lib: Library, requests: DataFrame, days: int = 3) -> BatchResult:
    """Move the expiry of requested active holds by ``days`` (NULL stays
    NULL).  One row per request that names an active hold."""
    extended = materialize(
        _active(lib).join(requests.select("reservation_id").distinct(), "reservation_id")
        .select("reservation_id", F.col("expiry_date").alias("old_expiry"),
                F.date_add("expiry_date", days).alias("new_expiry")))
    return BatchResult(extended, {"book_reservations": apply_extensions(lib, extended)}, {})


def apply_extensions(lib: Library, extended: DataFrame) -> DataFrame:
    """The reservations table with extension results applied."""
    return (lib.book_reservations.join(extended, "reservation_id", "left")
            .withColumn("expiry_date", F.when(F.col("old_expiry").isNotNull()
                                              | F.col("new_expiry").isNotNull(),
                                              F.col("new_expiry"))
                        .otherwise(F.col("expiry_date")))
            .select(*lib.book_reservations.columns))
