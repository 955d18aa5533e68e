"""Jobs that put stored records right: book statuses, duplicate members, old stores.

Each returns what it changed together with the changed tables, which the caller
publishes as one version (see ``lendlake.plans.apply``).  A second run over the
published tables changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.batch import materialize
from lendlake.operators.common import zero_if_null
from lendlake.operators.lending import BatchResult
from lendlake.operators.members import duplicate_member_groups
from lendlake.sources.tables import KEYS, Library, conform_schema


def reconcile_availability(lib: Library) -> BatchResult:
    """Set every book 'Loaned' or 'Available' by its open loans (exact ISBN).

    Outcomes: one row per book whose status was another one, NULL included.
    """
    lent = (lib.loans.filter(F.col("return_date").isNull() & F.col("book_id").isNotNull())
            .groupBy(F.col("book_id").alias("isbn")).agg(F.count(F.lit(1)).alias("open_loans")))
    status = F.when(F.col("open_loans").isNull(), "Available").otherwise("Loaned")
    checked = lib.books.join(lent, "isbn", "left").withColumn("new_status", status)
    wrong = checked.filter(~F.col("availability_status").eqNullSafe(F.col("new_status")))
    books = checked.withColumn("availability_status", F.col("new_status"))
    return BatchResult(
        wrong.select("isbn", F.col("availability_status").alias("old_status"), "new_status",
                     zero_if_null("open_loans")),
        {"books": books.select(*lib.books.columns)}, {})


RECONCILE_AVAILABILITY_SQL = """
WITH b AS (SELECT isbn, availability_status AS old_status,
                  (SELECT count(*) FROM loans WHERE book_id = isbn AND return_date IS NULL) AS open_loans
           FROM books)
SELECT isbn, old_status, CASE WHEN open_loans > 0 THEN 'Loaned' ELSE 'Available' END AS new_status,
       open_loans
FROM b WHERE old_status IS DISTINCT FROM CASE WHEN open_loans > 0 THEN 'Loaned' ELSE 'Available' END
"""

# Tables whose rows belong to a member, and the name of their count.
OWNED = {"loans": "loans", "fines": "fines", "book_reservations": "reservations",
         "book_reviews": "reviews", "users": "users"}


def merge_duplicate_members(lib: Library) -> BatchResult:
    """Merge records of one person (equal normalised name and e-mail) into the one
    with the smallest id, and hand it everything the others own.

    Outcomes: one row per deleted member with the rows moved from it per table.
    """
    merged = materialize(duplicate_member_groups(lib)
                         .filter(F.col("member_id") != F.col("group_key"))
                         .select("member_id", F.col("group_key").alias("kept_id")))
    replaced = {"members": lib.members.join(merged, "member_id", "left_anti")}
    moved = []
    for name, count in OWNED.items():
        table = lib.table(name)
        replaced[name] = (table.join(merged, "member_id", "left")
                          .withColumn("member_id", F.coalesce("kept_id", "member_id"))
                          .select(*table.columns))
        moved.append(table.join(merged, "member_id", "left_semi").groupBy("member_id")
                     .agg(F.count(F.lit(1)).alias(count)))
    counted = reduce(lambda left, right: left.join(right, "member_id", "left"), moved, merged)
    return BatchResult(counted.select("member_id", "kept_id",
                                      *[zero_if_null(c) for c in OWNED.values()]), replaced, {})


def join_older_store(lib: Library, older: dict[str, DataFrame],
                     renamed: dict[str, dict[str, str]] | None = None
                     ) -> dict[str, DataFrame]:
    """The library's tables with those of an older store added, in today's schema.

    ``renamed`` maps, per table, old column names to present ones.  Columns an
    older table lacks get their defaults; stored values stay as they are.  A row
    whose key the library already holds is left out, so that joining the same
    store again adds nothing.
    """
    joined = {}
    for name, table in older.items():
        current = lib.table(name)
        table = conform_schema(table.withColumnsRenamed((renamed or {}).get(name, {})), name)
        joined[name] = current.unionByName(table.join(current, KEYS[name], "left_anti"))
    return joined
