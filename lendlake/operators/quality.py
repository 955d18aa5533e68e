"""Data-quality and maintenance jobs: constraint reports, table profiles,
orphan purges, retention, backfills and seeding of reference data.

Foreign keys and uniqueness are declared but never enforced by Parquet, so
they are checked here as anti-joins and grouped counts over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.operators.catalog import DEFAULT_CATEGORIES
from lendlake.sources.tables import KEYS, Library

# Default membership tiers: name, max books, loan period (days), daily fine,
# description.
DEFAULT_TIERS = [
    ("Standard", 3, 14, "0.50", "Standard membership with basic privileges"),
    ("Premium", 5, 21, "0.25", "Premium membership with extended privileges"),
    ("Student", 4, 30, "0.10", "Student membership with educational benefits"),
]

# Default system settings: key, value, description.  The library's own name
# and contact details are placeholders to be set per installation.
DEFAULT_SETTINGS = [
    ("default_loan_period", "14", "Default loan period in days"),
    ("max_renewals", "2", "Maximum number of renewals allowed"),
    ("fine_per_day", "0.50", "Fine amount per day for overdue books"),
    ("max_books_per_member", "3", "Maximum books a member can borrow"),
    ("library_name", "Public Library", "Name of the library"),
    ("library_email", "library@example.org", "Library contact email"),
    ("library_phone", "", "Library contact phone"),
    ("reservation_hold_days", "3", "Days to hold a reserved book"),
]

PROFILED_TABLES = ["books", "members", "loans", "users", "messages", "fines",
                   "book_reservations", "book_reviews", "audit_logs", "announcements",
                   "member_tiers"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(lib: Library, as_of=None) -> DataFrame:
    """Row count per table (repeats counted) plus active members, open loans
    and overdue loans."""
    a = AsOf.of(as_of)
    rows = [lib.table(t).agg(F.lit(t).alias("table_name"), F.lit("rows").alias("metric"),
                             F.count(F.lit(1)).alias("value"))
            for t in PROFILED_TABLES if t not in ("members", "loans")]
    open_ = F.col("return_date").isNull()
    members = lib.members.agg(F.count(F.lit(1)).alias("rows"),
                              F.count_if(F.col("status") == "active").alias("active"))
    loans = lib.loans.agg(F.count(F.lit(1)).alias("rows"), F.count_if(open_).alias("open"),
                          F.count_if(open_ & (F.col("due_date") < a.today_col())).alias("overdue"))

    def melt(df: DataFrame, table: str, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
            .alias("kv")).select("table_name", "kv.metric", "kv.value")

    return _union(rows + [melt(members, "members", ["rows", "active"]),
                          melt(loans, "loans", ["rows", "open", "overdue"])])


TABLE_PROFILE_SQL = """
SELECT 'books' AS table_name, 'rows' AS metric, count(*) AS value FROM books
UNION ALL SELECT 'members', 'rows', count(*) FROM members
UNION ALL SELECT 'members', 'active', count(*) FROM members WHERE status = 'active'
UNION ALL SELECT 'loans', 'rows', count(*) FROM loans
UNION ALL SELECT 'loans', 'open', count(*) FROM loans WHERE return_date IS NULL
UNION ALL SELECT 'loans', 'overdue', count(*) FROM loans WHERE return_date IS NULL AND due_date < DATE '2024-07-01'
UNION ALL SELECT 'users', 'rows', count(*) FROM users
UNION ALL SELECT 'messages', 'rows', count(*) FROM messages
UNION ALL SELECT 'fines', 'rows', count(*) FROM fines
UNION ALL SELECT 'book_reservations', 'rows', count(*) FROM book_reservations
UNION ALL SELECT 'book_reviews', 'rows', count(*) FROM book_reviews
UNION ALL SELECT 'audit_logs', 'rows', count(*) FROM audit_logs
UNION ALL SELECT 'announcements', 'rows', count(*) FROM announcements
UNION ALL SELECT 'member_tiers', 'rows', count(*) FROM member_tiers
"""


def _orphan_flags(df: DataFrame, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add one boolean per (column, parent, parent_key): true when the column
    is not NULL and has no parent row.  Each check is a left join to the
    parent's distinct keys, so NULL keys never count as orphans."""
    out = df
    for i, (col, parent, key) in enumerate(checks):
        keys = parent.select(F.col(key).alias(col)).distinct().withColumn(f"_p{i}", F.lit(True))
        out = (out.join(keys, col, "left")
               .withColumn(f"_orphan{i}", F.col(col).isNotNull() & F.col(f"_p{i}").isNull())
               .drop(f"_p{i}"))
    return out


def check_constraints(lib: Library) -> DataFrame:
    """Violations of declared keys, uniqueness, NOT NULL, CHECK and foreign
    keys: one row per (table_name, rule, row_key) with the number of rows.

    Each table is read once: foreign keys become flags through left joins to
    the parents' distinct keys, then one aggregate per primary key counts
    the rows, the NULL violations, the CHECK violations and the orphans, and
    the non-zero counts are unpivoted into report rows.
    """
    not_null = {"books": ["title", "author"], "loans": ["book_id", "member_id"],
                "fines": ["amount"]}
    checks = {"book_reviews": F.col("rating").isNotNull()
              & ((F.col("rating") < 1) | (F.col("rating") > 5))}
    fk = {
        "loans": [("book_id", lib.books, "isbn"), ("member_id", lib.members, "member_id")],
        "fines": [("member_id", lib.members, "member_id")],
        "book_reservations": [("member_id", lib.members, "member_id")],
        "messages": [("from_user_id", lib.users, "user_id"), ("to_user_id", lib.users, "user_id")],
    }
    parts: list[DataFrame] = []
    for t in ["books", "members", "loans", "users", "fines", "book_reservations",
              "book_reviews", "messages", "member_tiers"]:
        df = lib.table(t)
        rules = {"duplicate_key": None}
        if t in not_null:
            rules["not_null"] = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in not_null[t]])
        if t in checks:
            rules["rating_range"] = checks[t]
        if t in fk:
            df = _orphan_flags(df, fk[t])
            rules["fk"] = reduce(lambda x, y: x | y,
                                 [F.col(f"_orphan{i}") for i in range(len(fk[t]))])
        counts = df.groupBy(F.col(KEYS[t]).cast("string").alias("row_key")).agg(
            F.count(F.lit(1)).alias("duplicate_key"),
            *[F.count_if(cond).alias(rule) for rule, cond in rules.items() if cond is not None])
        found = F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("count"))
            for rule in rules])
        parts.append(counts.select(F.lit(t).alias("table_name"), "row_key",
                                   F.explode(found).alias("v"))
                     .select("table_name", "v.rule", "row_key", "v.count")
                     .filter(F.when(F.col("rule") == "duplicate_key", F.col("count") > 1)
                             .otherwise(F.col("count") > 0)))
    usernames = (lib.users.filter(F.col("username").isNotNull()).groupBy("username")
                 .agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)
                 .select(F.lit("users").alias("table_name"),
                         F.lit("duplicate_username").alias("rule"),
                         F.col("username").alias("row_key"), "count"))
    return _union(parts + [usernames])


CHECK_CONSTRAINTS_SQL = """
SELECT 'books' AS table_name, 'duplicate_key' AS rule, isbn AS row_key, count(*) AS count FROM books GROUP BY isbn HAVING count(*) > 1
UNION ALL SELECT 'members', 'duplicate_key', CAST(member_id AS VARCHAR), count(*) FROM members GROUP BY member_id HAVING count(*) > 1
UNION ALL SELECT 'loans', 'duplicate_key', CAST(loan_id AS VARCHAR), count(*) FROM loans GROUP BY loan_id HAVING count(*) > 1
UNION ALL SELECT 'users', 'duplicate_key', CAST(user_id AS VARCHAR), count(*) FROM users GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'fines', 'duplicate_key', CAST(fine_id AS VARCHAR), count(*) FROM fines GROUP BY fine_id HAVING count(*) > 1
UNION ALL SELECT 'book_reservations', 'duplicate_key', CAST(reservation_id AS VARCHAR), count(*) FROM book_reservations GROUP BY reservation_id HAVING count(*) > 1
UNION ALL SELECT 'book_reviews', 'duplicate_key', CAST(review_id AS VARCHAR), count(*) FROM book_reviews GROUP BY review_id HAVING count(*) > 1
UNION ALL SELECT 'messages', 'duplicate_key', CAST(message_id AS VARCHAR), count(*) FROM messages GROUP BY message_id HAVING count(*) > 1
UNION ALL SELECT 'member_tiers', 'duplicate_key', CAST(tier_id AS VARCHAR), count(*) FROM member_tiers GROUP BY tier_id HAVING count(*) > 1
UNION ALL SELECT 'users', 'duplicate_username', username, count(*) FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'books', 'not_null', isbn, count(*) FROM books WHERE title IS NULL OR author IS NULL GROUP BY isbn
UNION ALL SELECT 'loans', 'not_null', CAST(loan_id AS VARCHAR), count(*) FROM loans WHERE book_id IS NULL OR member_id IS NULL GROUP BY loan_id
UNION ALL SELECT 'fines', 'not_null', CAST(fine_id AS VARCHAR), count(*) FROM fines WHERE amount IS NULL GROUP BY fine_id
UNION ALL SELECT 'book_reviews', 'rating_range', CAST(review_id AS VARCHAR), count(*) FROM book_reviews WHERE rating < 1 OR rating > 5 GROUP BY review_id
UNION ALL SELECT 'loans', 'fk', CAST(loan_id AS VARCHAR), count(*) FROM loans l
  WHERE (l.book_id IS NOT NULL AND l.book_id NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL))
     OR (l.member_id IS NOT NULL AND l.member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL))
  GROUP BY loan_id
UNION ALL SELECT 'fines', 'fk', CAST(fine_id AS VARCHAR), count(*) FROM fines f
  WHERE f.member_id IS NOT NULL AND f.member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) GROUP BY fine_id
UNION ALL SELECT 'book_reservations', 'fk', CAST(reservation_id AS VARCHAR), count(*) FROM book_reservations r
  WHERE r.member_id IS NOT NULL AND r.member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) GROUP BY reservation_id
UNION ALL SELECT 'messages', 'fk', CAST(message_id AS VARCHAR), count(*) FROM messages m
  WHERE (m.from_user_id IS NOT NULL AND m.from_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
     OR (m.to_user_id IS NOT NULL AND m.to_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
  GROUP BY message_id
"""


def purge_orphans(lib: Library) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Messages with an unknown sender or recipient and fines of unknown
    members (NULL ids are never orphans).

    Returns (deleted rows as (table_name, row_id), kept messages, kept
    fines).  Running it again over the kept tables deletes nothing.
    """
    msgs = _orphan_flags(lib.messages, [("from_user_id", lib.users, "user_id"),
                                        ("to_user_id", lib.users, "user_id")])
    msgs = msgs.withColumn("_orphan", F.col("_orphan0") | F.col("_orphan1"))
    fines = _orphan_flags(lib.fines, [("member_id", lib.members, "member_id")]) \
        .withColumn("_orphan", F.col("_orphan0"))
    deleted = (msgs.filter("_orphan").select(F.lit("messages").alias("table_name"),
                                             F.col("message_id").alias("row_id"))
               .unionByName(fines.filter("_orphan").select(F.lit("fines").alias("table_name"),
                                                           F.col("fine_id").alias("row_id"))))
    kept_msgs = msgs.filter(~F.col("_orphan")).select(*lib.messages.columns)
    kept_fines = fines.filter(~F.col("_orphan")).select(*lib.fines.columns)
    return deleted, kept_msgs, kept_fines


PURGE_ORPHANS_SQL = """
SELECT 'messages' AS table_name, message_id AS row_id FROM messages m
WHERE (m.from_user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = m.from_user_id))
   OR (m.to_user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = m.to_user_id))
UNION ALL
SELECT 'fines', fine_id FROM fines f
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = f.member_id)
"""


def deleted_counts(deleted: DataFrame, tables: list[str]) -> DataFrame:
    """Number of deleted rows per table, zeros included."""
    spark = deleted.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name STRING")
    per = deleted.groupBy("table_name").agg(F.count(F.lit(1)).alias("deleted"))
    return (names.join(per, "table_name", "left")
            .select("table_name", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted")))


def retain_members(lib: Library, allow: DataFrame, allow_users: DataFrame | None = None
                   ) -> tuple[DataFrame, DataFrame, DataFrame] | tuple[DataFrame, DataFrame,
                                                                      DataFrame, DataFrame]:
    """Keep allow-listed members (``allow`` has member_id); delete the other
    members and their loans.  Loans of unknown members are kept.

    Returns (deleted counts per table, kept members, kept loans).  With
    ``allow_users`` (a username column) logins whose username is not listed
    are deleted too; the counts then include users and the kept users are
    returned last.
    """
    allowed = allow.select("member_id").distinct()
    kept_members = lib.members.join(allowed, "member_id", "left_semi")
    dropped = lib.members.join(allowed, "member_id", "left_anti").select("member_id").distinct()
    kept_loans = lib.loans.join(dropped, "member_id", "left_anti")
    deleted = (lib.members.join(dropped, "member_id", "left_semi")
               .select(F.lit("members").alias("table_name"))
               .unionByName(lib.loans.join(dropped, "member_id", "left_semi")
                            .select(F.lit("loans").alias("table_name"))))
    if allow_users is None:
        return deleted_counts(deleted, ["members", "loans"]), kept_members, kept_loans
    names = allow_users.select("username").distinct()
    kept_users = lib.users.join(names, "username", "left_semi")
    deleted = deleted.unionByName(lib.users.join(names, "username", "left_anti")
                                  .select(F.lit("users").alias("table_name")))
    return (deleted_counts(deleted, ["members", "loans", "users"]), kept_members, kept_loans,
            kept_users)


def backfill_members(lib: Library, listed: DataFrame, as_of=None) -> DataFrame:
    """Listed members (``listed`` has member_id) become active and get today
    as registration date when it is missing; the whole members table is
    returned."""
    a = AsOf.of(as_of)
    hit = listed.select("member_id").distinct().withColumn("_hit", F.lit(True))
    on = F.col("_hit").isNotNull()
    return (lib.members.join(hit, "member_id", "left")
            .withColumn("status", F.when(on, F.lit("active")).otherwise(F.col("status")))
            .withColumn("registration_date",
                        F.when(on, F.coalesce("registration_date", a.today_col()))
                        .otherwise(F.col("registration_date")))
            .select(*lib.members.columns))


def seed_defaults(lib: Library, as_of=None) -> dict[str, DataFrame]:
    """Insert the default tiers, categories and settings that are missing by
    their natural key; existing rows are untouched.  New ids follow the
    current maximum in the listed order, so seeding twice changes nothing.
    Returns the resulting member_tiers, book_categories and system_settings.
    """
    a = AsOf.of(as_of)
    spark = lib.spark

    def insert_missing(table: DataFrame, key: str, id_col: str, rows: DataFrame) -> DataFrame:
        missing = rows.join(table.select(key), key, "left_anti")
        top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top"))
        # At most a dozen default rows: a single ordered window is fine here.
        numbered = (missing.crossJoin(F.broadcast(top))
                    .withColumn(id_col, F.col("_top") + F.row_number().over(
                        Window.orderBy("_order")).cast("long")))
        return table.unionByName(numbered.select(*table.columns))

    tiers = spark.createDataFrame(
        [(i, n, b, d, p, s) for i, (n, b, d, p, s) in enumerate(DEFAULT_TIERS)],
        "_order INT, tier_name STRING, max_books INT, loan_period_days INT, fine_per_day STRING, "
        "description STRING").withColumn("fine_per_day", F.col("fine_per_day").cast("decimal(5,2)"))
    cats = (spark.createDataFrame([(i, c) for i, c in enumerate(DEFAULT_CATEGORIES)],
                                  "_order INT, category_name STRING")
            .withColumn("description", F.lit(None).cast("string"))
            .withColumn("created_date", a.today_col()))
    settings = (spark.createDataFrame([(i, k, v, d) for i, (k, v, d) in enumerate(DEFAULT_SETTINGS)],
                                      "_order INT, setting_key STRING, setting_value STRING, "
                                      "description STRING")
                .withColumn("last_modified", a.ts()))
    return {
        "member_tiers": insert_missing(lib.member_tiers, "tier_name", "tier_id", tiers),
        "book_categories": insert_missing(lib.book_categories, "category_name", "category_id",
                                          cats),
        "system_settings": insert_missing(lib.system_settings, "setting_key", "setting_id",
                                          settings),
    }


def seeded_tiers(lib: Library, as_of=None) -> DataFrame:
    """The member_tiers table after seeding defaults."""
    return seed_defaults(lib, as_of)["member_tiers"]
