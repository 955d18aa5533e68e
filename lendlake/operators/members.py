"""Member, user and dashboard reports.

Per-member figures are computed by aggregating each fact table by
``member_id`` first (partial aggregation keeps a member with a large share
of all loans from landing on one task) and then left-joining the small
per-member rows to the members table.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf, utc_date
from lendlake.functions.text import collapse_ws, contains_folded, extract_email
from lendlake.operators.common import book_titles, top_n, top_per, zero_if_null
from lendlake.operators.messaging import return_notifications, user_of_member
from lendlake.sources.tables import Library

MEMBER_COLUMNS = ["member_id", "name", "contact_info", "registration_date", "membership_tier",
                  "status"]


def listed(include_inactive: bool = False) -> Column:
    """Members shown in lists: status 'active' or unset."""
    if include_inactive:
        return F.lit(True)
    return F.col("status").isNull() | (F.col("status") == "active")


def list_members(lib: Library, include_inactive: bool = False) -> DataFrame:
    """Active (or unset-status) members, or all; by name then id."""
    return (lib.members.filter(listed(include_inactive)).select(*MEMBER_COLUMNS)
            .orderBy("name", "member_id"))


LIST_MEMBERS_SQL = """
SELECT member_id, name, contact_info, registration_date, membership_tier, status FROM members
WHERE status IS NULL OR status = 'active'
"""


def member_lookup(lib: Library, term: str = "ma", n: int = 10) -> DataFrame:
    """Type-ahead over listed members by name, decimal id or contact."""
    members = lib.members.filter(listed())
    if len(term) < 2:
        members = members.limit(0)
    match = (contains_folded(F.col("name"), term)
             | contains_folded(F.col("member_id").cast("string"), term)
             | contains_folded(F.col("contact_info"), term))
    return (top_n(members.filter(match), [F.asc("name"), F.asc("member_id")], n)
            .select("rank", "member_id", "name", "contact_info"))


MEMBER_LOOKUP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, member_id) AS INTEGER) AS rank, member_id, name,
       contact_info
FROM members
WHERE (status IS NULL OR status = 'active')
  AND (contains(lower(name), 'ma') OR contains(CAST(member_id AS VARCHAR), 'ma')
       OR COALESCE(contains(lower(contact_info), 'ma'), false))
ORDER BY rank LIMIT 10
"""


def _tiers(lib: Library) -> DataFrame:
    return lib.member_tiers.withColumnRenamed("tier_id", "membership_tier")


def member_profile(lib: Library) -> DataFrame:
    """Each member with tier name, borrowing limit and loan period."""
    return (lib.members.join(_tiers(lib), "membership_tier", "left")
            .select("member_id", "name", "contact_info", "address", "date_of_birth", "status",
                    "membership_tier", "tier_name", "max_books", "loan_period_days"))


MEMBER_PROFILE_SQL = """
SELECT m.member_id, m.name, m.contact_info, m.address, m.date_of_birth, m.status,
       m.membership_tier, t.tier_name, t.max_books, t.loan_period_days
FROM members m LEFT JOIN member_tiers t ON t.tier_id = m.membership_tier
"""


def member_stats(lib: Library, as_of=None, days: int = 30) -> DataFrame:
    """All, active, inactive and newly registered members (NULL status is
    neither active nor inactive here)."""
    a = AsOf.of(as_of)
    return lib.members.agg(
        F.count(F.lit(1)).alias("total_members"),
        F.count_if(F.col("status") == "active").alias("active_members"),
        F.count_if(F.col("status") == "inactive").alias("inactive_members"),
        F.count_if(F.col("registration_date") >= a.days_ago(days)).alias("new_members"))


MEMBER_STATS_SQL = """
SELECT count(*) AS total_members,
       count(*) FILTER (WHERE status = 'active') AS active_members,
       count(*) FILTER (WHERE status = 'inactive') AS inactive_members,
       count(*) FILTER (WHERE registration_date >= DATE '2024-06-01') AS new_members
FROM members
"""


def loan_counts(lib: Library, as_of=None) -> DataFrame:
    """Per member_id: total, open, completed, overdue loans and late returns."""
    a = AsOf.of(as_of)
    open_ = F.col("return_date").isNull()
    return lib.loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_if(open_).alias("active_loans"),
        F.count_if(~open_).alias("completed_loans"),
        F.count_if(open_ & (F.col("due_date") < a.today_col())).alias("overdue_loans"),
        F.count_if(F.col("return_date") > F.col("due_date")).alias("late_returns"))


def fine_sums(lib: Library) -> DataFrame:
    """Per member_id: unpaid and paid amounts and the unpaid count."""
    unpaid = F.col("status") == "unpaid"
    dec = "decimal(20,2)"
    return lib.fines.groupBy("member_id").agg(
        F.sum(F.when(unpaid, F.col("amount"))).cast(dec).alias("unpaid_amount"),
        F.sum(F.when(F.col("status") == "paid", F.col("amount"))).cast(dec).alias("paid_amount"),
        F.count_if(unpaid).alias("unpaid_count"))


def _money0(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias(c)


def member_activity(lib: Library, corrected: bool = False) -> DataFrame:
    """Per member: loans, open loans and late returns.  By default a member
    without loans shows one open loan, as an outer join counting its
    NULL-extended row does; ``corrected=True`` shows zero."""
    counts = loan_counts(lib)
    total = F.coalesce(F.col("total_loans"), F.lit(0))
    active = F.coalesce(F.col("active_loans"), F.lit(0))
    if not corrected:
        active = F.when(total == 0, F.lit(1)).otherwise(active)
    return (lib.members.select("member_id", "name").join(counts, "member_id", "left")
            .select("member_id", "name", total.cast("long").alias("total_loans"),
                    active.cast("long").alias("active_loans"),
                    zero_if_null("late_returns"))
            .orderBy(F.desc("total_loans"), "member_id"))


MEMBER_ACTIVITY_SQL = """
SELECT m.member_id, m.name, count(l.loan_id) AS total_loans,
       count(*) FILTER (WHERE l.return_date IS NULL) AS active_loans,
       count(*) FILTER (WHERE l.return_date > l.due_date) AS late_returns
FROM members m LEFT JOIN loans l ON l.member_id = m.member_id
GROUP BY m.member_id, m.name
"""


def members_never_borrowed(lib: Library) -> DataFrame:
    """Members no loan refers to, whatever their status."""
    return (lib.members.join(lib.loans.select("member_id"), "member_id", "left_anti")
            .select("member_id", "name", "contact_info"))


MEMBERS_NEVER_BORROWED_SQL = """
SELECT member_id, name, contact_info FROM members m
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.member_id = m.member_id)
"""


def member_standing(lib: Library, as_of=None) -> DataFrame:
    """Per member: open loans, overdue loans and unpaid fine total."""
    return (lib.members.select("member_id")
            .join(loan_counts(lib, as_of), "member_id", "left")
            .join(fine_sums(lib), "member_id", "left")
            .select("member_id", zero_if_null("active_loans").alias("open_loans"),
                    zero_if_null("overdue_loans"), _money0("unpaid_amount")))


MEMBER_STANDING_SQL = """
SELECT m.member_id,
       (SELECT count(*) FROM loans l WHERE l.member_id = m.member_id AND l.return_date IS NULL) AS open_loans,
       (SELECT count(*) FROM loans l WHERE l.member_id = m.member_id AND l.return_date IS NULL
          AND l.due_date < DATE '2024-07-01') AS overdue_loans,
       CAST(COALESCE((SELECT sum(amount) FROM fines f WHERE f.member_id = m.member_id
          AND f.status = 'unpaid'), 0) AS DECIMAL(20,2)) AS unpaid_amount
FROM members m
"""


def account_summary(lib: Library, as_of=None) -> DataFrame:
    """Account page for every member with a login: profile with defaults,
    loan counts, fine amounts and active holds."""
    with_login = lib.members.join(
        lib.users.select("member_id").filter(F.col("member_id").isNotNull()),
        "member_id", "left_semi")
    holds = (lib.book_reservations.filter(F.col("status") == "active")
             .groupBy("member_id").agg(F.count(F.lit(1)).alias("active_reservations")))

    def tier_field(c: str, default, cast: str, unset) -> Column:
        return F.coalesce(F.nullif(F.col(c), F.lit(unset)), F.lit(default)).cast(cast).alias(c)

    def blank_default(c: str, default: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(default)).otherwise(
            F.col(c)).alias(c)

    return (with_login.join(_tiers(lib), "membership_tier", "left")
            .join(loan_counts(lib, as_of), "member_id", "left")
            .join(fine_sums(lib), "member_id", "left")
            .join(holds, "member_id", "left")
            .select("member_id", "name", "contact_info",
                    blank_default("status", "active"),
                    tier_field("tier_name", "Standard", "string", ""),
                    tier_field("max_books", 3, "int", 0),
                    tier_field("loan_period_days", 14, "int", 0),
                    tier_field("fine_per_day", "0.50", "decimal(5,2)", 0),
                    zero_if_null("total_loans"), zero_if_null("active_loans"),
                    zero_if_null("completed_loans"), zero_if_null("overdue_loans"),
                    _money0("unpaid_amount"), _money0("paid_amount"),
                    zero_if_null("unpaid_count"), zero_if_null("active_reservations")))


ACCOUNT_SUMMARY_SQL = """
WITH lc AS (SELECT member_id, count(*) AS total_loans,
                   count(*) FILTER (WHERE return_date IS NULL) AS active_loans,
                   count(*) FILTER (WHERE return_date IS NOT NULL) AS completed_loans,
                   count(*) FILTER (WHERE return_date IS NULL AND due_date < DATE '2024-07-01') AS overdue_loans
            FROM loans GROUP BY member_id),
     fs AS (SELECT member_id, sum(amount) FILTER (WHERE status = 'unpaid') AS unpaid_amount,
                   sum(amount) FILTER (WHERE status = 'paid') AS paid_amount,
                   count(*) FILTER (WHERE status = 'unpaid') AS unpaid_count
            FROM fines GROUP BY member_id),
     rs AS (SELECT member_id, count(*) AS n FROM book_reservations WHERE status = 'active' GROUP BY member_id)
SELECT m.member_id, m.name, m.contact_info,
       CASE WHEN m.status IS NULL OR m.status = '' THEN 'active' ELSE m.status END AS status,
       COALESCE(NULLIF(t.tier_name, ''), 'Standard') AS tier_name,
       COALESCE(NULLIF(t.max_books, 0), 3) AS max_books,
       COALESCE(NULLIF(t.loan_period_days, 0), 14) AS loan_period_days,
       COALESCE(NULLIF(t.fine_per_day, 0), 0.50)::DECIMAL(5,2) AS fine_per_day,
       COALESCE(lc.total_loans, 0) AS total_loans, COALESCE(lc.active_loans, 0) AS active_loans,
       COALESCE(lc.completed_loans, 0) AS completed_loans, COALESCE(lc.overdue_loans, 0) AS overdue_loans,
       COALESCE(fs.unpaid_amount, 0)::DECIMAL(20,2) AS unpaid_amount,
       COALESCE(fs.paid_amount, 0)::DECIMAL(20,2) AS paid_amount,
       COALESCE(fs.unpaid_count, 0) AS unpaid_count, COALESCE(rs.n, 0) AS active_reservations
FROM members m LEFT JOIN member_tiers t ON t.tier_id = m.membership_tier
LEFT JOIN lc ON lc.member_id = m.member_id LEFT JOIN fs ON fs.member_id = m.member_id
LEFT JOIN rs ON rs.member_id = m.member_id
WHERE m.member_id IN (SELECT member_id FROM users WHERE member_id IS NOT NULL)
"""


def member_full_details(lib: Library, as_of=None, n: int = 5) -> DataFrame:
    """Member details with standing, lifetime loans and the latest titles."""
    latest = top_per(lib.loans.join(book_titles(lib.books), "book_id"), "member_id",
                     [F.desc_nulls_last("loan_date"), F.asc("loan_id")], n)
    recent = (latest.groupBy("member_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "title", "loan_date"))).alias("_r"))
        .select("member_id", F.transform("_r", lambda s: F.struct(
            s["title"].alias("title"), s["loan_date"].alias("loan_date"))).alias("recent")))
    empty = F.array().cast("array<struct<title:string,loan_date:date>>")
    return (lib.members.join(loan_counts(lib, as_of), "member_id", "left")
            .join(fine_sums(lib), "member_id", "left")
            .join(recent, "member_id", "left")
            .select("member_id", "name", "contact_info", "registration_date", "status",
                    zero_if_null("active_loans").alias("open_loans"),
                    zero_if_null("overdue_loans"), _money0("unpaid_amount"),
                    zero_if_null("total_loans").alias("total_borrowed"),
                    F.coalesce("recent", empty).alias("recent")))


MEMBER_FULL_DETAILS_SQL = """
WITH lc AS (SELECT member_id, count(*) AS total_loans,
                   count(*) FILTER (WHERE return_date IS NULL) AS open_loans,
                   count(*) FILTER (WHERE return_date IS NULL AND due_date < DATE '2024-07-01') AS overdue_loans
            FROM loans GROUP BY member_id),
     fs AS (SELECT member_id, sum(amount) FILTER (WHERE status = 'unpaid') AS unpaid FROM fines
            GROUP BY member_id),
     rc AS (SELECT member_id, list({'title': title, 'loan_date': loan_date} ORDER BY rn) AS recent
            FROM (SELECT l.member_id, b.title, l.loan_date,
                         row_number() OVER (PARTITION BY l.member_id
                                            ORDER BY l.loan_date DESC NULLS LAST, l.loan_id) AS rn
                  FROM loans l JOIN books b ON b.isbn = l.book_id)
            WHERE rn <= 5 GROUP BY member_id)
SELECT m.member_id, m.name, m.contact_info, m.registration_date, m.status,
       COALESCE(lc.open_loans, 0) AS open_loans, COALESCE(lc.overdue_loans, 0) AS overdue_loans,
       COALESCE(fs.unpaid, 0)::DECIMAL(20,2) AS unpaid_amount,
       COALESCE(lc.total_loans, 0) AS total_borrowed, COALESCE(rc.recent, []) AS recent
FROM members m LEFT JOIN lc ON lc.member_id = m.member_id
LEFT JOIN fs ON fs.member_id = m.member_id LEFT JOIN rc ON rc.member_id = m.member_id
"""


def member_dashboard(lib: Library, as_of=None, n: int = 5) -> DataFrame:
    """What every member's page shows, as one row per entry.

    ``section`` is ``loan`` (all loans, newest first by ``day``), ``return`` (the
    latest ``n``), ``reply`` (all librarian replies, with their text), ``notice``
    (the latest ``n`` return notices of the past week) or ``count`` (``title`` names
    the figure, ``number`` holds it).
    """
    a = AsOf.of(as_of)
    loans = lib.loans.join(book_titles(lib.books, "author"), "book_id")
    returns = top_per(loans.filter(F.col("return_date").isNotNull()), "member_id",
                      [F.desc("return_date"), F.asc("loan_id")], n)
    replies = (lib.messages.filter(F.col("message_type") == "librarian_reply")
               .join(user_of_member(lib).withColumnRenamed("user_id", "to_user_id"), "to_user_id"))
    available = lib.books.agg(
        F.count_if(F.col("availability_status") == "Available").alias("available_books"))
    figures = ["active_loans", "overdue_loans", "available_books"]
    counts = (lib.members.select("member_id").join(loan_counts(lib, a), "member_id", "left")
              .crossJoin(F.broadcast(available))
              .select("member_id", F.inline(F.array(*[
                  F.struct(F.lit(c).alias("title"), zero_if_null(c).alias("number")) for c in figures]))))

    def entries(df: DataFrame, section: str, **fields: Column | str) -> DataFrame:
        made = {k: F.col(v) if isinstance(v, str) else v for k, v in fields.items()}
        return df.select("member_id", F.lit(section).alias("section"), *[
            made.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in DASHBOARD_FIELDS.items()])

    overdue = F.coalesce(F.col("return_date").isNull() & (F.col("due_date") < a.today_col()), F.lit(False))
    book = {"item_id": "loan_id", "title": "title", "author": "author", "return_date": "return_date"}
    note = {"item_id": "message_id", "title": "subject", "day": utc_date(F.col("sent_date"))}
    parts = [entries(loans, "loan", **book, day="loan_date", due_date="due_date", overdue=overdue),
             entries(returns, "return", **book, day="return_date"),
             entries(replies, "reply", **note, message="message"),
             entries(return_notifications(lib, as_of=a, n=n), "notice", **note),
             entries(counts, "count", title="title", number="number")]
    return functools.reduce(DataFrame.unionByName, parts)


DASHBOARD_FIELDS = {"item_id": "long", "title": "string", "author": "string", "message": "string",
                    "day": "date", "due_date": "date", "return_date": "date", "overdue": "boolean",
                    "number": "long"}

MEMBER_DASHBOARD_SQL = """
WITH mu AS (SELECT member_id, min(user_id) AS user_id FROM users WHERE member_id IS NOT NULL
            GROUP BY member_id),
bl AS (SELECT l.*, b.title, b.author FROM loans l JOIN books b ON b.isbn = l.book_id),
told AS (SELECT mu.member_id, m.*, CAST(m.sent_date AT TIME ZONE 'UTC' AS DATE) AS day
         FROM messages m JOIN mu ON mu.user_id = m.to_user_id)
SELECT member_id, 'loan' AS section, loan_id AS item_id, title, author, NULL::VARCHAR AS message,
       loan_date AS day, due_date, return_date,
       COALESCE(return_date IS NULL AND due_date < DATE '2024-07-01', false) AS overdue, NULL::BIGINT AS number
FROM bl
UNION ALL
SELECT member_id, 'return', loan_id, title, author, NULL, return_date, NULL, return_date, NULL, NULL
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY return_date DESC, loan_id) AS r
      FROM bl WHERE return_date IS NOT NULL) WHERE r <= 5
UNION ALL
SELECT member_id, 'reply', message_id, subject, NULL, message, day, NULL, NULL, NULL, NULL
FROM told WHERE message_type = 'librarian_reply'
UNION ALL
SELECT member_id, 'notice', message_id, subject, NULL, NULL, day, NULL, NULL, NULL, NULL
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY sent_date DESC, message_id) AS r
      FROM told WHERE message_type = 'return_confirmation'
        AND sent_date >= TIMESTAMPTZ '2024-06-24 00:00:00+00') WHERE r <= 5
UNION ALL
SELECT m.member_id, 'count', NULL, c.title, NULL, NULL, NULL, NULL, NULL, NULL, c.number
FROM members m LEFT JOIN (
  SELECT member_id, count(*) FILTER (WHERE return_date IS NULL) AS active,
         count(*) FILTER (WHERE return_date IS NULL AND due_date < DATE '2024-07-01') AS overdue
  FROM loans GROUP BY member_id) l ON l.member_id = m.member_id,
LATERAL (VALUES ('active_loans', COALESCE(l.active, 0)), ('overdue_loans', COALESCE(l.overdue, 0)),
         ('available_books', (SELECT count(*) FROM books WHERE availability_status = 'Available')))
  AS c(title, number)
"""


def dashboard_stats(lib: Library, as_of=None, days: int = 30) -> DataFrame:
    """Nine library-wide counts; one aggregate per table, joined as single rows."""
    a = AsOf.of(as_of)
    open_ = F.col("return_date").isNull()
    parts = [
        lib.books.agg(F.count(F.lit(1)).alias("total_books"),
                      F.count_if(F.col("availability_status") == "Available")
                      .alias("available_books")),
        lib.members.agg(F.count_if(listed()).alias("total_members"),
                        F.count_if(F.col("registration_date") >= a.days_ago(days))
                        .alias("new_members")),
        lib.loans.agg(F.count_if(open_).alias("open_loans"),
                      F.count_if(open_ & (F.col("due_date") < a.today_col()))
                      .alias("overdue_loans")),
        lib.book_reservations.agg(F.count_if(F.col("status") == "active")
                                  .alias("active_reservations")),
        lib.fines.agg(F.count_if(F.col("status") == "unpaid").alias("unpaid_fines")),
        lib.messages.agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread_messages")),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    return row.select("total_books", "available_books", "total_members", "open_loans",
                      "overdue_loans", "active_reservations", "unpaid_fines",
                      "unread_messages", "new_members")


DASHBOARD_STATS_SQL = """
SELECT (SELECT count(*) FROM books) AS total_books,
       (SELECT count(*) FROM books WHERE availability_status = 'Available') AS available_books,
       (SELECT count(*) FROM members WHERE status IS NULL OR status = 'active') AS total_members,
       (SELECT count(*) FROM loans WHERE return_date IS NULL) AS open_loans,
       (SELECT count(*) FROM loans WHERE return_date IS NULL AND due_date < DATE '2024-07-01') AS overdue_loans,
       (SELECT count(*) FROM book_reservations WHERE status = 'active') AS active_reservations,
       (SELECT count(*) FROM fines WHERE status = 'unpaid') AS unpaid_fines,
       (SELECT count(*) FROM messages WHERE is_read = false) AS unread_messages,
       (SELECT count(*) FROM members WHERE registration_date >= DATE '2024-06-01') AS new_members
"""


def user_directory(lib: Library, exclude_user_id: int | None = None,
                   user_type: str | None = None, text: str | None = "ash") -> DataFrame:
    """Users by name, optionally excluding one, of one type, or matching text."""
    users = lib.users
    if exclude_user_id is not None:
        users = users.filter(F.col("user_id") != exclude_user_id)
    if user_type is not None:
        users = users.filter(F.col("user_type") == user_type)
    if text:
        users = users.filter(contains_folded(F.col("name"), text)
                             | contains_folded(F.col("username"), text)
                             | contains_folded(F.col("email"), text))
    return (users.select("user_id", "username", "user_type", "name", "email", "member_id")
            .orderBy("name", "user_id"))


USER_DIRECTORY_SQL = """
SELECT user_id, username, user_type, name, email, member_id FROM users
WHERE contains(lower(name), 'ash') OR contains(lower(username), 'ash')
   OR COALESCE(contains(lower(email), 'ash'), false)
"""


def user_role_counts(lib: Library) -> DataFrame:
    """All users, students and librarians."""
    return lib.users.agg(F.count(F.lit(1)).alias("total_users"),
                         F.count_if(F.col("user_type") == "student").alias("students"),
                         F.count_if(F.col("user_type") == "librarian").alias("librarians"))


USER_ROLE_COUNTS_SQL = """
SELECT count(*) AS total_users, count(*) FILTER (WHERE user_type = 'student') AS students,
       count(*) FILTER (WHERE user_type = 'librarian') AS librarians FROM users
"""


def tier_members(lib: Library) -> DataFrame:
    """Members per tier, tiers without members included."""
    per_tier = (lib.members.groupBy(F.col("membership_tier").alias("tier_id"))
                .agg(F.count(F.lit(1)).alias("members")))
    return (lib.member_tiers.select("tier_id", "tier_name")
            .join(per_tier, "tier_id", "left")
            .select("tier_id", "tier_name", zero_if_null("members")))


TIER_MEMBERS_SQL = """
SELECT t.tier_id, t.tier_name,
       (SELECT count(*) FROM members m WHERE m.membership_tier = t.tier_id) AS members
FROM member_tiers t
"""


def new_members(lib: Library, as_of=None, days: int = 30) -> DataFrame:
    """Members registered in the last ``days`` days, whatever their status."""
    a = AsOf.of(as_of)
    return (lib.members.filter(F.col("registration_date") >= a.days_ago(days))
            .select("member_id", "name", "contact_info", "registration_date", "status"))


NEW_MEMBERS_SQL = """
SELECT member_id, name, contact_info, registration_date, status FROM members
WHERE registration_date >= DATE '2024-06-01'
"""


def duplicate_member_groups(lib: Library) -> DataFrame:
    """Member records that look like the same person: equal normalised name
    (white space collapsed, trimmed, lower case) and equal first e-mail
    (lower case).  Groups of two or more, keyed by their smallest id."""
    keyed = (lib.members.select(
        "member_id",
        F.lower(collapse_ws(F.col("name"))).alias("norm_name"),
        F.lower(extract_email(F.col("contact_info"))).alias("email"))
        .filter(F.col("email").isNotNull()))
    groups = (keyed.groupBy("norm_name", "email")
              .agg(F.min("member_id").alias("group_key"),
                   F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return (keyed.join(groups, ["norm_name", "email"])
            .select("member_id", "group_key", "group_size", "norm_name", "email"))
