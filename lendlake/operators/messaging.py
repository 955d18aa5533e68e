"""Inboxes, notifications, request queues, announcements and audit search.

A message reaches a user either directly (``to_user_id``) or through its
role (``to_user_type``).  An OR condition in a join plans as a nested loop,
so inboxes are built from two equi-joins whose results are made disjoint
before the union.  Role-addressed counts are computed once per role and
joined to users instead of being fanned out to every user of that role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.functions.text import has
from lendlake.operators.batch import rank_within
from lendlake.operators.common import top_n, top_per
from lendlake.sources.tables import Library


def user_of_member(lib: Library) -> DataFrame:
    """(member_id, user_id): a member's login is its lowest user_id."""
    return (lib.users.filter(F.col("member_id").isNotNull())
            .groupBy("member_id").agg(F.min("user_id").alias("user_id")))


def _sender_names(lib: Library) -> DataFrame:
    return lib.users.select(F.col("user_id").alias("from_user_id"),
                            F.col("name").alias("sender_name"))


def user_inbox(lib: Library, user_type: str = "librarian", message_type: str | None = None,
               unread_only: bool = False, limit: int | None = None) -> DataFrame:
    """Inboxes of every user of ``user_type``: messages sent to the user or
    to its type, each once, with the sender's name, newest first; with
    ``limit``, only each user's latest ``limit`` messages."""
    users = lib.users.filter(F.col("user_type") == user_type).select("user_id", "user_type")
    msgs = lib.messages
    if message_type is not None:
        msgs = msgs.filter(F.col("message_type") == message_type)
    if unread_only:
        msgs = msgs.filter(F.col("is_read") == F.lit(False))
    direct = msgs.join(users.withColumnRenamed("user_id", "to_user_id")
                       .withColumnRenamed("user_type", "_type"), "to_user_id")
    direct = direct.select(F.col("to_user_id").alias("user_id"), *msgs.columns)
    by_role = (msgs.filter(F.col("to_user_type") == user_type)
               .join(users.withColumnRenamed("user_type", "to_user_type"), "to_user_type"))
    # A message addressed both to the user and to its role is kept once.
    by_role = by_role.filter(F.col("to_user_id").isNull() | (F.col("to_user_id") != F.col("user_id")))
    by_role = by_role.select("user_id", *msgs.columns)
    inbox = direct.unionByName(by_role)
    if limit is not None:
        inbox = top_per(inbox, "user_id", [F.desc("sent_date"), F.asc("message_id")],
                        limit).drop("rank")
    return (inbox.join(_sender_names(lib), "from_user_id", "left")
            .select("user_id", "message_id", "sender_name", "subject", "sent_date", "is_read",
                    "message_type", "priority")
            .orderBy(F.desc("sent_date"), "user_id", "message_id"))


USER_INBOX_SQL = """
SELECT u.user_id, m.message_id, s.name AS sender_name, m.subject, m.sent_date, m.is_read,
       m.message_type, m.priority
FROM users u JOIN messages m ON (m.to_user_id = u.user_id OR m.to_user_type = u.user_type)
LEFT JOIN users s ON s.user_id = m.from_user_id
WHERE u.user_type = 'librarian'
"""


def inbox_summary(lib: Library) -> DataFrame:
    """Per user: unread, read and urgent-or-high counts over its inbox.

    Direct counts are grouped by recipient, role counts by role; messages
    that are both direct and to the recipient's own role are subtracted once.
    """
    m = lib.messages
    unread = F.col("is_read") == F.lit(False)
    read = F.col("is_read") == F.lit(True)
    hot = F.col("priority").isin("urgent", "high")

    def counts(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count_if(unread).alias("u"), F.count_if(read).alias("r"),
                                   F.count_if(hot).alias("h"))

    direct = counts(m.filter(F.col("to_user_id").isNotNull()), "to_user_id") \
        .withColumnRenamed("to_user_id", "user_id")
    role = counts(m.filter(F.col("to_user_type").isNotNull()), "to_user_type") \
        .withColumnRenamed("to_user_type", "user_type")
    users_t = lib.users.select(F.col("user_id").alias("to_user_id"),
                               F.col("user_type").alias("to_user_type"))
    both = counts(m.join(users_t, ["to_user_id", "to_user_type"]), "to_user_id") \
        .withColumnRenamed("to_user_id", "user_id")

    def part(df: DataFrame, p: str) -> DataFrame:
        return df.select(df.columns[0], *[F.col(c).alias(p + c) for c in ("u", "r", "h")])

    joined = (lib.users.select("user_id", "user_type")
              .join(part(direct, "d"), "user_id", "left")
              .join(part(role, "t"), "user_type", "left")
              .join(part(both, "b"), "user_id", "left"))

    def total(c: str):
        z = F.lit(0)
        return (F.coalesce(F.col("d" + c), z) + F.coalesce(F.col("t" + c), z)
                - F.coalesce(F.col("b" + c), z)).cast("long")

    return joined.select("user_id", total("u").alias("unread"), total("r").alias("read"),
                         total("h").alias("urgent_or_high"))


INBOX_SUMMARY_SQL = """
SELECT u.user_id,
       count(m.message_id) FILTER (WHERE m.is_read = false) AS unread,
       count(m.message_id) FILTER (WHERE m.is_read = true) AS read,
       count(m.message_id) FILTER (WHERE m.priority IN ('urgent', 'high')) AS urgent_or_high
FROM users u LEFT JOIN messages m ON (m.to_user_id = u.user_id OR m.to_user_type = u.user_type)
GROUP BY u.user_id
"""


def return_notifications(lib: Library, as_of=None, days: int = 7, n: int = 5) -> DataFrame:
    """Each member's latest return confirmations since 00:00 UTC of today - 7."""
    a = AsOf.of(as_of)
    recent = (lib.messages.filter((F.col("message_type") == "return_confirmation")
                                  & (F.col("sent_date") >= a.midnight_days_ago(days)))
              .join(user_of_member(lib).withColumnRenamed("user_id", "to_user_id"),
                    "to_user_id"))
    return (top_per(recent, "member_id", [F.desc("sent_date"), F.asc("message_id")], n)
            .select("member_id", "rank", "message_id", "subject", "sent_date"))


RETURN_NOTIFICATIONS_SQL = """
WITH mu AS (SELECT member_id, min(user_id) AS user_id FROM users WHERE member_id IS NOT NULL
            GROUP BY member_id)
SELECT * FROM (
  SELECT mu.member_id,
         CAST(row_number() OVER (PARTITION BY mu.member_id ORDER BY m.sent_date DESC, m.message_id)
              AS INTEGER) AS rank,
         m.message_id, m.subject, m.sent_date
  FROM messages m JOIN mu ON mu.user_id = m.to_user_id
  WHERE m.message_type = 'return_confirmation' AND m.sent_date >= TIMESTAMPTZ '2024-06-24 00:00:00+00')
WHERE rank <= 5
"""


def book_request_queue(lib: Library, n: int = 10) -> DataFrame:
    """Latest unread role-addressed messages to librarians that look like
    book or loan requests, with sender and member reference."""
    m = lib.messages
    looks_like = (has(F.col("subject"), "book") | has(F.col("subject"), "loan")
                  | has(F.col("subject"), "request") | has(F.col("message"), "book"))
    senders = lib.users.select(F.col("user_id").alias("from_user_id"),
                               F.col("name").alias("sender_name"), "member_id")
    q = (m.filter((F.col("is_read") == F.lit(False)) & (F.col("to_user_type") == "librarian")
                  & looks_like)
         .join(senders, "from_user_id"))
    return (top_n(q, [F.desc("sent_date"), F.asc("message_id")], n)
            .select("rank", "message_id", "subject", "sender_name",
                    F.coalesce(F.col("member_id").cast("string"), F.lit("Unknown"))
                    .alias("member_ref"), "sent_date"))


BOOK_REQUEST_QUEUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY m.sent_date DESC, m.message_id) AS INTEGER) AS rank,
       m.message_id, m.subject, u.name AS sender_name,
       COALESCE(CAST(u.member_id AS VARCHAR), 'Unknown') AS member_ref, m.sent_date
FROM messages m JOIN users u ON u.user_id = m.from_user_id
WHERE m.is_read = false AND m.to_user_type = 'librarian'
  AND (translate(m.subject, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%book%'
    OR translate(m.subject, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%loan%'
    OR translate(m.subject, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%request%'
    OR translate(m.message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%book%')
ORDER BY rank LIMIT 10
"""


def active_announcements(lib: Library, audience: str = "student", as_of=None,
                         corrected: bool = False) -> DataFrame:
    """Current announcements for an audience with author.  Priority is
    ordered as text, descending (normal, medium, low, high), as the original
    listing does; ``corrected=True`` orders high, medium, normal, low."""
    a = AsOf.of(as_of)
    ann = lib.announcements.filter(
        (F.col("status") == "active")
        & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= a.today_col()))
        & F.col("target_audience").isin(audience, "all"))
    authors = lib.users.select(F.col("user_id").alias("created_by"),
                               F.col("name").alias("author_name"))
    priority = (F.col("priority") if not corrected else
                F.when(F.col("priority") == "high", 3).when(F.col("priority") == "medium", 2)
                .when(F.col("priority") == "normal", 1).otherwise(0))
    # Ranked from the last to the first: every part of the order but the id descends.
    ranked = rank_within(ann.join(authors, "created_by").withColumn("_order", F.struct(
        priority.alias("priority"), "created_date", (-F.col("announcement_id")).alias("id"))),
        [], "_order", "_from_last")
    total = ranked.agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.crossJoin(F.broadcast(total))
            .withColumn("rank", (F.col("_n") + 1 - F.col("_from_last")).cast("int"))
            .select("announcement_id", "rank", "title", "priority", "author_name",
                    "created_date", "expiry_date")
            .orderBy("rank"))


ACTIVE_ANNOUNCEMENTS_SQL = """
SELECT a.announcement_id,
       CAST(row_number() OVER (ORDER BY a.priority DESC, a.created_date DESC, a.announcement_id)
            AS INTEGER) AS rank,
       a.title, a.priority, u.name AS author_name, a.created_date, a.expiry_date
FROM announcements a JOIN users u ON u.user_id = a.created_by
WHERE a.status = 'active' AND (a.expiry_date IS NULL OR a.expiry_date >= DATE '2024-07-01')
  AND a.target_audience IN ('student', 'all')
"""


def search_audit(lib: Library, limit: int = 100, user_id: int | None = None,
                 action: str | None = "returned") -> DataFrame:
    """Latest audit entries, optionally for one user or matching an action
    text (LIKE semantics), with the user's name."""
    logs = lib.audit_logs
    if user_id is not None:
        logs = logs.filter(F.col("user_id") == user_id)
    if action:
        logs = logs.filter(has(F.col("action"), action))
    logs = logs.dropDuplicates(["log_id"])
    names = lib.users.select("user_id", F.col("name").alias("user_name"))
    return (top_n(logs.join(names, "user_id", "left"),
                  [F.desc("timestamp"), F.asc("log_id")], limit)
            .select("rank", "log_id", "user_id", "user_name", "action", "timestamp"))


SEARCH_AUDIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY a.timestamp DESC, a.log_id) AS INTEGER) AS rank,
       a.log_id, a.user_id, u.name AS user_name, a.action, a.timestamp
FROM (SELECT DISTINCT log_id, user_id, action, timestamp FROM audit_logs
      WHERE translate(action, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%returned%') a
LEFT JOIN users u ON u.user_id = a.user_id
ORDER BY rank LIMIT 100
"""
