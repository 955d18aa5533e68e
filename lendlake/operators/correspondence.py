"""Batch message and announcement changes.

Fan-out pairs each accepted request with every librarian login: one message
for each of them is what is asked for, and nothing else is paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.functions.text import strip_ws
from lendlake.operators.batch import assign_ids, materialize
from lendlake.operators.lending import BatchResult
from lendlake.operators.messaging import user_of_member
from lendlake.sources.tables import Library


def librarian_ids(lib: Library) -> DataFrame:
    """One row per librarian login: ``to_user_id``."""
    return (lib.users.filter(F.col("user_type") == "librarian")
            .select(F.col("user_id").alias("to_user_id")))


def _with_ids(lib: Library, rows: DataFrame, order: str) -> DataFrame:
    return assign_ids(rows, order, lib.messages, "message_id", "message_id")


def _as_message(df: DataFrame, a: AsOf) -> DataFrame:
    def opt(c: str, default, t: str) -> Column:
        v = F.col(c) if c in df.columns else F.lit(None)
        return F.coalesce(v.cast(t), F.lit(default).cast(t)).alias(c)

    return df.select("message_id", F.col("from_user_id").cast("long"),
                     F.col("to_user_id").cast("long"), opt("to_user_type", None, "string"),
                     "subject", "message", a.ts().alias("sent_date"),
                     F.lit(False).alias("is_read"), opt("message_type", "general", "string"),
                     opt("priority", "normal", "string"))


def send_messages(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Append messages (requests: seq, from_user_id, to_user_id, subject,
    message, message_type, priority, to_librarians).  Direct messages get
    defaults (type general, priority normal, unread, sent now); requests
    with ``to_librarians`` become a 'Student Inquiry' to the librarian role.
    Requests without recipient are refused 'missing_recipient'."""
    a = AsOf.of(as_of)
    role = F.coalesce(F.col("to_librarians"), F.lit(False))
    shaped = requests.select(
        "seq", "from_user_id",
        F.when(role, F.lit(None)).otherwise(F.col("to_user_id")).alias("to_user_id"),
        F.when(role, F.lit("librarian")).alias("to_user_type"),
        F.when(role, F.lit("Student Inquiry")).otherwise(F.col("subject")).alias("subject"),
        "message",
        F.when(role, F.lit("student_inquiry")).otherwise(F.col("message_type"))
        .alias("message_type"), "priority")
    ok = F.col("to_user_id").isNotNull() | F.col("to_user_type").isNotNull()
    decided = shaped.withColumn("ok", ok).withColumn("reason",
                                                     F.when(~ok, "missing_recipient"))
    sent = materialize(_with_ids(lib, decided.filter("ok"), "seq"))
    outcomes = (decided.filter(~F.col("ok")).withColumn("message_id", F.lit(None).cast("long"))
                .unionByName(sent).select("seq", "ok", "reason", "message_id"))
    return BatchResult(outcomes, {}, {"messages": _as_message(sent, a)})


def _fan_out(lib: Library, accepted: DataFrame) -> DataFrame:
    """One row per (accepted request, librarian)."""
    return accepted.crossJoin(librarian_ids(lib))


def fan_out_inquiries(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Turn inquiries (requests: seq, from_user_id, message) into one direct
    message per librarian.  Empty or blank inquiries are refused
    'empty_inquiry'; with no librarian at all every request is refused
    'no_librarian'."""
    a = AsOf.of(as_of)
    libs = librarian_ids(lib).agg(F.count("to_user_id").alias("_n"))
    text = strip_ws(F.col("message"))
    r = requests.crossJoin(F.broadcast(libs)).withColumn(
        "reason", F.when(F.col("message").isNull() | (text == ""), "empty_inquiry")
        .when(F.col("_n") == 0, "no_librarian")).withColumn("ok", F.col("reason").isNull())
    r = materialize(r)
    out = _fan_out(lib, r.filter("ok").select("seq", "from_user_id", text.alias("message"), "ok",
                                              "reason"))
    rejected = r.filter(~F.col("ok")).select("seq", F.lit(None).cast("long").alias("to_user_id"),
                                             "ok", "reason", F.lit(None).cast("string")
                                             .alias("message"))
    outcomes = rejected.unionByName(out.select("seq", "to_user_id", "ok", "reason", "message"))
    rows = _with_ids(lib, out.withColumn("_order", F.struct("seq", "to_user_id")), "_order")
    msgs = _as_message(rows.select(
        "message_id", "from_user_id", "to_user_id",
        F.lit("Student Inquiry").alias("subject"), "message",
        F.lit("student_inquiry").alias("message_type"), F.lit("normal").alias("priority")), a)
    return BatchResult(outcomes, {}, {"messages": msgs})


def book_request_messages(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Send each request (seq, isbn, member_id and optionally a note) as a book
    request from the member's login to every librarian.  Refused 'missing_isbn_or_title' for
    an unknown copy or a blank title, 'no_user' when the member has no
    login (the sender is its lowest user_id)."""
    a = AsOf.of(as_of)
    books = lib.books.select("isbn", "title", "author")
    senders = user_of_member(lib).withColumnRenamed("user_id", "from_user_id")
    names = lib.members.select("member_id", F.col("name").alias("_member_name"))
    login_names = lib.users.select(F.col("user_id").alias("from_user_id"),
                                   F.col("name").alias("_login_name"))
    r = (requests.join(books, "isbn", "left").join(senders, "member_id", "left")
         .join(names, "member_id", "left").join(login_names, "from_user_id", "left"))
    reason = (F.when(F.col("isbn").isNull() | F.col("title").isNull()
                     | (strip_ws(F.col("title")) == ""), "missing_isbn_or_title")
              .when(F.col("from_user_id").isNull(), "no_user"))
    r = materialize(r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()))
    who = F.coalesce("_member_name", "_login_name")
    note = strip_ws(F.col("note")) if "note" in requests.columns else F.lit("")
    accepted = r.filter("ok").select(
        "seq", "from_user_id", "ok", "reason",
        F.format_string("Book Request from %s: %s", who, F.col("title")).alias("subject"),
        F.concat(F.format_string("Book request from %s:\n\n- Title: \"%s\"\n- Author: %s\n- ISBN: %s\n",
                        who, F.col("title"), F.coalesce("author", F.lit("")), F.col("isbn")),
                 F.when(note != "", F.concat(F.lit("\nNote from the reader: "), note, F.lit("\n")))
                 .otherwise("")).alias("message"))
    out = _fan_out(lib, accepted)
    rejected = r.filter(~F.col("ok")).select(
        "seq", F.lit(None).cast("long").alias("to_user_id"), "ok", "reason",
        F.when(F.col("reason") == "no_user", F.lit(None)).otherwise(F.col("from_user_id"))
        .cast("long").alias("from_user_id"), F.lit(None).cast("string").alias("subject"))
    outcomes = rejected.unionByName(
        out.select("seq", "to_user_id", "ok", "reason", "from_user_id", "subject"))
    rows = _with_ids(lib, out.withColumn("_order", F.struct("seq", "to_user_id")), "_order")
    msgs = _as_message(rows.select("message_id", "from_user_id", "to_user_id", "subject",
                                   "message", F.lit("book_request").alias("message_type"),
                                   F.lit("normal").alias("priority")), a)
    return BatchResult(outcomes, {}, {"messages": msgs})


def mark_messages_read(lib: Library, requests: DataFrame) -> DataFrame:
    """The messages table with requested ids (requests: message_id) read."""
    hit = requests.select("message_id").distinct().withColumn("_hit", F.lit(True))
    return (lib.messages.join(hit, "message_id", "left")
            .withColumn("is_read", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_read")))
            .select(*lib.messages.columns))


def reply_to_messages(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Answer messages (requests: seq, message_id, reply, librarian_id) with
    a librarian reply to the original sender and mark the originals read.
    A message without sender is refused 'missing_recipient'."""
    a = AsOf.of(as_of)
    orig = lib.messages.select("message_id", F.col("from_user_id").alias("to_user_id"),
                               F.col("subject").alias("_orig_subject"))
    r = requests.join(orig, "message_id", "left").withColumn(
        "reason", F.when(F.col("to_user_id").isNull(), "missing_recipient")) \
        .withColumn("ok", F.col("reason").isNull()) \
        .withColumn("subject", F.when(F.col("ok"), F.concat(
            F.lit("Re: "), F.coalesce("_orig_subject", F.lit("")))))
    outcomes = r.select("seq", "ok", "reason",
                        F.when(F.col("ok"), F.col("to_user_id")).alias("to_user_id"), "subject")
    rows = _with_ids(lib, r.filter("ok"), "seq")
    replies = _as_message(rows.select(
        "message_id", F.col("librarian_id").alias("from_user_id"), "to_user_id", "subject",
        F.col("reply").alias("message"), F.lit("librarian_reply").alias("message_type"),
        F.lit("normal").alias("priority")), a)
    return BatchResult(outcomes, {"messages": mark_messages_read(lib, r.filter("ok"))},
                       {"messages": replies})


def apply_announcement_changes(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Apply announcement requests (seq, action, announcement_id, title,
    content, priority, target_audience, expiry_date, created_by) in ``seq`` order.

    'create' appends an active announcement with a fresh id; 'edit' sets the
    title, content, priority and audience that it gives, keeps those that it leaves out,
    and always sets the expiry (none if left out); 'deactivate' sets status inactive.
    Edits and deactivations of ids that are unknown at that point are refused
    'not_found'; a created announcement can be changed by later requests.
    """
    a = AsOf.of(as_of)
    action = F.col("action")
    bad = (F.when(~F.coalesce(action.isin("create", "edit", "deactivate"), F.lit(False)), "bad_action")
           .when((action == "create") & (F.col("title").isNull() | F.col("content").isNull()),
                 "missing_fields"))
    asked = materialize(requests.withColumn("reason", bad))
    created = materialize(assign_ids(asked.filter("action = 'create' AND reason IS NULL"), "seq",
                                     lib.announcements, "announcement_id", "_new_id"))
    new_rows = created.select(
        F.col("_new_id").alias("announcement_id"), "title", "content",
        F.col("created_by").cast("long"), a.ts().alias("created_date"),
        F.col("expiry_date").cast("date"), F.coalesce("priority", F.lit("normal")).alias("priority"),
        F.lit("active").alias("status"),
        F.coalesce("target_audience", F.lit("all")).alias("target_audience"))
    since = (lib.announcements.select("announcement_id", F.lit(None).cast("long").alias("_since"))
             .unionByName(created.select(F.col("_new_id").alias("announcement_id"),
                                         F.col("seq").cast("long").alias("_since")))
             .withColumn("_known", F.lit(True)))
    known = F.col("_known").isNotNull() & F.coalesce(F.col("_since") < F.col("seq"), F.lit(True))
    changes = materialize(asked.filter("reason IS NULL AND action != 'create'")
                          .join(since, "announcement_id", "left")
                          .withColumn("reason", F.when(~known, "not_found")).drop("_since", "_known"))
    edit = F.col("action") == "edit"
    given = ["title", "content", "priority", "target_audience"]
    latest = changes.filter("reason IS NULL").groupBy("announcement_id").agg(
        *[F.max_by(c, F.when(edit & F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}") for c in given],
        F.max_by(F.struct(F.col("expiry_date").cast("date").alias("day")), F.when(edit, F.col("seq")))
        .alias("_expiry"),
        F.max(F.col("action") == "deactivate").alias("_off"))
    value = {c: F.coalesce(f"_new_{c}", c) for c in given} | {
        "expiry_date": F.when(F.col("_expiry").isNotNull(), F.col("_expiry.day")).otherwise(F.col("expiry_date")),
        "status": F.when(F.col("_off"), "inactive").otherwise(F.col("status"))}
    columns = lib.announcements.columns

    def changed(rows: DataFrame) -> DataFrame:
        return rows.join(latest, "announcement_id", "left").select(
            *[value.get(c, F.col(c)).alias(c) for c in columns])

    outcomes = (asked.filter("reason IS NOT NULL").unionByName(changes)
                .select("seq", F.col("reason").isNull().alias("ok"), "reason", "announcement_id")
                .unionByName(created.select("seq", F.lit(True).alias("ok"), "reason",
                                            F.col("_new_id").alias("announcement_id"))))
    return BatchResult(outcomes, {"announcements": changed(lib.announcements)},
                       {"announcements": changed(new_rows)})
