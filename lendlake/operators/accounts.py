"""Batch changes to members, logins, settings and categories.

Requests carry a unique ``seq``; outcomes say per request whether it was
applied and why not.  "First wins" and "last wins" per key are decided with
partial aggregates and equi-joins on (key, seq), never by collecting a
key's requests in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.functions.text import strip_ws
from lendlake.operators.audit import audit_rows, to_json_or_null
from lendlake.operators.batch import (
    assign_ids,
    first_per_key,
    last_per_key,
    materialize,
    running,
)
from lendlake.operators.catalog import DEFAULT_CATEGORIES
from lendlake.operators.lending import BatchResult
from lendlake.sources.tables import Library

MEMBER_ROW = ["member_id", "name", "contact_info", "registration_date", "membership_tier",
              "address", "date_of_birth", "status", "photo_path"]


def _member_rows(df: DataFrame, a: AsOf) -> DataFrame:
    """New members rows: registered today, tier 1 unless given, active."""
    def opt(c: str, t: str):
        return (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)

    tier = F.coalesce(F.col("membership_tier"), F.lit(1)) if "membership_tier" in df.columns \
        else F.lit(1)
    return df.select("member_id", "name", "contact_info", a.today_col().alias("registration_date"),
                     tier.cast("long").alias("membership_tier"), opt("address", "string"),
                     opt("date_of_birth", "date"), F.lit("active").alias("status"),
                     opt("photo_path", "string"))


def add_members(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Append members (requests: seq, name, contact_info and optionally
    address, date_of_birth, membership_tier) with fresh ids, registered
    today; names already present are still added."""
    a = AsOf.of(as_of)
    added = materialize(assign_ids(requests, "seq", lib.members, "member_id", "member_id"))
    outcomes = added.select("seq", "member_id", "name", "contact_info")
    return BatchResult(outcomes, {}, {"members": _member_rows(added, a)})


def register_users(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Register logins (requests: seq, username, name, email, user_type,
    self_registered).  A blank username or name is refused
    'missing_fields'; a username already stored or taken by an earlier
    request is refused 'username_taken'.  Self-registered students also get
    a new member (contact = e-mail) linked to the login; logins created by
    staff get none."""
    a = AsOf.of(as_of)
    taken = lib.users.select("username").distinct().withColumn("_taken", F.lit(True))
    blank = (F.coalesce(strip_ws(F.col("username")) == "", F.lit(True))
             | F.coalesce(strip_ws(F.col("name")) == "", F.lit(True)))
    r = requests.withColumn("_blank", blank)
    valid = first_per_key(r.filter(~F.col("_blank")).join(taken, "username", "left"),
                          ["username"])
    ok = F.col("_taken").isNull() & F.col("is_first")
    decided = materialize(
        valid.withColumn("ok", ok).withColumn("reason", F.when(~ok, "username_taken"))
        .drop("_taken", "is_first")
        .unionByName(r.filter("_blank").withColumn("ok", F.lit(False))
                     .withColumn("reason", F.lit("missing_fields"))))
    accepted = assign_ids(decided.filter("ok"), "seq", lib.users, "user_id", "user_id")
    accepted = materialize(accepted)
    linked = accepted.filter(F.col("self_registered") & (F.col("user_type") == "student"))
    linked = assign_ids(linked.select("seq", "name", F.col("email").alias("contact_info")), "seq",
                        lib.members, "member_id", "member_id")
    accepted = accepted.join(linked.select("seq", "member_id"), "seq", "left")
    outcomes = (decided.filter(~F.col("ok"))
                .withColumn("user_id", F.lit(None).cast("long"))
                .withColumn("member_id", F.lit(None).cast("long"))
                .select("seq", "ok", "reason", "user_id", "member_id")
                .unionByName(accepted.select("seq", "ok", "reason", "user_id", "member_id")))
    new_users = accepted.select("user_id", "username", "user_type", "member_id", "name", "email",
                                a.today_col().alias("created_date"))
    return BatchResult(outcomes, {}, {"users": new_users, "members": _member_rows(linked, a)})


def remove_members(lib: Library, requests: DataFrame, as_of=None,
                   librarian_id: int | None = None) -> BatchResult:
    """Deactivate members (requests: seq, member_id), judged against the
    tables before the batch, in this order: 'has_open_loans', 'unpaid_fines'
    (unpaid total above 0), 'not_found'.  Accepted members become inactive,
    their student logins inactive_student, and an audit row is appended."""
    a = AsOf.of(as_of)
    open_ = (lib.loans.filter(F.col("return_date").isNull()).select("member_id").distinct()
             .withColumn("_open", F.lit(True)))
    owed = (lib.fines.filter(F.col("status") == "unpaid").groupBy("member_id")
            .agg(F.sum("amount").alias("_owed")))
    known = lib.members.select("member_id").distinct().withColumn("_known", F.lit(True))
    r = (requests.join(open_, "member_id", "left").join(owed, "member_id", "left")
         .join(known, "member_id", "left"))
    reason = (F.when(F.col("_open").isNotNull(), "has_open_loans")
              .when(F.coalesce(F.col("_owed") > 0, F.lit(False)), "unpaid_fines")
              .when(F.col("_known").isNull(), "not_found"))
    decided = materialize(r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()))
    removed = decided.filter("ok").select("seq", "member_id")
    students = (lib.users.filter(F.col("user_type") == "student")
                .join(removed.select("member_id").distinct(), "member_id", "left_semi"))
    per_member = students.groupBy("member_id").agg(F.count(F.lit(1)).alias("users_deactivated"))
    outcomes = (decided.join(per_member, "member_id", "left")
                .select("seq", "ok", "reason",
                        F.when(F.col("ok"), F.coalesce("users_deactivated", F.lit(0)))
                        .otherwise(0).cast("long").alias("users_deactivated")))
    gone = removed.select("member_id").distinct().withColumn("_gone", F.lit(True))
    new_members = (lib.members.join(gone, "member_id", "left")
                   .withColumn("status", F.when(F.col("_gone"), F.lit("inactive"))
                               .otherwise(F.col("status"))).select(*lib.members.columns))
    new_users = (lib.users.join(gone, "member_id", "left")
                 .withColumn("user_type",
                             F.when(F.col("_gone") & (F.col("user_type") == "student"),
                                    F.lit("inactive_student")).otherwise(F.col("user_type")))
                 .select(*lib.users.columns))
    audits = audit_rows(lib, removed.select(
        "seq", F.lit(librarian_id).cast("long").alias("user_id"),
        F.format_string("Removed member ID: %d", "member_id").alias("action"),
        F.lit("Members").alias("table_name"), F.col("member_id").cast("string").alias("record_id"),
        F.lit('{"status": "active"}').alias("old_values"),
        F.lit('{"status": "inactive"}').alias("new_values")), a)
    return BatchResult(outcomes, {"members": new_members, "users": new_users},
                       {"audit_logs": audits})


def update_member_tiers(lib: Library, requests: DataFrame) -> DataFrame:
    """Set tiers (requests: seq, member_id, tier_id), last request per member
    winning, without validating the tier.  Returns the whole members table."""
    last = last_per_key(requests, ["member_id"]).select("member_id",
                                                        F.col("tier_id").alias("_tier"),
                                                        F.lit(True).alias("_hit"))
    return (lib.members.join(last, "member_id", "left")
            .withColumn("membership_tier", F.when(F.col("_hit"), F.col("_tier").cast("long"))
                        .otherwise(F.col("membership_tier")))
            .select(*lib.members.columns))


LOGIN_FIELDS = ["username", "name", "email", "user_type"]


def decide_renames(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Which edits of logins (seq, user_id, ``LOGIN_FIELDS``) succeed when they are made in
    ``seq`` order: those whose username no other login has by then.

    Returns the requests of stored logins with ``ok`` and the login's values before the
    request, ``before``.  An edit may take a name that an earlier one gave up, so one
    decision can depend on another.  All are first taken as accepted; each round counts, from
    the decisions of the round before, how many other logins hold each name when it is
    asked for.  A decision depends on earlier requests only, so rounds that change nothing
    have found the result; their number follows the longest chain of names that pass from
    login to login and are contested, not the number of requests.
    """
    asked = requests.select("username").distinct()
    first = users.groupBy("user_id").agg(F.min(F.struct(*LOGIN_FIELDS)).alias("_stored"))
    held = (users.join(asked, "username", "left_semi").groupBy("username")
            .agg(F.count_distinct("user_id").alias("_holders")))
    decided = materialize(requests.join(first, "user_id").join(held, "username", "left")
                          .withColumn("ok", F.lit(True)))
    while True:
        edit = F.when(F.col("ok"), F.struct(*LOGIN_FIELDS))
        known = running(decided.drop("before"), ["user_id"], ["seq"], lasts={"_latest": edit})
        known = materialize(known.withColumn("before", F.coalesce("_latest", "_stored")).drop("_latest"))
        moved = known.filter(F.col("ok") & (F.col("username") != F.col("before.username")))
        leaves = moved.select(F.col("before.username").alias("username"), "seq", F.lit(-1).alias("_change"))
        # Rows of kind 0 ask, rows of kind 1 change who holds the name: after the request's own question.
        events = (known.select("username", "seq", F.lit(0).alias("_kind"), F.lit(0).alias("_change"))
                  .unionByName(moved.select("username", "seq", F.lit(1).alias("_kind"), F.lit(1).alias("_change")))
                  .unionByName(leaves.join(asked, "username", "left_semi").withColumn("_kind", F.lit(1))))
        others = running(events, ["username"], ["seq", "_kind"], sums={"_taken": F.col("_change")})
        others = others.filter("_kind = 0").select("seq", "_taken")
        own = (F.col("username") == F.col("before.username")).cast("long")
        free = F.coalesce("_holders", F.lit(0)) + F.col("_taken") - own <= 0
        new = materialize(known.join(others, "seq").withColumn("_new", free).drop("_taken"))
        changed = new.filter("ok != _new").count()
        decided = new.withColumn("ok", F.col("_new")).drop("_new")
        if not changed:
            return decided.drop("_stored", "_holders")


def update_users(lib: Library, requests: DataFrame, as_of=None,
                 editor_id: int | None = None) -> BatchResult:
    """Edit logins (requests: seq, user_id, username, name, email,
    user_type), one after the other in ``seq`` order.  A username that another login
    has at that point is refused 'username_taken'; one given up by an earlier
    edit is free.  Unknown ids are refused 'not_found'.  Every accepted edit gets an
    audit row with the values before and after it as JSON, by ``requested_by`` where
    the requests have it."""
    a = AsOf.of(as_of)
    editor = F.col("requested_by") if "requested_by" in requests.columns else F.lit(editor_id)
    requests = requests.select("seq", "user_id", *LOGIN_FIELDS, editor.cast("long").alias("_editor"))
    decided = decide_renames(lib.users, requests)
    unknown = requests.join(lib.users, "user_id", "left_anti")
    outcomes = (decided.select("seq", "user_id", "ok", F.when(~F.col("ok"), "username_taken").alias("reason"))
                .unionByName(unknown.select("seq", "user_id", F.lit(False).alias("ok"),
                                            F.lit("not_found").alias("reason"))))
    accepted = decided.filter("ok")
    edits = accepted.groupBy("user_id").agg(F.max_by(F.struct(*LOGIN_FIELDS), "seq").alias("_new"))
    new_users = lib.users.join(edits, "user_id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        if c in LOGIN_FIELDS else F.col(c) for c in lib.users.columns])
    audits = audit_rows(lib, accepted.select(
        "seq", F.col("_editor").alias("user_id"),
        F.format_string("Updated user ID: %d", "user_id").alias("action"),
        F.lit("Users").alias("table_name"), F.col("user_id").cast("string").alias("record_id"),
        to_json_or_null(F.col("before")).alias("old_values"),
        to_json_or_null(F.struct(*LOGIN_FIELDS)).alias("new_values")), a)
    return BatchResult(outcomes, {"users": new_users}, {"audit_logs": audits})


def update_settings(lib: Library, requests: DataFrame, as_of=None) -> DataFrame:
    """Update setting values by key (requests: seq, setting_key,
    setting_value), last request per key winning; unknown keys are ignored.
    Returns the whole settings table."""
    a = AsOf.of(as_of)
    last = last_per_key(requests, ["setting_key"]).select(
        "setting_key", F.col("setting_value").alias("_v"), F.lit(True).alias("_hit"))
    s = lib.system_settings.join(last, "setting_key", "left")
    return s.select(*[
        F.when(F.col("_hit"), F.col("_v")).otherwise(F.col(c)).alias(c) if c == "setting_value"
        else F.when(F.col("_hit"), a.ts()).otherwise(F.col(c)).alias(c) if c == "last_modified"
        else F.col(c) for c in lib.system_settings.columns])


def add_categories(lib: Library, requests: DataFrame, as_of=None) -> BatchResult:
    """Insert categories (requests: seq, category_name, description); a name
    already present exactly, stored or added earlier in the batch, is
    refused 'duplicate'."""
    a = AsOf.of(as_of)
    stored = lib.book_categories.select("category_name").distinct() \
        .withColumn("_stored", F.lit(True))
    r = first_per_key(requests.join(stored, "category_name", "left"), ["category_name"])
    ok = F.col("_stored").isNull() & F.col("is_first")
    decided = materialize(r.withColumn("ok", ok).withColumn("reason", F.when(~ok, "duplicate")))
    added = assign_ids(decided.filter("ok"), "seq", lib.book_categories, "category_id",
                       "category_id")
    rows = added.select("category_id", "category_name", F.col("description").cast("string"),
                        a.today_col().alias("created_date"))
    return BatchResult(decided.select("seq", "category_name", "ok", "reason"), {},
                       {"book_categories": rows})


def default_categories(lib: Library) -> DataFrame:
    """The default category rows, for a library that has none stored."""
    return lib.spark.createDataFrame(
        [(i + 1, c, None, None) for i, c in enumerate(DEFAULT_CATEGORIES)],
        "category_id BIGINT, category_name STRING, description STRING, created_date DATE")


def acquire_requested_books(lib: Library, approvals: DataFrame, as_of=None,
                            librarian_id: int = 1, loan_days: int = 14) -> BatchResult:
    """Turn approved book requests into catalogue entries.

    ``approvals`` has seq, message_id (the request), isbn, title, author,
    genre, publication_year (text) and lend (bool), and may name the reader
    (student_user_id, member_id); otherwise the sender of the request is the
    reader.  Fields are trimmed;
    isbn, title and author are required ('missing_fields'); genre defaults
    to General and a blank or invalid year to 2024.  A copy whose ISBN is
    stored or added earlier in the batch is refused 'duplicate_isbn'.  For
    each added copy the requester gets a high-priority reply, the request is
    marked read, an audit row is written, and with ``lend`` the copy is lent
    to the requester's member (if any) and becomes Loaned.
    """
    a = AsOf.of(as_of)
    for reader in ("student_user_id", "member_id"):
        if reader not in approvals.columns:
            approvals = approvals.withColumn(reader, F.lit(None).cast("long"))
    t = approvals.select("seq", "message_id", "lend", "student_user_id", "member_id",
                         *[strip_ws(F.col(c)).alias(c) for c in
                           ("isbn", "title", "author", "genre", "publication_year")])
    year = F.when(F.col("publication_year").rlike(r"^-?[0-9]{1,4}$"),
                  F.col("publication_year").cast("int")).otherwise(F.lit(2024))
    missing = F.coalesce((F.col("isbn") == "") | (F.col("title") == "") | (F.col("author") == ""),
                         F.lit(True))
    stored = lib.books.select("isbn").distinct().withColumn("_stored", F.lit(True))
    req = (lib.messages.select("message_id", F.col("from_user_id").alias("requester"))
           .join(lib.users.select(F.col("user_id").alias("requester"),
                                  F.col("member_id").alias("_member")), "requester", "left"))
    r = t.join(stored, "isbn", "left").join(req, "message_id", "left")
    r = (r.withColumn("requester", F.coalesce("student_user_id", "requester"))
         .withColumn("_member", F.coalesce("member_id", "_member"))
         .drop("student_user_id", "member_id"))
    pre = F.when(missing, "missing_fields").when(F.col("_stored").isNotNull(), "duplicate_isbn")
    r = r.withColumn("_pre", pre)
    valid = first_per_key(r.filter(F.col("_pre").isNull()), ["isbn"]).withColumn(
        "_pre", F.when(~F.col("is_first"), "duplicate_isbn")).drop("is_first")
    decided = materialize(valid.unionByName(r.filter(F.col("_pre").isNotNull()))
                          .withColumn("ok", F.col("_pre").isNull())
                          .withColumnRenamed("_pre", "reason"))
    added = decided.filter("ok")
    lend = F.coalesce(F.col("lend"), F.lit(False)) & F.col("_member").isNotNull()
    new_books = added.select("isbn", "title", "author",
                             F.when(F.col("genre") != "", F.col("genre")).otherwise("General")
                             .alias("genre"), year.alias("publication_year"),
                             F.when(lend, "Loaned").otherwise("Available")
                             .alias("availability_status"))
    loans = assign_ids(added.filter(lend), "seq", lib.loans, "loan_id", "loan_id").select(
        "loan_id", F.col("isbn").alias("book_id"), F.col("_member").alias("member_id"),
        a.today_col().alias("loan_date"), F.date_add(a.today_col(), loan_days).alias("due_date"),
        F.lit(None).cast("date").alias("return_date"), F.lit(None).cast("int")
        .alias("renewals_used"))
    replies = assign_ids(added.filter(F.col("requester").isNotNull()), "seq", lib.messages,
                         "message_id", "_reply_id").select(
        F.col("_reply_id").alias("message_id"), F.lit(librarian_id).cast("long")
        .alias("from_user_id"), F.col("requester").alias("to_user_id"),
        F.lit(None).cast("string").alias("to_user_type"),
        F.concat(F.lit("Book Added: "), F.col("title")).alias("subject"),
        F.format_string("Your requested book \"%s\" by %s (ISBN %s) has been added to the "
                        "catalogue%s.", "title", "author", "isbn",
                        F.when(lend, F.lit(" and lent to you")).otherwise(F.lit("")))
        .alias("message"),
        a.ts().alias("sent_date"), F.lit(False).alias("is_read"),
        F.lit("librarian_reply").alias("message_type"), F.lit("high").alias("priority"))
    read = added.select("message_id").distinct().withColumn("_hit", F.lit(True))
    new_messages = (lib.messages.join(read, "message_id", "left")
                    .withColumn("is_read", F.when(F.col("_hit"), F.lit(True))
                                .otherwise(F.col("is_read"))).select(*lib.messages.columns))
    audits = audit_rows(lib, added.select(
        "seq", F.lit(librarian_id).cast("long").alias("user_id"),
        F.format_string("Added requested book: %s", "isbn").alias("action"),
        F.lit("Books").alias("table_name"), F.col("isbn").alias("record_id"),
        F.lit(None).cast("string").alias("old_values"),
        to_json_or_null(F.struct("title", "author")).alias("new_values")), a)
    outcomes = decided.select("seq", "message_id", "isbn", "ok", "reason",
                              (F.col("ok") & lend).alias("lent"))
    return BatchResult(outcomes, {"messages": new_messages},
                       {"books": new_books, "loans": loans, "messages": replies,
                        "audit_logs": audits})
