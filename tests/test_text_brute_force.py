"""Text jobs against a plain-Python evaluation of the same rules over every
row, using Python's ``re`` module as the reference regex dialect."""

import re

import duckdb
import pytest
from lendlake.functions.text import EMAIL_PATTERN
from lendlake.plans import jobs

from oracle import data_dir

FOLDERS = ["sf0.01", "odd"]


def table(folder, sql):
    con = duckdb.connect()
    for t in ("members", "messages", "loans", "books"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{data_dir(folder)}/{t}.parquet')")
    return con.execute(sql).fetchall()


def py_email(text):
    if text is None:
        return None
    m = re.search(EMAIL_PATTERN, text)
    return m.group(0) if m else None


def first_group(text, patterns):
    if text is None:
        return ""
    for p in patterns:
        m = re.search(p, text, re.IGNORECASE)
        if m:
            return m.group(1).strip()
    return ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_emails_like_python(spark, folder):
    expected = {mid: py_email(c) for mid, c in
                table(folder, "SELECT member_id, contact_info FROM members")}
    got = {r["member_id"]: r["email"] for r in jobs.extract_emails(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_member_groups_like_python(spark, folder):
    groups = {}
    for mid, name, contact in table(folder, "SELECT member_id, name, contact_info FROM members"):
        email = py_email(contact)
        if email is None or name is None:
            continue
        key = (" ".join(name.split()).lower(), email.lower())
        groups.setdefault(key, []).append(mid)
    expected = {m: (min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for m in ids}
    got = {r["member_id"]: (r["group_key"], r["group_size"])
           for r in jobs.duplicate_member_groups(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_reminder_summary_like_python(spark, folder):
    found = {"overdue": [0, 0], "due_soon": [0, 0]}
    for due, contact in table(folder, """
            SELECT l.due_date, m.contact_info FROM loans l
            JOIN books b ON b.isbn = l.book_id JOIN members m ON m.member_id = l.member_id
            WHERE l.return_date IS NULL AND l.due_date <= DATE '2024-07-04'"""):
        kind = "overdue" if str(due) < "2024-07-01" else "due_soon"
        found[kind][0] += 1
        found[kind][1] += py_email(contact) is not None
    got = {r["kind"]: [r["found"], r["deliverable"]]
           for r in jobs.reminder_summary(spark, data_dir(folder)).collect()}
    assert got == found
    outbox = jobs.reminder_outbox(spark, data_dir(folder))
    assert outbox.count() == sum(v[0] for v in found.values())
    assert outbox.filter("deliverable <> (recipient IS NOT NULL)").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_reminder_bodies_name_the_loan(spark, folder):
    from pyspark.sql import functions as F

    from lendlake.sources.tables import Library

    lib = Library.read(spark, data_dir(folder))
    outbox = jobs.reminder_outbox(spark, data_dir(folder))
    facts = (lib.loans.select("loan_id", "book_id", "member_id", "due_date")
             .join(lib.books.select(F.col("isbn").alias("book_id"), "title", "author"), "book_id")
             .join(lib.members.select("member_id", "name"), "member_id"))
    checked = outbox.join(facts.drop("member_id"), "loan_id")
    missing = checked.filter(
        (F.instr("body", F.col("name")) == 0) | (F.instr("body", F.col("title")) == 0)
        | (F.instr("body", F.col("author")) == 0)
        | (F.instr("body", F.date_format("due_date", "yyyy-MM-dd")) == 0))
    assert checked.count() == outbox.count() and missing.count() == 0
    titled = outbox.join(facts.select("loan_id", "title"), "loan_id").filter(
        F.col("subject") != F.when(F.col("kind") == "overdue", F.concat(
            F.lit("OVERDUE: Library Book Return Reminder - "), F.col("title")))
        .otherwise(F.concat(F.lit("Library Book Due Soon - "), F.col("title"))))
    assert titled.count() == 0
