"""Hand-computed cases for message, login and announcement batch changes."""

import datetime as dt
import json
import random

import pytest

from lendlake.operators import accounts, correspondence

from builders import D, T, library, rows

AS_OF = "2024-07-01 12:00:00"
NOW = dt.datetime(2024, 7, 1, 12, 0)

USERS = [
    {"user_id": 1, "username": "lib1", "user_type": "librarian", "name": "Lib One"},
    {"user_id": 2, "username": "lib2", "user_type": "librarian", "name": "Lib Two"},
    {"user_id": 10, "username": "ann", "user_type": "student", "member_id": 100, "name": "Ann"},
    {"user_id": 11, "username": "ann2", "user_type": "student", "member_id": 100, "name": "Ann B"},
]
MEMBERS = [{"member_id": 100, "name": "Ann Member"}, {"member_id": 200, "name": "No Login"}]
BOOKS = [{"isbn": "111", "title": "Dune", "author": "Frank Herbert"},
         {"isbn": "222", "title": "   ", "author": "Nobody"}]


@pytest.fixture(scope="module")
def lib(spark):
    msgs = [{"message_id": 50, "from_user_id": 10, "to_user_type": "librarian",
             "subject": "Help", "message": "Where is it?", "is_read": False,
             "message_type": "student_inquiry", "sent_date": T("2024-06-30 09:00:00")},
            {"message_id": 51, "from_user_id": None, "to_user_type": "librarian",
             "subject": None, "message": "anon", "is_read": False,
             "message_type": "student_inquiry", "sent_date": T("2024-06-30 10:00:00")}]
    return library(spark, users=USERS, members=MEMBERS, books=BOOKS, messages=msgs)


def test_fan_out_one_message_per_librarian(spark, lib):
    # Made-up inquiry texts, one blank.
    req = spark.createDataFrame([(1, 10, "  Need a book  "), (2, 10, " \n "), (3, 11, None)],
                                "seq BIGINT, from_user_id BIGINT, message STRING")
    res = correspondence.fan_out_inquiries(lib, req, AS_OF)
    got = sorted((r["seq"], r["to_user_id"], r["ok"], r["reason"], r["message"])
                 for r in rows(res.outcomes))
    assert got == [(1, 1, True, None, "Need a book"), (1, 2, True, None, "Need a book"),
                   (2, None, False, "empty_inquiry", None), (3, None, False, "empty_inquiry", None)]
    msgs = rows(res.appended["messages"], ["message_id"])
    assert [m["message_id"] for m in msgs] == [52, 53]
    assert {(m["subject"], m["message_type"], m["priority"], m["is_read"]) for m in msgs} == {
        ("Student Inquiry", "student_inquiry", "normal", False)}
    no_libs = lib.replace(users=lib.users.filter("user_type <> 'librarian'"))
    res = correspondence.fan_out_inquiries(no_libs, req, AS_OF)
    assert {r["reason"] for r in rows(res.outcomes)} == {"no_librarian", "empty_inquiry"}


def test_book_request_messages(spark, lib):
    req = spark.createDataFrame([(1, "111", 100), (2, "222", 100), (3, "999", 100),
                                 (4, "111", 200)],
                                "seq BIGINT, isbn STRING, member_id BIGINT")
    res = correspondence.book_request_messages(lib, req, AS_OF)
    out = {(r["seq"], r["to_user_id"]): r for r in rows(res.outcomes)}
    assert out[(1, 1)]["from_user_id"] == 10
    assert out[(1, 1)]["subject"] == "Book Request from Ann Member: Dune"
    assert out[(2, None)]["reason"] == "missing_isbn_or_title"
    assert out[(3, None)]["reason"] == "missing_isbn_or_title"
    assert out[(4, None)]["reason"] == "no_user"
    body = rows(res.appended["messages"])[0]["message"]
    for line in ('- Title: "Dune"', "- Author: Frank Herbert", "- ISBN: 111"):
        assert line in body


def test_reply_marks_original_read(spark, lib):
    req = spark.createDataFrame([(50, 50, "Thanks", 1), (51, 51, "Thanks", 1)],
                                "seq BIGINT, message_id BIGINT, reply STRING, librarian_id BIGINT")
    res = correspondence.reply_to_messages(lib, req, AS_OF)
    out = {r["seq"]: r for r in rows(res.outcomes)}
    assert (out[50]["ok"], out[50]["to_user_id"], out[50]["subject"]) == (True, 10, "Re: Help")
    assert (out[51]["ok"], out[51]["reason"]) == (False, "missing_recipient")
    read = {r["message_id"]: r["is_read"] for r in rows(res.replaced["messages"])}
    assert read == {50: True, 51: False}
    reply = rows(res.appended["messages"])[0]
    assert (reply["from_user_id"], reply["message_type"], reply["sent_date"]) == (
        1, "librarian_reply", NOW)


def test_send_messages_defaults_and_role_inquiries(spark, lib):
    req = spark.createDataFrame(
        [(1, 1, 10, "Hi", "text", None, None, False), (2, 10, None, "x", "question", None,
                                                         None, True),
         (3, 10, None, "x", "lost", None, None, False)],
        "seq BIGINT, from_user_id BIGINT, to_user_id BIGINT, subject STRING, message STRING, "
        "message_type STRING, priority STRING, to_librarians BOOLEAN")
    res = correspondence.send_messages(lib, req, AS_OF)
    out = {r["seq"]: (r["ok"], r["reason"]) for r in rows(res.outcomes)}
    assert out == {1: (True, None), 2: (True, None), 3: (False, "missing_recipient")}
    msgs = {r["subject"]: r for r in rows(res.appended["messages"])}
    assert (msgs["Hi"]["message_type"], msgs["Hi"]["priority"]) == ("general", "normal")
    inquiry = msgs["Student Inquiry"]
    assert (inquiry["to_user_id"], inquiry["to_user_type"], inquiry["message_type"]) == (
        None, "librarian", "student_inquiry")


def test_register_users_rejects_taken_names_and_links_members(spark, lib):
    req = spark.createDataFrame(
        [(1, "ann", "Ann C", "c@example.org", "student", True),
         (2, "zed", "Zed", "z@example.org", "student", True),
         (3, "zed", "Zed Two", "z2@example.org", "student", True),
         (4, "staff", "Staff", None, "librarian", False),
         (5, "  ", "Blank", None, "student", True)],
        "seq BIGINT, username STRING, name STRING, email STRING, user_type STRING, "
        "self_registered BOOLEAN")
    res = accounts.register_users(lib, req, AS_OF)
    out = {r["seq"]: r for r in rows(res.outcomes)}
    assert (out[1]["ok"], out[1]["reason"]) == (False, "username_taken")
    assert (out[3]["ok"], out[3]["reason"]) == (False, "username_taken")
    assert (out[2]["user_id"], out[2]["member_id"]) == (12, 201)
    assert (out[4]["user_id"], out[4]["member_id"]) == (13, None)
    assert (out[5]["ok"], out[5]["reason"]) == (False, "missing_fields")
    new_member = rows(res.appended["members"])[0]
    assert (new_member["name"], new_member["contact_info"], new_member["status"]) == (
        "Zed", "z@example.org", "active")


def test_update_users_rename_rules(spark, lib):
    req = spark.createDataFrame(
        [(1, 10, "lib1", "Ann", None, "student"),        # held by user 1 before the batch
         (2, 10, "annie", "Ann", None, "student"),       # free: accepted
         (3, 11, "annie", "Ann B", None, "student"),     # taken by an earlier request
         (4, 99, "ghost", "G", None, "student"),         # unknown user
         (5, 10, "annie", "Ann A", "a@example.org", "student"),  # same user again
         (6, 11, "ann", "Ann B", None, "student")],      # given up by request 2
        "seq BIGINT, user_id BIGINT, username STRING, name STRING, email STRING, "
        "user_type STRING")
    res = accounts.update_users(lib, req, AS_OF, editor_id=1)
    out = {r["seq"]: (r["ok"], r["reason"]) for r in rows(res.outcomes)}
    assert out == {1: (False, "username_taken"), 2: (True, None), 3: (False, "username_taken"),
                   4: (False, "not_found"), 5: (True, None), 6: (True, None)}
    users = {r["user_id"]: r for r in rows(res.replaced["users"])}
    assert (users[10]["username"], users[10]["name"], users[10]["email"]) == (
        "annie", "Ann A", "a@example.org")
    assert users[11]["username"] == "ann"
    audit = rows(res.appended["audit_logs"], order=["log_id"])
    names = [(json.loads(r["old_values"])["name"], json.loads(r["new_values"])["name"]) for r in audit]
    assert names == [("Ann", "Ann"), ("Ann", "Ann A"), ("Ann B", "Ann B")]


@pytest.mark.parametrize("seed", [1, 2])
def test_logins_edited_in_order(spark, seed):
    """Random edits of few names, with chains, swaps and a login that gets a third of them."""
    rng = random.Random(seed)
    users = [{"user_id": i, "username": f"n{i}", "name": f"First {i}", "user_type": "student"} for i in range(8)]
    users.append({"user_id": 8, "username": "n0", "name": "Same name", "user_type": "student"})
    asked = [(s, 3 if rng.random() < 0.3 else rng.randrange(10), f"n{rng.randrange(12)}", f"Edit {s}", None, "student")
             for s in range(40)]
    res = accounts.update_users(library(spark, users=users), spark.createDataFrame(
        asked, "seq BIGINT, user_id BIGINT, username STRING, name STRING, email STRING, user_type STRING"), AS_OF)
    now = {u["user_id"]: (u["username"], u["name"]) for u in users}
    outcomes, edits = {}, []
    for seq, user, username, name, _, _ in asked:
        if user not in now:
            outcomes[seq] = "not_found"
        elif any(u != user and n == username for u, (n, _) in now.items()):
            outcomes[seq] = "username_taken"
        else:
            outcomes[seq] = None
            edits.append((str(user), *now[user], username, name))
            now[user] = (username, name)
    assert {r["seq"]: r["reason"] for r in rows(res.outcomes)} == outcomes
    assert {r["user_id"]: (r["username"], r["name"]) for r in rows(res.replaced["users"])} == now
    logged = [(r["record_id"], *(json.loads(r[c])[f] for c in ("old_values", "new_values") for f in ("username", "name")))
              for r in rows(res.appended["audit_logs"], order=["log_id"])]
    assert logged == edits


def test_announcement_changes(spark):
    ann = [{"announcement_id": 1, "title": "Old", "content": "c", "created_by": 1,
            "priority": "low", "status": "active", "target_audience": "all",
            "expiry_date": D("2024-01-01")},
           {"announcement_id": 2, "title": "Keep", "content": "c", "created_by": 1,
            "priority": "high", "status": "active", "target_audience": "student"}]
    lib = library(spark, announcements=ann)
    cols = ("seq BIGINT, action STRING, announcement_id BIGINT, title STRING, content STRING, "
            "priority STRING, target_audience STRING, expiry_date DATE, created_by BIGINT")
    req = spark.createDataFrame([
        (2, "edit", 1, "Second", "c2", "high", "all", D("2024-12-31"), None),
        (1, "edit", 1, "First", "c1", "low", "all", D("2024-09-30"), None),
        (3, "deactivate", 2, None, None, None, None, None, None),
        (4, "create", None, "New", "hello", None, None, None, 2),
        (5, "edit", 9, "x", "x", "low", "all", None, None)], cols)
    res = correspondence.apply_announcement_changes(lib, req, AS_OF)
    out = {r["seq"]: r for r in rows(res.outcomes)}
    assert out[5]["reason"] == "not_found" and out[4]["announcement_id"] == 3
    table = {r["announcement_id"]: r for r in rows(res.replaced["announcements"])}
    assert (table[1]["title"], table[1]["expiry_date"]) == ("Second", D("2024-12-31"))
    assert table[2]["status"] == "inactive" and table[2]["title"] == "Keep"
    new = rows(res.appended["announcements"])[0]
    assert (new["status"], new["priority"], new["target_audience"]) == ("active", "normal", "all")


def test_announcements_edited_in_order(spark):
    """Random requests, each giving only some of the fields, some for announcements made before."""
    rng = random.Random(4)
    fields = ["title", "content", "priority", "target_audience", "expiry_date"]
    stored = [{"announcement_id": i, "title": f"t{i}", "content": "c", "created_by": 1, "priority": "low",
               "status": "active", "target_audience": "all", "expiry_date": D("2024-01-01")} for i in (1, 2, 5)]
    asked = []
    for seq in range(60):
        kind = rng.choice(["edit", "edit", "edit", "create", "deactivate", "erase"])
        given = [rng.choice([None, f"{f[0]}{seq}"]) for f in fields[:4]] + [rng.choice([None, D("2024-09-01")])]
        asked.append((seq, kind, None if kind == "create" else rng.choice([1, 2, 2, 2, 3, 6, 7, 12]), *given, 2))
    res = correspondence.apply_announcement_changes(
        library(spark, announcements=stored), spark.createDataFrame(
            asked, "seq BIGINT, action STRING, announcement_id BIGINT, title STRING, content STRING, "
            "priority STRING, target_audience STRING, expiry_date DATE, created_by BIGINT"), AS_OF)
    now = {r["announcement_id"]: {f: r[f] for f in [*fields, "status"]} for r in stored}
    outcomes = {}
    for seq, kind, number, *given, _ in asked:
        wanted = dict(zip(fields, given))
        if kind == "erase":
            outcomes[seq] = "bad_action"
        elif kind == "create":
            outcomes[seq] = None if given[0] and given[1] else "missing_fields"
            if not outcomes[seq]:
                now[max(now) + 1] = {**wanted, "priority": given[2] or "normal", "target_audience": given[3] or "all",
                                     "status": "active"}
        elif number not in now:
            outcomes[seq] = "not_found"
        else:
            outcomes[seq] = None
            if kind == "edit":
                now[number] |= {f: v for f, v in wanted.items() if v is not None or f == "expiry_date"}
            else:
                now[number]["status"] = "inactive"
    assert {r["seq"]: r["reason"] for r in rows(res.outcomes)} == outcomes
    table = rows(res.replaced["announcements"]) + rows(res.appended["announcements"])
    assert {r["announcement_id"]: {f: r[f] for f in [*fields, "status"]} for r in table} == now


def test_acquire_requested_books(spark, lib):
    approvals = spark.createDataFrame(
        [(1, 50, " 333 ", " New Book ", " Writer ", "", "n.d.", True),
         (2, 51, "333", "Dup", "W", "Poetry", "1990", False),
         (3, 50, "111", "Dune", "F", "", "1965", False),
         (4, 50, "444", "", "W", "", "", False)],
        "seq BIGINT, message_id BIGINT, isbn STRING, title STRING, author STRING, genre STRING, "
        "publication_year STRING, lend BOOLEAN")
    res = accounts.acquire_requested_books(lib, approvals, AS_OF)
    out = {r["seq"]: (r["ok"], r["reason"], r["lent"]) for r in rows(res.outcomes)}
    assert out == {1: (True, None, True), 2: (False, "duplicate_isbn", False),
                   3: (False, "duplicate_isbn", False), 4: (False, "missing_fields", False)}
    book = rows(res.appended["books"])[0]
    assert (book["isbn"], book["title"], book["genre"], book["publication_year"],
            book["availability_status"]) == ("333", "New Book", "General", 2024, "Loaned")
    loan = rows(res.appended["loans"])[0]
    assert (loan["book_id"], loan["member_id"], loan["due_date"]) == ("333", 100, D("2024-07-15"))
    reply = rows(res.appended["messages"])[0]
    assert (reply["to_user_id"], reply["priority"]) == (10, "high")
    read = {r["message_id"]: r["is_read"] for r in rows(res.replaced["messages"])}
    assert read[50] is True and read[51] is False
