"""Hand-computed cases for the rules that are easy to get subtly wrong:
LIKE folding, the clock, fines, renewal arithmetic, quirks kept on purpose,
orphans, and empty tables."""

import decimal

import pytest

from lendlake.operators import (
    catalog,
    circulation,
    fines,
    members,
    messaging,
    quality,
)

from builders import D, T, library, rows

AS_OF = "2024-07-01 12:00:00"


@pytest.fixture(scope="module")
def books():
    return [
        {"isbn": "1", "title": "Wuthering Heights", "author": "Emily Brontë", "genre": "Fiction",
         "publication_year": 1847, "availability_status": "Available"},
        {"isbn": "2", "title": "100% Pure", "author": "A_B", "genre": "fiction",
         "publication_year": 2020, "availability_status": "Loaned"},
        {"isbn": "3", "title": "Dune", "author": "Frank Herbert", "genre": None,
         "publication_year": None, "availability_status": None},
    ]


@pytest.mark.parametrize("term,expected", [
    ("BRONT", {"1"}), ("BRONTË", set()), ("B_ont", {"1"}), ("brontë", {"1"}),
    ("100%", {"2"}), ("a\\_b", set()), ("", {"1", "2", "3"}), ("FICTION", {"1", "2"}),
])
def test_search_uses_ascii_only_like_folding(spark, books, term, expected):
    lib = library(spark, books=books)
    got = {r["isbn"] for r in rows(catalog.search_books(lib, term=term))}
    assert got == expected


def test_book_lookup_folds_unicode_and_needs_two_characters(spark, books):
    lib = library(spark, books=books)
    assert [r["isbn"] for r in rows(catalog.book_lookup(lib, term="BRONTË"))] == ["1"]
    assert rows(catalog.book_lookup(lib, term="W")) == []


def test_advanced_search_without_filters_is_empty(spark, books):
    lib = library(spark, books=books)
    got = catalog.advanced_search(lib, title="", author="", genre="", year_from=0, year_to=0,
                                  availability="")
    assert got.count() == 0
    only_year = catalog.advanced_search(lib, title="", author="", genre="", year_from=1800,
                                        year_to=1900, availability="")
    assert [r["isbn"] for r in rows(only_year)] == ["1"]


LOANS = [
    # due today: due soon, not overdue
    {"loan_id": 1, "book_id": "1", "member_id": 1, "loan_date": D("2024-06-17"),
     "due_date": D("2024-07-01")},
    # due three days ago: 3.5 days overdue
    {"loan_id": 2, "book_id": "2", "member_id": 1, "loan_date": D("2024-06-14"),
     "due_date": D("2024-06-28"), "renewals_used": 1},
    # due tomorrow
    {"loan_id": 3, "book_id": "3", "member_id": 2, "loan_date": D("2024-06-18"),
     "due_date": D("2024-07-02"), "renewals_used": 3},
    # returned on the due date
    {"loan_id": 4, "book_id": "1", "member_id": 2, "loan_date": D("2024-05-01"),
     "due_date": D("2024-05-15"), "return_date": D("2024-05-15")},
    # returned late
    {"loan_id": 5, "book_id": "1", "member_id": 2, "loan_date": D("2024-04-01"),
     "due_date": D("2024-04-15"), "return_date": D("2024-04-20")},
    # orphan: unknown book and member
    {"loan_id": 6, "book_id": "999", "member_id": 77, "loan_date": D("2024-06-01"),
     "due_date": D("2024-06-15")},
]
MEMBERS = [
    {"member_id": 1, "name": "Ann", "contact_info": "Tel 555; mail: ann@example.org",
     "membership_tier": 1, "status": "active", "registration_date": D("2024-06-20")},
    {"member_id": 2, "name": "Bob", "contact_info": "+1-555-0100", "membership_tier": 9,
     "status": None, "registration_date": D("2020-01-01")},
    {"member_id": 3, "name": "Cy", "contact_info": None, "membership_tier": 2,
     "status": "inactive"},
]
TIERS = [
    {"tier_id": 1, "tier_name": "Standard", "max_books": 3, "loan_period_days": 14,
     "fine_per_day": decimal.Decimal("0.50")},
    {"tier_id": 2, "tier_name": "Premium", "max_books": 5, "loan_period_days": 21,
     "fine_per_day": decimal.Decimal("0.25")},
]


@pytest.fixture(scope="module")
def lib(spark, books):
    return library(spark, books=books, loans=LOANS, members=MEMBERS, member_tiers=TIERS)


def test_due_today_is_due_soon_not_overdue(lib):
    overdue = {r["loan_id"]: r for r in rows(circulation.overdue_loans(lib, AS_OF))}
    assert set(overdue) == {2}
    assert overdue[2]["days_overdue"] == pytest.approx(3.5)
    soon = {r["loan_id"] for r in rows(circulation.loans_due_soon(lib, AS_OF))}
    assert soon == {1, 3}


def test_overdue_fine_and_rerun_adds_nothing(spark, lib):
    new = rows(fines.assess_overdue_fines(lib, AS_OF))
    assert [(r["loan_id"], r["amount"], r["days_overdue"]) for r in new] == [
        (2, decimal.Decimal("1.75"), 3.5)]
    assert new[0]["description"] == "Overdue fine for 3.50 days at $0.50/day"
    after = lib.replace(fines=fines.new_fine_rows(fines.assess_overdue_fines(lib, AS_OF)))
    assert fines.assess_overdue_fines(after, AS_OF).count() == 0


def test_renewal_status_truncates_toward_zero(lib):
    got = {r["loan_id"]: r for r in rows(circulation.renewal_status(lib, AS_OF))}
    assert got[3]["days_until_due"] == 0 and got[3]["status"] == "Due Soon"
    assert got[3]["renewals_left"] == 0 and not got[3]["can_renew"]
    assert got[2]["days_until_due"] == -3 and got[2]["status"] == "Overdue"
    assert got[1]["days_until_due"] == 0 and got[1]["can_renew"]


def test_loan_history_labels(lib):
    got = {r["loan_id"]: r["status"] for r in rows(circulation.loan_history(lib))}
    assert got[4] == "Returned On Time" and got[5] == "Returned Late" and got[1] == "Active"
    assert 6 not in got


def test_open_loans_audit_keeps_orphans(lib):
    got = {r["loan_id"]: r for r in rows(circulation.open_loans_audit(lib))}
    assert got[6]["title"] == "999" and got[6]["member_name"] == "Member 77"
    assert not got[6]["book_found"] and not got[6]["member_found"]


def test_member_quirks(lib):
    activity = {r["member_id"]: r for r in rows(members.member_activity(lib))}
    assert activity[3]["total_loans"] == 0 and activity[3]["active_loans"] == 1
    fixed = {r["member_id"]: r for r in rows(members.member_activity(lib, corrected=True))}
    assert fixed[3]["active_loans"] == 0
    listed = {r["member_id"] for r in rows(members.list_members(lib))}
    assert listed == {1, 2}
    stats = rows(members.member_stats(lib, AS_OF))[0]
    assert (stats["active_members"], stats["inactive_members"], stats["new_members"]) == (1, 1, 1)


def test_popular_books_fan_out_and_true_count(spark, books):
    loans = [{"loan_id": i, "book_id": "1", "member_id": 1} for i in range(3)]
    reviews = [{"review_id": 1, "book_id": "1", "member_id": 1, "rating": 4},
               {"review_id": 2, "book_id": "1", "member_id": 2, "rating": 5}]
    lib = library(spark, books=books, loans=loans, book_reviews=reviews)
    top = rows(catalog.popular_books(lib))[0]
    assert (top["loan_count"], top["avg_rating"]) == (6, 4.5)
    true = {r["isbn"]: r["times_borrowed"] for r in rows(catalog.times_borrowed(lib))}
    assert true == {"1": 3, "2": 0, "3": 0}


def test_inbox_lists_message_to_user_and_role_once(spark):
    users = [{"user_id": 1, "username": "lib", "user_type": "librarian", "name": "L"},
             {"user_id": 2, "username": "s", "user_type": "student", "name": "S"}]
    msgs = [{"message_id": 10, "from_user_id": 2, "to_user_id": 1, "to_user_type": "librarian",
             "is_read": False, "priority": "high", "sent_date": T("2024-06-01 10:00:00")},
            {"message_id": 11, "from_user_id": 99, "to_user_id": None,
             "to_user_type": "librarian", "is_read": True, "priority": "low",
             "sent_date": T("2024-06-02 10:00:00")}]
    lib = library(spark, users=users, messages=msgs)
    inbox = rows(messaging.user_inbox(lib), ["message_id"])
    assert [(r["user_id"], r["message_id"], r["sender_name"]) for r in inbox] == [
        (1, 10, "S"), (1, 11, None)]
    summary = {r["user_id"]: r for r in rows(messaging.inbox_summary(lib))}
    assert (summary[1]["unread"], summary[1]["read"], summary[1]["urgent_or_high"]) == (1, 1, 1)
    assert (summary[2]["unread"], summary[2]["read"]) == (0, 0)


def test_purge_keeps_null_recipients_and_is_idempotent(spark):
    users = [{"user_id": 1, "username": "a", "user_type": "student", "name": "A"}]
    msgs = [{"message_id": 1, "from_user_id": 1, "to_user_id": None},
            {"message_id": 2, "from_user_id": 5, "to_user_id": 1},
            {"message_id": 3, "from_user_id": None, "to_user_id": 1}]
    fine_rows = [{"fine_id": 1, "member_id": 1, "fine_type": "manual",
                  "amount": decimal.Decimal("1.00")},
                 {"fine_id": 2, "member_id": 8, "fine_type": "manual",
                  "amount": decimal.Decimal("1.00")}]
    lib = library(spark, users=users, messages=msgs, fines=fine_rows,
                  members=[{"member_id": 1, "name": "A"}])
    deleted, kept_msgs, kept_fines = quality.purge_orphans(lib)
    assert sorted((r["table_name"], r["row_id"]) for r in rows(deleted)) == [
        ("fines", 2), ("messages", 2)]
    again = quality.purge_orphans(lib.replace(messages=kept_msgs, fines=kept_fines))[0]
    assert again.count() == 0


def test_member_loans_and_inbox_limit(spark, lib):
    mine = rows(circulation.member_loans(lib, member_id=1, as_of=AS_OF), ["loan_id"])
    assert [(r["loan_id"], r["is_overdue"]) for r in mine] == [(1, False), (2, True)]
    users = [{"user_id": 1, "username": "lib", "user_type": "librarian", "name": "L"}]
    msgs = [{"message_id": i, "to_user_id": 1, "sent_date": T(f"2024-06-0{i} 10:00:00")}
            for i in range(1, 6)]
    box = library(spark, users=users, messages=msgs)
    latest = rows(messaging.user_inbox(box, limit=2), ["message_id"])
    assert [r["message_id"] for r in latest] == [4, 5]


def test_optional_filters(spark, books, lib):
    title_author = {r["isbn"] for r in rows(catalog.search_books(
        library(spark, books=books), term="fiction", fields=("title", "author")))}
    assert title_author == set()
    only_available = {r["isbn"] for r in rows(catalog.search_books(
        library(spark, books=books), term="", available_only=True))}
    assert only_available == {"1"}
    assert catalog.available_books(library(spark, books=books), limit=0).count() == 0
    users = [{"user_id": 1, "username": "ash", "user_type": "librarian", "name": "Ash"},
             {"user_id": 2, "username": "b", "user_type": "student", "name": "Nash",
              "email": None},
             {"user_id": 3, "username": "c", "user_type": "student", "name": "C",
              "email": "ASHLEY@example.org"}]
    dl = library(spark, users=users)
    assert {r["user_id"] for r in rows(members.user_directory(dl))} == {1, 2, 3}
    assert {r["user_id"] for r in rows(members.user_directory(
        dl, exclude_user_id=2, user_type="student"))} == {3}
    assert {r["user_id"] for r in rows(members.user_directory(dl, text=None))} == {1, 2, 3}


@pytest.mark.parametrize("kind,expected", [
    ("loans", {("Dune", "Borrowed by Bob", "2024-06-18", "Active")}),
    ("members", {("Ann", "Tel 555; mail: ann@example.org", "2024-06-20", "active")}),
    ("books", set()),
])
def test_date_range_report(lib, kind, expected):
    got = {(r["item"], r["details"], str(r["date"]), r["status"]) for r in rows(
        circulation.date_range_report(lib, kind, start="2024-06-18", end="2024-06-30"))}
    assert got == expected


def test_alert_filters_retention_users_and_trend_window(spark, books):
    copies = books + [{"isbn": "4", "title": "Dune", "author": "Frank Herbert", "genre": "SF",
                       "availability_status": "Available"}]
    lib = library(spark, books=copies)
    assert {r["title"] for r in rows(catalog.inventory_alerts(lib, alert="out_of_stock"))} == {
        "100% Pure"}
    assert {r["title"] for r in rows(catalog.inventory_alerts(lib, text="HERB"))} == {"Dune"}
    summary = rows(catalog.inventory_alert_summary(lib))[0]
    assert (summary["out_of_stock"], summary["low_stock"], summary["total_alerts"]) == (1, 2, 3)
    assert summary["top_category"] == "Fiction"
    users = [{"user_id": 1, "username": "keep", "user_type": "student", "member_id": 1, "name": "a"},
             {"user_id": 2, "username": "drop", "user_type": "student", "member_id": 2, "name": "b"}]
    people = library(spark, users=users, members=MEMBERS, loans=LOANS)
    allow = spark.createDataFrame([(1,)], "member_id BIGINT")
    names = spark.createDataFrame([("keep",)], "username STRING")
    counts, kept_members, kept_loans, kept_users = quality.retain_members(people, allow, names)
    assert {r["table_name"]: r["deleted"] for r in rows(counts)} == {
        "members": 2, "loans": 3, "users": 1}
    assert [r["username"] for r in rows(kept_users)] == ["keep"]
    trend = rows(circulation.loan_trends(library(spark, loans=LOANS), AS_OF, days=30, last=2),
                 ["loan_day"])
    assert [str(r["loan_day"]) for r in trend] == ["2024-06-17", "2024-06-18"]
    assert {r["period_max"] for r in trend} == {1}


def test_constraint_rules_on_built_rows(spark):
    books = [{"isbn": "1", "title": "A", "author": "x"}, {"isbn": "1", "title": None, "author": "y"},
             {"isbn": "2", "title": "B", "author": "z"}]
    members_ = [{"member_id": 1, "name": "m"}]
    loans = [{"loan_id": 1, "book_id": "1", "member_id": 1},
             {"loan_id": 2, "book_id": "404", "member_id": 9}]
    users = [{"user_id": 1, "username": "same", "user_type": "student", "name": "a"},
             {"user_id": 2, "username": "same", "user_type": "student", "name": "b"}]
    msgs = [{"message_id": 1, "from_user_id": None, "to_user_id": 1},
            {"message_id": 2, "from_user_id": 7, "to_user_id": None}]
    reviews = [{"review_id": 1, "book_id": "1", "member_id": 1, "rating": 7},
               {"review_id": 2, "book_id": "1", "member_id": 1, "rating": None}]
    lib = library(spark, books=books, members=members_, loans=loans, users=users, messages=msgs,
                  book_reviews=reviews)
    got = {(r["table_name"], r["rule"], r["row_key"]): r["count"]
           for r in rows(quality.check_constraints(lib))}
    assert got == {("books", "duplicate_key", "1"): 2, ("books", "not_null", "1"): 1,
                   ("loans", "fk", "2"): 1, ("users", "duplicate_username", "same"): 2,
                   ("messages", "fk", "2"): 1, ("book_reviews", "rating_range", "1"): 1}
