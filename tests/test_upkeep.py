"""Jobs that publish corrections, checked on small rows worked out by hand."""

from decimal import Decimal

from lendlake.operators import accounts, upkeep
from lendlake.plans import apply
from lendlake.sources.store import TableStore
from lendlake.sources.tables import SCHEMAS

from builders import D, T, library, rows

AS_OF = "2024-07-01 12:00:00"


def store_of(spark, tmp_path, **tables) -> TableStore:
    store = TableStore(spark, str(tmp_path / "store"))
    lib = library(spark, **tables)
    store.publish({name: lib.table(name) for name in SCHEMAS})
    return store


def test_nightly_run_fines_and_writes_once(spark, tmp_path):
    late = {"return_date": None, "due_date": D("2024-06-29"), "book_id": "K"}
    store = store_of(
        spark, tmp_path,
        members=[{"member_id": 1, "name": "Ann", "contact_info": "x Ann@Mail.org b@c.de",
                  "membership_tier": 1},
                 {"member_id": 2, "name": "Bo", "contact_info": "n/a", "membership_tier": 9},
                 {"member_id": 3, "name": "Cy", "contact_info": "c@d.ef", "membership_tier": 1}],
        member_tiers=[{"tier_id": 1, "tier_name": "Standard", "fine_per_day": Decimal("0.50")}],
        loans=[{"loan_id": 1, "member_id": 1, **late}, {"loan_id": 2, "member_id": 1, **late},
               {"loan_id": 3, "member_id": 2, **late}, {"loan_id": 4, "member_id": 7, **late},
               {"loan_id": 5, "member_id": 3, "book_id": "K", "due_date": D("2024-07-01")}],
        fines=[{"fine_id": 9, "member_id": 1, "loan_id": 2, "fine_type": "overdue",
                "amount": Decimal("3.00"), "status": "unpaid"}])
    cents = Decimal("1.25")
    for new, amount in ((1, cents), (0, Decimal("0.00"))):
        apply.nightly_overdue_run(store, AS_OF)
        assert rows(store.read("outcomes_nightly_overdue_run"), ["member_id"]) == [
            {"member_id": 1, "overdue_loans": 2, "new_fines": new, "new_amount": amount,
             "unpaid_amount": Decimal("4.25"), "email": "Ann@Mail.org"},
            {"member_id": 2, "overdue_loans": 1, "new_fines": 0, "new_amount": Decimal("0.00"),
             "unpaid_amount": Decimal("0.00"), "email": None}]
        assert sorted(r["fine_id"] for r in rows(store.library().fines)) == [9, 10]
        letters = rows(store.read("overdue_letters"))
        assert [r["member_id"] for r in letters] == [1] and "$4.25" in letters[0]["body"]
        assert [r["name"] for r in rows(store.read("borrowers_without_email"))] == ["Bo"]


def test_merge_moves_everything_to_the_smallest_id(spark, tmp_path):
    store = store_of(
        spark, tmp_path,
        members=[{"member_id": 4, "name": "ANN  Lee ", "contact_info": "A@b.org"},
                 {"member_id": 2, "name": "Ann Lee", "contact_info": "tel 5, a@B.org"},
                 {"member_id": 3, "name": "Ann Lee", "contact_info": None},
                 {"member_id": 5, "name": "ann lee", "contact_info": "a@b.org"}],
        loans=[{"loan_id": i, "book_id": "K", "member_id": m} for i, m in enumerate([4, 4, 2, 3])],
        users=[{"user_id": 1, "username": "u", "user_type": "student", "name": "n",
                "member_id": 5},
               {"user_id": 2, "username": "v", "user_type": "librarian", "name": "n"}])
    apply.merge_and_publish(store, "first")
    none = {"fines": 0, "reservations": 0, "reviews": 0}
    assert rows(store.read("outcomes_merge_duplicate_members"), ["member_id"]) == [
        {"member_id": 4, "kept_id": 2, "loans": 2, "users": 0, **none},
        {"member_id": 5, "kept_id": 2, "loans": 0, "users": 1, **none}]
    lib = store.library()
    assert [r["member_id"] for r in rows(lib.members, ["member_id"])] == [2, 3]
    assert [r["member_id"] for r in rows(lib.loans, ["loan_id"])] == [2, 2, 2, 3]
    assert [r["member_id"] for r in rows(lib.users, ["user_id"])] == [2, None]
    apply.merge_and_publish(store, "second")
    assert store.read("outcomes_merge_duplicate_members").count() == 0


def test_older_store_gets_defaults_and_is_joined_once(spark, tmp_path):
    store = store_of(spark, tmp_path, members=[{"member_id": 1, "name": "a", "status": None}])
    old = {"members": spark.createDataFrame([(2, "b", None)],
                                            "member_id BIGINT, name STRING, contact_info STRING"),
           "users": spark.createDataFrame([(1, "u", "student")],
                                          "user_id BIGINT, username STRING, role STRING")}
    for _ in range(2):
        apply.join_and_publish(store, old, {"users": {"role": "user_type"}})
        got = rows(store.library().members, ["member_id"])
        assert [(r["member_id"], r["membership_tier"], r["status"], r["contact_info"])
                for r in got] == [(1, None, None, None), (2, 1, "active", None)]
        assert [r["user_type"] for r in rows(store.library().users)] == ["student"]


def test_statuses_follow_open_loans(spark, tmp_path):
    store = store_of(
        spark, tmp_path,
        books=[{"isbn": i, "title": "t", "author": "a", "availability_status": s}
               for i, s in (("A", "Loaned"), ("B", None), ("C", "Available"), ("D", "Available"))],
        loans=[{"loan_id": 1, "member_id": 1, "book_id": "C"},
               {"loan_id": 2, "member_id": 1, "book_id": "C"},
               {"loan_id": 3, "member_id": 1, "book_id": "D", "return_date": D("2024-01-01")}])
    apply.reconcile_and_publish(store)
    assert [tuple(r.values()) for r in rows(store.read("outcomes_reconcile_availability"),
                                            ["isbn"])] == [
        ("A", "Loaned", "Available", 0), ("B", None, "Available", 0),
        ("C", "Available", "Loaned", 2)]
    assert upkeep.reconcile_availability(store.library()).outcomes.count() == 0


def test_settings_and_new_members(spark, tmp_path):
    store = store_of(spark, tmp_path, members=[{"member_id": 7, "name": "a"}],
                     system_settings=[{"setting_id": 1, "setting_key": "k", "setting_value": "1"},
                                      {"setting_id": 2, "setting_key": "K", "setting_value": "2"}])
    asked = spark.createDataFrame([(1, "k", "3"), (3, "k", None), (2, "k", "4"), (4, "none", "5")],
                                  "seq BIGINT, setting_key STRING, setting_value STRING")
    apply.apply_changes(store, "system_settings", accounts.update_settings, asked)
    assert [r["setting_value"] for r in rows(store.library().system_settings, ["setting_id"])] == [
        None, "2"]
    people = spark.createDataFrame([(5, "b", "x@y.zz"), (2, "a", None)],
                                   "seq BIGINT, name STRING, contact_info STRING")
    apply.apply_batch(store, accounts.add_members, people, as_of=AS_OF)
    assert [(r["member_id"], r["name"], r["contact_info"], r["registration_date"],
             r["membership_tier"], r["status"])
            for r in rows(store.library().members, ["member_id"])][1:] == [
        (8, "a", None, D("2024-07-01"), 1, "active"),
        (9, "b", "x@y.zz", D("2024-07-01"), 1, "active")]


def test_purge_and_seed_are_published_once(spark, tmp_path):
    store = store_of(
        spark, tmp_path, users=[{"user_id": 1, "username": "u", "user_type": "student",
                                 "name": "n"}],
        messages=[{"message_id": 1, "from_user_id": 1}, {"message_id": 2, "to_user_id": 5}],
        fines=[{"fine_id": 3, "member_id": 1, "amount": Decimal(1), "fine_type": "lost"}],
        member_tiers=[{"tier_id": 4, "tier_name": "Premium", "max_books": 9}])
    apply.purge_and_publish(store, "first")
    assert rows(store.read("outcomes_purge_orphans"), ["table_name"]) == [
        {"table_name": "fines", "row_id": 3}, {"table_name": "messages", "row_id": 2}]
    lib = store.library()
    assert [r["message_id"] for r in rows(lib.messages)] == [1] and lib.fines.count() == 0
    for _ in range(2):
        apply.seed_and_publish(store)
        lib = store.library()
        assert [(r["tier_id"], r["tier_name"], r["max_books"])
                for r in rows(lib.member_tiers, ["tier_id"])] == [
            (4, "Premium", 9), (5, "Standard", 3), (6, "Student", 4)]
        assert (lib.book_categories.count(), lib.system_settings.count()) == (12, 8)
