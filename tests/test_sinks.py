"""Table store publishes, snapshots and CSV exports."""

import decimal

import pytest

from lendlake.operators import circulation, fines
from lendlake.plans import apply
from lendlake.sources import files
from lendlake.sources.store import TableStore
from lendlake.sources.tables import Library

from builders import D, library, rows
from oracle import data_dir


def test_publish_is_atomic_and_versions_are_immutable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.initialise_from(data_dir("sf0.001")) == 1
    before = store.library().fines.count()
    v2 = apply.assess_and_publish(store, "2024-07-01 12:00:00")
    added = store.library().fines.count() - before
    assert v2 == 2 and added > 0
    # New fines are appended as a second location; the stored ones are not rewritten.
    locations = store.manifest()["fines"]
    assert len(locations) == 2 and locations[0] == store.manifest(1)["fines"][0]
    # A re-run for the same instant finds every loan fined and adds nothing.
    apply.assess_and_publish(store, "2024-07-01 12:00:00")
    assert store.library().fines.count() == before + added
    # Version 1 still reads as it was.
    assert store.library(1).fines.count() == before
    with pytest.raises(FileExistsError):
        store.initialise_from(data_dir("sf0.001"))


def test_failed_job_leaves_no_visible_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.initialise_from(data_dir("sf0.001"))
    lib = store.library()
    bad = lib.loans.selectExpr("loan_id", "assert_true(loan_id < 0) AS x")
    with pytest.raises(Exception):
        store.publish({"loans": lib.loans, "books": bad})
    assert store.versions() == [1]


def test_batch_publish_changes_tables_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.initialise_from(data_dir("sf0.001"))
    lib = store.library()
    open_loan = lib.loans.filter("return_date IS NULL").orderBy("loan_id").first()
    req = spark.createDataFrame([(1, open_loan["book_id"])], "seq BIGINT, isbn STRING")
    from lendlake.operators import lending

    apply.apply_batch(store, lending.return_by_isbn, req, as_of="2024-07-01 12:00:00")
    after = store.library()
    book = after.books.filter(after.books.isbn == open_loan["book_id"]).first()
    assert book is None or book["availability_status"] == "Available"
    outcome = store.read("outcomes_return_by_isbn").first()
    assert outcome["ok"]
    closed = after.loans.filter(after.loans.loan_id == outcome["loan_id"]).first()
    assert closed["return_date"] == D("2024-07-01")


def test_snapshot_refuses_existing_name(spark, tmp_path):
    lib = Library.read(spark, data_dir("sf0.001"))
    counts = {r["table_name"]: r["rows"] for r in rows(
        files.snapshot_tables(lib, str(tmp_path), "s1", tables=("books", "audit_logs")))}
    assert counts["books"] == lib.books.count()
    assert counts["audit_logs"] == lib.audit_logs.count()
    assert files.is_complete_snapshot(spark, str(tmp_path / "s1"))
    with pytest.raises(FileExistsError):
        files.snapshot_tables(lib, str(tmp_path), "s1", tables=("books",))
    assert files.read_snapshot(spark, str(tmp_path), "s1").books.count() == lib.books.count()
    # A folder without the completion marker is not a snapshot.
    lib.books.write.parquet(str(tmp_path / "half" / "books.parquet"))
    with pytest.raises(FileNotFoundError):
        files.read_snapshot(spark, str(tmp_path), "half")


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up names and titles with separators, quotes and line breaks.
    books = [{"isbn": "1", "title": 'Commas, "quotes"\nand lines', "author": "A"},
             {"isbn": "2", "title": "  outer blanks \t", "author": "A"},
             {"isbn": "3", "title": "", "author": "A"}]
    members = [{"member_id": 1, "name": "O'Neil, Pat ", "contact_info": "x"}]
    loans = [{"loan_id": 7 + int(b["isbn"]), "book_id": b["isbn"], "member_id": 1,
              "due_date": D("2024-06-01")} for b in books]
    lib = library(spark, books=books, members=members, loans=loans)
    report = circulation.overdue_loans(lib).select("loan_id", "title", "member_name",
                                                   "due_date", "days_overdue")
    path = str(tmp_path / "export")
    files.export_csv(report, path)
    back = files.read_exported_csv(spark, path, "loan_id BIGINT, title STRING, "
                                   "member_name STRING, due_date DATE, days_overdue DOUBLE")
    assert rows(back) == rows(report)
    with pytest.raises(Exception):
        files.export_csv(report, path)


def test_new_fine_rows_fit_the_fines_table(spark):
    lib = library(spark, loans=[{"loan_id": 1, "book_id": "1", "member_id": 1,
                                 "due_date": D("2024-06-01")}],
                  members=[{"member_id": 1, "name": "a", "membership_tier": 1}],
                  member_tiers=[{"tier_id": 1, "tier_name": "S",
                                 "fine_per_day": decimal.Decimal("0.10")}],
                  fines=[{"fine_id": 41, "member_id": 1, "fine_type": "manual",
                          "amount": decimal.Decimal("1.00")}])
    new = rows(fines.new_fine_rows(fines.assess_overdue_fines(lib)))
    assert [(r["fine_id"], r["amount"], r["status"]) for r in new] == [
        (42, decimal.Decimal("3.05"), "unpaid")]


def _store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.initialise_from(data_dir("sf0.001"))
    return store


def test_reminder_outbox_rerun_adds_nothing(spark, tmp_path):
    store = _store(spark, tmp_path)
    apply.write_reminder_outbox(store, "2024-07-01 12:00:00")
    first = store.read("reminder_outbox").count()
    assert first == circulation.overdue_loans(store.library()).count() + \
        circulation.loans_due_soon(store.library()).count()
    apply.write_reminder_outbox(store, "2024-07-01 12:00:00")
    assert store.read("reminder_outbox").count() == first
    apply.write_reminder_outbox(store, "2024-07-02 12:00:00")
    assert store.read("reminder_outbox").count() > first


def test_import_rerun_accepts_nothing_new(spark, tmp_path):
    store = _store(spark, tmp_path)
    books_before = store.library().books.count()
    apply.import_and_publish(store)
    accepted = store.read("import_outcomes").filter("ok").count()
    lines = store.library().book_imports.dropDuplicates(["batch_id", "line_no"]).count()
    assert store.read("import_outcomes").count() == lines
    assert store.library().books.count() == books_before + accepted
    assert store.read("book_import_quarantine").select("batch_id", "line_no").distinct().count() \
        == lines - accepted
    apply.import_and_publish(store)
    assert store.library().books.count() == books_before + accepted
    assert store.read("import_outcomes").count() == lines


def test_destructive_jobs_snapshot_first(spark, tmp_path):
    store = _store(spark, tmp_path)
    lib = store.library()
    allow = lib.users.filter("user_type = 'student'").select("member_id")
    before = store.manifest()
    apply.retain_and_publish(store, allow, "before-retain")
    after = store.manifest()
    assert {t for t in before if after[t] != before[t]} == {"members", "loans"}  # nothing else is written
    assert store.kept("before-retain").members.count() == lib.members.count() > store.library().members.count()
    with pytest.raises(FileExistsError):
        store.keep("before-retain")
    counts = {r["table_name"]: r["deleted"] for r in rows(store.read("counts_retain_members"))}
    assert store.library().members.count() == lib.members.count() - counts["members"]
    apply.expire_and_publish(store, "2024-07-01 12:00:00")
    oldest = store.library().audit_logs.agg({"timestamp": "min"}).first()[0]
    assert oldest is None or oldest.isoformat() >= "2024-04-02"


def test_pay_and_publish_audits_each_payment(spark, tmp_path):
    store = _store(spark, tmp_path)
    lib = store.library()
    req = lib.fines.filter("status = 'unpaid'").select("fine_id").limit(3)
    ids = {r["fine_id"] for r in req.collect()}
    req = spark.createDataFrame([(i,) for i in ids], "fine_id BIGINT")
    before = lib.audit_logs.count()
    apply.pay_and_publish(store, req, "2024-07-01 12:00:00")
    after = store.library()
    paid = {r["fine_id"]: r for r in rows(after.fines.filter(after.fines.fine_id.isin(list(ids))))}
    assert all(r["status"] == "paid" and r["paid_date"] == D("2024-07-01") for r in paid.values())
    assert after.audit_logs.count() == before + len(ids)


def test_daily_run_is_idempotent(spark, tmp_path):
    store = _store(spark, tmp_path)
    apply.daily_run(store, "2024-07-01 12:00:00")
    fines_after, outbox_after = store.library().fines.count(), store.read("reminder_outbox").count()
    apply.daily_run(store, "2024-07-01 12:00:00")
    assert store.library().fines.count() == fines_after
    assert store.read("reminder_outbox").count() == outbox_after


def test_member_csv_import_publishes_new_members(spark, tmp_path):
    store = _store(spark, tmp_path)
    path = tmp_path / "members.csv"
    # A made-up upload: one new member, one stored contact, one missing name.
    stored = store.library().members.filter("contact_info LIKE '%@%'").first()["contact_info"]
    path.write_text("name,contact_info,address,date_of_birth,membership_tier\n"
                    "New Person,new.person@example.org,,2001-02-03,2\n"
                    f"Someone,{stored},,,\n"
                    ",x@example.org,,,\n")
    before = store.library().members.count()
    apply.import_members_and_publish(store, str(path), "2024-07-01 12:00:00")
    out = rows(store.read("outcomes_import_members"), ["position"])
    assert [(r["ok"], r["reason"]) for r in out] == [
        (True, None), (False, "duplicate_contact"), (False, "missing_name")]
    new = store.library().members.filter("contact_info = 'new.person@example.org'").first()
    assert (new["membership_tier"], new["date_of_birth"], new["status"]) == (
        2, D("2001-02-03"), "active")
    assert store.library().members.count() == before + 1


def test_compact_folds_appended_pieces(spark, tmp_path):
    store = _store(spark, tmp_path)
    apply.assess_and_publish(store, "2024-07-01 12:00:00")
    apply.assess_and_publish(store, "2024-07-08 12:00:00")
    count = store.library().fines.count()
    assert len(store.manifest()["fines"]) == 3
    store.compact("fines")
    assert len(store.manifest()["fines"]) == 1 and store.library().fines.count() == count


def test_unfinished_manifest_is_not_a_version(spark, tmp_path):
    folder = str(tmp_path / "store")
    store = TableStore(spark, folder)
    store.publish({"member_tiers": spark.range(1)})
    (tmp_path / "store" / "manifests" / "2.json.0a1b.part").write_text('{"tab')
    assert store.versions() == [1] and "member_tiers" in store.manifest()
    assert store.publish({"member_tiers": spark.range(2)}) == 2
    with pytest.raises(Exception):
        store._fs.write_new(f"{folder}/manifests/2.json", "again")
    assert store.read("member_tiers").count() == 2
