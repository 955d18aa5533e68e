"""Publishing batch results as new table versions.

A batch operator returns outcomes plus changed tables; ``publish_batch``
writes the tables whose rows change, the rows that are only added (as one
more location of their table) and the outcomes, then commits one manifest,
so loans and books (say) change together or not at all.  Re-running a job
after a failure before the commit starts again from the same committed
version and so produces the same result; jobs that only add missing rows
(fines, seeding, purges) add nothing when run again after a commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.operators import audit, fines, imports, quality, text, upkeep, works
from lendlake.operators.batch import materialize
from lendlake.operators.lending import BatchResult
from lendlake.sources.store import TableStore
from lendlake.sources.tables import Library


def changed_tables(lib: Library, result: BatchResult
                   ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(tables to rewrite, rows to append).  A table whose rows change is
    rewritten with any new rows included; a table that only gains rows is
    appended to, so a small batch never rewrites a large table it only
    adds to."""
    rewrite, append = {}, {}
    for name in sorted(set(result.replaced) | set(result.appended)):
        columns = lib.table(name).columns
        if name in result.replaced:
            table = result.replaced[name]
            if name in result.appended:
                table = table.unionByName(result.appended[name].select(*columns))
            rewrite[name] = table
        else:
            append[name] = result.appended[name].select(*columns)
    return rewrite, append


def publish_batch(store: TableStore, lib: Library, result: BatchResult, job: str) -> int:
    """Write changed tables, appended rows and outcomes; commit them as one
    version."""
    rewrite, append = changed_tables(lib, result)
    rewrite[f"outcomes_{job}"] = result.outcomes
    return store.publish(rewrite, note=job, appended=append)


def apply_batch(store: TableStore, op: Callable[..., BatchResult], requests: DataFrame,
                **params) -> int:
    """Run a batch operator on the latest version and publish its result."""
    lib = store.library()
    return publish_batch(store, lib, op(lib, requests, **params), op.__name__)


def apply_changes(store: TableStore, table: str, op: Callable[..., DataFrame],
                  requests: DataFrame, **params) -> int:
    """Run an operator that returns one whole changed table and publish that."""
    return store.publish({table: op(store.library(), requests, **params)}, note=op.__name__)


def assess_and_publish(store: TableStore, as_of=None) -> int:
    """Append the overdue fines due at ``as_of``.  Running it again for the
    same ``as_of`` finds every qualifying loan already fined and adds none."""
    lib = store.library()
    made = materialize(fines.assess_overdue_fines(lib, as_of))
    return store.publish({"outcomes_assess_overdue_fines": made}, note="assess_overdue_fines",
                         appended={"fines": fines.new_fine_rows(made)})


LETTERS = "overdue_letters"


def nightly_overdue_run(store: TableStore, as_of=None) -> int:
    """Fine newly overdue loans and write each borrower with overdue loans one letter.

    Fines, letters and the list of borrowers without an address become visible
    together, so a run that fails leaves nothing behind.  Running again for the
    same day finds every loan fined and every letter written.
    """
    lib, a = store.library(), AsOf.of(as_of)
    new = materialize(fines.new_fine_rows(fines.assess_overdue_fines(lib, a)))
    owing = materialize(fines.overdue_letters(lib, new, a))
    letters = owing.filter(F.col("email").isNotNull()).select(
        a.today_col().alias("run_date"), "member_id", "email", fines.letter_text().alias("body"))
    if LETTERS in store.manifest():
        letters = letters.join(store.read(LETTERS).select("run_date", "member_id"),
                               ["run_date", "member_id"], "left_anti")
    return store.publish({
        "outcomes_nightly_overdue_run": owing.drop("name"),
        "borrowers_without_email": owing.filter(F.col("email").isNull()).select("member_id", "name"),
    }, note="nightly_overdue_run", appended={"fines": new, LETTERS: letters})


def merge_and_publish(store: TableStore, snapshot: str) -> int:
    """Keep all tables under the name ``snapshot``, then merge member records of the same person."""
    lib = store.library()
    store.keep(snapshot)
    return publish_batch(store, lib, upkeep.merge_duplicate_members(lib),
                         "merge_duplicate_members")


def join_and_publish(store: TableStore, older: dict[str, DataFrame],
                     renamed: dict[str, dict[str, str]] | None = None) -> int:
    """Add an older store's tables in today's schema, all in one version."""
    joined = upkeep.join_older_store(store.library(), older, renamed)
    return store.publish(joined, note="join_older_store")


def reconcile_and_publish(store: TableStore) -> int:
    """Correct book statuses that disagree with the open loans."""
    lib = store.library()
    return publish_batch(store, lib, upkeep.reconcile_availability(lib), "reconcile_availability")


def repair_references_and_publish(store: TableStore) -> int:
    """Point loans, reservations and reviews with another spelling of a stored ISBN to its
    book; references that still match no book are listed apart."""
    repaired, lost, tables = works.repair_isbn_references(store.library())
    return store.publish({**tables, "outcomes_repair_isbn_references": repaired, "lost_isbn_references": lost},
                         note="repair_isbn_references")


def append_audit_and_publish(store: TableStore, as_of=None) -> int:
    """Append one audit row per paid fine."""
    rows = materialize(audit.paid_fine_audit_rows(store.library(), as_of))
    return store.publish({"outcomes_append_audit": rows}, note="append_audit",
                         appended={"audit_logs": rows})


def field_changes_and_publish(store: TableStore) -> int:
    """Publish the field changes in the audit log, and its unreadable rows apart."""
    changes, broken = audit.audit_field_changes(store.library())
    return store.publish({"audit_field_changes": changes, "audit_quarantine": broken},
                         note="audit_field_changes")


def publish_records_as_of(store: TableStore, at) -> int:
    """Publish members, logins and fines as they were at an instant as tables of their own
    (``members_then`` and so on), what differs from today, and the unreadable log rows."""
    changes, broken, tables = audit.records_as_of(store.library(), at)
    return store.publish({**{f"{name}_then": table for name, table in tables.items()},
                          "records_as_of": changes, "audit_quarantine": broken}, note="records_as_of")


def purge_and_publish(store: TableStore, snapshot: str) -> int:
    """Keep all tables under the name ``snapshot``, then drop orphan messages and fines; the deleted
    rows and their counts per table are kept with the new version."""
    lib = store.library()
    store.keep(snapshot)
    deleted, kept_msgs, kept_fines = quality.purge_orphans(lib)
    return store.publish({"messages": kept_msgs, "fines": kept_fines,
                          "outcomes_purge_orphans": deleted,
                          "counts_purge_orphans": quality.deleted_counts(
                              deleted, ["messages", "fines"])}, note="purge_orphans")


def retain_and_publish(store: TableStore, allow: DataFrame, snapshot: str) -> int:
    """Keep all tables under the name ``snapshot``, then keep only allow-listed members and the
    loans of members that remain (or were never known)."""
    lib = store.library()
    store.keep(snapshot)
    counts, members, loans = quality.retain_members(lib, allow)
    return store.publish({"members": members, "loans": loans,
                          "counts_retain_members": counts}, note="retain_members")


def expire_and_publish(store: TableStore, as_of=None, days: int = 90) -> int:
    """Rewrite the audit log without rows older than ``days`` days."""
    lib = store.library()
    return store.publish({"audit_logs": audit.expired_log(lib, as_of, days)},
                         note="expire_audit")


def pay_and_publish(store: TableStore, requests: DataFrame, as_of=None) -> int:
    """Mark requested fines paid and append one audit row per paid fine."""
    lib = store.library()
    outcomes, new_fines = fines.pay_fines(lib, requests, as_of)
    paid = outcomes.filter("ok")
    events = paid.select(
        F.col("fine_id").alias("seq"), F.lit(None).cast("long").alias("user_id"),
        F.lit("PAY_FINE").alias("action"), F.lit("Fines").alias("table_name"),
        F.col("fine_id").cast("string").alias("record_id"),
        F.lit(None).cast("string").alias("old_values"),
        audit.to_json_or_null(F.struct(F.lit("paid").alias("status"),
                                       F.date_format("paid_date", "yyyy-MM-dd")
                                       .alias("paid_date"))).alias("new_values"))
    rows = audit.audit_rows(lib, events, as_of)
    return store.publish({"fines": new_fines, "outcomes_pay_fines": outcomes}, note="pay_fines",
                         appended={"audit_logs": rows})


OUTBOX = "reminder_outbox"


def write_reminder_outbox(store: TableStore, as_of=None, days_ahead: int = 3) -> int:
    """Add the reminders due at ``as_of`` to the outbox table.

    Rows are keyed by (run_date, loan_id); a run for a date already written
    adds nothing, so re-running after a failure never queues a reminder
    twice.  Delivery reads the outbox outside Spark.  Per-kind counts of the
    run are kept with the version.
    """
    lib = store.library()
    a = AsOf.of(as_of)
    new = text.reminder_outbox(lib, a, days_ahead).withColumn("run_date", a.today_col())
    if OUTBOX in store.manifest():
        existing = store.read(OUTBOX).filter(F.col("run_date") == a.today_col())
        new = new.join(existing.select("run_date", "loan_id"), ["run_date", "loan_id"],
                       "left_anti")
    return store.publish({"counts_reminder_outbox": text.reminder_summary(lib, a, days_ahead)},
                         note="reminder_outbox", appended={OUTBOX: new})


def import_members_and_publish(store: TableStore, csv_path: str, as_of=None) -> int:
    """Import an uploaded member CSV: accepted rows are appended to members
    and every row's outcome is kept with the new version."""
    lib = store.library()
    decided = imports.import_members(lib, imports.read_member_csv(lib.spark, csv_path), as_of)
    return store.publish(appended={"members": imports.new_member_rows(decided)}, changed={
        "outcomes_import_members": decided.select(
            F.col("seq._file").alias("file"), F.col("seq._order.start").alias("split_start"),
            F.col("seq._order.at").alias("position"), "ok", "reason", "member_id"),
    }, note="import_members_csv")


def daily_run(store: TableStore, as_of=None, days_ahead: int = 3) -> list[int]:
    """The library's daily maintenance, each step published on its own:
    assess overdue fines, then queue reminders.  Every step is idempotent
    for one ``as_of``, so a failed day is simply run again."""
    return [assess_and_publish(store, as_of), write_reminder_outbox(store, as_of, days_ahead)]


def import_and_publish(store: TableStore, lines: DataFrame | None = None) -> int:
    """Import the catalogue lines (the stored ones unless given) not decided by an earlier run.

    Accepted lines are appended to books; rejected lines go to the
    quarantine table with their reason; every decided line is recorded in
    the import outcomes, which is how a later run skips it, so running again
    on the same lines adds nothing.  Per-batch counts are kept too.
    """
    lib = store.library()
    tables = store.manifest()
    lines = lib.book_imports if lines is None else lines
    if "import_outcomes" in tables:
        done = store.read("import_outcomes").select("batch_id", "line_no")
        lines = lines.join(done, ["batch_id", "line_no"], "left_anti")
    decided = imports.validate_book_lines(lib, lines)
    return store.publish({"import_counts": imports.batch_counts(decided)},
                         note="import_book_batches", appended={
        "books": imports.accepted_books(decided),
        "import_outcomes": decided.select("batch_id", "line_no", "isbn", "ok", "reason"),
        "book_import_quarantine": imports.quarantined_lines(lib.replace(book_imports=lines),
                                                            decided),
    })


def seed_and_publish(store: TableStore, as_of=None) -> int:
    """Insert missing default tiers, categories and settings."""
    return store.publish(quality.seed_defaults(store.library(), as_of), note="seed_defaults")
