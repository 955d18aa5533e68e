"""Batch changes as runnable jobs over a library folder.

The folder itself is never written to.  Each job opens a table store in the
session's shared work folder whose first version is the folder's tables (nothing
is copied), publishes the change there as the next version and returns the
outcome rows stored with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import accounts, correspondence
from lendlake.operators.lending import BatchResult
from lendlake.plans import apply
from lendlake.session import work_dir
from lendlake.sources.store import TableStore
from lendlake.sources.tables import SCHEMAS, Library


def new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{work_dir(spark)}/stores/{uuid.uuid4().hex}")


def open_store(spark: SparkSession, path: str) -> TableStore:
    store = new_store(spark)
    store.initialise_from(path, SCHEMAS)
    return store


def run_batch(spark: SparkSession, path: str, op: Callable[..., BatchResult],
              requests: Callable[[Library], DataFrame], **params) -> DataFrame:
    """Publish a batch operator's changes for the requests found in the library."""
    store = open_store(spark, path)
    apply.apply_batch(store, op, requests(store.library()), **params)
    return store.read(f"outcomes_{op.__name__}")


def run_changes(spark: SparkSession, path: str, table: str, op: Callable[..., DataFrame],
                requests: Callable[[Library], DataFrame], **params) -> DataFrame:
    """The same for an operator that returns one changed table: gives that table."""
    store = open_store(spark, path)
    apply.apply_changes(store, table, op, requests(store.library()), **params)
    return store.read(table)


# ---- jobs that find their work in the stored tables --------------------------

def assess_overdue_fines(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Append the overdue fines that are due."""
    store = open_store(spark, path)
    apply.assess_and_publish(store, as_of)
    return store.read("outcomes_assess_overdue_fines")


def nightly_overdue_run(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Fine overdue loans and write to their borrowers; one row per borrower."""
    store = open_store(spark, path)
    apply.nightly_overdue_run(store, as_of)
    return store.read("outcomes_nightly_overdue_run")


def merge_duplicate_members(spark: SparkSession, path: str) -> DataFrame:
    """Merge records of the same person; one row per deleted record."""
    store = open_store(spark, path)
    apply.merge_and_publish(store, "before-change")
    return store.read("outcomes_merge_duplicate_members")


def reconcile_availability(spark: SparkSession, path: str) -> DataFrame:
    """Correct book statuses by the open loans; one row per corrected book."""
    store = open_store(spark, path)
    apply.reconcile_and_publish(store)
    return store.read("outcomes_reconcile_availability")


def repair_isbn_references(spark: SparkSession, path: str) -> DataFrame:
    """Point rows that spell a stored ISBN differently to its book; one row per repaired row."""
    store = open_store(spark, path)
    apply.repair_references_and_publish(store)
    return store.read("outcomes_repair_isbn_references")


def audit_field_changes(spark: SparkSession, path: str) -> DataFrame:
    """Who changed which field from what to what, broken log rows set apart."""
    store = open_store(spark, path)
    apply.field_changes_and_publish(store)
    return store.read("audit_field_changes")


def records_as_of(spark: SparkSession, path: str, at="2024-01-01 00:00:00") -> DataFrame:
    """What members, logins and fines were at an instant, where it differs from today."""
    store = open_store(spark, path)
    apply.publish_records_as_of(store, at)
    return store.read("records_as_of")


def append_audit(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Append an audit row per paid fine; returns them without their ids."""
    store = open_store(spark, path)
    apply.append_audit_and_publish(store, as_of)
    return store.read("outcomes_append_audit").select(
        "record_id", "action", "table_name", "old_values", "new_values")


def expire_audit(spark: SparkSession, path: str, as_of=None, days: int = 90) -> DataFrame:
    """Rewrite the audit log without old rows."""
    store = open_store(spark, path)
    apply.expire_and_publish(store, as_of, days)
    return store.library().audit_logs.select("log_id", "user_id", "action", "timestamp")


def purge_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Delete orphan messages and fines; one row per deleted row."""
    store = open_store(spark, path)
    apply.purge_and_publish(store, "before-change")
    return store.read("outcomes_purge_orphans")


def seed_defaults(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Insert missing default tiers, categories and settings; returns the tiers."""
    store = open_store(spark, path)
    apply.seed_and_publish(store, as_of)
    return store.library().member_tiers


def import_book_batches(spark: SparkSession, path: str) -> DataFrame:
    """Import the uploaded catalogue lines; one row per line."""
    store = open_store(spark, path)
    apply.import_and_publish(store)
    return store.read("import_outcomes")


# ---- jobs that carry out stored requests -------------------------------------

def _desk(lib: Library, *actions: str) -> DataFrame:
    return (lib.desk_requests.filter(F.col("action").isin(*actions))
            .withColumnRenamed("request_id", "seq"))


def update_settings(spark: SparkSession, path: str) -> DataFrame:
    """Set settings as librarians asked; returns the whole settings table."""
    return run_changes(spark, path, "system_settings", accounts.update_settings,
                       lambda lib: _desk(lib, "change_setting"))


def send_messages(spark: SparkSession, path: str) -> DataFrame:
    """Send the messages asked for; those without a recipient go to the librarians."""
    return run_batch(spark, path, correspondence.send_messages, lambda lib: _desk(
        lib, "send_message").select(
        "seq", F.col("requested_by").alias("from_user_id"), "to_user_id", "subject", "message",
        "message_type", "priority", F.col("to_user_id").isNull().alias("to_librarians")))


def apply_announcement_changes(spark: SparkSession, path: str) -> DataFrame:
    """Create, edit and deactivate announcements as asked."""
    return run_batch(
        spark, path, correspondence.apply_announcement_changes,
        lambda lib: _desk(lib, "create_announcement", "edit_announcement",
                          "deactivate_announcement").select(
            "seq", F.split("action", "_")[0].alias("action"), "announcement_id", "title",
            "content", "priority", "target_audience", "expiry_date",
            F.col("requested_by").alias("created_by")))


def acquire_requested_books(spark: SparkSession, path: str) -> DataFrame:
    """Add the books that librarians approved and lend those wanted at once."""
    return run_batch(spark, path, accounts.acquire_requested_books,
                     lambda lib: _desk(lib, "approve_book").withColumnRenamed(
                         "loan_immediately", "lend"))


def register_users(spark: SparkSession, path: str) -> DataFrame:
    """Register the new logins asked for."""
    return run_batch(spark, path, accounts.register_users, lambda lib: lib.login_requests.filter(
        F.col("user_id").isNull()).drop("user_id").withColumnRenamed("request_id", "seq"))


def update_users(spark: SparkSession, path: str) -> DataFrame:
    """Edit logins as librarians asked."""
    return run_batch(spark, path, accounts.update_users, lambda lib: lib.login_requests.filter(
        F.col("user_id").isNotNull()).withColumnRenamed("request_id", "seq"))
