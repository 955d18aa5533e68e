"""One runnable job per report or batch operation.

Each job has the signature ``job(spark, path, **params) -> DataFrame``: it
binds the library folder at ``path`` (one Parquet dataset per table) and
returns the operator's result.  Reports are lazy until the caller acts on
the DataFrame; jobs that write (snapshots, exports, streams) and batch jobs
that write their decided requests once do that work when called.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import (
    audit,
    catalog,
    circulation,
    demand,
    estimates,
    fines,
    imports,
    members,
    messaging,
    quality,
    reservations,
    text,
    waiting,
    works,
)
from lendlake.session import work_dir
from lendlake.sources import files
from lendlake.sources.tables import Library


def on_library(op: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn an operator over a table bundle into a job over a folder."""

    @functools.wraps(op)
    def job(spark: SparkSession, path: str, **params) -> DataFrame:
        return op(Library.read(spark, path), **params)

    return job


# Catalogue
list_books = on_library(catalog.list_books)
available_books = on_library(catalog.available_books)
search_books = on_library(catalog.search_books)
advanced_search = on_library(catalog.advanced_search)
available_in_genre = on_library(catalog.available_in_genre)
recent_publications = on_library(catalog.recent_publications)
book_lookup = on_library(catalog.book_lookup)
genre_counts = on_library(catalog.genre_counts)
low_stock_books = on_library(catalog.low_stock_books)
inventory_alerts = on_library(catalog.inventory_alerts)
inventory_alert_summary = on_library(catalog.inventory_alert_summary)
never_borrowed_books = on_library(catalog.never_borrowed_books)
popular_books = on_library(catalog.popular_books)
times_borrowed = on_library(catalog.times_borrowed)
list_reference_data = on_library(catalog.list_reference_data)
category_stats = on_library(catalog.category_stats)

# Circulation
active_loans = on_library(circulation.active_loans)
overdue_loans = on_library(circulation.overdue_loans)
loans_due_soon = on_library(circulation.loans_due_soon)
borrowing_history = on_library(circulation.borrowing_history)
member_loans = on_library(circulation.member_loans)
renewal_status = on_library(circulation.renewal_status)
member_recent_returns = on_library(circulation.member_recent_returns)
recent_returns = on_library(circulation.recent_returns)
recent_loans = on_library(circulation.recent_loans)
recent_activity = on_library(circulation.recent_activity)
loan_history = on_library(circulation.loan_history)
loan_trends = on_library(circulation.loan_trends)
avg_loan_days = on_library(circulation.avg_loan_days)
open_loans_audit = on_library(circulation.open_loans_audit)
date_range_report = on_library(circulation.date_range_report)
daily_circulation = on_library(circulation.daily_circulation)
title_demand = on_library(demand.title_demand)
group_works = on_library(works.group_works)
match_requests_to_catalogue = on_library(works.match_requests_to_catalogue)

# Members, users and dashboards
list_members = on_library(members.list_members)
member_lookup = on_library(members.member_lookup)
member_profile = on_library(members.member_profile)
member_stats = on_library(members.member_stats)
member_activity = on_library(members.member_activity)
members_never_borrowed = on_library(members.members_never_borrowed)
account_summary = on_library(members.account_summary)
member_standing = on_library(members.member_standing)
member_full_details = on_library(members.member_full_details)
member_dashboard = on_library(members.member_dashboard)
dashboard_stats = on_library(members.dashboard_stats)
user_directory = on_library(members.user_directory)
user_role_counts = on_library(members.user_role_counts)
tier_members = on_library(members.tier_members)
new_members = on_library(members.new_members)
duplicate_member_groups = on_library(members.duplicate_member_groups)

# Messages, announcements and audit search
user_inbox = on_library(messaging.user_inbox)
inbox_summary = on_library(messaging.inbox_summary)
return_notifications = on_library(messaging.return_notifications)
book_request_queue = on_library(messaging.book_request_queue)
active_announcements = on_library(messaging.active_announcements)
search_audit = on_library(messaging.search_audit)

# Fines
assess_overdue_fines = on_library(fines.assess_overdue_fines)
daily_fine_runs = on_library(fines.daily_fine_runs)
member_fines = on_library(fines.member_fines)
unpaid_fines = on_library(fines.unpaid_fines)
unpaid_fines_summary = on_library(fines.unpaid_fines_summary)
revenue_overview = on_library(fines.revenue_overview)

# Reservations
active_reservations = on_library(reservations.active_reservations)
member_holds = on_library(reservations.member_holds)
serve_waiting_lists = on_library(waiting.serve_waiting_lists)
reservation_expiry = on_library(reservations.reservation_expiry)

# Text jobs
extract_emails = on_library(text.extract_emails)
extract_book_requests = on_library(text.extract_book_requests)
reminder_outbox = on_library(text.reminder_outbox)
reminder_summary = on_library(text.reminder_summary)
past_due_notices = on_library(text.past_due_notices)

# Audit, quality, imports, estimates and file sinks
append_audit = on_library(audit.append_audit)
expire_audit = on_library(audit.expire_audit)
table_profile = on_library(quality.table_profile)
check_constraints = on_library(quality.check_constraints)
seed_defaults = on_library(quality.seeded_tiers)
import_book_batches = on_library(imports.import_book_batches)
import_batch_counts = on_library(imports.import_batch_counts)
reservation_expiry_counts = on_library(reservations.reservation_expiry_counts)
monthly_active_borrowers = on_library(estimates.monthly_active_borrowers)
loan_duration_quantiles = on_library(estimates.loan_duration_quantiles)
heavy_hitter_books = on_library(estimates.heavy_hitter_books)


def purge_orphans(spark: SparkSession, path: str) -> DataFrame:
    """The rows an orphan purge deletes, as (table_name, row_id)."""
    return quality.purge_orphans(Library.read(spark, path))[0]


def snapshot_tables(spark: SparkSession, path: str, name: str | None = None,
                    dest_root: str | None = None) -> DataFrame:
    """Copy every table of the library at ``path`` into a new snapshot under
    ``dest_root`` (default: the session's shared work folder)."""
    name = name or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    dest = dest_root or f"{work_dir(spark)}/snapshots"
    return files.snapshot_tables(Library.read(spark, path), dest, name)


def export_csv(spark: SparkSession, path: str, dest: str | None = None, as_of=None) -> DataFrame:
    """Export the overdue-loans report as a CSV folder and read it back."""
    report = circulation.overdue_loans(Library.read(spark, path), as_of).select(
        "loan_id", "title", "member_name", "due_date", "days_overdue")
    dest = dest or f"{work_dir(spark)}/exports/overdue-{uuid.uuid4().hex}"
    files.export_csv(report, dest)
    return files.read_exported_csv(
        spark, dest, "loan_id BIGINT, title STRING, member_name STRING, due_date DATE, "
        "days_overdue DOUBLE")
