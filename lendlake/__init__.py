"""lendlake: lending-library analytics and batch jobs on Spark.

Every report and job is a DataFrame transformation over whole library tables
(books, members, loans, users, messages, fines, reservations, reviews, audit
log, announcements, membership tiers, raw catalogue imports).  Operators are
lazy and never collect table data; batch state changes produce new table
versions plus one outcome row per request.
"""

from lendlake.sources.tables import Library, SCHEMAS

__all__ = ["Library", "SCHEMAS"]
