"""Declared schemas of the library tables and a lazily-read table bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL for every library table; the first column is the key.  Readers
# pass these to ``schema()`` so types are declared, never inferred.
SCHEMAS: dict[str, str] = {
    name: ddl
    for name, ddl in {
        "books": "isbn STRING, title STRING, author STRING, genre STRING, "
        "publication_year INT, availability_status STRING",
        "members": "member_id BIGINT, name STRING, contact_info STRING, registration_date DATE, "
        "membership_tier BIGINT, address STRING, date_of_birth DATE, status STRING, "
        "photo_path STRING",
        "loans": "loan_id BIGINT, book_id STRING, member_id BIGINT, loan_date DATE, "
        "due_date DATE, return_date DATE, renewals_used INT",
        "users": "user_id BIGINT, username STRING, user_type STRING, member_id BIGINT, "
        "name STRING, email STRING, created_date DATE",
        "messages": "message_id BIGINT, from_user_id BIGINT, to_user_id BIGINT, "
        "to_user_type STRING, subject STRING, message STRING, sent_date TIMESTAMP, "
        "is_read BOOLEAN, message_type STRING, priority STRING",
        "fines": "fine_id BIGINT, member_id BIGINT, loan_id BIGINT, fine_type STRING, "
        "amount DECIMAL(10,2), issue_date DATE, due_date DATE, paid_date DATE, status STRING, "
        "description STRING",
        "book_reservations": "reservation_id BIGINT, book_id STRING, member_id BIGINT, "
        "reservation_date DATE, expiry_date DATE, status STRING",
        "book_reviews": "review_id BIGINT, book_id STRING, member_id BIGINT, rating INT, "
        "review STRING, review_date DATE",
        "audit_logs": "log_id BIGINT, user_id BIGINT, action STRING, table_name STRING, "
        "record_id STRING, old_values STRING, new_values STRING, timestamp TIMESTAMP, "
        "ip_address STRING",
        "announcements": "announcement_id BIGINT, title STRING, content STRING, "
        "created_by BIGINT, created_date TIMESTAMP, expiry_date DATE, priority STRING, "
        "status STRING, target_audience STRING",
        "member_tiers": "tier_id BIGINT, tier_name STRING, max_books INT, "
        "loan_period_days INT, fine_per_day DECIMAL(5,2), description STRING",
        "book_imports": "batch_id BIGINT, line_no INT, isbn STRING, title STRING, "
        "author STRING, genre STRING, publication_year STRING, publisher STRING, "
        "pages STRING, description STRING",
        "book_categories": "category_id BIGINT, category_name STRING, description STRING, "
        "created_date DATE",
        "system_settings": "setting_id BIGINT, setting_key STRING, setting_value STRING, "
        "description STRING, last_modified TIMESTAMP",
        "login_requests": "request_id BIGINT, user_id BIGINT, username STRING, name STRING, "
        "email STRING, user_type STRING, self_registered BOOLEAN, requested_by BIGINT",
        "desk_requests": "request_id BIGINT, action STRING, requested_by BIGINT, "
        "setting_key STRING, setting_value STRING, to_user_id BIGINT, subject STRING, "
        "message STRING, message_type STRING, priority STRING, announcement_id BIGINT, "
        "title STRING, content STRING, expiry_date DATE, target_audience STRING, isbn STRING, "
        "author STRING, genre STRING, publication_year STRING, message_id BIGINT, "
        "member_id BIGINT, student_user_id BIGINT, loan_immediately BOOLEAN",
        "member_imports": "batch_id BIGINT, line_no INT, name STRING, contact_info STRING, "
        "address STRING, date_of_birth STRING, membership_tier STRING",
    }.items()
}

# Tables a library folder normally holds.
CORE_TABLES = (
    "books", "members", "loans", "users", "messages", "fines", "book_reservations",
    "book_reviews", "audit_logs", "announcements", "member_tiers", "book_imports",
)

# Tables that a library folder may lack; they then read as empty.
OPTIONAL_TABLES = ("book_categories", "system_settings", "login_requests", "desk_requests",
                   "member_imports")

KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}


def table_path(root: str, name: str) -> str:
    """Location of one table under a library folder (a local path or a URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table; the declared schema is never inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _exists(spark: SparkSession, path: str) -> bool:
    from lendlake.sources.store import exists

    return exists(spark, path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Library:
    """An immutable bundle of library tables.

    Tables are read on first use from ``root`` (one Parquet dataset per table)
    or supplied directly as DataFrames; ``replace`` returns a new bundle in
    which some tables are swapped, which is how batch jobs describe a new
    state without touching the old one.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Library":
        return cls(spark, root=root)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None or (name in OPTIONAL_TABLES
                                     and not _exists(self.spark, table_path(self.root, name))):
                self._tables[name] = empty_table(self.spark, name)
            else:
                self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **tables: DataFrame) -> "Library":
        merged = dict(self._tables)
        merged.update(tables)
        return Library(self.spark, root=self.root, tables=merged)


# Column defaults applied when older extracts lack a column.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "members": {"membership_tier": 1, "status": "active"},
    "messages": {"is_read": False, "message_type": "general", "priority": "normal"},
    "book_reservations": {"status": "active"},
    "fines": {"status": "unpaid"},
    "member_tiers": {"max_books": 3, "loan_period_days": 14, "fine_per_day": "0.50"},
    "announcements": {"priority": "normal", "status": "active", "target_audience": "all"},
}


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Bring a frame to a table's declared schema.

    Existing columns are kept and converted with ``try_cast`` (a value that
    does not convert becomes NULL instead of failing the job; blank text
    becomes NULL for non-text columns); missing columns are added with the
    table's defaults (for members: tier 1, status 'active') or NULL.
    Columns the table does not declare are dropped.
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    target = spark.createDataFrame([], SCHEMAS[name]).schema
    defaults = COLUMN_DEFAULTS.get(name, {})
    cols = []
    for field in target.fields:
        t = field.dataType.simpleString()
        if field.name in df.columns:
            c = F.col(field.name)
            if t != "string" and dict(df.dtypes)[field.name] == "string":
                c = F.when(F.trim(c) != "", c)
            cols.append(c.try_cast(t).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(t).alias(field.name))
        else:
            cols.append(F.lit(None).cast(t).alias(field.name))
    return df.select(*cols)
