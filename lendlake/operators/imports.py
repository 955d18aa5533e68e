"""Bulk imports: uploaded catalogue lines and member CSV files.

Raw lines are read with an all-text schema, validated with Spark
expressions, and split into accepted rows (appended to the table) and
rejected rows with a reason (a quarantine table).  Earlier lines win over
later ones, but a rejected line never blocks a later one, so duplicates are
decided among valid lines only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.operators.batch import assign_ids
from lendlake.sources.tables import Library

YEAR_PATTERN = r"^-?[0-9]{1,4}$"
MEMBER_CSV_SCHEMA = ("name STRING, contact_info STRING, address STRING, date_of_birth STRING, "
                     "membership_tier STRING")


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _first_by_order(df: DataFrame, key: str, order: list[str], flag: str) -> DataFrame:
    """Mark the row with the smallest ``order`` tuple per key (partial
    aggregate of a struct minimum, then an equi-join on key and order)."""
    firsts = (df.groupBy(key).agg(F.min(F.struct(*order)).alias("_o"))
              .select(key, *[F.col(f"_o.{c}").alias(c) for c in order])
              .withColumn(flag, F.lit(True)))
    return (df.join(firsts, [key, *order], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def validate_book_lines(lib: Library, lines: DataFrame | None = None) -> DataFrame:
    """One decided row per distinct (batch_id, line_no) with trimmed fields,
    ok and the first failing reason."""
    raw = (lines if lines is not None else lib.book_imports).dropDuplicates(["batch_id", "line_no"])
    t = raw.select("batch_id", "line_no",
                   *[F.trim(F.col(c)).alias(c) for c in
                     ("isbn", "title", "author", "genre", "publication_year")])
    stored = lib.books.select("isbn").distinct().withColumn("_stored", F.lit(True))
    t = t.join(stored, "isbn", "left")
    year_ok = _blank("publication_year") | F.col("publication_year").rlike(YEAR_PATTERN)
    pre_reason = (F.when(_blank("isbn"), "missing_isbn")
                  .when(_blank("title"), "missing_title")
                  .when(_blank("author"), "missing_author")
                  .when(~year_ok, "bad_year")
                  .when(F.col("_stored").isNotNull(), "duplicate_stored"))
    t = t.withColumn("_pre", pre_reason)
    valid = _first_by_order(t.filter(F.col("_pre").isNull()), "isbn", ["batch_id", "line_no"],
                            "_first")
    decided = valid.withColumn("reason", F.when(~F.col("_first"), "duplicate_in_run")) \
        .unionByName(t.filter(F.col("_pre").isNotNull()).withColumn("_first", F.lit(False))
                     .withColumn("reason", F.col("_pre")))
    return decided.withColumn("ok", F.col("reason").isNull()).drop("_pre", "_first", "_stored")


IMPORT_BOOK_BATCHES_SQL = r"""
WITH t AS (SELECT DISTINCT batch_id, line_no, trim(isbn) AS isbn, trim(title) AS title,
                  trim(author) AS author, trim(publication_year) AS y
           FROM book_imports),
     p AS (SELECT *, CASE WHEN isbn IS NULL OR isbn = '' THEN 'missing_isbn'
                          WHEN title IS NULL OR title = '' THEN 'missing_title'
                          WHEN author IS NULL OR author = '' THEN 'missing_author'
                          WHEN NOT (y IS NULL OR y = '' OR regexp_full_match(y, '-?[0-9]{1,4}'))
                            THEN 'bad_year'
                          WHEN isbn IN (SELECT isbn FROM books) THEN 'duplicate_stored' END AS pre
           FROM t),
     v AS (SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY batch_id, line_no) AS k
           FROM p WHERE pre IS NULL)
SELECT batch_id, line_no, isbn, true AS ok, NULL AS reason FROM v WHERE k = 1
UNION ALL SELECT batch_id, line_no, isbn, false, 'duplicate_in_run' FROM v WHERE k > 1
UNION ALL SELECT batch_id, line_no, isbn, false, pre FROM p WHERE pre IS NOT NULL
"""


def import_book_batches(lib: Library) -> DataFrame:
    """Per-line outcomes of importing the uploaded catalogue lines."""
    return validate_book_lines(lib).select("batch_id", "line_no", "isbn", "ok", "reason")


def accepted_books(decided: DataFrame) -> DataFrame:
    """Accepted lines as books rows: Available, empty genre NULL, year int."""
    return (decided.filter("ok").select(
        "isbn", "title", "author",
        F.when(F.col("genre") != "", F.col("genre")).alias("genre"),
        F.col("publication_year").try_cast("int").alias("publication_year"),
        F.lit("Available").alias("availability_status")))


def quarantined_lines(lib: Library, decided: DataFrame) -> DataFrame:
    """Rejected raw lines with their reason."""
    raw = lib.book_imports.dropDuplicates(["batch_id", "line_no"])
    return (raw.join(decided.filter(~F.col("ok")).select("batch_id", "line_no", "reason"),
                     ["batch_id", "line_no"]))


def batch_counts(decided: DataFrame) -> DataFrame:
    """Per upload: lines added, duplicates (stored or in run) and errors."""
    dup = F.col("reason").isin("duplicate_stored", "duplicate_in_run")
    return decided.groupBy("batch_id").agg(
        F.count_if(F.col("ok")).alias("added"), F.count_if(dup).alias("duplicates"),
        F.count_if(~F.col("ok") & ~dup).alias("errors"))


def import_batch_counts(lib: Library) -> DataFrame:
    """Per upload: lines added, duplicates and errors of an import run."""
    return batch_counts(validate_book_lines(lib))


BOOK_CSV_COLUMNS = ["isbn", "title", "author", "genre", "publication_year", "publisher", "pages",
                    "description"]


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_order`` (a struct that sorts rows in file order).

    The order combines the byte offset where the row's file split starts
    (Spark's hidden ``_metadata`` column) with the row's position inside its
    partition, so rows of a file split over several tasks still sort in
    file order.
    """
    return (df.withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_order", F.struct(F.col("_metadata.file_block_start").alias("start"),
                                           F.monotonically_increasing_id().alias("at"))))


def read_books_csv(spark, path: str, batch_id: int | None = None,
                   header: bool = True) -> DataFrame:
    """Read uploaded catalogue CSV files as raw import lines.

    Every field is read as text (isbn, title, author, genre,
    publication_year, then optional publisher, pages, description); quoted
    fields may hold commas, line breaks and doubled quotes; lines that do not parse are kept
    with NULL fields and fail validation.  Records are numbered in file
    order per file (the header, if any, is line 1), so outcomes point back
    at the upload.  ``batch_id`` names the upload; without it, uploads are
    folders ``batch_id=<n>/`` under ``path`` and each file takes its
    folder's number.  A file is read whole by one task.
    """
    from lendlake.operators.batch import rank_within

    schema = ", ".join(f"{c} STRING" for c in BOOK_CSV_COLUMNS)
    reader = (spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
              .option("multiLine", True).option("escape", '"'))
    raw = with_file_order(reader.csv(path))
    if batch_id is None:
        batch = F.regexp_extract(F.col("_file"), r"batch_id=([0-9]+)", 1).cast("long")
    else:
        batch = F.lit(batch_id).cast("long")
    first = 2 if header else 1
    numbered = rank_within(raw, ["_file"], "_order", "_line")
    return numbered.select(batch.alias("batch_id"),
                           (F.col("_line") + first - 1).cast("int").alias("line_no"),
                           *BOOK_CSV_COLUMNS)


def read_member_csv(spark, path: str, header: bool = True) -> DataFrame:
    """Read an uploaded member CSV with a declared all-text schema; malformed
    lines are kept (PERMISSIVE) and rejected by validation.  A quote inside a
    quoted field is written twice, as spreadsheets do.  ``seq`` orders
    the rows as in the files."""
    raw = with_file_order(spark.read.schema(MEMBER_CSV_SCHEMA).option("header", header)
                          .option("mode", "PERMISSIVE").option("multiLine", True).option("escape", '"')
                          .csv(path))
    return raw.withColumn("seq", F.struct("_file", "_order")).drop("_file", "_order")


def import_members(lib: Library, rows: DataFrame, as_of=None) -> DataFrame:
    """Validate uploaded member rows (with a ``seq`` column giving file order)
    and decide them: name and contact required, date_of_birth a valid ISO
    date if present, tier 1 to 3 if present (default 1); a contact already
    stored or used by an earlier valid row is skipped as a duplicate.

    Returns one row per input row with ok, reason and, when accepted, the
    new member's columns (fresh member_id, registered today, active).
    """
    a = AsOf.of(as_of)
    t = rows.select("seq", *[F.trim(F.col(c)).alias(c) for c in
                             ("name", "contact_info", "address", "date_of_birth",
                              "membership_tier")])
    dob = F.try_to_timestamp(F.col("date_of_birth"), F.lit("yyyy-MM-dd")).cast("date")
    dob_ok = _blank("date_of_birth") | dob.isNotNull()
    tier = F.col("membership_tier").try_cast("long")
    tier_ok = _blank("membership_tier") | tier.between(1, 3)
    stored = (lib.members.select(F.lower(F.trim("contact_info")).alias("_contact"))
              .filter(F.col("_contact") != "").distinct().withColumn("_stored", F.lit(True)))
    t = (t.withColumn("_contact", F.lower("contact_info")).join(stored, "_contact", "left"))
    pre = (F.when(_blank("name"), "missing_name")
           .when(_blank("contact_info"), "missing_contact")
           .when(~dob_ok, "bad_date_of_birth")
           .when(~tier_ok, "bad_tier")
           .when(F.col("_stored").isNotNull(), "duplicate_contact"))
    t = t.withColumn("_pre", pre)
    valid = _first_by_order(t.filter(F.col("_pre").isNull()), "_contact", ["seq"], "_first")
    decided = (valid.withColumn("reason", F.when(~F.col("_first"), "duplicate_contact"))
               .unionByName(t.filter(F.col("_pre").isNotNull()).withColumn("_first", F.lit(False))
                            .withColumn("reason", F.col("_pre")))
               .withColumn("ok", F.col("reason").isNull()))
    accepted = assign_ids(decided.filter("ok"), "seq", lib.members, "member_id", "member_id")
    out = decided.filter(~F.col("ok")).withColumn("member_id", F.lit(None).cast("long")) \
        .unionByName(accepted)
    return out.select(
        "seq", "ok", "reason", "member_id", "name", "contact_info",
        F.when(F.col("ok"), a.today_col()).alias("registration_date"),
        F.when(F.col("ok"), F.coalesce(tier, F.lit(1)).cast("long")).alias("membership_tier"),
        F.when(F.col("address") != "", F.col("address")).alias("address"),
        F.when(F.col("ok"), dob).alias("date_of_birth"),
        F.when(F.col("ok"), F.lit("active")).alias("status"))


def new_member_rows(decided: DataFrame) -> DataFrame:
    """Accepted import rows shaped as members rows."""
    return decided.filter("ok").select(
        "member_id", "name", "contact_info", "registration_date", "membership_tier", "address",
        "date_of_birth", "status", F.lit(None).cast("string").alias("photo_path"))
