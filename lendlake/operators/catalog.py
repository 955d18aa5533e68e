"""Catalogue reports: listings, searches, stock levels, popularity, genres.

One books row is one physical copy; copies of a work share title and
author.  ISBN text is compared exactly (hyphenated and plain spellings are
different keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.clock import AsOf
from lendlake.functions.text import contains_folded, has
from lendlake.operators.common import top_n
from lendlake.sources.tables import Library

BOOK_COLUMNS = ["isbn", "title", "author", "genre", "publication_year", "availability_status"]


def available():
    return F.col("availability_status") == "Available"


# The twelve default book categories, in their listed order.
DEFAULT_CATEGORIES = [
    "Fiction", "Non-Fiction", "Science", "Technology", "History", "Biography",
    "Romance", "Mystery", "Fantasy", "Educational", "Reference", "Children",
]


def list_books(lib: Library) -> DataFrame:
    """Every copy with its catalogue fields, by title then ISBN."""
    return lib.books.select(*BOOK_COLUMNS).orderBy("title", "isbn")


LIST_BOOKS_SQL = "SELECT isbn, title, author, genre, publication_year, availability_status FROM books"


def available_books(lib: Library, limit: int | None = None) -> DataFrame:
    """Copies available to borrow, with the total count on every row."""
    avail = lib.books.filter(available())
    total = avail.agg(F.count(F.lit(1)).alias("total_available"))
    out = (avail.select("isbn", "title", "author", "genre", "publication_year")
           .crossJoin(F.broadcast(total)).orderBy("title", "isbn"))
    return out.limit(limit) if limit is not None else out


AVAILABLE_BOOKS_SQL = """
SELECT isbn, title, author, genre, publication_year,
       count(*) OVER () AS total_available
FROM books WHERE availability_status = 'Available'
"""


def search_books(lib: Library, term: str = "harbor", available_only: bool = False,
                 fields: tuple[str, ...] = ("title", "author", "genre")) -> DataFrame:
    """Books whose chosen fields contain ``term`` (LIKE semantics, ASCII case
    folding, '%' and '_' as wildcards).  An empty term matches every book."""
    cond = F.lit(False)
    for f in fields:
        cond = cond | has(F.col(f), term)
    if term == "":
        cond = F.lit(True)
    if available_only:
        cond = cond & available()
    return lib.books.filter(cond).select(*BOOK_COLUMNS)


SEARCH_BOOKS_SQL = r"""
SELECT isbn, title, author, genre, publication_year, availability_status FROM books
WHERE translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%harbor%'
   OR translate(author, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%harbor%'
   OR translate(genre, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%harbor%'
"""


def advanced_search(lib: Library, title: str = "the", author: str = "", genre: str = "fic",
                    year_from: int = 1990, year_to: int = 2010,
                    availability: str = "Available") -> DataFrame:
    """AND of the present filters; '' and 0 mean absent; no filter, no rows."""
    conds = []
    for col, term in (("title", title), ("author", author), ("genre", genre)):
        if term:
            conds.append(has(F.col(col), term))
    if year_from:
        conds.append(F.coalesce(F.col("publication_year") >= year_from, F.lit(False)))
    if year_to:
        conds.append(F.coalesce(F.col("publication_year") <= year_to, F.lit(False)))
    if availability:
        conds.append(F.coalesce(F.col("availability_status") == availability, F.lit(False)))
    if not conds:
        return lib.books.select(*BOOK_COLUMNS).limit(0)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return lib.books.filter(cond).select(*BOOK_COLUMNS).orderBy("title", "isbn")


ADVANCED_SEARCH_SQL = """
SELECT isbn, title, author, genre, publication_year, availability_status FROM books
WHERE translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%the%'
  AND translate(genre, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%fic%'
  AND publication_year >= 1990 AND publication_year <= 2010
  AND availability_status = 'Available'
"""


def available_in_genre(lib: Library, genre: str = "Fiction") -> DataFrame:
    """Available copies of one exact genre (case and blanks significant)."""
    return (lib.books.filter(available() & (F.col("genre") == genre))
            .select("isbn", "title", "author", "publication_year"))


AVAILABLE_IN_GENRE_SQL = """
SELECT isbn, title, author, publication_year FROM books
WHERE genre = 'Fiction' AND availability_status = 'Available'
"""


def recent_publications(lib: Library, as_of=None, years: int = 10) -> DataFrame:
    """Books published from year(as_of) - years on (future years included)."""
    a = AsOf.of(as_of)
    return (lib.books.filter(F.col("publication_year") >= a.today.year - years)
            .select("isbn", "title", "author", "genre", "publication_year")
            .orderBy(F.desc("publication_year"), "isbn"))


RECENT_PUBLICATIONS_SQL = """
SELECT isbn, title, author, genre, publication_year FROM books WHERE publication_year >= 2014
"""


def book_lookup(lib: Library, term: str = "ha", n: int = 10) -> DataFrame:
    """Type-ahead: first ``n`` available books whose title, author or ISBN
    contains the term literally, ignoring case (terms under 2 characters
    give nothing)."""
    books = lib.books.filter(available())
    if len(term) < 2:
        books = books.limit(0)
    match = (contains_folded(F.col("title"), term) | contains_folded(F.col("author"), term)
             | contains_folded(F.col("isbn"), term))
    return (top_n(books.filter(match), [F.asc("title"), F.asc("isbn")], n)
            .select("rank", "isbn", "title", "author"))


BOOK_LOOKUP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title, isbn) AS INTEGER) AS rank, isbn, title, author
FROM books
WHERE availability_status = 'Available'
  AND (contains(lower(title), 'ha') OR contains(lower(author), 'ha') OR contains(lower(isbn), 'ha'))
ORDER BY rank LIMIT 10
"""


def genre_counts(lib: Library) -> DataFrame:
    """Copies per exact genre value (NULL is a group), largest first."""
    return (lib.books.groupBy("genre").agg(F.count(F.lit(1)).alias("book_count"))
            .orderBy(F.desc("book_count"), F.asc_nulls_first("genre")))


GENRE_COUNTS_SQL = "SELECT genre, count(*) AS book_count FROM books GROUP BY genre"


def low_stock_books(lib: Library, threshold: int = 2) -> DataFrame:
    """(title, author) groups with 1 to ``threshold`` available copies."""
    return (lib.books.filter(available()).groupBy("title", "author")
            .agg(F.min("isbn").alias("isbn"), F.count(F.lit(1)).alias("available_copies"))
            .filter(F.col("available_copies") <= threshold)
            .select("title", "author", "isbn", "available_copies"))


LOW_STOCK_BOOKS_SQL = """
SELECT title, author, min(isbn) AS isbn, count(*) AS available_copies FROM books
WHERE availability_status = 'Available' GROUP BY title, author HAVING count(*) <= 2
"""


def inventory_alerts(lib: Library, threshold: int = 2, alert: str | None = None,
                     priority: str | None = None, category: str | None = None,
                     text: str | None = None) -> DataFrame:
    """Titles out of stock (high priority) or low on stock (medium), with the
    genre of the group's smallest ISBN as category.  Optional filters keep
    one alert type, one priority, one exact category, or titles and authors
    containing a text (ignoring case)."""
    groups = (lib.books.groupBy("title", "author").agg(
        F.count_if(available()).alias("available_copies"),
        F.count(F.lit(1)).alias("total_copies"),
        F.min_by("genre", "isbn").alias("category")))
    a = F.col("available_copies")
    out = (groups.filter((a == 0) | (a <= threshold))
           .select("title", "author",
                   F.when(a == 0, "out_of_stock").otherwise("low_stock").alias("alert"),
                   F.when(a == 0, "high").otherwise("medium").alias("priority"),
                   "category", "available_copies", "total_copies"))
    if alert:
        out = out.filter(F.col("alert") == alert)
    if priority:
        out = out.filter(F.col("priority") == priority)
    if category:
        out = out.filter(F.col("category") == category)
    if text:
        out = out.filter(contains_folded(F.col("title"), text)
                         | contains_folded(F.col("author"), text))
    return out


def inventory_alert_summary(lib: Library, threshold: int = 2) -> DataFrame:
    """One row: alerts per type, their total, and the commonest category
    among them (ties go to the smallest name; NULL categories ignored)."""
    alerts = inventory_alerts(lib, threshold)
    counts = alerts.agg(F.count_if(F.col("alert") == "out_of_stock").alias("out_of_stock"),
                        F.count_if(F.col("alert") == "low_stock").alias("low_stock"),
                        F.count(F.lit(1)).alias("total_alerts"))
    per_category = (alerts.filter(F.col("category").isNotNull()).groupBy("category")
                    .agg(F.count(F.lit(1)).alias("n")))
    commonest = top_n(per_category, [F.desc("n"), F.asc("category")], 1) \
        .select(F.col("category").alias("top_category"))
    return counts.join(commonest, how="left")


INVENTORY_ALERT_SUMMARY_SQL = """
WITH a AS (SELECT title, author, count(*) FILTER (WHERE availability_status = 'Available') AS n,
                  arg_min_null(genre, isbn) AS category
           FROM books GROUP BY title, author HAVING n <= 2),
     c AS (SELECT category, count(*) AS k FROM a WHERE category IS NOT NULL GROUP BY category
           ORDER BY k DESC, category LIMIT 1)
SELECT count(*) FILTER (WHERE n = 0) AS out_of_stock, count(*) FILTER (WHERE n > 0) AS low_stock,
       count(*) AS total_alerts, (SELECT category FROM c) AS top_category
FROM a
"""


INVENTORY_ALERTS_SQL = """
SELECT title, author,
       CASE WHEN a = 0 THEN 'out_of_stock' ELSE 'low_stock' END AS alert,
       CASE WHEN a = 0 THEN 'high' ELSE 'medium' END AS priority,
       category, a AS available_copies, total_copies
FROM (SELECT title, author, count(*) FILTER (WHERE availability_status = 'Available') AS a,
             count(*) AS total_copies, arg_min_null(genre, isbn) AS category
      FROM books GROUP BY title, author)
WHERE a <= 2
"""


def never_borrowed_books(lib: Library) -> DataFrame:
    """Books whose exact ISBN no loan refers to."""
    return (lib.books.join(lib.loans.select(F.col("book_id").alias("isbn")), "isbn", "left_anti")
            .select("isbn", "title", "author", "genre"))


NEVER_BORROWED_BOOKS_SQL = """
SELECT isbn, title, author, genre FROM books b
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.isbn)
"""


def _loans_per_book(lib: Library) -> DataFrame:
    return lib.loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("loans"))


def popular_books(lib: Library, n: int = 10, corrected: bool = False) -> DataFrame:
    """Top ``n`` books by loan count, then average rating; books never lent count as 0.

    By default the loan count reproduces a loans x reviews fan-out join
    (loans * max(1, reviews)); ``corrected=True`` counts true loans.  Both
    sides are aggregated per book before joining, so a heavily borrowed or
    reviewed copy never multiplies rows.
    """
    reviews = lib.book_reviews.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.coalesce(F.col("rating"), F.lit(0))).cast("double").alias("avg_rating"))
    factor = F.lit(1) if corrected else F.greatest(F.lit(1), F.coalesce("reviews", F.lit(0)))
    per_book = (lib.books.select(F.col("isbn").alias("book_id"), "title", "author")
                .join(_loans_per_book(lib), "book_id", "left")
                .join(reviews, "book_id", "left")
                .select(F.col("book_id").alias("isbn"), "title", "author",
                        (F.coalesce("loans", F.lit(0)) * factor).cast("long").alias("loan_count"),
                        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating")))
    return (top_n(per_book, [F.desc("loan_count"), F.desc("avg_rating"), F.asc("isbn")], n)
            .select("rank", "isbn", "title", "author", "loan_count", "avg_rating"))


POPULAR_BOOKS_SQL = """
WITH l AS (SELECT book_id, count(*) AS loans FROM loans GROUP BY book_id),
     r AS (SELECT book_id, count(*) AS reviews, avg(COALESCE(rating, 0)) AS avg_rating
           FROM book_reviews GROUP BY book_id),
     p AS (SELECT b.isbn, b.title, b.author,
                  COALESCE(l.loans, 0) * greatest(1, COALESCE(r.reviews, 0)) AS loan_count,
                  CAST(COALESCE(r.avg_rating, 0) AS DOUBLE) AS avg_rating
           FROM books b LEFT JOIN l ON l.book_id = b.isbn LEFT JOIN r ON r.book_id = b.isbn)
SELECT CAST(row_number() OVER (ORDER BY loan_count DESC, avg_rating DESC, isbn) AS INTEGER) AS rank,
       isbn, title, author, loan_count, avg_rating
FROM p ORDER BY rank LIMIT 10
"""


def times_borrowed(lib: Library) -> DataFrame:
    """True loan count per book, zeros included, largest first."""
    return (lib.books.select(F.col("isbn").alias("book_id"), "title", "author")
            .join(_loans_per_book(lib), "book_id", "left")
            .select(F.col("book_id").alias("isbn"), "title", "author",
                    F.coalesce("loans", F.lit(0)).cast("long").alias("times_borrowed"))
            .orderBy(F.desc("times_borrowed"), "isbn"))


TIMES_BORROWED_SQL = """
SELECT b.isbn, b.title, b.author, COALESCE(l.n, 0) AS times_borrowed FROM books b
LEFT JOIN (SELECT book_id, count(*) AS n FROM loans GROUP BY book_id) l ON l.book_id = b.isbn
"""


def list_reference_data(lib: Library) -> DataFrame:
    """Membership tiers with limits and rates, by name."""
    return lib.member_tiers.orderBy("tier_name", "tier_id")


LIST_REFERENCE_DATA_SQL = "SELECT * FROM member_tiers"


def list_categories(lib: Library) -> DataFrame:
    """Book categories by name."""
    return lib.book_categories.orderBy("category_name", "category_id")


def list_settings(lib: Library) -> DataFrame:
    """System settings by key."""
    return lib.system_settings.orderBy("setting_key", "setting_id")


def setting_value(lib: Library, key: str) -> DataFrame:
    """One row holding the value of one setting key (NULL when absent)."""
    found = lib.system_settings.filter(F.col("setting_key") == key).agg(
        F.min_by("setting_value", "setting_id").alias("setting_value"))
    return found.select(F.lit(key).alias("setting_key"), "setting_value")


def category_stats(lib: Library, categories: list[str] | None = None) -> DataFrame:
    """Copies per default category, share of all copies, largest marked."""
    spark = lib.spark
    names = spark.createDataFrame([(c,) for c in (categories or DEFAULT_CATEGORIES)],
                                  "category_name STRING")
    counts = (lib.books.groupBy(F.col("genre").alias("category_name"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = lib.books.agg(F.count(F.lit(1)).alias("total"))
    per = (names.join(counts, "category_name", "left")
           .withColumn("book_count", F.coalesce("n", F.lit(0)).cast("long"))
           .crossJoin(F.broadcast(total)))
    top = per.agg(F.max("book_count").alias("top"))
    return (per.crossJoin(F.broadcast(top)).select(
        "category_name", "book_count",
        F.when(F.col("total") > 0, F.col("book_count") / F.col("total"))
        .otherwise(0.0).cast("double").alias("share"),
        (F.col("book_count") == F.col("top")).alias("is_largest")))


CATEGORY_STATS_SQL = """
WITH c(category_name) AS (VALUES ('Fiction'), ('Non-Fiction'), ('Science'), ('Technology'),
       ('History'), ('Biography'), ('Romance'), ('Mystery'), ('Fantasy'), ('Educational'),
       ('Reference'), ('Children')),
     n AS (SELECT c.category_name, (SELECT count(*) FROM books b WHERE b.genre = c.category_name) AS book_count FROM c)
SELECT category_name, book_count,
       CASE WHEN (SELECT count(*) FROM books) > 0
            THEN book_count / (SELECT count(*) FROM books) ELSE 0 END::DOUBLE AS share,
       book_count = (SELECT max(book_count) FROM n) AS is_largest
FROM n
"""
