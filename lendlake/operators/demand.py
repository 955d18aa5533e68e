"""How much of the stock of a title is in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.sources.tables import Library


def title_demand(lib: Library, end: str | dt.date = "2024-06-30") -> DataFrame:
    """Per title and author: its copies, the most of them out on one day up to ``end``, the
    first such day, and the number of days on which none was left.

    A copy is out from its loan date to the day before its return, once however
    many loans overlap.  Loans become changes per copy and day, and these become changes
    per title and day: no copy or title has more rows than there are days, so running
    totals stay small even for one that has most of the loans.  Changes are spread over tasks
    before they are added up, so memory doesn't grow with the part of a file that a task reads.
    """
    last = F.lit(str(end)).cast("date")
    loans = lib.loans.select(F.col("book_id").alias("isbn"), "loan_date", "return_date").filter(
        (F.col("loan_date") <= last)
        & (F.col("return_date").isNull() | (F.col("return_date") > F.col("loan_date"))))
    changes = (loans.select("isbn", F.explode(F.array(
        F.struct(F.col("loan_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("return_date").alias("day"), F.lit(-1).alias("change")))).alias("_c"))
        .filter(F.col("_c.day") <= last).select("isbn", "_c.day", "_c.change")
        .repartition("isbn", "day").groupBy("isbn", "day").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("isbn").orderBy("day")
    lent = F.sum("change").over(so_far)
    is_out = (changes.withColumn("_lent", lent).withColumn("_out", (F.col("_lent") > 0).cast("int"))
              .withColumn("change", F.col("_out") - F.lag("_out", 1, 0).over(so_far))
              .filter("change != 0").select("isbn", "day", "change"))
    per_day = (is_out.join(lib.books.select("isbn", "title", "author"), "isbn")
               .groupBy(F.col("title").alias("_title"), F.col("author").alias("_author"), "day")
               .agg(F.sum("change").alias("change")))
    by_title = Window.partitionBy("_title", "_author").orderBy("day")
    levels = per_day.select("_title", "_author", "day", F.sum("change").over(by_title).alias("_out"),
                            F.datediff(F.coalesce(F.lead("day").over(by_title), F.date_add(last, 1)), "day").alias("_days"))
    titles = lib.books.groupBy("title", "author").agg(F.count(F.lit(1)).alias("copies"))
    peak = F.max(F.when(F.col("_out") > 0, F.struct("_out", (-F.unix_date("day")).alias("_before"))))
    return (titles.join(levels, titles.title.eqNullSafe(levels._title) & titles.author.eqNullSafe(levels._author), "left")
            .groupBy("title", "author", "copies")
            .agg(peak.alias("_peak"), F.sum(F.when(F.col("_out") == F.col("copies"), F.col("_days"))).alias("_none"))
            .select("title", "author", "copies", F.coalesce("_peak._out", F.lit(0)).cast("long").alias("peak_out"),
                    F.date_from_unix_date((-F.col("_peak._before")).cast("int")).alias("peak_day"),
                    F.coalesce("_none", F.lit(0)).cast("long").alias("days_none_left")))


TITLE_DEMAND_SQL = """
WITH out AS (
  SELECT DISTINCT book_id AS isbn,
         unnest(generate_series(CAST(loan_date AS TIMESTAMP),
                                CAST(least(COALESCE(return_date - 1, DATE '2024-06-30'), DATE '2024-06-30') AS TIMESTAMP),
                                INTERVAL 1 DAY)) AS day
  FROM loans WHERE loan_date <= DATE '2024-06-30'),
titles AS (SELECT title, author, count(*) AS copies FROM books GROUP BY ALL),
days AS (SELECT title, author, day, count(*) AS n FROM out JOIN books USING (isbn) GROUP BY ALL)
SELECT t.title, t.author, t.copies, COALESCE(max(n), 0) AS peak_out,
       CAST(arg_max(day, n * 100000 - date_diff('day', DATE '1970-01-01', day)) AS DATE) AS peak_day,
       count(*) FILTER (n = copies) AS days_none_left
FROM titles t LEFT JOIN days d ON d.title IS NOT DISTINCT FROM t.title AND d.author IS NOT DISTINCT FROM t.author
GROUP BY ALL
"""
