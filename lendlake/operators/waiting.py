"""Waiting lists: returned copies of a title go to the members who wait for it."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.batch import materialize
from lendlake.sources.tables import Library

ORDER = ["title", "author", "new", "day", "copy", "id"]
EVENT = "part int, title string, author string, new boolean, day int, copy boolean, id long, expiry int, isbn string"


def _hand_out(frames):
    """Go through each title's events in order.  A copy serves the hold that waits longest; holds
    whose time is over leave the queue.  Who still waits at the end of a part comes out as well."""
    key, queue = None, deque()

    def still_waiting():
        return [(key[0], *key[1:], hold, day, expiry, None, None, None) for hold, day, expiry in queue]

    for frame in frames:
        out = []
        for part, title, author, _, day, copy, number, expiry, isbn in frame.itertuples(index=False, name=None):
            if (part, title, author) != key:
                out += still_waiting()
                key = (part, title, author)
                queue.clear()
            if not copy:
                queue.append((number, day, None if pd.isna(expiry) else int(expiry)))
                continue
            while queue and queue[0][2] is not None and queue[0][2] < day:
                queue.popleft()
            if queue:
                hold, since, until = queue.popleft()
                out.append((part, title, author, hold, since, until, day, isbn, number))
        yield _frame(out)
    yield _frame(still_waiting())


OUT = ("part int, title string, author string, hold long, since int, until int, served int, isbn string, "
       "loan_id long")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in OUT.split(", ")])
    return frame.astype({"until": "Int32", "served": "Int32", "loan_id": "Int64"})


def serve_waiting_lists(lib: Library) -> DataFrame:
    """Who gets which returned copy: one row per active hold with a date and a known book, with
    ``served_date``, ``isbn`` and ``loan_id`` of its copy, NULL if it got none.

    A hold waits for any copy with the title and author of its book, from its
    reservation to its expiry.  Copies come in by return date, then loan id; each goes to
    the hold that has waited longest, or back to the shelf for good.

    Holds and returns are ranged by title and time, so a title with most of them lies in
    many parts, each handled on its own.  A part begins with those who still waited at
    the end of the part before.  At first nobody is taken to; titles in several parts are then
    gone through again, with what the round before left, until that no longer changes.
    Holds end, so what one part leaves soon stops mattering and few rounds are needed.
    """
    books = lib.books.select(F.col("isbn").alias("book_id"), "title", "author")
    holds = lib.book_reservations.filter((F.col("status") == "active") & F.col("reservation_date").isNotNull())
    holds = materialize(holds.join(books, "book_id").select(
        "title", "author", F.lit(True).alias("new"), F.unix_date("reservation_date").alias("day"),
        F.lit(False).alias("copy"), F.col("reservation_id").alias("id"), F.unix_date("expiry_date").alias("expiry"),
        F.lit(None).cast("string").alias("isbn")))
    copies = (lib.loans.filter(F.col("return_date").isNotNull()).join(books, "book_id")
              .join(holds.select("title", "author"), ["title", "author"], "left_semi").select(
        "title", "author", F.lit(True).alias("new"), F.unix_date("return_date").alias("day"),
        F.lit(True).alias("copy"), F.col("loan_id").alias("id"), F.lit(None).cast("int").alias("expiry"),
        F.col("book_id").alias("isbn")))
    events = materialize(holds.unionByName(copies).repartitionByRange(*ORDER)
                         .withColumn("part", F.spark_partition_id()))
    parts = events.groupBy("title", "author").agg(F.min("part").alias("_first"), F.max("part").alias("_last"))
    spread = materialize(parts.filter("_first < _last"))
    long_ = events.join(spread.select("title", "author"), ["title", "author"], "left_semi")

    def gone_through(rows: DataFrame) -> DataFrame:
        columns = [c.split()[0] for c in EVENT.split(", ")]
        return materialize(rows.select(*columns).repartition("part").sortWithinPartitions("part", *ORDER)
                           .mapInPandas(_hand_out, OUT))

    short = gone_through(events.join(spread.select("title", "author"), ["title", "author"], "left_anti"))
    found, carried, seen = short.limit(0), None, None
    while spread.limit(1).count():
        found = gone_through(long_ if carried is None else long_.unionByName(carried))
        waiting = found.filter("served IS NULL").join(spread, ["title", "author"]).filter("part < _last")
        carried = waiting.select(
            (F.col("part") + 1).alias("part"), "title", "author", F.lit(False).alias("new"), F.col("since").alias("day"),
            F.lit(False).alias("copy"), F.col("hold").alias("id"), F.col("until").alias("expiry"),
            F.lit(None).cast("string").alias("isbn"))
        now = carried.agg(F.count(F.lit(1)), F.sum(F.xxhash64("part", "id").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    served = short.unionByName(found).filter("served IS NOT NULL").select(
        F.col("hold").alias("id"), F.date_from_unix_date("served").alias("served_date"), "isbn", "loan_id")
    return holds.select("id").join(served, "id", "left").withColumnRenamed("id", "reservation_id")
