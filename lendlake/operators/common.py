"""Small join and ranking helpers shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own best ``n``), so the rank window only ever sees ``n`` rows.
    """
    return (df.orderBy(*order).limit(n)
            .withColumn(rank, F.row_number().over(Window.orderBy(*order))))


def top_per(df: DataFrame, key: str, order: list[Column], n: int,
            rank: str = "rank") -> DataFrame:
    """First ``n`` rows per key; the rank filter lets Spark trim each group
    on the map side (WindowGroupLimit) before the shuffle."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def book_titles(books: DataFrame, *extra: str) -> DataFrame:
    """Books keyed for a join on ``loans.book_id`` (exact ISBN text)."""
    return books.select(F.col("isbn").alias("book_id"), "title", *extra)


def member_names(members: DataFrame, *extra: str) -> DataFrame:
    return members.select("member_id", F.col("name").alias("member_name"), *extra)


def zero_if_null(c: str, cast: str = "long") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(cast).alias(c)
