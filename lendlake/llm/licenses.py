"""Licences of texts, found by the digest of their canonical form.

Canonical means: lower case, equivalent spellings made equal, copyright lines
dropped, punctuation turned into blanks.  A whole document is looked up, and
each of its lines by itself, since notices stand on lines of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.license_texts import LICENSE_TEXTS

SPELLINGS = [
    ("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"),
    ("merchantibility", "merchantability"), ("acknowledgement", "acknowledgment"),
    ("https:", "http:"), ("&", " and "), (" v. ", " version "), (" ver. ", " version "),
]
COPYRIGHT_LINE = (r"(?m)^[ \t]*(?:(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©|all rights reserved)[^\n]*"
                  r"|all rights reserved\W*)$")


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text; empty and copyright lines are left out."""
    whole = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for found, made in SPELLINGS:
        whole = F.replace(whole, F.lit(found), F.lit(made))
    whole = F.regexp_replace(whole, r"[^\p{L}\p{N}\r\n]+", " ")
    return F.filter(F.transform(F.split(whole, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def digest(lines: Column) -> Column:
    return F.md5(F.concat_ws(" ", lines))


def license_digests(df: DataFrame) -> DataFrame:
    """``license`` and ``digest`` of known texts (columns ``license`` and ``text``)."""
    return df.select("license", digest(canonical_lines(F.col("text"))).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``license`` (that the whole text is, else NULL),
    ``notices`` (licences named by single lines, sorted) and ``notice_lines`` (their number).

    ``known`` has columns ``license`` and ``text`` and is sent to all tasks, so it must
    be small; by default it is the texts that come with the library.  NULL and empty texts have no licence; repeated rows and NULL
    ids are kept; other columns are ignored.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(LICENSE_TEXTS, "license string, text string")
    text_id = F.md5("text").alias("text_id")
    lines = docs.where("text is not null").select(text_id, canonical_lines(F.col("text")).alias("lines"))
    # Place 0 is the whole text, place n its n-th line.
    parts = lines.select("text_id", F.posexplode(F.concat(F.array(digest(F.col("lines"))), F.transform("lines", F.md5)))
                         .alias("place", "digest"))
    named = parts.join(F.broadcast(license_digests(known)), "digest").drop("digest").distinct()
    found = named.groupBy("text_id").agg(
        F.min(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(F.col("place") > 0, F.col("license")))).alias("notices"),
        F.count_if(F.col("place") > 0).alias("notice_lines"))
    return docs.select("doc_id", text_id).join(found, "text_id", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("notice_lines", F.lit(0)).cast("long").alias("notice_lines"))
