"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit majority fingerprint of its word shingles.
Fingerprints a few bits apart are found through bit counts: the fingerprint is
cut into 32 segments of two bits, and the vector of segment bit counts moves by
at most one step (Manhattan distance) for each differing bit.  Writing each
count in unary (the segment's bits in sorted order) keeps the whole vector in
one 64-bit number whose Hamming distance *is* that Manhattan distance.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import checkpointed, map_texts
from lendlake.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SEED = 42
GROUPS = 5
DENSE_CELL = 1000


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only."""
    return text.lower() if text.isascii() else text.translate(LOWER)


def fingerprint(text: str, words: int) -> int:
    """Majority bits over the XXH64 hashes of the text's word shingles, as a
    signed 64-bit number; 0 for a text without words."""
    found = WORD.findall(lower_ascii(text))
    if not found:
        return 0
    shingles = map(" ".join, zip(*(found[i:] for i in range(words)))) \
        if len(found) >= words else [" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def unary_counts(fp: Column) -> Column:
    """Each two-bit segment's bit count in unary: 00, 01 or 11."""
    low, high = _mask(list(range(0, 64, 2))), _mask(list(range(1, 64, 2)))
    return (fp.bitwiseOR(F.shiftrightunsigned(fp, 1)).bitwiseAND(F.lit(low))
            .bitwiseOR(fp.bitwiseAND(F.shiftleft(fp, 1)).bitwiseAND(F.lit(high))))


def linked_fingerprints(distinct: DataFrame, max_bits: int,
                        dense_cell: int = DENSE_CELL) -> DataFrame:
    """Links ``a``, ``b`` that connect all pairs of distinct fingerprints (column
    ``fp``) at most ``max_bits`` (0 to 2) apart.

    The segments form five groups.  Two fingerprints within the Manhattan bound
    differ in at most ``max_bits`` groups, so they meet in a grid cell that is
    keyed by the counts of the other groups.  Pairs of a cell pass the
    Manhattan bound, then the exact bit count.  A cell with more than
    ``dense_cell`` members doesn't list its pairs: its members are linked
    through the one-bit variants that they share, which joins exactly those
    fingerprints that a chain of pairs would.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    groups = [[2 * s + i for s in range(g, 32, GROUPS) for i in (0, 1)] for g in range(GROUPS)]
    open_groups = list(combinations(range(GROUPS), max_bits))
    cells = F.array(*(F.struct(F.lit(k).alias("grid"), F.col("counts").bitwiseAND(F.lit(
        _mask([b for g in range(GROUPS) if g not in free for b in groups[g]]))).alias("cell"))
        for k, free in enumerate(open_groups)))
    members = (distinct.withColumn("counts", unary_counts(F.col("fp")))
               .select("fp", "counts", F.inline(cells)))
    sizes = members.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = checkpointed(members.join(sizes, ["grid", "cell"]))
    sparse = shared.where(F.col("n") <= dense_cell)
    left, right = (sparse.select("grid", "cell", F.col("fp").alias(x), F.col("counts").alias(f"c{x}"))
                   for x in "ab")
    pairs = (left.join(right, ["grid", "cell"]).where("a < b")
             .where(F.bit_count(F.col("ca").bitwiseXOR(F.col("cb"))) <= max_bits)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             .select("a", "b"))
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)),
                        lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    near = (shared.where(F.col("n") > dense_cell).select("fp").distinct()
            .select("fp", F.explode(F.concat(F.array("fp"), flips)).alias("near")))
    if max_bits == 2:
        first = near.groupBy("near").agg(F.min("fp").alias("b"))
        dense = near.join(first, "near").where("fp <> b").select(F.col("fp").alias("a"), "b")
    else:
        dense = (near.join(distinct.select(F.col("fp").alias("b")), F.col("near") == F.col("b"))
                 .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= max_bits)
                 .select(F.col("fp").alias("a"), "b"))
    return pairs.union(dense)


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the
    smallest id reachable over fingerprints at most ``max_bits`` bits apart.

    One row per row of ``docs``.  NULL and wordless texts have fingerprint zero
    and are linked like any other; a text with fewer than ``words`` words counts
    as one shingle.  Rows without an id take part, but never name a group (its
    id is NULL if no row has one).  Other columns of ``docs`` are ignored.
    """
    made, classes = _classes(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                             ["doc_id"], words, max_bits)
    return made.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _classes(docs: DataFrame, keep: list[str], words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The columns ``keep`` (``doc_id`` among them) and fingerprint of every row, and the ``component``
    and its smallest id, ``component_id``, of every fingerprint."""
    made = checkpointed(map_texts(docs, keep, "text", "fp long",
                                  lambda texts: {"fp": [fingerprint(t, words) for t in texts]}))
    distinct = made.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    classes = (distinct.join(found.withColumnRenamed("node", "fp"), "fp", "left")
               .withColumn("component", F.coalesce("component", "fp")))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return made, classes.join(names, "component").select("fp", "component", "component_id")


def one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` of every near-duplicate group: that with the smallest ``doc_id``, and of
    rows with the same id that whose text has the smallest hash.

    Rows are told apart by id and text, so different texts under one id are all
    kept.  Rows without an id stay only where their group has no row with one.
    """
    digest = F.xxhash64("text")
    made, classes = _classes(docs.select("doc_id", digest.alias("digest"), "text"), ["doc_id", "digest"], words, max_bits)
    rows = made.join(classes, "fp").groupBy("component", "doc_id", "digest").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "rows"))
    kept = checkpointed(rows.groupBy("component").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"), "first.rows"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (digest == F.col("kept_digest"))
    return docs.join(kept.where("rows = 1"), same, "left_semi").unionByName(
        docs.join(kept.where("rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"]))
