"""The LIKE-style matcher against a direct Python model on random strings.

The model: fold A-Z to a-z only, then '%' in the term matches any run of
characters and '_' exactly one; every other character matches itself.
"""

import random
import re

from pyspark.sql import functions as F

from lendlake.functions.text import contains_folded, has

ALPHABET = "abcXYZë Ë%_\\.-'é1"


def model(text, term):
    if text is None:
        return False
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
                      for ch in term.translate(fold))
    return re.search(pattern, text.translate(fold), re.DOTALL) is not None


def test_has_matches_model(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(600):
        text = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12)))
        term = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 3)))
        if rng.random() < 0.3 and text:
            start = rng.randint(0, len(text) - 1)
            term = text[start:start + rng.randint(1, 3)].upper()
        cases.append((text if rng.random() > 0.05 else None, term))
    df = spark.createDataFrame(cases, "text STRING, term STRING")
    terms = sorted({t for _, t in cases})
    # One column per distinct term keeps this to a single Spark job.
    got = df.select("text", "term", *[has(F.col("text"), t).alias(f"t{i}")
                                      for i, t in enumerate(terms)]).collect()
    index = {t: i for i, t in enumerate(terms)}
    for row in got:
        assert row[f"t{index[row['term']]}"] == model(row["text"], row["term"]), (
            row["text"], row["term"])


def test_contains_folded_is_literal(spark):
    df = spark.createDataFrame([("100% Pure",), ("A_B",), ("ÉCOLE",), (None,)], "s STRING")
    got = df.select(contains_folded(F.col("s"), "0%").alias("a"),
                    contains_folded(F.col("s"), "a_b").alias("b"),
                    contains_folded(F.col("s"), "école").alias("c"),
                    contains_folded(F.col("s"), "%").alias("d")).collect()
    assert [tuple(r) for r in got] == [(True, False, False, True), (False, True, False, False),
                                       (False, False, True, False), (False, False, False, False)]
