"""The word model on made-up texts: context counts, and shares add up to one."""

import numpy as np

from lendlake.llm import language_model


def test_held_out_texts_score_above_plain_counts_by_context(spark):
    # Every made-up word has two possible successors with the same ending, so that only
    # the choices within a class can tell them from other words.
    rng = np.random.default_rng(5)
    words = [f"w{k}x" for k in range(600)]
    after = rng.integers(0, 600, (600, 2))
    texts = []
    for _ in range(500):
        at, text = rng.integers(600), []
        for side in rng.integers(0, 2, 100):
            text.append(words[at])
            at = after[at, side]
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = language_model.score_texts(docs, docs.where("doc_id % 5 > 0")).where("doc_id % 5 = 0").toPandas()
    assert (got.score - got.base_score).sum() / got.n_tokens.sum() > 0.5


def test_paths_within_a_class_add_up_to_one():
    rng = np.random.default_rng(6)
    levels, classes = 3, 4
    masses = rng.integers(1, 50, (classes, 1 << levels)).astype(float)
    path = np.arange(1 << levels) << (language_model.LEVELS - levels)
    one = np.ones(1 << levels, np.int64)
    before = np.repeat(rng.integers(0, 1 << 63, (3, 1), dtype=np.uint64), 1 << levels, axis=1)
    plain = language_model.Choices(levels, language_model.choice_odds(masses), np.zeros(1 << 10, np.float32))
    shares = 10 ** language_model.choice_logs(plain, path, 2 * one, before)
    assert np.allclose(shares, masses[2] / masses[2].sum(), atol=1e-5)
    learnt = plain._replace(weights=rng.standard_normal(1 << 10).astype(np.float32))
    assert np.isclose((10 ** language_model.choice_logs(learnt, path, 2 * one, before)).sum(), 1, atol=1e-5)
