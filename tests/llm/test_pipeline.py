"""Every stage of the corpus pipeline on made-up documents, some without an id or with the same one."""

from collections import Counter

import numpy as np

import corpus_pipeline

ASK = "If a train travels {} miles in two hours how far will {} ride it before the evening comes"


def test_stages_lose_no_clean_document(spark, tmp_path):
    rng = np.random.default_rng(7)
    names = [a + b + c for a in "bdfklm" for b in "aeiou" for c in ("n", "r", "st", "l")]
    clean = [" ".join(rng.choice(names, 80)) + "." for _ in range(60)]
    toxic = [" ".join(rng.choice(names, 40)) + " grobian lout" for _ in range(300)]
    extra = {"leak": "Read this. " + ASK.format(75, "Peter"), "mail": clean[0] + " Mail ann.b@mail.example.com now."}
    ids = [None if k % 3 == 0 else 5000 if k % 3 == 1 else 6000 + k for k in range(60)]
    rows = list(zip(ids, clean)) + [(k, t) for k, t in enumerate(toxic)]
    rows += [(1000 + k, " ".join(rng.choice(names, 40))) for k in range(300)]
    rows += [(None, extra["leak"]), (5000, extra["leak"]), (7000, extra["mail"] + clean[1]), (None, clean[3]), (5000, clean[4]), (9000, clean[5])]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 1) for k in range(300)] + [(1000 + k, 1, 0) for k in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ASK.format(120, "Anna"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after[name] = Counter(r.text for r in docs.collect())
    first, unique, unleaked, redacted = after.values()
    assert not first.keys() & set(toxic[:300]) and set(clean) <= first.keys() and first[clean[3]] == 2
    assert set(clean) <= unique.keys() and max(unique.values()) == 1 and extra["leak"] in unique
    assert unleaked == Counter({t: n for t, n in unique.items() if t != extra["leak"]})
    assert redacted.total() == unleaked.total() and not any("ann.b" in t for t in redacted)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).where("piece = 0")
    assert packed.count() == redacted.total()
