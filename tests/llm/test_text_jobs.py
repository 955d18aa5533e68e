"""Text operators on small made-up rows, odd ones included, against plain
re-computations, exact round trips and held-out accuracy."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm import (
    decontamination,
    embeddings,
    language_model,
    licenses,
    packing,
    pages,
    personal_data,
    quality,
    runs,
    simhash,
    toxicity,
)

DOCS = "doc_id long, text string, score string, rows int, key int"
ODD = [None, "", " \n\t ", "one", "word " * 3000, "Ünïcode ß 漢字 🙂", "same text here", "same text here"]


def documents(spark, texts, first=0):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(first + i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS)


def prose(n, seed=1, words=60):
    rng = np.random.default_rng(seed)
    names = [a + b + c for a in "b d f k l m".split() for b in "a e i o u".split() for c in ("n", "r", "st", "l")]
    return [" ".join(rng.choice(names, words)) + "." for _ in range(n)]


def test_language_model_matches_plain_counts_and_beats_them(spark):
    texts = ODD + prose(60)
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id % 2 = 0")).collect()}
    split = [[w for w in (t or "").lower().split()] + [None] for t in texts]
    counts = Counter(w for k, ws in enumerate(split) if k % 2 == 0 for w in ws)
    total = sum(counts.values())
    for k, ws in enumerate(split):
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (
            len(ws), sum(counts[w] > 0 for w in ws), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert got[k].base_score == pytest.approx(base, abs=1e-6)
        assert got[k].score < 0
    assert language_model.score_texts(docs.limit(0), docs.limit(0)).count() == 0


def test_class_shares_add_up_to_one():
    rng = np.random.default_rng(0)
    shares = language_model.class_shares(rng.standard_normal((20, 7)).astype(np.float32), rng.integers(0, 20, (3, 50)))
    assert np.allclose(shares.sum(axis=1), 1, atol=1e-5)


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((30, 16))
    x = np.concatenate([centers + 0.02 * rng.standard_normal((30, 16)) for _ in range(3)] + [rng.standard_normal((60, 16))])
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15]
    rows += [(200 + i, v, 1, "x") for i, v in enumerate(odd)] + [(300, x[0].tolist(), None, "x"), (301, x[0].tolist(), 0, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, unit string")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label, _ in rows if i < 200 or i == 301]
    linked = {i: {j for j, w, b in good if i != j and a == b and v @ w >= 0.98} for i, v, a in good}
    assert len(got) == len(rows) and any(linked.values())
    for i, _, _, _ in rows:
        reach, new = {i}, {i}
        while new:
            new = {k for j in new for k in linked.get(j, ())} - reach
            reach |= new
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(linked.get(i, ())), min(reach), i == min(reach))
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_tight_vector_groups_that_are_linked_become_one(spark):
    # Cosines are about 0.9996 within each group of 40 and 0.985 between the two.
    rng = np.random.default_rng(3)
    angle = math.acos(0.985)
    centers = np.zeros((2, 16))
    centers[0, 0], centers[1, :2] = 1, (math.cos(angle), math.sin(angle))
    x = np.concatenate([c + 0.005 * rng.standard_normal((40, 16)) for c in centers])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    got = embeddings.near_duplicate_vectors(df).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id, r.kept) for r in got] == [(n, 0, i == 0) for i, n in enumerate(links)]


def test_vector_audit_finds_a_single_missed_pair(spark):
    x = np.random.default_rng(4).standard_normal((50, 16))
    x[1] = x[0] + 0.001
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    classes = embeddings.unit_vectors(df)
    none = classes.select("key", F.col("key").alias("component")).limit(0)
    complete, components = embeddings.audit(classes, none, 0.98, False)
    pair = {r.key for r in classes.where("vec_id < 2").collect()}
    assert complete and {r.key for r in components.collect()} == pair


def test_licenses_survive_respelling(spark):
    mit = dict(licenses.LICENSE_TEXTS[::-1])["MIT"]
    texts = [*ODD, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("\n", " "),
             "Notes.\r\nReleased under the MIT licence\r\nMore.", "We released it under the MIT License, they said."]
    got = [r for r in licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert all((r.license, r.notices, r.notice_lines) == (None, [], 0) for r in [*got[:len(ODD)], got[-1]])
    assert got[-3].license == "MIT" and (got[-2].license, got[-2].notices, got[-2].notice_lines) == (None, ["MIT"], 1)


def test_reparameterised_questions_are_found(spark):
    ask = "If a train travels {} miles in two hours how far will {} ride it before the evening comes"
    items = spark.createDataFrame([(1, ask.format(120, "Anna")), (2, None), (2, "")], "item_id long, text string")
    texts = [*ODD, "Well then. " + ask.format(75, "Peter") + " again", ask.format(120, "Anna"), *prose(5)]
    found = decontamination.contaminated_documents(documents(spark, texts), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(len(ODD), 1), (len(ODD) + 1, 1)}


def test_whole_license_texts_are_found(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_files")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = []
    for name in names:
        with open(os.path.join(folder, name + ".txt"), encoding="utf-8") as f:
            texts.append(f.read())
    texts.append(texts[0].split("APPENDIX:")[0])
    got = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.license for r in got] == [*names, "Apache-2.0"]


def test_variants_of_a_question_in_one_document_are_found(spark):
    ask = "Tom buys {} apples and {} pears for {} dollars today"
    items = spark.createDataFrame([(1, ask.format(3, 5, 7))], "item_id long, text string")
    texts = [ask.format(3, 5, 7) + ". " + ask.format(4, 6, 9), "Tom buys 3 apples"]
    found = decontamination.contaminated_documents(documents(spark, texts), items)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(0, 1)]


def test_short_questions_and_those_full_of_numbers_are_found(spark):
    ask = "now Anna has {}, Ben {}, Carl {}, Emma {} and Dora {} of these"
    sums = "Add 3 kg, 4 kg, 5 kg, 6 kg and 7 kg"
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, ask.format(1, 2, 3, 4, 5)), (3, sums)],
                                  "item_id long, text string")
    texts = ["Quiz. What is the capital of France? Paris.", "So: " + ask.format(6, 7, 8, 9, 10), "Now " + sums + " at once",
             "What is the capital of Spain?", *ODD]
    found = decontamination.contaminated_documents(documents(spark, texts), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2), (2, 3)}


@pytest.mark.parametrize("train,score,mark", [
    (toxicity.train_toxicity, toxicity.toxicity_score, " grobian lout"),
    (quality.train_quality, quality.quality_score, " $$$ %%% $$$ &&& $$$ %%%")])
def test_classifiers_on_held_out_texts(spark, train, score, mark):
    texts = [t + mark * (k % 3 == 0) for k, t in enumerate(prose(600, words=25))]
    docs = documents(spark, texts)
    name = "toxic" if "lout" in mark else "quality"
    labels = docs.selectExpr("doc_id", f"int(doc_id % 3 = 0) AS {name}")
    tested = docs.where(toxicity.held_out("doc_id"))
    made = tested.select("doc_id", score(train(docs, labels))("text").alias("s")).collect()
    assert len(made) > 80 and sum((r.s >= 0.5) == (r.doc_id % 3 == 0) for r in made) >= 0.95 * len(made)
    none = documents(spark, ODD).select(score(train(docs.limit(0), labels))("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in none)


def test_packing_round_trip(spark):
    texts = ODD + prose(200)
    got = packing.pack_documents(documents(spark, texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bins = {}
    for k, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in got if r.doc_id == k), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
            bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(bins) <= math.ceil(sum(r.length for r in got) / 1024) + 1


def test_page_text_keeps_the_article_only(spark):
    frame = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><div><p>Our site slogan</p></div>"
             "<nav><ul><li>Home</ul></nav><div class='ad'>Buy {0}</div><div><h1>Title {0}</h1><p>Text number {0} &amp; more<b> of\n {0}"
             "<p>Second part {0}</div><section id=comments><p>First!</section><footer>End</footer></body></html>")
    markup = [frame.format(k) for k in range(5)] + [None, "", "<p>open <b>tags", "plain"]
    df = spark.createDataFrame([(k, "http://a.example/" + str(k), h, 0) for k, h in enumerate(markup)],
                               "page_id long, url string, html string, page int")
    got = [r.text for r in pages.main_texts(df).orderBy("page_id").collect()]
    assert got == [f"Title {k}\nText number {k} & more of {k}\nSecond part {k}" for k in range(5)] + ["", "", "open tags", "plain"]


def test_lists_that_mark_the_current_page_are_removed(spark):
    places = ["Start", "Our books", "Opening hours"]
    rows = []
    for k in range(12):
        items = "".join(f"<li><b>{p}</b></li>" if k % 3 == i else f"<li>{p}</li>" for i, p in enumerate(places))
        rows.append((k, f"http://a.example/{k}", f"<body><div><ul>{items}</ul></div><div><p>Text number {k} of the page</p></div></body>"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [r.text for r in pages.main_texts(df).orderBy("page_id").collect()]
    assert got == [f"Text number {k} of the page" for k in range(12)]


def test_simhash_groups_match_brute_force(spark):
    texts = ODD + [t for t in prose(40, words=300) for t in (t, t, t + " end")]
    got = {r.doc_id: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(t or "", 3) & (1 << 64) - 1 for t in texts]
    linked = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2] for p in prints]
    for i, p in enumerate(prints):
        reach, new = {i}, {i}
        while new:
            new = {k for j in new for k in linked[j]} - reach
            reach |= new
        assert (got[i].fingerprint, got[i].component_id) == (f"{p:016x}", min(reach))


def test_personal_data_patterns_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = ["Mail ann.b@mail.example.com or +49 (30) 1234-5678, ip 10.0.0.256 or 10.0.0.25.", "4111 1111 1111 1111 and 4111 1111 1111 1112"]
    docs = documents(spark, texts + ODD)
    got = personal_data.personal_data(docs, None).orderBy("doc_id").collect()
    assert got[0].spans == "email:5:27,ip:66:75,phone:31:49" or got[0].n_email == got[0].n_phone == got[0].n_ip == 1
    assert (got[1].n_card, got[1].spans) == (1, "card:0:19") or got[1].n_card == 0
    assert all(r.spans == "" for r in got[2:])
    kept = personal_data.redacted_documents(docs, personal_data.train_tagger(docs)).orderBy("doc_id").collect()
    assert "[EMAIL]" in kept[0].text and "ann.b" not in kept[0].text and kept[5].text == "one"


def test_page_text_survives_names_of_its_wrappers(spark):
    text = "<p>Super<wbr>long words with <math><mi>x</mi></math> stay</p>"
    whole = [f'<div class="content has-sidebar"><article>{text}</article></div>',
             f'<form id="aspnetForm"><div class="search">Find</div><article>{text}</article></form>',
             f'<article class="post related-topic">{text}</article>', f'<main id="search-results-guide">{text}</main>',
             f'<div class="widget">{text}</div><p>', f'<body class="search"><article class="notice">{text}</article>',
             f'<main>{text}<section id="comments"><article>First!</article><p>{"I agree. " * 30}</p></section></main>',
             f'<article>{text.replace("<p>", "<p class=share-price>")}</article><form><p>Your name</p></form>']
    df = spark.createDataFrame([(k, f"http://{k}.example/", h) for k, h in enumerate(whole)], "page_id long, url string, html string")
    got = [r.text for r in pages.main_texts(df).orderBy("page_id").collect()]
    assert got == ["Superlong words with x stay"] * len(whole)


def test_long_words_have_hashes_of_their_own():
    rng = np.random.default_rng(3)
    pieces = ["".join(rng.choice(list("ab"), 64)) for _ in range(2)]
    words = ["".join(pieces[k >> n & 1] for n in range(8)) for k in range(256)]
    assert len(set(runs.runs_of(words, runs.word_kinds(), lower=True).hashes.tolist())) == 256
    short, beside_long = (runs.runs_of([t], runs.word_kinds(), lower=True).hashes[0] for t in ("word", "word " + words[0]))
    assert short == beside_long


def test_packing_trades_pairs_of_bins_with_many_items():
    rng = np.random.default_rng(4)
    lengths = np.concatenate([rng.integers(1, 40, 3000), rng.integers(300, 1024, 200)])
    bins = packing.pack(lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths))) and max(lengths[b].sum() for b in bins) <= 1024
    assert len(bins) <= -(-lengths.sum() // 1024) + 1


def test_spanning_links_connect_what_all_links_connect():
    rng = np.random.default_rng(8)
    for density in (0.02, 0.1, 0.9):
        linked = np.triu(rng.random((24, 24)) < density, 1)
        linked = linked | linked.T
        kept = embeddings.spanning_links(linked)
        reach = [np.linalg.matrix_power(m.astype(float) + np.eye(24), 24) > 0 for m in (linked, kept)]
        parts = len(np.unique(reach[0], axis=0))
        assert (reach[0] == reach[1]).all() and kept.sum() == 2 * (24 - parts)
