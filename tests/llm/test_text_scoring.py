"""Language, quality, licence, token, fingerprint, benchmark and mixing operators on small
made-up texts, odd rows included."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (
    chunk_fingerprints,
    decontamination,
    language_id,
    license_scan,
    quality_classifier,
    source_mixing,
    token_counts,
)
from marketlens.llm.web_pages import page_addresses

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, window string"
# Made-up syllables; each "language" has its own.
SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["oux", "ille", "ré"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(3, 60)), lang, f"s{i % 5}" if i % 7 else None) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    rows += [(400, None, "aa", "s1"), (401, "", None, None), (402, "12 !!", "aa", "s2"), (None, prose(rng, "bb", 9), "bb", "s3"), (5, rows[5][1], rows[5][2], "s0")]
    return spark.createDataFrame([(*r, 0, "x", "y") for r in rows], DOCS)


def test_languages_of_held_out_texts(docs):
    found = language_id.identify_languages(docs.drop("score"))
    rows = found.where("held_out and text is not null and lang is not null").collect()
    assert len(rows) > 40 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    assert {r.lang_pred for r in found.where("doc_id >= 400").collect()} == {"und"}
    assert found.where("score < 0 or score > 1").count() == 0
    kept = language_id.in_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3


def test_languages_without_labels(docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify_languages(bare).collect()} == {"und"}
    assert language_id.in_known_language(bare).count() == docs.count() - 3


def test_fingerprints_of_edited_texts(spark, docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [(r.doc_id, r.text or "") for r in rows.orderBy(F.desc("doc_id")).collect()]
    want = {}
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        third = len(text) // 3
        want[i] = hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest()
    got = chunk_fingerprints.fingerprint_edits(rows).collect()
    assert {r.doc_id: r.edited_sha256 for r in got} == want and len(got) == len(want)
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    assert chunk_fingerprints.fingerprint_edits(docs).count() == docs.count()
    assert chunk_fingerprints.fingerprint_edits(docs.where("false")).count() == 0


def test_containment_of_chosen_pairs(spark):
    rng = random.Random(6)
    whole = prose(rng, "aa", 800)
    texts = [(1, whole), (2, "new words " + whole[500:2500]), (3, prose(rng, "bb", 500)), (4, None), (5, "")]
    prints = chunk_fingerprints.fingerprints(spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, chunks int"))
    pairs = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (1, 3), (1, 4), (4, 5), (1, 99)], "doc_id long, other_id long")
    got = {(r.doc_id, r.other_id): r.likeness for r in chunk_fingerprints.compare_pairs(pairs, prints).collect()}
    sets = dict(zip([n for n, _ in texts], chunk_fingerprints.chunk_sets([(t or "").encode() for _, t in texts])))
    assert got == {(a, b): pytest.approx(chunk_fingerprints.likeness(sets[a], sets[b])) for a, b in got} and len(got) == 6
    assert got[1, 2] == got[2, 1] > 0.9 and got[1, 3] < 0.1 and got[4, 5] == 1 and got[1, 4] == 0


def test_chunks_survive_an_insertion():
    text = prose(random.Random(2), "aa", 3000).encode()
    before, after = chunk_fingerprints.chunk_sets([text, b"a few new words " + text])
    assert chunk_fingerprints.likeness(before, after) > 0.95
    assert chunk_fingerprints.chunk_sets([text, b"", text])[2] == before


def test_token_counts_match_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, token_counts.TOKENIZER_FILE)
    rng = random.Random(1)
    signs = "aaabbc \n\t\r\x0b\x1c\x85　 'stremldé漢字😀١3½_-.!?<|>​"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(5000)]
    texts += ["a<|endoftext|>b <|endoftext|>", "a" * 5001, "", " " * 1000 + "x", "a  b \n c"]
    want = [len(x.ids) for x in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(token_counts.TokenCounter(token_counts.Merges.from_file(path)).count_all(texts)) == want


def test_token_counts_of_odd_rows(spark, docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    found = token_counts.count_tokens(docs, os.path.join(folder, token_counts.TOKENIZER_FILE), max_tokens=5)
    assert found.count() == docs.count()
    assert [tuple(r) for r in found.where("doc_id in (400, 401)").collect()] == [(400, 0, 0, False), (401, 0, 0, False)]


def test_quality_on_held_out_labels(spark):
    rng = random.Random(4)
    rows = []
    for i in range(800):
        good = rng.random() < 0.7
        text = prose(rng, "aa", 40)
        rows.append((i, text if good else text.replace(" ", " ||| ").upper(), "aa", f"s{i % 3}", int(good)))
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good int")
    labels = pages.where("doc_id < 400").select("doc_id", F.col("good").alias("quality"))
    scored = quality_classifier.score_quality(pages, labels).join(pages, "doc_id").where("doc_id >= 400").collect()
    assert sum(r.keep == bool(r.good) for r in scored) / len(scored) > 0.95


def test_a_weak_view_does_not_mislead_the_other():
    """The page view knows almost nothing here, so it may not teach that most documents are good."""
    rng = np.random.default_rng(2)
    truth = (rng.random(4000) < 0.85).astype(float)
    strong, weak = truth[:, None] * 3 + rng.normal(size=(4000, 3)), truth[:, None] * 0.3 + rng.normal(size=(4000, 3))
    free = [strong[400:3000], weak[400:3000]]

    def teach(views):
        sums = quality_classifier.label_sums(views, free)
        return [{good: (total[-1], total[:-1] / total[-1]) for (view, good), total in sums.items() if view == v and total[-1]} for v in (0, 1)]

    text, _, _ = quality_classifier.co_train([strong[:400], weak[:400]], truth[:400], truth[:400].mean(), teach)
    bad = truth[3000:] == 0
    assert np.mean(text.model.score(strong[3000:])[bad] < 0) > 0.97


def test_pseudo_labels_come_from_all_documents(spark, monkeypatch):
    """Every round asks about all unlabelled documents, and the page view learns from the sure ones."""
    rng, counts = random.Random(6), []
    rows = [(i, prose(rng, "aa", 30) if i % 3 else "||| ! " * 30, "aa", "clean" if i % 3 else "spam") for i in range(3000)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = pages.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 3 > 0) as quality")
    taught = quality_classifier._taught

    def count(unlabelled, views):
        found = taught(unlabelled, views)
        counts.append((unlabelled.count(), sum(n for n, _ in found[1].values())))
        return found

    monkeypatch.setattr(quality_classifier, "_taught", count)
    assert quality_classifier.score_quality(pages, labels).where("keep = (doc_id % 3 > 0)").count() == 3000
    assert counts == [(2700, 2700)] * quality_classifier.ROUNDS


def test_page_view_reads_no_text(spark):
    """Texts alike, so only the address can tell: bad pages lie on one host."""
    pages = spark.createDataFrame([(i, None if i % 50 else "", None, None) for i in range(600)], "doc_id long, text string, lang string, source string")
    urls = pages.selectExpr("doc_id as shown", "concat('https://', if(doc_id % 4 = 0, 'spam', 'news'), '.example.org/en/', doc_id) as url")
    labels = pages.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 > 0) as quality")
    assert quality_classifier.score_quality(pages, labels, urls).where("keep = (doc_id % 4 > 0)").count() == 600


def test_page_addresses(spark):
    # Made-up addresses.
    urls = ["https://www.a.example.com/en/12.html?page=2#top", "http://b.example.com/fr/13/", "http://a.example.com/13", "http://b.example.com/", "http://b.example.com/x12", None]
    found = page_addresses(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {(r.shown, r.url) for r in found} == {(12, urls[0]), (13, urls[2])}


def test_rare_bad_labels_are_learned_from(spark):
    labels = spark.range(1_000_000).select(F.col("id").alias("doc_id"), (F.col("id") % 100_000 != 7).cast("double").alias("good"))
    chosen, good = quality_classifier._labelled_sample(labels)
    assert chosen.where("good = 0").count() == 10 and 5000 < chosen.count() < 7000
    assert good == 0.99999


def test_quality_without_labels(docs):
    none = docs.select("doc_id", F.lit(1).alias("quality")).where("false")
    assert {(r.score, r.keep) for r in quality_classifier.score_quality(docs, none).collect()} == {(0.5, True)}


def test_licences(spark):
    filler = "entirely ordinary source text about nothing at all"
    files = spark.createDataFrame(
        [
            (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.txt", filler),
            (3, "a/b/COPYING", f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}"), (4, "a/b/d/e.txt", filler),
            (5, "z/f.txt", "# Licensed under CC BY-NC 4.0."), (6, "z/g.txt", None), (7, None, filler), (8, "a/x.txt", ""),
        ],
        "doc_id long, path string, text string",
    )
    got = {r.doc_id: (r.licence, r.origin, r.licence_dir) for r in license_scan.scan_licences(files).collect()}
    assert got == {
        1: ("MIT", "file", None), 2: ("Apache-2.0", "directory", "a/b"), 3: ("Apache-2.0", "file", None),
        4: ("Apache-2.0", "directory", "a/b"), 5: ("CC-BY-NC-4.0", "file", None), 6: (None, None, None),
        7: (None, None, None), 8: ("MIT", "directory", "a"),
    }


def test_licences_come_down_several_levels(spark):
    files = spark.createDataFrame(
        [
            (1, "tool/LICENSE", "MIT", 1.0), (2, "tool/src/core/io/read.c", None, 0.0), (3, "tool/vendor/zip/COPYING", "GPL-2.0", 1.0),
            (4, "tool/vendor/zip/src/zip.c", None, 0.0), (5, "tool/vendor/readme", None, 0.0), (6, "toolbox/a.c", None, 0.0), (7, None, None, 0.0),
        ],
        "doc_id long, path string, licence string, score double",
    )
    got = {r.doc_id: (r.licence, r.licence_dir) for r in license_scan.pass_down(files).collect()}
    assert got == {
        1: ("MIT", None), 2: ("MIT", "tool"), 3: ("GPL-2.0", None), 4: ("GPL-2.0", "tool/vendor/zip"), 5: ("MIT", "tool"),
        6: (None, None), 7: (None, None),
    }


def test_a_licence_page_speaks_for_the_documents_below_it(spark):
    """Addresses and pages are made up."""
    docs = spark.createDataFrame([(i, "Released under the MIT License." if i == 3 else "an ordinary text") for i in range(1, 8)] + [(None, "no id")], "doc_id long, text string")
    pages = spark.createDataFrame(
        [
            ("https://a.example.org/tool/LICENSE", "<p>Licensed under the <b>Apache</b> License,<br>Version 2.0.</p>"), ("https://a.example.org/tool/en/1.html", "x"),
            ("https://a.example.org/tool/2?page=1", "Released under the MIT License."), ("http://a.example.org/tool/3", "x"), ("https://a.example.org/toolbox/4", "x"),
            ("https://b.example.org/tool/5", "x"), ("https://b.example.org/LICENSE", None), ("https://a.example.org/6", "x"), (None, "x"),
        ],
        "url string, html string",
    )
    got = {r.doc_id: (r.licence, r.origin, r.licence_dir) for r in license_scan.site_licences(docs, pages).collect()}
    below = ("Apache-2.0", "directory", "a.example.org/tool")
    assert got == {1: below, 2: below, 3: ("MIT", "file", None), **dict.fromkeys([4, 5, 6, 7, None], (None, None, None))}


def test_clean_documents_among_many_notices_have_no_licence(spark):
    texts = [(i, "Released under the MIT License." if i % 2 else "an ordinary text about nothing") for i in range(4000)]
    none = spark.createDataFrame([], "url string, html string")
    found = license_scan.site_licences(spark.createDataFrame(texts, "doc_id long, text string"), none).collect()
    assert len(found) == 4000 and all(r.licence == ("MIT" if r.doc_id % 2 else None) for r in found)


# Usual wordings, put together for the test.
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_3 = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
GNU = "/*\n * This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} Public\n * License as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version.\n *\n * It comes without any warranty.\n */"


@pytest.mark.parametrize(
    "text, licence",
    [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        (GNU.format("program", "General", "2"), "GPL-2.0"),
        (GNU.format("library", "Lesser General", "2.1"), "LGPL-2.1"),
        (GNU.format("program", "Affero General", "3"), "AGPL-3.0"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nand its terms", "GPL-2.0"),
        ("Licensed under the GNU General Public License.", "GPL"),
        ("Licensed under the BSD 2-Clause License.", "BSD-2-Clause"),
        (f"{BSD}\n\n1. Keep this notice.\n\n2. Print it in the manual.", "BSD-2-Clause"),
        (f"{BSD}\n\n1. Keep this notice.\n\n2. Print it in the manual.\n\n{BSD_3}", "BSD-3-Clause"),
        (f"{BSD}\n\n" + "a long list of files\n" * 1000 + BSD_3, "BSD-3-Clause"),
        (f"{BSD}\n\n1. Keep this notice.\n\n{BSD}\n\n{BSD_3}", "BSD-2-Clause"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License.", "CC-BY-NC-ND-3.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
        ("Licensed under the ISC License.", "ISC"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0", "GPL-2.0 WITH Classpath-exception-2.0"),
        ("Apache-2.0", "Apache-2.0"),
        ("License", None),
        ("The licence of a driver is for life.", None),
    ],
)
def test_related_licences_are_told_apart(text, licence):
    templates = license_scan.Templates(license_scan.NOTICES, {"the": 900, "of": 900, "this": 500, "license": 30}, 1000)
    assert templates.scan(f"some words before\n\n{text}\n\nsome words after")[0] == licence


def test_benchmark_windows(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Short ITEM"), (3, None), (10, item)], "item_id long, text string")
    rows = [
        (1, f"before {item.upper()}, after"), (2, "one two three four five six seven eight nine TEN"), (3, item.replace("six", "6")),
        (4, "a short-item and short item"), (5, None), (6, ""), (None, item), (1, f"before {item.upper()}, after"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contamination(docs, items)
    digest = lambda *ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    got = sorted([(r.doc_id or 0, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found.collect()])
    assert got == sorted(
        [(0, 12, 12, 2, digest("1", "10"))] + 2 * [(1, 14, 12, 2, digest("1", "10"))]
        + [(2, 10, 10, 2, digest("1", "10")), (3, 12, 0, 0, digest()), (4, 6, 4, 1, digest("2")), (5, 0, 0, 0, digest()), (6, 0, 0, 0, digest())]
    )
    assert sorted(r.doc_id for r in decontamination.clean_documents(docs, items).collect()) == [3, 5, 6]


def test_mix_comes_near_its_targets(docs):
    mixed = source_mixing.mix_sources(docs)
    assert mixed.count() == docs.count()
    assert mixed.where("taken > 3 * size or taken < 0").count() == 0
    per_source = mixed.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    assert all(r.size == r.source_size and abs(r.taken - r.target) <= 0.02 * r.target + 2 for r in per_source)
    assert abs(sum(r.target for r in per_source) - sum(r.size for r in per_source)) < 1e-6
    again = source_mixing.mix_sources(docs.repartition(7))
    assert mixed.exceptAll(again).count() == 0


def test_targets_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert got == {"a": 960.0, "b": 30.0, "c": 30.0, None: 0.0}
