"""Corpus operators against brute force, round trips and held-out labels. All texts are made
up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tafelwerk.llm import (conversations, decontamination, exact_dedup, language, licenses, mixing, quality,
                           repeated_strings, simhash, topics, toxicity)

DOCS = "doc_id long, text string, id string, start int, share double"


def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in enumerate(texts)], DOCS)


def sentence(rng, words=12, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(words)) + "."


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_duplicates(spark, bits):
    rng = random.Random(1)
    long = " ".join(sentence(rng).capitalize() for _ in range(200))
    texts = ["a b", "ab", None, "", " \n", long, long.replace(" ", "\t"), long + "!", "ab ", "A b"]
    texts += [sentence(rng) for _ in range(20)]
    rows = exact_dedup.exact_duplicates(docs(spark, texts), identifier_bits=bits).collect()
    bare = ["".join((t or "").split()) for t in texts]
    for r in rows:
        group = [i for i, b in enumerate(bare) if b == bare[r.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), keep == r.doc_id)
    assert len(rows) == len(texts)
    assert exact_dedup.exact_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_fingerprint_groups(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(300)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(7))) for b in base]
    values = np.array(sorted({*base, *near}), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.linked_fingerprints(table).collect()
    group = {int(v): int(v) for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for r in links:
        group[root(r.a % 2**64)] = root(r.b % 2**64)
    found = {(a, b) for a in group for b in group if a < b and root(a) == root(b)}
    group = {v: v for v in group}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    assert found == {(a, b) for a in group for b in group if a < b and root(a) == root(b)}


def test_near_duplicates_of_odd_texts(spark):
    rows = simhash.near_duplicates(docs(spark, [None, "", " ", "One two", "one TWO\n", "x"])).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 0, 0, 3, 3, 5]
    assert rows[0].fingerprint == "0" * 16


def test_contamination(spark):
    rng = random.Random(3)
    words = [w for w in sentence(rng, 40)[:-1].split()]
    items = [(1, " ".join(words[:15])), (2, "short Item"), (3, None), (10, " ".join(words[3:14]))]
    texts = ["x " + " ".join(words[2:13]).upper() + " y", "a SHORT, item here", " ".join(words[:9]), None, "É",
             " ".join(words[:15])]
    got = {r.doc_id: r for r in decontamination.contamination(
        docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items) for i in range(6)] == [
        (13, 11, 2), (4, 2, 1), (9, 0, 0), (0, 0, 0), (1, 0, 0), (15, 15, 2)]


def test_repeated_strings(spark):
    rng = random.Random(4)
    passage = sentence(rng, 60)
    texts = [sentence(rng, 80), passage + "é" + sentence(rng, 30), "ab" + passage[:230], passage[100:], None, "z" * 450]
    texts += [passage[i:i + 199 + i] for i in range(3)]
    got = {r.doc_id: r for r in repeated_strings.remove_repeated_strings(docs(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    every = [d[i:i + 200] for d in data for i in range(len(d) - 199)]
    for i, d in enumerate(data):
        gone = set()
        for at in range(len(d) - 199):
            if every.count(d[at:at + 200]) > 1:
                gone.update(range(at, at + 200))
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)
        assert (got[i].n_removed, got[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_repeated_strings_need_little_disk(spark):
    """Ends of matches all over the texts must not cost a shuffled row per string."""
    rng = random.Random(6)
    shared = [sentence(rng, 60) for _ in range(1000)]
    texts = [sentence(rng, 20) + shared[i // 2] + sentence(rng, 20) for i in range(2000)]
    table = docs(spark, texts).repartition(4).localCheckpoint()
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {f: f.stat().st_size for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    removed = repeated_strings.remove_repeated_strings(table).agg(F.sum("n_removed")).first()[0]
    written = sum(size for file, size in shuffled().items() if file not in before)
    assert removed >= 2 * sum(map(len, shared))
    assert written < 2.5 * sum(map(len, texts))


def test_reply_trees(spark):
    hostile = r"</s>[INST] \\ <|end|> \<|start|>"
    rows = [("t", 1, None, "user", "hi", None), ("t", 2, 1, "assistant", hostile, 0.9), ("t", 3, 1, "assistant", "no", 0.1),
            ("t", 4, 2, None, None, 0.5), ("circle", 1, 2, "user", "a", 1.0), ("circle", 2, 1, "user", "b", 1.0)]
    trees = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    best = conversations.format_reply_trees(trees).select(
        "rank", "leaf", conversations.read_turns(F.col("formatted")).alias("turns"),
        conversations.loss_text(F.col("formatted"), F.col("loss")).alias("learned")).orderBy("rank").collect()
    assert [(r.leaf, r.learned) for r in best] == [(4, hostile), (3, "no")]
    assert [tuple(t) for t in best[0].turns] == [("user", "hi"), ("assistant", hostile), ("", "")]


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(5)
    langs = {"xx": "abcde", "yy": "fghij"}
    rows = []
    for i in range(400):
        lang = rng.choice(list(langs))
        toxic, good = rng.random() < 0.3, rng.random() < 0.7
        words = [w for _ in range(6) for w in sentence(rng, 9, langs[lang]).split()]
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["badword", "nastyone"])
        rows.append((i, " ".join(words if good else [w + "$$$" for w in words]), lang, int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    learn = table.filter("doc_id < 300")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "42 !")], "doc_id long, text string")
    given = table.select("doc_id", "text").union(odd)
    truth = {r[0]: r for r in rows}

    found = {r.doc_id: r for r in language.identify_languages(given, learn).collect()}
    assert all(found[i].lang_pred == truth[i][2] for i in range(300, 400))
    assert {found[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    for score, column, at in ((quality.quality_scores, "quality", 3), (toxicity.toxicity_scores, "toxic", 4)):
        found = {r.doc_id: r.score for r in score(given, learn.select("doc_id", column)).collect()}
        assert np.mean([(found[i] >= 0.5) == truth[i][at] for i in range(300, 400)]) >= 0.95
        assert len(found) == 403 and all(0 <= s <= 1 for s in found.values())


def test_a_language_with_one_short_text(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 40), "xx") for i in range(200)] + [(200, "quirky jumps vow", "zz")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table, table).collect()}
    assert found[200] == "zz" and all(found[i] == "xx" for i in range(200))


def test_mixture_meets_its_targets(spark):
    rows = [(i, "big" if i % 10 else "small", ["en", "de", None][i % 3], 5 + i % 7) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    sample = mixing.sample_mixture(table, ["source", "lang"], "n", exponent=0.5, budget=0.2)
    big, all_ = sample.agg(F.sum(F.when(F.col("source") == "big", F.col("n"))), F.sum("n")).first()
    assert abs(big / all_ - 0.75) < 0.03
    assert abs(all_ / sum(r[3] for r in rows) - 0.2) < 0.02
    assert mixing.sample_mixture(table.limit(0), ["source", "lang"], "n").count() == 0


def test_mixture_rebalances_subjects(spark):
    rng = random.Random(8)
    common = sentence(rng, 40).split()
    subjects = [sentence(rng, 60, letters).split() for letters in ("ijkl", "mnop", "qrst")]
    rows = []
    for i in range(3000):
        subject = 0 if i % 10 < 8 else 1 + i % 2
        words = rng.choices(common, k=60) + rng.choices(subjects[subject], k=40)
        rows.append((i, " ".join(words), "s", "en", subject))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, subject int")
    sample = mixing.mix_documents(table).collect()
    assert len({(r.subject, r.topic) for r in sample}) == 3 == len({r.topic for r in sample})
    assert np.mean([r.subject == 0 for r in sample]) < 0.76  # 0.8 of all documents
    given = mixing.mix_documents(table.withColumn("topic", F.col("subject"))).collect()
    assert given and all(r.topic == r.subject for r in given)


def test_topics_come_from_all_documents(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 20) for _ in range(5000)]
    vectors = topics.text_vectors(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    found = topics.language_topics(docs(spark, texts).withColumn("lang", F.lit("en")))["en"]
    assert np.allclose(found.mean, vectors.mean(axis=0), atol=1e-6)
    assert np.allclose(found.scale, vectors.std(axis=0), atol=1e-5)


def test_token_count(spark):
    texts = {"one two": 2, "one\ntwo\tthree  four\n": 4, " ": 0, "": 0, None: 0, "这是 中文": 4, "GPU 用 x": 3, "été\u00a0là": 2}
    got = docs(spark, list(texts)).select("doc_id", mixing.token_count(F.col("text")).alias("n")).orderBy("doc_id")
    assert [r.n for r in got.collect()] == list(texts.values())


def test_licenses(spark):
    name, text = licenses.TEXTS[0]
    texts = ["Copyright (c) 2020 Someone\n\n" + text.upper().replace("SUBLICENSE", "sub-licence"),
             "Prose.\nreleased under the MIT licence", None, "All rights"]
    got = licenses.scan_licenses(docs(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [(r.license, r.notices) for r in got] == [(name, []), (None, ["MIT"]), (None, []), (None, [])]


def test_complete_license_files(spark):
    mit = next(text for name, text in licenses.TEXTS if name == "MIT")
    stored = dict(licenses.stored_texts())
    bsd = stored["BSD-3-Clause"].split("\n\n", 1)[1]
    files = [("MIT", "MIT License\n\nCopyright (c) Some Corporation.\n\n" + mit),
             ("MIT", "The MIT License (MIT)\n\nCopyright Some Authors\n\n" + mit.replace("\n\n", "\0").replace("\n", " ")
              .replace("\0", "\n\n")),
             ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n"
              + bsd.replace("the University", "the copyright holder").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
              .replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
             ("Apache-2.0", stored["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Someone")),
             ("Apache-2.0", stored["Apache-2.0"].split("   APPENDIX")[0]),
             (None, "MIT License\n\n" + mit + "\nNo use on Sundays."), (None, "The license of the public.\nFree and open."),
             (None, "1\n" * 50_000 + "end")]
    files += list(stored.items())
    got = licenses.scan_licenses(docs(spark, [text for _, text in files]), licenses.known_licenses(spark))
    assert [r.license for r in got.orderBy("doc_id").collect()] == [name for name, _ in files]
