"""Benchmark words in documents against a plain loop. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tafelwerk.llm import decontamination

SIZE = 10


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    """Number of words, words inside benchmark windows, and the digest of the items with one."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(SIZE, len(theirs))
        windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(own) - size + 1 if size else 0):
            if tuple(own[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found |= {str(item)} if item is not None else set()
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def tables(spark):
    rng = random.Random(11)
    phrase = lambda n: " ".join(rng.choice("ab aa Ab é ß 7 x-y".split()) for _ in range(n))
    items = [(k, phrase(rng.choice([4, 9, 10, 14]))) for k in range(30)] + [(None, phrase(12)), (40, None), (41, "?!")]
    texts = [phrase(rng.randrange(5)) + " " + (rng.choice(items)[1] or "") + " " + phrase(rng.randrange(30))
             for _ in range(60)] + [None, "", "clean words alone"]
    docs = [(k if k % 4 else None, text, "mine") for k, text in enumerate(texts)]
    return (docs, items, spark.createDataFrame(docs, "doc_id long, text string, doc_id_ string"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_contamination_equals_a_loop_with_missing_ids(spark):
    docs, items, doc_table, item_table = tables(spark)
    got = decontamination.contamination(doc_table, item_table).collect()
    once = {(i, text if i is None else None): text for i, text, _ in docs}
    want = [(i, *expected(text, items)) for (i, _), text in once.items()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256)) for r in got)
    assert all(r.contaminated == (r.n_hit > 0) for r in got)


def test_only_clean_documents_stay(spark):
    docs, items, doc_table, item_table = tables(spark)
    kept = decontamination.drop_contaminated(doc_table, item_table)
    assert kept.columns == doc_table.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        str(row) for row in docs if not expected(row[1], items)[1])


def test_empty_tables(spark):
    _, _, doc_table, item_table = tables(spark)
    assert decontamination.contamination(doc_table.limit(0), item_table).count() == 0
    assert decontamination.drop_contaminated(doc_table, item_table.limit(0)).count() == doc_table.count()
