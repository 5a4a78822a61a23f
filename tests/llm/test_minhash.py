"""Similar documents against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tafelwerk.llm import minhash

SCHEMA = "doc_id long, text string, n int, node string, band int, component int"


def expected(texts, percent=85):
    sets = []
    for text in texts:
        words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        words = [w for w in words.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("group_shingles", [1 << 21, 3000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, group_shingles):
    monkeypatch.setattr(minhash, "GROUP_SHINGLES", group_shingles)
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE\t", "one two", "É a b", "é a b", "a b c d", "a b c d"]
    for size, copies in [(150, 60), (60, 10), (400, 12), (12, 8)]:
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(1 + size // 18)) for _ in range(copies)]
    chain = [f"c{i}" for i in range(140)]
    texts += [" ".join(chain[i:i + 100]) for i in range(0, 40, 5)]
    texts += [texts[12]] * 5 + [texts[13].upper()] + ["x " * 3000]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in enumerate(texts)], SCHEMA)
    got = minhash.similar_documents(docs.repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(texts)
    assert len(got) == len(texts)


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "z"), (4, None), (None, None)]
    docs = spark.createDataFrame([(*row, 1, "x", 2, 3) for row in rows], SCHEMA)
    got = sorted(map(tuple, minhash.similar_documents(docs).collect()), key=str)
    assert got == sorted([(None, 1, 3, False), (3, 1, 3, True), (3, 1, 3, True), (None, 1, None, True),
                          (4, 0, 4, True), (None, 0, None, True)], key=str)
    assert minhash.similar_documents(docs.limit(0)).collect() == []


def test_rejected_by_estimate():
    """The cutoff lies below the expected matches at the threshold and above those of unrelated texts."""
    assert 192 * 0.25 < minhash.least_matches(85) < 192 * (0.25 + 0.75 * 0.85)
