"""Collocations against a brute-force count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tafelwerk.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, word int, rank int"


def expected(rows, min_count, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in often.items():
            if any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items() if len(q) > len(p)):
                continue
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_bytes, range_bytes", [(4 << 20, 24 << 20), (300, 2000)])
def test_collocations_equal_brute_force(spark, monkeypatch, shard_bytes, range_bytes):
    for name, value in {"SHARD_BYTES": shard_bytes, "HELD_BYTES": 2 * shard_bytes, "RANGE_BYTES": range_bytes,
                        "COMPOSED_PHRASES": range_bytes // 20}.items():
        monkeypatch.setattr(c, name, value)
    rng = random.Random(6)
    words = ["New", "york", "été", "ÉTÉ", "in", "the", "a\x00b", "\x1f", "city", "of", " x", "x-y", "..", "z,",
             "q\n", "\t", " "]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), ("the city " * 400, "en"), ("one two three", "fr")] + [("so it goes", "es")] * 12
    docs = spark.createDataFrame([(i, *row, 1, "p", 2, 3) for i, row in enumerate(rows)], SCHEMA)
    got = c.collocations(docs.repartition(4), min_count=6, top=25).collect()
    assert sorted(map(tuple, got)) == expected(rows, 6, 25)


def test_collocations_of_an_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transducers_unite_and_compose():
    rng = np.random.default_rng(1)
    tables = [Counter(tuple(rng.integers(0, 5, rng.integers(1, 4)).tolist()) for _ in range(200)) for _ in range(3)]

    def built(counts):
        rows = sorted(p + (-1,) * (3 - len(p)) for p in counts)
        return c.sorted_arcs(np.array(rows), np.array([counts[tuple(w for w in r if w >= 0)] for r in rows]))

    both = c.Transducer.from_depths(*map(np.concatenate, zip(*map(built, tables)))).united()
    total = sum(tables, Counter())
    asked = c.Transducer.from_depths(*built({p: 1 for p in [(4, 4, 4), (1,), (0, 1), (7,), (7, 1), (2, 3, 9)]}))
    names = [str(i).encode() for i in range(10)]
    read = [tuple(map(int, p.split())) for p in asked.read(np.arange(len(asked.up)), names)]
    assert both.compose(asked).tolist() == [total[p] for p in read]
