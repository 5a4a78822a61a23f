"""Source divergence against a brute-force count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tafelwerk.llm.divergence import share, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, rank int, total long"


def expected(rows, min_documents, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = [(lang or "", source or "",
             re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))) for text, lang, source in rows]
    found = set()
    for lang in {d[0] for d in docs}:
        spread, groups = Counter(), {}
        for own, source, terms in docs:
            if own == lang:
                spread.update(set(terms))
                groups.setdefault(source, Counter()).update(terms)
        kept = sorted(t for t, n in spread.items() if n >= min_documents)

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        every = shares(sum(groups.values(), Counter()))
        own = {source: shares(counts) for source, counts in groups.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source, counts in groups.items():
            parts = {"pair": [(-sum(far(own[source][t], own[o][t]) for t in kept), o.encode()) for o in groups if o != source],
                     "term": [(-far(own[source][t], every[t]), t.encode()) for t in kept
                              if counts[t] and own[source][t] > every[t]]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items), 1):
                    if part == "pair" or rank <= top:
                        found.add((lang, source, part, item.decode(), -value, rank))
    return found


def test_divergence_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Haus", "haus", "été", "naïve2b", "x", "Ünder", "ünder", "das", "über-all", "日本", "z\x00y", "end."]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["de", "en"]), rng.choice("abc"))
            for _ in range(120)]
    rows += [(None, "de", "d"), ("", None, None), ("haus " * 5000, "en", "a"), ("haus", None, "b"), ("rare", "fr", "a")] * 2
    docs = spark.createDataFrame([(i, *row, 1, "t", 1, 1) for i, row in enumerate(rows)], SCHEMA)
    for held, cells, stripe in [(400_000, 1 << 20, 1000), (5, 16, 2)]:
        monkeypatch.setattr("tafelwerk.llm.divergence.HELD_TERMS", held)
        monkeypatch.setattr("tafelwerk.llm.divergence.BLOCK_CELLS", cells)
        monkeypatch.setattr("tafelwerk.llm.divergence.STRIPE_SOURCES", stripe)
        got = source_divergence(docs.repartition(5), min_documents=4, top_terms=3).collect()
        assert {tuple(r) for r in got} == expected(rows, 4, 3) and len(got) == len(expected(rows, 4, 3))


def test_divergence_of_large_counts(spark):
    """Shares stay exact where a billion times a count passes 64 bits."""
    n, total = 10**12 + 7, 3 * 10**12 + 1
    got = spark.range(1).select(F.lit(n).alias("n"), F.lit(total).alias("total"), F.lit(5).alias("kept_terms")).select(
        share("n", "total").alias("p")).first()
    assert got.p == 1 + 10**9 * (n + 2) // (total + 10)


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
