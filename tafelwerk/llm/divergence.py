"""How the words of each source differ from those of its language and of other sources.

``bytes.translate`` lowers letters and blanks everything else in one pass, ``bytes.split``
gives the terms, and a counter per document gives their frequencies. Spark sums these
sparse counts. All shares and distances are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Lower-case letters and all bytes above 127 stay, A-Z is lowered, the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Terms that a task holds before it passes their counts on.
HELD_TERMS = 400_000
#: Cells (terms times sources) of a language that are compared in one task.
BLOCK_CELLS = 1 << 20
#: Sources, about, whose distances to all others are found in one task.
STRIPE_SOURCES = 1000
#: Documents of a language that must hold a term, and terms listed per source.
MIN_DOCUMENTS, TOP_TERMS = 10, 10


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial sums ``n`` (occurrences) and ``documents`` of every ``lang``, ``source`` and
    ``term`` in documents with the columns lang, source and text (as bytes)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = Counter(text.translate(TERM_BYTES).split())
                seen = documents[lang, source]
                held -= len(seen)
                seen.update(terms.keys())
                n[lang, source].update(terms)
                held += len(seen)
                if held > HELD_TERMS:
                    yield from passed_on(n, documents)
                    n, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from passed_on(n, documents)

    def passed_on(n: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in n.items():
            terms = pa.array(counts.keys(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), terms,
                 pa.array(counts.values(), pa.int64()),
                 pa.array([documents[lang, source][term] for term in counts], pa.int64())],
                ["lang", "source", "term", "n", "documents"])

    return docs.mapInArrow(count, "lang string, source string, term binary, n long, documents long")


def share(n: str, total: str) -> Column:
    """Smoothed share of ``n`` in ``total`` in billionths, at least 1. Two are added to the
    count of each of the ``kept_terms`` terms."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) "
                  f"div nullif(cast({total} + 2 * kept_terms as decimal(20, 0)), 0)")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def compare_sources(key: tuple, sources: pa.Table, cells: pa.Table) -> pa.Table:
    """Distances from the sources of one stripe to all sources of their language, summed
    over one block of terms."""
    names = sources["source"].combine_chunks()
    row = pc.index_in(cells["source"], names).to_numpy()
    column = pc.rank(cells["term"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
    shares = np.repeat(sources["absent"].fill_null(0).to_numpy()[:, None], column.max(initial=-1) + 1, axis=1)
    shares[row, column] = cells["p"].to_numpy()
    own = np.nonzero(sources["own_stripe"].to_numpy() == key[2].as_py())[0]
    value = np.array([((shares[i] - shares) ** 2 // (shares[i] + shares)).sum(axis=1) for i in own], np.int64)
    left, right = np.nonzero(own[:, None] != np.arange(len(names)))
    return pa.table({"lang": pa.repeat(key[0], len(left)), "source": names.take(pa.array(own[left])),
                     "item": names.take(pa.array(right)), "value": value[left, right]})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the term shares of sources, and the terms typical of each source.

    Terms are runs of letters, where every character above ASCII counts as a letter and
    only A-Z is lowered. Each language keeps the terms in at least ``min_documents`` of its
    documents. A term's share p is 1 + floor(10^9 (n + 2) / (N + 2 V)), for n of N
    occurrences of V kept terms; the distance of two shares is floor((p - q)^2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    has a row for each other source of the language, with the distance summed over all kept
    terms. Part ``term`` has the ``top_terms`` terms that are more frequent in the source
    than in its language, by distance. Equal values are ranked by item. Null texts,
    languages and sources count as empty strings; repeated rows count as documents of their
    own. Sources without terms take part. Other columns are ignored.
    """
    given = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    slim = docs.select(given(lang_col).alias("lang"), given(source_col).alias("source"),
                       given(text_col).cast("binary").alias("text"))
    of_term = Window.partitionBy("lang", "term")
    kept = (term_counts(slim).repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .withColumn("documents", F.sum("documents").over(of_term))
            .filter(F.col("documents") >= min_documents)
            .withColumn("lang_n", F.sum("n").over(of_term))
            .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1))
    kept = materialize(kept.select("lang", "source", F.col("term").cast("string").alias("term"),
                                   "n", "lang_n", "first"))

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("kept_terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (slim.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["total", "lang_total", "kept_terms"]))
    n_sources = F.count(F.lit(1)).over(Window.partitionBy("lang"))
    part = lambda name, parts: F.pmod(F.xxhash64(name), parts).cast("int")
    sources = materialize(
        sources.withColumn("absent", share("0", "total"))
        .withColumn("blocks", F.greatest(F.ceil(F.col("kept_terms") * n_sources / BLOCK_CELLS), F.lit(1)))
        .withColumn("stripes", F.ceil(n_sources / STRIPE_SOURCES)))

    cells = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"),
        part("term", "blocks").alias("block"), "stripes")
    number = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts).cast("int") - 1))
    met = ["lang", "block", "stripe"]
    own_stripe = part("source", "stripes").alias("own_stripe")
    everywhere = sources.select("lang", "source", "absent", own_stripe, "stripes", number("blocks").alias("block"))
    everywhere = everywhere.withColumn("stripe", number("stripes")).drop("stripes")
    pairs = (everywhere.groupBy(met).cogroup(cells.withColumn("stripe", number("stripes")).drop("stripes").groupBy(met))
             .applyInArrow(compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    typical = cells.filter("p > q").select("lang", "source", F.col("term").alias("item"),
                                           distance("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return (pairs.withColumn("rank", rank).select(*columns("pair"))
            .unionByName(typical.withColumn("rank", rank).filter(F.col("rank") <= top_terms).select(*columns("term"))))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
