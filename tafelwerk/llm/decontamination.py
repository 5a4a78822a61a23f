"""Benchmark decontamination by winnowed word-gram fingerprints.

Both sides hash their word grams and keep the smallest hash of every window, so a
shared window always leaves a shared fingerprint. Only windows whose fingerprint a
benchmark text has too are extended: their words are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.frames import broadcast_if_small, without_rows
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of a window, and of the grams whose smallest hash stands for it.
WINDOW_WORDS, GRAM_WORDS = 10, 6


def words(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def exact_words(text: Column) -> Column:
    """Words with A-Z, and no other letter, in lower case."""
    return words(F.translate(text, CAPITALS, CAPITALS.lower()))


def winnowed(texts: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_words``, ``size``, ``start`` and ``fingerprint`` of every window of
    ``size`` words. A text without such a window has one row without a start.

    Words are hashed in Unicode lower case. That may give more fingerprints in common than
    there are equal windows, never fewer, and is much faster than replacing letters."""
    hashed = texts.select("id", F.transform(words(F.lower("text")), lambda w: F.xxhash64(w)).alias("hash"))
    n = F.size("hash")
    shifted = [F.slice("hash", k + 1, F.greatest(n - size + 1, F.lit(0))).alias(f"h{k}") for k in range(size)]
    windows = hashed.select("id", n.cast("long").alias("n_words"),
                            F.posexplode_outer(F.arrays_zip(*shifted)).alias("start", "window"))
    gram = min(size, GRAM_WORDS)
    hashes = [F.xxhash64(*(F.col("window").getField(f"h{k}") for k in range(at, at + gram)))
              for at in range(size - gram + 1)]
    return windows.select("id", "n_words", F.lit(size).alias("size"), "start",
                          F.when(F.col("start").isNotNull(), F.least(*hashes) if len(hashes) > 1 else hashes[0])
                          .alias("fingerprint"))


def candidate_windows(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Per document ``id``, ``n_words`` and the ``starts`` of windows of ``size`` words that
    share a fingerprint with ``items``."""
    known = materialize(winnowed(items, size).select("fingerprint").dropna().distinct())
    known = broadcast_if_small(known.withColumn("shared", F.lit(True)), 24)
    found = winnowed(docs, size).join(known, "fingerprint", "left")
    return (found.filter(F.col("shared") | F.col("start").isNull() | (F.col("start") == 0))
            .groupBy("id").agg(F.max("n_words").alias("n_words"),
                               F.collect_set(F.when(F.col("shared"), F.struct("start", "size"))).alias("starts")))


def document_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart: the id, or the text where the id is null. Never null itself."""
    return F.struct(F.col(id_col).alias("id"),
                    F.when(F.col(id_col).isNull(), F.sha2(F.col(text_col).cast("binary"), 256)).alias("digest"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Words of documents that also stand in benchmark texts.

    A window is ``window_words`` consecutive words of a benchmark text, or all words of a
    shorter one. Returns for every document the id, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window), ``n_items`` (benchmark texts with an occurring window),
    ``items_sha256`` (digest of their ids, sorted as strings and joined by commas) and
    ``contaminated``. Null texts have no words. Rows that repeat an id count as one
    document, and so do rows without an id that repeat a text; benchmark rows with a null
    id mark words but are not listed. Other columns are ignored.
    """
    texts = docs.select(document_key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    found = shared_words(texts, benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")),
                         window_words)
    return found.select(F.col("id.id").alias(id_col), *found.columns[1:])


def shared_words(texts: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """:func:`contamination` of ``texts`` with columns ``id``, never null, and ``text`` by a
    ``benchmark`` with columns ``item`` and ``text``."""
    items = benchmark.select(F.col("item").cast("string"), exact_words(F.col("text")).alias("words"))
    items = materialize(items.withColumn("n", F.size("words")).filter("n > 0")
                        .withColumn("size", F.least("n", F.lit(window_words)))
                        .withColumn("text", F.array_join("words", " ")))
    # At most window_words values: the sizes of the windows.
    short = [r["size"] for r in items.select("size").distinct().collect() if r["size"] < window_words]
    of_size = lambda size: items.filter(F.col("size") == size).select(F.col("item").alias("id"), "text")
    found = candidate_windows(texts, of_size(window_words), window_words)
    for size in short:
        more = candidate_windows(texts, of_size(size), size).select("id", F.col("starts").alias("more"))
        found = found.join(more, "id").select("id", "n_words", F.array_union("starts", "more").alias("starts"))
    found = materialize(found)

    windows = items.select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("n") - F.col("size") + 1),
        lambda at: F.array_join(F.slice("words", at, F.col("size")), " "))).alias("window")).distinct()
    windows = broadcast_if_small(materialize(windows), 300)
    near = materialize(found.filter(F.size("starts") > 0).select("id", "starts"))
    hits = (texts.join(broadcast_if_small(near, 200), "id")
            .select("id", exact_words(F.col("text")).alias("words"), "starts")
            .select("id", F.explode(F.transform("starts", lambda p: F.struct(
                p.start.alias("start"), p.size.alias("size"),
                F.array_join(F.slice("words", p.start + 1, p.size), " ").alias("window")))).alias("hit"))
            .select("id", "hit.*").join(windows, "window")
            .groupBy("id").agg(F.collect_set(F.struct("start", "size")).alias("places"),
                               F.array_sort(F.collect_set("item")).alias("items")))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p.start, p.start + p.size - 1)))
    hits = hits.select("id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")
    n_hit, listed = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return found.join(hits, "id", "left").select(
        "id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that share a window of words with a benchmark text. Documents
    without an id are judged by their own text."""
    key = max(docs.columns, key=len) + "_"    # no column of the caller has this name
    keyed = docs.withColumn(key, document_key("doc_id", "text"))
    found = shared_words(keyed.select(F.col(key).alias("id"), "text"),
                         benchmark.select(F.col("item_id").alias("item"), "text")).filter("contaminated")
    return without_rows(keyed, materialize(found.select(F.col("id").alias(key))), key).drop(key)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
