"""Exact deduplication of long texts through content-defined chunk recipes.

Every text is cut into chunks at places that its own characters decide, so equal
texts have equal chunks. A chunk is known by a 64-bit identifier. Identifiers are
verified against a SHA-256 digest of the chunk, and chunks that share one although
they differ are told apart. A document is then its ordered list of identifiers (its
recipe), and equal recipes mean equal texts: only these short lists are shuffled,
never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.llm.frames import without_rows
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Blank, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: A chunk ends after a punctuation mark and a character of this class. The cut
#: depends on these two characters only, wherever they stand.
CHUNK_END = r"([.,;:!?][0-2A-Ca-c\u00C0-\u00CF\u4E00-\u5FFF])"


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  identifier_bits: int = 64) -> DataFrame:
    """One row per document: ``id``, ``n_chars`` (code points of the original text),
    ``text_sha256`` (of the text without white space) and ``chunks``, the ordered
    array of (identifier, digest). An empty text has no chunks."""
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bare = named.select("id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        without_spaces(F.col("text")).alias("bare"))
    # White space is gone from the text, so a newline can mark the cuts.
    pieces = F.filter(F.split(F.regexp_replace("bare", CHUNK_END, "$1\n"), "\n"), lambda c: c != "")
    return bare.select(
        "id", "n_chars", F.sha2("bare", 256).alias("text_sha256"),
        F.transform(pieces, lambda c: F.struct(
            F.shiftrightunsigned(F.xxhash64(c), 64 - identifier_bits).alias("identifier"),
            F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"))


def tell_clashes_apart(recipes: DataFrame) -> DataFrame:
    """Per document with a chunk whose identifier another, different chunk has too:
    ``id`` and ``exceptions``, the positions and ranks of those chunks. Practically
    always empty with 64-bit identifiers."""
    used = recipes.select("id", F.posexplode("chunks").alias("pos", "chunk")).select("id", "pos", "chunk.*")
    known = used.select("identifier", "digest").distinct()
    clashing = known.groupBy("identifier").count().filter("count > 1").select("identifier")
    ranked = known.join(clashing, "identifier").withColumn(
        "rank", F.row_number().over(Window.partitionBy("identifier").orderBy("digest")))
    ranked = materialize(ranked)
    return (used.join(ranked, ["identifier", "digest"])
            .groupBy("id").agg(F.array_sort(F.collect_set(F.struct("pos", "rank"))).alias("exceptions")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     identifier_bits: int = 64) -> DataFrame:
    """Group texts that are equal but for white space.

    Returns one row per input row: the id, ``keep_id`` (of the group's row with the
    most code points, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. Null texts count as empty, and all empty texts form one group.
    Rows that repeat an id share its decision; a row with a null id is kept only if
    its whole group has none. Other columns are ignored.
    """
    recipes = materialize(chunk_recipes(docs, id_col, text_col, identifier_bits))
    exceptions = tell_clashes_apart(recipes)
    slim = recipes.select("id", "n_chars", "text_sha256",
                          F.col("chunks.identifier").alias("recipe"))
    keyed = slim.join(exceptions, "id", "left").withColumn(
        "exceptions", F.coalesce("exceptions", F.expr("cast(array() as array<struct<pos:int,rank:int>>)")))
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id"))
    groups = (keyed.groupBy("recipe", "exceptions")
              .agg(best.getField("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return keyed.join(groups, ["recipe", "exceptions"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    found = exact_duplicates(docs, id_col, text_col)
    return without_rows(docs, materialize(found.filter(~F.col("kept")).select(id_col)), id_col)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
