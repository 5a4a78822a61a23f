"""Licence scan by canonical digests.

Texts are brought into one canonical form (case, punctuation, white space, copyright
lines, list numbers, equivalent spellings), and their digests are joined with those of known
licences. A whole document is looked up without its heading, and each of its lines, which may
be a licence notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tafelwerk.llm.frames import broadcast_if_small
from tafelwerk.llm.license_texts import NOTICES, TEXTS, stored_texts
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

#: Spellings that licence comparisons treat as equal.
EQUIVALENTS = [("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
               ("acknowledgement", "acknowledgment"), ("copyright holder", "copyright owner"), ("https:", "http:"),
               ("©", "(c)")]
#: A line that only states who holds the copyright: with "(c)", a year or the place for one.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n(]*(?:copyright[ \t:]*\(c\)[^\n]*"
                  r"|(?:copyright\b|\(c\))[^\n]*(?:\d{4}|yyyy|[<\[{]year)[^\n]*)$")
#: The number or letter of a list item.
ITEM_NUMBER = r"(?m)^[ \t(]*(?:\d{1,2}|[a-z])[.)](?=\s)"
#: Words that make up the names, versions and dates of licences.
TITLE_WORD = ("(?:the|mit|expat|isc|bsd|apache|gnu|general|lesser|library|affero|free|documentation|public|mozilla|"
              "eclipse|boost|blue|oak|model|sil|open|font|creative|commons|attribution|sharealike|noncommercial|"
              "noderivatives|universal|international|legal|code|cc0|zlib|unicode|artistic|common|development|and|"
              "distribution|cddl|software|new|simplified|revised|modified|clause|zero|no|license|version|"
              "january|february|march|april|may|june|july|august|september|october|november|december|"
              "v?[0-9]+(?:st|nd|rd|th)?)")
#: Canonical lines above a licence text: its title, copyright holders and their address.
HEADING = (rf"\A(?:(?:{TITLE_WORD}(?: {TITLE_WORD})*+|all rights reserved|copyright [^\n]*"
           r"|(?:51 franklin|59 temple|675 mass) [^\n]*|http (?:www )?(?:fsf|gnu) org)\n)++")
#: Places in a canonical text where authors put their own names.
HOLDERS = (r"(neither the name of|is provided by|is provided as is and|in no event shall) .{1,120}? "
           r"(nor the names of|as is|disclaims all|be liable for)")
#: The end of the terms, and advice on how to apply them, which differs between copies.
ADVICE = r" end of terms and conditions(?: (?:appendix )?how to apply .{0,3000})?$"
SIGNS = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F ‐-‟]+"


def canonical_lines(text: Column) -> Column:
    """Lines of a text in canonical form, without empty ones; none for a null text."""
    text = F.lower(F.coalesce(text, F.lit("")))
    for spelling, usual in EQUIVALENTS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    for pattern, usual in ((COPYRIGHT_LINE, ""), (ITEM_NUMBER, ""), (SIGNS, " ")):
        text = F.regexp_replace(text, pattern, usual)
    return F.array_remove(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), "")


def canonical_text(lines: Column) -> Column:
    """All lines between the heading and any advice on use as one text, so that line breaks and
    holders do not matter."""
    text = F.translate(F.regexp_replace(F.array_join(lines, "\n"), HEADING, ""), "\n", " ")
    return F.regexp_replace(F.regexp_replace(text, HOLDERS, "$1 $2"), ADVICE, "")


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``license`` of licence texts and notices, by default the built-in ones."""
    texts = texts if texts is not None else TEXTS + stored_texts() + NOTICES
    digest = F.sha2(canonical_text(canonical_lines(F.col("text"))), 256)
    return (spark.createDataFrame(texts, "license string, text string").select("license", digest.alias("digest"))
            .groupBy("digest").agg(F.min("license").alias("license")))


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every document: ``license`` if the whole text is a known licence text, and
    ``notices``, the sorted licences that single lines name.

    Null and empty texts have no licence. Rows that repeat an id share the licences found
    in any of them. Other columns are ignored.
    """
    known = broadcast_if_small(materialize(known.select("digest", F.col("license").alias("found"))), 200)
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    whole = F.sha2(canonical_text(F.col("lines")), 256)
    units = lines.select("id", F.posexplode(F.concat(
        F.array(whole), F.transform("lines", lambda line: F.sha2(line, 256)))).alias("at", "digest"))
    found = units.join(known, "digest").groupBy("id").agg(
        F.min(F.when(F.col("at") == 0, F.col("found"))).alias("license"),
        F.array_sort(F.collect_set(F.when(F.col("at") > 0, F.col("found")))).alias("notices"))
    return docs.select(F.col(id_col).alias("id")).join(found, "id", "left").select(
        F.col("id").alias(id_col), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_licenses(spark))
