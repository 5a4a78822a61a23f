"""Text column functions: tokens and sentences.

Dictionaries (stop words, abbreviations, emoji, sentiment scores) are tables;
jobs join words to them and leave the join strategy to Spark, so a dictionary
may grow without bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER_RUN = r"\p{L}+"
WORD_RUN = r"[\p{L}\p{Nd}]+"


def letter_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTER_RUN), 0), lambda t: F.lower(t))


def word_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, case kept."""
    return F.regexp_extract_all(text, F.lit(WORD_RUN), 0)


def blank_split(text: Column) -> Column:
    """Words separated by runs of white space (leading/trailing ignored)."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def sentence_count(text: Column) -> Column:
    """Pieces after splitting behind each run of `.`, `!` or `?` that is
    followed by white space or the end, counting pieces with a token."""
    pieces = F.split(text, r"(?<=[.!?])(?=\s|$)")
    return F.size(F.filter(pieces, lambda p: p.rlike(WORD_RUN))).cast("int")
