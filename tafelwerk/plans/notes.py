"""Jobs over customer contact notes: histories, channels and text.

Notes are free German or English text with abbreviations, misspellings,
e-mail addresses, phone numbers, hashtags, mentions, URLs and emoji. Repeated
deliveries of a note share its ``note_id``; text jobs count each note once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.functions.text import blank_split, letter_tokens, sentence_count, word_tokens
from tafelwerk.operators.records import attach
from tafelwerk.sources.tables import read_table


def notes_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per note_id (rows sharing a note_id are copies)."""
    return read_table(spark, data_dir, "contact_notes").dropDuplicates(["note_id"])


def lexicon(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon").where(F.col("kind") == kind)


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number of contacts, first and last contact time and the
    ordered history of (time, channel, note)."""
    n = notes_once(spark, data_dir)
    g = n.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_contacts"), F.min("noted_at").alias("first_contact"),
        F.max("noted_at").alias("last_contact"),
        F.sort_array(F.collect_list(F.struct("noted_at", "note_id", "channel", "note")))
        .alias("_h"))
    history = F.transform("_h", lambda e: F.struct(e["noted_at"].alias("noted_at"),
                                                   e["channel"].alias("channel"),
                                                   e["note"].alias("note")))
    return g.select("customer_id", "n_contacts", "first_contact", "last_contact",
                    history.alias("history"))


def customers_in_k_channels(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Customers reached through at least two channels, with the channel set."""
    pairs = read_table(spark, data_dir, "contact_notes").select("customer_id", "channel").distinct()
    g = pairs.groupBy("customer_id").agg(F.array_sort(F.collect_list("channel")).alias("channels"))
    return g.select("customer_id", F.size("channels").cast("int").alias("n_channels"),
                    "channels").where(F.col("n_channels") >= k)


def channel_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers reached by phone and by e-mail: both, phone only or e-mail
    only (intersection and both differences in one grouped pass)."""
    n = read_table(spark, data_dir, "contact_notes").where(
        F.col("channel").isin("phone", "email"))
    g = n.groupBy("customer_id").agg(
        F.max(F.col("channel") == "phone").alias("p"), F.max(F.col("channel") == "email").alias("e"))
    rel = (F.when(F.col("p") & F.col("e"), "both").when(F.col("p"), "phone_only")
           .otherwise("email_only"))
    return g.select("customer_id", rel.alias("relation"))


def response_by_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign response rate by number of distinct contacts (buckets 0, 1,
    2-3, 4-9, 10+)."""
    contacts = (read_table(spark, data_dir, "contact_notes").select("customer_id", "note_id")
                .distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("contacts")))
    cust = read_table(spark, data_dir, "customer_accounts").where(
        F.col("responded").isNotNull()).select("customer_id", "responded")
    x = cust.join(contacts, "customer_id", "left").withColumn(
        "contacts", F.coalesce("contacts", F.lit(0)))
    c = F.col("contacts")
    bucket = (F.when(c == 0, "0").when(c == 1, "1").when(c <= 3, "2-3").when(c <= 9, "4-9")
              .otherwise("10+"))
    g = x.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("responded") == 1).alias("responders"))
    return g.select("bucket", "n", "responders", (F.col("responders") / F.col("n")).alias("rate"))


# Entity patterns, in the order they are taken out of a note.
URL = r"https?://\S+"
# The lookbehind starts an e-mail match only where a run of local-part
# characters starts: the same matches, without retrying inside every word.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
MENTION = r"(?<!\S)@[A-Za-z0-9_]+"
HASHTAG = r"#[\p{L}0-9_]+"
PHONE = r"\+?[0-9][0-9 /-]{6,}[0-9]"


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of URLs, e-mail addresses, mentions, hashtags and phone numbers;
    each kind is removed from the text before the next is sought."""
    n = notes_once(spark, data_dir).where(F.col("note").isNotNull()).select(
        "note_id", F.col("note").alias("t0"))
    # One projection per removal step, so each pattern runs once per note.
    n = n.withColumn("t1", F.regexp_replace("t0", URL, ""))
    n = n.withColumn("t2", F.regexp_replace("t1", EMAIL, ""))
    n = n.withColumn("t3", F.regexp_replace("t2", MENTION, ""))
    n = n.withColumn("t4", F.regexp_replace("t3", HASHTAG, ""))
    found = F.array(
        F.struct(F.lit("url").alias("kind"), F.transform(
            F.regexp_extract_all("t0", F.lit(URL), 0),
            lambda u: F.regexp_replace(u, r"[.,;:!?)]+$", "")).alias("items")),
        F.struct(F.lit("email").alias("kind"), F.transform(
            F.regexp_extract_all("t1", F.lit(EMAIL), 0), lambda u: F.lower(u)).alias("items")),
        F.struct(F.lit("mention").alias("kind"), F.transform(
            F.regexp_extract_all("t2", F.lit(MENTION), 0), lambda u: F.lower(u)).alias("items")),
        F.struct(F.lit("hashtag").alias("kind"), F.transform(
            F.regexp_extract_all("t3", F.lit(HASHTAG), 0), lambda u: F.lower(u)).alias("items")),
        F.struct(F.lit("phone").alias("kind"), F.transform(
            F.regexp_extract_all("t4", F.lit(PHONE), 0),
            lambda u: F.regexp_replace(u, r"[^+0-9]", "")).alias("items")))
    ents = n.select("note_id", F.inline(found)).select(
        "note_id", "kind", F.explode("items").alias("entity"))
    per_note = ents.groupBy("kind", "entity", "note_id").agg(F.count(F.lit(1)).alias("c"))
    return per_note.groupBy("kind", "entity").agg(F.sum("c").alias("n"),
                                                  F.count(F.lit(1)).alias("n_notes"))


def tokenize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens (letters and digits) in order, with token and sentence counts."""
    n = notes_once(spark, data_dir)
    toks = word_tokens(F.col("note"))
    return n.select("note_id", F.when(F.col("note").isNotNull(), F.size(toks)).cast("int")
                    .alias("n_tokens"),
                    F.when(F.col("note").isNotNull(), sentence_count(F.col("note")))
                    .alias("n_sentences"),
                    F.when(F.col("note").isNotNull(), toks).alias("tokens"))


def _joined(words: Column) -> Column:
    """Words given as (position, word) rows of a group, joined in order."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(words)), lambda e: e["word"]), " ")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes without German and English stop words (exact, case-sensitive),
    keeping order and repeats.

    Notes are already spread by note_id, so putting their words together again
    after the join moves nothing while Spark broadcasts the stop words."""
    stop = lexicon(spark, data_dir, "stop").select(F.col("word").alias("stop")).distinct()
    words = notes_once(spark, data_dir).select(
        "note_id", F.col("note").isNotNull().alias("has_text"),
        F.posexplode_outer(blank_split(F.col("note"))).alias("pos", "word"))
    kept = F.when(F.col("stop").isNull() & F.col("word").isNotNull(), F.struct("pos", "word"))
    return (words.join(stop, words["word"] == stop["stop"], "left").groupBy("note_id")
            .agg(F.when(F.max("has_text"), _joined(kept)).alias("cleaned")))


TRAILING = ",;:!?"


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviations replaced by their long forms (case-insensitive; trailing
    `,;:!?` kept after the expansion); the whole text is returned. An
    abbreviation listed twice takes its first entry."""
    abbrev = lexicon(spark, data_dir, "abbrev").groupBy(F.lower("word").alias("key")).agg(
        F.min_by("expansion", "entry_id").alias("expansion"))
    core = F.regexp_replace("word", f"[{TRAILING}]+$", "")
    words = notes_once(spark, data_dir).select(
        "note_id", F.col("note").isNotNull().alias("has_text"),
        F.posexplode_outer(blank_split(F.col("note"))).alias("pos", "word")).select(
        "*", F.lower("word").alias("whole"), F.lower(core).alias("core"),
        F.substring("word", F.length(core) + 1, F.length("word")).alias("suffix"))
    x = (words.join(abbrev.select(F.col("key").alias("whole"), F.col("expansion").alias("direct")),
                    "whole", "left")
         .join(abbrev.select(F.col("key").alias("core"), F.col("expansion").alias("stripped")),
               "core", "left"))
    new = F.coalesce("direct", F.concat("stripped", "suffix"))
    word = F.when(F.col("word").isNotNull(),
                  F.struct("pos", F.coalesce(new, F.col("word")).alias("word")))
    return x.groupBy("note_id").agg(
        F.when(F.max("has_text"), _joined(word)).alias("expanded"),
        F.when(F.max("has_text"), F.count(new)).cast("int").alias("n_replaced"))


def replace_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed emoji replaced by their names, longer emoji first.

    The list travels as one row, since Unicode bounds the number of emoji."""
    pairs = (lexicon(spark, data_dir, "emoji").where(F.length("word") > 0)
             .groupBy("word").agg(F.min_by("expansion", "entry_id").alias("name")))
    listed = pairs.agg(F.sort_array(F.collect_list(
        F.struct((-F.length("word")).alias("order"), "word", "name"))).alias("emoji"))
    n = notes_once(spark, data_dir).where(F.col("note").isNotNull())
    present = F.filter("emoji", lambda e: F.contains(F.col("note"), e["word"]))
    x = attach(n.select("note_id", "note"), listed).select("note_id", "note",
                                                           present.alias("emoji"))
    step = lambda acc, e: F.struct(
        F.replace(acc["t"], e["word"], e["name"]).alias("t"),
        (acc["k"] + (F.length(acc["t"]) - F.length(F.replace(acc["t"], e["word"], F.lit(""))))
         / F.length(e["word"])).cast("int").alias("k"))
    done = F.aggregate("emoji", F.struct(F.col("note").alias("t"), F.lit(0).alias("k")), step)
    return x.where(F.size("emoji") > 0).select("note_id", done.alias("_r")).select(
        "note_id", F.col("_r.t").alias("replaced"), F.col("_r.k").alias("n_emoji"))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(token, value): score of every lower-cased sentiment word, the first entry's if it
    is listed twice."""
    return lexicon(spark, data_dir, "sentiment").where(F.col("word").isNotNull()).groupBy(
        F.lower("word").alias("token")).agg(
        F.min_by("score", "entry_id").cast("double").alias("value"))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of sentiment words with their score and count × score.
    Tokens are counted before they meet the lexicon."""
    tokens = notes_once(spark, data_dir).select(
        F.explode(letter_tokens(F.col("note"))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(sentiment_scores(spark, data_dir), "token").select(
        "token", "count", "value", (F.col("count") * F.col("value")).alias("weighted"))


def customer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, sentiment): mean over a customer's non-null notes of the summed scores
    of their sentiment words."""
    tokens = notes_once(spark, data_dir).where(F.col("note").isNotNull()).select(
        "customer_id", F.posexplode_outer(letter_tokens(F.col("note"))).alias("pos", "token"))
    scored = tokens.join(sentiment_scores(spark, data_dir), "token", "left")
    # Every note has exactly one row at its first position.
    notes = F.count_if(F.coalesce("pos", F.lit(0)) == 0)
    return scored.groupBy("customer_id").agg(
        (F.coalesce(F.sum("value"), F.lit(0.0)) / notes).alias("sentiment"))


def note_sentiment_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean note sentiment of responders against non-responders."""
    cust = read_table(spark, data_dir, "customer_accounts").where(
        F.col("responded").isNotNull()).select("customer_id", "responded")
    x = cust.join(customer_sentiment(spark, data_dir), "customer_id")
    return x.groupBy("responded").agg(F.count(F.lit(1)).alias("customers"),
                                      F.avg("sentiment").alias("mean_sentiment"),
                                      F.stddev_samp("sentiment").alias("sd_sentiment"))


def word_frequencies(spark: SparkSession, data_dir: str, top: int = 30,
                     min_length: int = 7) -> DataFrame:
    """The thirty most frequent words longer than six letters."""
    n = notes_once(spark, data_dir)
    words = n.select(F.explode(F.filter(letter_tokens(F.col("note")),
                                        lambda t: F.length(t) >= min_length)).alias("word"))
    g = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    topk = g.orderBy(F.col("n").desc(), "word").limit(top)
    return topk.select(F.row_number().over(Window.orderBy(F.col("n").desc(), "word")).cast("int")
                       .alias("rank"), "word", "n")


def _deletions(word: Column, max_edits: int = 2) -> Column:
    """The word and every string made by deleting up to two characters."""
    n = F.length(word)
    del1 = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.concat(F.substring(word, 1, i - 1), F.substring(word, i + 1, 1 << 20)))
    out = F.array_union(F.array(word), del1)
    if max_edits >= 2:
        del2 = F.flatten(F.transform(del1, lambda v: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))),
            lambda i: F.concat(F.substring(v, 1, i - 1), F.substring(v, i + 1, 1 << 20)))))
        out = F.array_union(out, del2)
    return out


def correct_spelling(spark: SparkSession, data_dir: str, max_distance: int = 2,
                     min_length: int = 4) -> DataFrame:
    """Unknown words (four letters or more) with the nearest known word within
    two edits (ties: more frequent, then alphabetical).

    Candidates come from an equi-join on shared deletion variants: two words
    within two edits always share a string reachable by at most two
    deletions from each, so no word pairs are enumerated. Unknown words
    longer than the longest known word plus two cannot have a candidate.
    """
    lex = read_table(spark, data_dir, "lexicon").where(
        F.col("kind").isin("vocab", "stop", "sentiment"))
    known = lex.groupBy(F.lower("word").alias("kword")).agg(
        F.coalesce(F.max(F.when(F.col("kind") == "vocab", F.col("freq"))), F.lit(0))
        .cast("bigint").alias("freq"))
    n = notes_once(spark, data_dir)
    toks = n.select(F.explode(letter_tokens(F.col("note"))).alias("word")).where(
        F.length("word") >= min_length)
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    unknown = counts.join(known, counts["word"] == known["kword"], "left_anti")
    max_len = known.agg(F.max(F.length("kword")).alias("m")).first()["m"] or 0
    uv = unknown.where(F.length("word") <= max_len + max_distance).select(
        "word", F.explode(_deletions(F.col("word"), max_distance)).alias("variant"))
    kv = known.select("kword", "freq", F.explode(_deletions(F.col("kword"), max_distance))
                      .alias("variant"))
    cand = uv.join(kv, "variant").select("word", "kword", "freq").distinct()
    cand = cand.withColumn("distance", F.levenshtein("word", "kword")).where(
        F.col("distance") <= max_distance)
    best = cand.groupBy("word").agg(F.min_by(
        F.struct("kword", "distance"),
        F.struct(F.col("distance"), -F.col("freq"), F.col("kword"))).alias("b"))
    out = unknown.join(best, "word", "left")
    return out.select("word", "n", F.col("b.kword").alias("correction"),
                      F.col("b.distance").cast("int").alias("distance"))


# Suffix rules for a light stemmer, longest first: a suffix is removed when
# at least three letters remain.
STEM_SUFFIXES = ["ungen", "ingly", "ments", "ation", "heit", "keit", "lich", "isch", "ness",
                 "ment", "ung", "ing", "ern", "ies", "ed", "en", "er", "es", "ly", "e", "s"]


def stem_word(w: Column, min_stem: int = 3) -> Column:
    out = None
    for suf in STEM_SUFFIXES:
        cond = w.endswith(suf) & (F.length(w) - len(suf) >= min_stem)
        cut = F.substring(w, 1, F.length(w) - len(suf))
        out = F.when(cond, cut) if out is None else out.when(cond, cut)
    return out.otherwise(w)


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note rewritten as its sequence of lower-cased stems. A note without
    letters gives an empty text, a null note null."""
    words = F.transform(letter_tokens(F.col("note")), stem_word)
    return notes_once(spark, data_dir).select(
        "note_id", F.array_join(words, " ").alias("stemmed"),
        F.when(F.col("note").isNotNull(), F.size(words)).cast("int").alias("n_words"))


SEED_LENGTH = 3


def _folded(text) -> Column:
    """Lower case without a change of length: a capital dotted I, whose lower case has two
    characters, becomes a character of its own."""
    return F.lower(F.translate(text, "\u0130", "\u0001"))


def locate_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and how often each sentiment word occurs in every note, also inside longer
    words: count and character positions from 1, case ignored.

    The short strings at which a note and a word begin to agree are joined first, so
    a note is searched only for words that may occur in it, whatever the lexicon's size."""
    words = lexicon(spark, data_dir, "sentiment").where(F.length("word") > 0).select(
        "word", _folded("word").alias("_w")).distinct().withColumn("_seed", F.left("_w", F.lit(SEED_LENGTH)))
    notes = notes_once(spark, data_dir).where(F.col("note").isNotNull()).select(
        "note_id", _folded("note").alias("_t"))
    grams = F.regexp_extract_all("_t", F.lit(f"(?s)(?=(.{{1,{SEED_LENGTH}}}))"), F.lit(1))
    seeds = F.flatten(F.transform(F.array_distinct(grams), lambda g: F.transform(
        F.sequence(F.lit(1), F.lit(SEED_LENGTH)), lambda n: F.left(g, n))))
    candidates = notes.select("note_id", F.explode(F.array_distinct(seeds)).alias("_seed")).join(
        words, "_seed").select("note_id", "word", "_w")
    x = candidates.join(notes, "note_id").where(F.contains("_t", "_w"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("_w", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pieces = F.split("_t", quoted, -1)
    x = x.withColumn("_gaps", F.transform(pieces, lambda p: F.length(p)))
    start = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(1).alias("next"))
    starts = F.aggregate(
        F.slice("_gaps", F.lit(1), F.size("_gaps") - 1), start,
        lambda acc, gap: F.struct(F.concat(acc["starts"], F.array(acc["next"] + gap)).alias("starts"),
                                  (acc["next"] + gap + F.length("_w")).alias("next")),
        lambda acc: acc["starts"])
    x = x.select("note_id", "word", F.length("_w").alias("_n"), starts.alias("starts"))
    return x.select("note_id", "word", F.size("starts").alias("n"), F.get("starts", F.lit(0)).alias("first_start"),
                    (F.get("starts", F.lit(0)) + F.col("_n") - 1).alias("first_end"), "starts")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

CUSTOMERS_IN_K_CHANNELS_SQL = """
SELECT customer_id, CAST(count(DISTINCT channel) AS INTEGER) AS n_channels,
       list_sort(list(DISTINCT channel)) AS channels
FROM contact_notes GROUP BY customer_id HAVING count(DISTINCT channel) >= 2
"""

CHANNEL_SET_OPERATIONS_SQL = """
WITH p AS (SELECT DISTINCT customer_id FROM contact_notes WHERE channel = 'phone')
, e AS (SELECT DISTINCT customer_id FROM contact_notes WHERE channel = 'email')
SELECT customer_id, 'both' AS relation FROM (SELECT * FROM p INTERSECT SELECT * FROM e)
UNION ALL SELECT customer_id, 'phone_only' FROM (SELECT * FROM p EXCEPT SELECT * FROM e)
UNION ALL SELECT customer_id, 'email_only' FROM (SELECT * FROM e EXCEPT SELECT * FROM p)
"""

RESPONSE_BY_CONTACTS_SQL = """
WITH c AS (SELECT customer_id, count(DISTINCT note_id) AS contacts FROM contact_notes GROUP BY customer_id)
, x AS (SELECT a.customer_id, a.responded, coalesce(c.contacts, 0) AS k FROM customer_accounts a
        LEFT JOIN c USING (customer_id) WHERE a.responded IS NOT NULL)
SELECT CASE WHEN k = 0 THEN '0' WHEN k = 1 THEN '1' WHEN k <= 3 THEN '2-3' WHEN k <= 9 THEN '4-9' ELSE '10+' END AS bucket,
       count(*) AS n, count(*) FILTER (WHERE responded = 1) AS responders,
       count(*) FILTER (WHERE responded = 1) / count(*) AS rate
FROM x GROUP BY bucket
"""

CONTACT_HISTORY_SQL = """
WITH n AS (SELECT DISTINCT ON (note_id) * FROM contact_notes)
SELECT customer_id, count(*) AS n_contacts, min(noted_at) AS first_contact, max(noted_at) AS last_contact,
       list({'noted_at': noted_at, 'channel': channel, 'note': note} ORDER BY noted_at, note_id) AS history
FROM n GROUP BY customer_id
"""

WORD_FREQUENCIES_SQL = """
WITH n AS (SELECT DISTINCT ON (note_id) * FROM contact_notes)
, w AS (SELECT lower(unnest(regexp_extract_all(note, '\\pL+'))) AS word FROM n)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS n
FROM w WHERE length(word) > 6 GROUP BY word ORDER BY count(*) DESC, word LIMIT 30
"""

LEXICON_SENTIMENT_SQL = """
WITH n AS (SELECT DISTINCT ON (note_id) * FROM contact_notes)
, s AS (SELECT lower(word) AS token, arg_min(score, entry_id) AS value FROM lexicon
        WHERE kind = 'sentiment' GROUP BY lower(word))
, t AS (SELECT lower(unnest(regexp_extract_all(note, '\\pL+'))) AS token FROM n)
SELECT token, count(*) AS count, any_value(value) AS value, count(*) * any_value(value) AS weighted
FROM t JOIN s USING (token) GROUP BY token
"""

REMOVE_STOPWORDS_SQL = """
WITH n AS (SELECT DISTINCT ON (note_id) * FROM contact_notes)
, stop AS (SELECT list(word) AS words FROM lexicon WHERE kind = 'stop')
SELECT note_id, CASE WHEN note IS NOT NULL THEN
         array_to_string(list_filter(regexp_extract_all(note, '\\S+'), lambda w: NOT list_contains(words, w)), ' ')
       END AS cleaned
FROM n, stop
"""
