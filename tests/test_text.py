"""Text jobs on small notes built here. All notes, addresses and numbers
below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tafelwerk.plans import notes
from tafelwerk.plans.notes import locate_sentiment_words
from tafelwerk.sources.tables import read_table
from tests.helpers import data_folder

NOTE_SCHEMA = "note_id long, customer_id long, noted_at timestamp_ntz, channel string, author string, note string"
LEX_SCHEMA = "entry_id int, word string, lang string, kind string, score double, freq long, expansion string"
T = dt.datetime(2024, 5, 1, 9, 0)

LEXICON = [
    (1, "die", "de", "stop", None, None, None),
    (2, "the", "en", "stop", None, None, None),
    (3, "z.B.", "de", "abbrev", None, None, "zum beispiel"),
    (4, "asap", "en", "abbrev", None, None, "as soon as possible"),
    (5, "gut", "de", "sentiment", 0.5, None, None),
    (6, "schlecht", "de", "sentiment", -0.8, None, None),
    (7, "angebot", "de", "vocab", None, 900, None),
    (8, "angebote", "de", "vocab", None, 10, None),
    (9, "termin", "de", "vocab", None, 500, None),
    (10, "😀", None, "emoji", None, None, "grinning_face"),
    (11, "👍🏽", None, "emoji", None, None, "thumbs_up_medium_skin_tone"),
    (12, "👍", None, "emoji", None, None, "thumbs_up"),
]


@pytest.fixture(scope="module")
def folder(spark):
    rows = [
        (1, 10, T, "email", "a", "Die  Frage: z.B. asap! gut gut. Noch ein Satz?"),
        (1, 10, T, "email", "a", "Die  Frage: z.B. asap! gut gut. Noch ein Satz?"),   # exact repeat
        (2, 11, T, "phone", "b", "Angbeot und Temrin sind schlecht... Mail an Max.Muster@Example.org "
                                 "oder +49 170 1234567 #Angebot @MaxM https://x.example/a?b=1)."),
        (3, 11, T, "chat", "c", "😀👍🏽 gut 👍"),
        (4, 12, T, "visit", "d", None),
        (5, 12, T, "visit", "d", "   "),
    ]
    return data_folder(spark, {"contact_notes": (rows, NOTE_SCHEMA), "lexicon": (LEXICON, LEX_SCHEMA)})


def by_id(df, key="note_id"):
    return {r[key]: r for r in df.collect()}


def test_tokenize_counts_tokens_and_sentences(spark, folder):
    got = by_id(notes.tokenize_notes(spark, folder))
    assert got[1]["tokens"] == ["Die", "Frage", "z", "B", "asap", "gut", "gut", "Noch", "ein", "Satz"]
    # "z.B. " ends a piece too: a run of "." followed by white space.
    assert got[1]["n_sentences"] == 4
    assert got[4]["tokens"] is None and got[4]["n_tokens"] is None
    assert got[5]["n_tokens"] == 0 and got[5]["n_sentences"] == 0
    assert len(got) == 5


def test_remove_stopwords_is_exact_and_case_sensitive(spark, folder):
    got = by_id(notes.remove_stopwords(spark, folder))
    assert got[1]["cleaned"] == "Die Frage: z.B. asap! gut gut. Noch ein Satz?"
    assert got[4]["cleaned"] is None and got[5]["cleaned"] == ""


def test_expand_abbreviations_keeps_trailing_punctuation(spark, folder):
    got = by_id(notes.expand_abbreviations(spark, folder))
    assert got[1]["expanded"] == "Die Frage: zum beispiel as soon as possible! gut gut. Noch ein Satz?"
    assert got[1]["n_replaced"] == 2
    assert got[4]["expanded"] is None


def test_replace_emoji_longest_first(spark, folder):
    got = by_id(notes.replace_emoji(spark, folder))
    assert set(got) == {3}
    assert got[3]["replaced"] == "grinning_facethumbs_up_medium_skin_tone gut thumbs_up"
    assert got[3]["n_emoji"] == 3


def test_extract_entities_in_order(spark, folder):
    got = {(r["kind"], r["entity"]): (r["n"], r["n_notes"]) for r in
           notes.extract_entities(spark, folder).collect()}
    assert got[("url", "https://x.example/a?b=1")] == (1, 1)
    assert got[("email", "max.muster@example.org")] == (1, 1)
    assert got[("hashtag", "#angebot")] == (1, 1)
    assert got[("mention", "@maxm")] == (1, 1)
    assert got[("phone", "+491701234567")] == (1, 1)
    assert not any(k == "mention" and e.startswith("@example") for k, e in got)


def test_correct_spelling_prefers_near_then_frequent(spark, folder):
    got = by_id(notes.correct_spelling(spark, folder), "word")
    assert got["angbeot"]["correction"] == "angebot" and got["angbeot"]["distance"] == 2
    assert got["temrin"]["correction"] == "termin" and got["temrin"]["distance"] == 2
    assert got["frage"]["correction"] is None and got["frage"]["n"] == 1


def test_sentiment_counts(spark, folder):
    got = by_id(notes.lexicon_sentiment(spark, folder), "token")
    assert got["gut"]["count"] == 3 and got["gut"]["weighted"] == pytest.approx(1.5)
    assert got["schlecht"]["count"] == 1


def test_contact_history_and_channels(spark, folder):
    hist = by_id(notes.contact_history(spark, folder), "customer_id")
    assert hist[10]["n_contacts"] == 1 and hist[12]["history"][0]["note"] is None
    rel = by_id(notes.channel_set_operations(spark, folder), "customer_id")
    assert rel[10]["relation"] == "email_only" and rel[11]["relation"] == "phone_only"


def test_stem_corpus_rewrites_each_note(spark, folder):
    got = by_id(notes.stem_corpus(spark, folder))
    assert got[3]["n_words"] == 1 and got[1]["n_words"] == 10


def test_sentiment_words_are_found_wherever_they_occur(spark):
    # Made-up notes and words: overlaps, other letters, emoji, quoting, short words.
    notes = [(1, "Gut, sehr gut und GUTE Güter"), (1, "Gut, sehr gut und GUTE Güter"), (2, None), (3, ""),
             (4, "😀 anana\nanananas a.b"), (5, "İ gut"), (6, "x\\Ey")]
    words = [("gut", "sentiment"), ("gut", "sentiment"), ("ana", "sentiment"), ("a.b", "sentiment"), ("x", "sentiment"),
             ("\\Ey", "sentiment"), ("sehr", "stopword"), (None, "sentiment"), ("", "sentiment"), ("😀", "sentiment")]
    folder = data_folder(spark, {"contact_notes": (notes, "note_id long, note string"),
                                 "lexicon": (words, "word string, kind string")})
    got = {tuple(r)[:5] + (tuple(r.starts),) for r in locate_sentiment_words(spark, folder).collect()}
    want = set()
    for note_id, text in set(notes):
        for word in {w for w, kind in words if w and kind == "sentiment"}:
            starts = tuple(m.start() + 1 for m in re.finditer(re.escape(word), text or "", re.I))
            if starts:
                want.add((note_id, word, len(starts), starts[0], starts[0] + len(word) - 1, starts))
    assert got == want and len(want) == 7


def test_sentiment_word_positions_in_all_notes(spark, sf001):
    got = {(r.note_id, r.word): list(r.starts) for r in locate_sentiment_words(spark, sf001).collect()}
    notes = {r.note_id: r.note for r in read_table(spark, sf001, "contact_notes").collect() if r.note}
    words = {r.word for r in read_table(spark, sf001, "lexicon").where("kind = 'sentiment'").collect()}
    want = {}
    for word in words:
        pattern = re.compile(re.escape(word.lower()))
        for note_id, note in notes.items():
            starts = [m.start() + 1 for m in pattern.finditer(note.lower())]
            if starts:
                want[note_id, word] = starts
    assert got == want
