from __future__ import annotations

from collections import Counter

import pytest

from lotlens.llm import language_id
from lotlens.llm.language_id import PROFILE, document_languages, identify_languages, profiles

# A few plain sentences for each language, made up for the test.
LEARNED = [
    ("en", "the cat sat on the mat and the dog ran to the house with the children"),
    ("en", "this is what they think of the weather in the north"),
    ("de", "der hund und die katze gehen in das haus und schlafen nicht ein"),
    ("it", "il gatto che dorme nella casa della nonna con il cane e la palla"),
    ("el", "η γάτα κοιμάται στο σπίτι με τον σκύλο και το παιδί"),
    ("it", None),
    (None, "zzz zzz zzz"),
]
TEXTS = ["the mat in the house", "das haus und der hund", "la casa della nonna", "το σπίτι και το παιδί", "", None, "12 + 34 _ !", "m² ½", "²", "ZZZ", "THE CAT", "the mat in the house", "the hund " * 20_000]


def plain_runs(text):
    """Letter runs of a text by frequency, then alphabet, counted one by one."""
    counts, word = Counter(), ""
    for c in (text or "").lower() + " ":
        if c.isalpha():
            word += c
        elif word:
            framed = f"_{word}_"
            counts.update(word)
            counts.update(framed[i : i + n] for n in (2, 3) for i in range(len(framed) - n + 1))
            word = ""
    return counts


def ranked(counts):
    return {run: i for i, (run, _) in enumerate(sorted(counts.items(), key=lambda r: (-r[1], r[0]))[:PROFILE])}


def plain_answers():
    counts = {}
    for lang, text in LEARNED:
        if lang and text:
            counts.setdefault(lang, Counter()).update(plain_runs(text))
    known = {lang: ranked(c) for lang, c in counts.items()}
    for text in TEXTS:
        own = ranked(plain_runs(text))
        if not own:
            yield "und", 0.0
            continue
        apart = sorted((sum(abs(ranks[r] - i) if r in ranks else PROFILE for r, i in own.items()) / len(own), lang) for lang, ranks in known.items())
        yield apart[0][1], 1 - apart[0][0] / apart[1][0]


@pytest.mark.parametrize("at_a_time", [1, 2, 1000])
def test_matches_plain_comparison(spark, monkeypatch, at_a_time):
    """Also when the profiles are compared in several passes."""
    monkeypatch.setattr(language_id, "LANGUAGES", at_a_time)
    learned = profiles(spark.createDataFrame(LEARNED, "lang string, text string"))
    docs = spark.createDataFrame([(i, t, "clash", 1.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang_pred string, nearest double")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, learned).collect()}
    for i, (lang, score) in enumerate(plain_answers()):
        assert got[i][0] == lang and got[i][1] == pytest.approx(score), TEXTS[i]


def test_nothing_learned(spark):
    learned = profiles(spark.createDataFrame([], "lang string, text string"))
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(docs, learned).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), learned).count() == 0


def test_held_out_documents(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(truth) and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["held_out"]]
    right = sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out)
    assert len(held_out) > 100 and right >= 0.97 * len(held_out)
