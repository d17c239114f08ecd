from __future__ import annotations

import hashlib
import random
import re

from lotlens.llm.decontaminate import benchmark_matches, decontaminate, document_contamination
from lotlens.llm.suffixes import LIMIT

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, window=10):
    """Words, hit words and items of each text, by looking at every window."""
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(len(w), window)
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(item)
    sizes = {len(k) for k in windows}
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if (key := tuple(w[k : k + size])) in windows:
                    hit |= {*range(k, k + size)}
                    found |= windows[key]
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_random_texts(spark):
    """Made-up texts over few words, so that windows meet often."""
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choices(["a", "B", "é9", "Ça", "x-y", "漢"], k=n))
    texts = [draw(rng.randint(0, 60)) for _ in range(300)] + [None, "", "!!", draw(20_000), "a", "a"]
    items = [(f"i{k}", draw(rng.choice([4, 5, 6, 9]))) for k in range(25)] + [("i3", draw(7)), ("n", None), ("e", "")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, items int")
    tests = spark.createDataFrame(items, "item_id string, text string")
    want = plain(texts, items, 5)
    got = benchmark_matches(docs, tests, 5).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r["n_words"], r["n_hit"], r["items"]) == want[r["doc_id"]]
        if r["longest"]:
            m = r["longest"]
            run = words(texts[r["doc_id"]])[m["text_word"] : m["text_word"] + m["words"]]
            assert any(words(t)[m["item_word"] : m["item_word"] + m["words"]] == run for i, t in items if i == m["item"])
    kept = decontaminate(docs, tests, 5)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [k for k, w in enumerate(want) if not w[1]]


def test_text_longer_than_a_suffix_array(spark):
    """A made-up text of one repeated word, with a passage where the first piece ends."""
    passage = " ".join(f"w{k}" for k in range(40))
    start = LIMIT - 40
    text = "the " * start + passage + " the" * 50_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    tests = spark.createDataFrame([("p", passage), ("q", "the end of the story")], "item_id string, text string")
    (row,) = benchmark_matches(docs, tests).collect()
    assert (row["n_words"], row["n_hit"], row["items"]) == (start + 40 + 50_000, 40, ["p"])
    assert row["longest"].asDict() == {"item": "p", "words": 40, "text_word": start, "item_word": 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate(docs, tests).count() == 1
    assert benchmark_matches(docs.limit(0), tests).count() == 0


def test_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    want = dict(zip(texts, plain(texts.values(), [(str(i), t) for i, t in items])))
    rows = document_contamination(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for r in rows:
        n_words, n_hit, found = want[r["doc_id"]]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n_words, n_hit, len(found), n_hit > 0)
        assert r["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()
