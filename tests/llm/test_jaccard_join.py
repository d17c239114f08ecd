from __future__ import annotations

import random
import re

import numpy as np

from lotlens.llm import jaccard_join as jj


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_groups(texts):
    """Smallest reachable id, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            x, y = sets[a], sets[b]
            if x and y and 0.74 < len(x) / len(y) < 1.35:
                both = len(x & y)
                if 100 * both >= 75 * (len(x) + len(y) - both):
                    low, high = sorted((root(a), root(b)))
                    group[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def compare(rows, texts):
    want = plain_groups(texts)
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
    return want


def test_random_edits(spark, monkeypatch):
    """Made-up texts in families of edited copies, short and long."""
    monkeypatch.setattr(jj, "SHORT_LIST", 3)
    monkeypatch.setattr(jj, "COMMON", 50)
    rng = random.Random(8)
    texts = [None, "", " ", "a b", "A  b", "one", "a b c d e", "a b c d e f g h", "b c d e f g h i"]
    for size in [7, 8, 9, 12, 15, 20, 30, 60, 200, 400]:
        base = [str(rng.randint(0, 10**6)) for _ in range(size)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, 2 + size // 60)):
                copy[rng.randrange(size)] = "new" if rng.random() < 0.5 else str(rng.random())
            texts.append(" ".join(copy[rng.randint(0, 2) :]))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, node int, component string")
    want = compare(jj.similar_groups(docs).collect(), dict(enumerate(texts)))
    assert len({g for _, g in want.values()}) < len(texts) - 60
    kept = jj.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, g in want.values()})


def test_frequent_passage_and_very_long_texts(spark):
    """Made-up texts: most hold one passage, with more or less of their own around
    it, so that some are similar only through others; two long ones differ a little."""
    rng = random.Random(5)
    passage = [str(rng.random()) for _ in range(60)]
    texts = [" ".join([f"{i}-{k}" for k in range(rng.randint(0, 14))] + passage[: rng.randint(50, 60)]) for i in range(300)]
    long = [str(rng.randint(0, 10**9)) for _ in range(200_000)]
    texts += [" ".join(long), " ".join(long[9_000:]), " ".join(long[:120_000]), "same " * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, __id int")
    want = compare(jj.similar_groups(docs).collect(), dict(enumerate(texts)))
    assert 1 < len({g for _, g in want.values()}) < 250
    assert jj.keep_one_of_each_group(docs).columns == docs.columns


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b c"), (4, "a b c"), (4, "x y z")], "doc_id long, text string")
    assert sorted(map(str, jj.similar_groups(docs).collect())) == sorted(map(str, jj.similar_groups(docs.coalesce(1)).collect()))
    assert jj.similar_groups(docs.limit(0)).count() == 0


def test_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = compare(jj.document_groups(spark, sf001).collect(), texts)
    assert len({g for _, g in want.values()}) < len(texts)


def test_sketches_leave_out_unlike_pairs_only(spark):
    """Made-up sets of many sizes that share any part of their shingles. Sets
    of very unlike sizes are never paired, so only like ones must be told apart."""
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 900, 60)
    sets = [rng.integers(0, 1 << 63, n).astype(np.uint64) for n in sizes]
    sets += [np.append(s[: int(len(s) * rng.random())], rng.integers(0, 1 << 63, rng.integers(1, 90)).astype(np.uint64)) for s in sets]
    sketches = jj.set_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    pairs = [(a, b, len(np.setxor1d(sets[a], sets[b])), len(sets[a]) + len(sets[b])) for a in range(len(sets)) for b in range(a)]
    assert all(jj.least_difference(sketches[a], sketches[b]) <= differing for a, b, differing, _ in pairs)
    assert jj.least_difference(sketches[0], sketches[0]) == 0

    holders = spark.createDataFrame([(k, len(s), sketch) for k, (s, sketch) in enumerate(zip(sets, sketches))], "node long, n_shingles long, sketch binary")
    left = {tuple(r) for r in jj.unlike_left_out(spark.createDataFrame([p[:2] for p in pairs], "a long, b long"), holders).collect()}
    similar = {(a, b) for a, b, differing, both in pairs if differing * 175 <= both * 25}
    apart = {(a, b) for a, b, differing, both in pairs if differing * 3 > both and 4 * min(sizes := (len(sets[a]), len(sets[b]))) >= 3 * max(sizes) > 300}
    assert similar and similar <= left and len(apart) > 100 and not apart & left
