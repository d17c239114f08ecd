from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lotlens.llm import collocations as module
from lotlens.llm.collocations import Filters, Packing, collocations, document_collocations, permuted, restored, summed


def plain_collocations(rows, frequent, longest, top):
    """The same table by counting every phrase of every text."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= frequent}
        inside = {(p[i : i + n], a) for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        best = []
        for p, a in often.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("seed", range(2))
def test_matches_plain_counts(spark, monkeypatch, seed):
    """Skewed words, a repeated word, hot copies, odd signs and rows, small blocks and several filters."""
    monkeypatch.setattr(module, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(module, "FILTER_SIZE", 300)
    rng = random.Random(seed)
    words = ["The", "the", "of", "New", "York", "né", "€ß", "x\x1cy", "a-b", "(c)", *(f"w{i}" for i in range(30))]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words[: rng.choice([5, 12, 40])]) + rng.choice(["  ", "\t", *" " * 14, ". ", ",", "\n", "\r\n", " "]) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "en", "en", "fr", None, "und"])))
    rows += [("copied words of one text, " * 3, "en")] * 90 + [(None, "en"), ("", "fr"), ("...", None), ("ab ab " * 4000, "de")]
    docs = spark.createDataFrame([(t, g, 1, "clash") for t, g in rows], "text string, lang string, a int, word string")
    got = sorted(map(tuple, collocations(docs, frequent=9, longest=5, top=60).collect()))
    assert got == plain_collocations(rows, 9, 5, 60)


def test_no_phrases(spark):
    schema = "text string, lang string"
    for rows in ([], [(None, None)], [("one two", "en")]):
        assert collocations(spark.createDataFrame(rows, schema)).collect() == []


@pytest.mark.parametrize("size, bits, quotient_bits", [(2, 1, 0), (2, 20, 5), (5, 20, 11), (5, 40, 3), (3, 64, 20)])
def test_filters_give_back_every_phrase(size, bits, quotient_bits):
    rng = np.random.default_rng(size * bits)
    words = rng.integers(0, min(1 << bits, 1 << 62), 5000, dtype=np.int64)
    words[::3] = words[0]
    starts = np.arange(len(words) - size + 1)
    packing = Packing(size, bits)
    filters = Filters(packing, quotient_bits)
    columns, counts = summed(packing.pack(words, starts), np.ones(len(starts), np.int64))
    got = Counter()
    for row in filters.split(columns, counts).to_pylist():
        ids = packing.unpack(filters.read(row["quotient"], row["remainders"]))
        got.update(dict(zip(map(tuple, ids.tolist()), np.frombuffer(row["counts"], "<u4").tolist())))
    assert got == Counter(tuple(words[i : i + size].tolist()) for i in starts)
    numbers = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    assert (restored(permuted(numbers)) == numbers).all()


def test_documents(spark, sf001):
    rows = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, sf001).collect())) == plain_collocations(rows, 100, 5, 2000)
