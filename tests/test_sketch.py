"""Approximate top words: error bounds against exact counts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from lotlens.operators.sketches import approx_top_terms


def token_rows(seed: int = 7):
    """Made-up (group, term) occurrences: skewed word frequencies, one hot
    group, a group with few words, and NULL group keys."""
    rng = random.Random(seed)
    rows = []
    for g in range(6):
        vocab = 40 if g else 400
        n = 3000 if g == 0 else 300
        for _ in range(n):
            rows.append((f"g{g}", int(rng.paretovariate(1.2)) % vocab and f"w{int(rng.paretovariate(1.2)) % vocab}" or "w0"))
    rows += [("tiny", "only"), ("tiny", "two"), (None, "x"), (None, "x"), (None, "y")]
    return rows


@pytest.mark.parametrize("error", [0.25, 0.05, 0.001])
def test_bounds_hold(spark, error):
    rows = token_rows()
    df = spark.createDataFrame(rows, "g string, term string").repartition(5)
    got = approx_top_terms(df, ["g"], k=3, error=error).collect()
    counts: dict = defaultdict(Counter)
    for g, t in rows:
        counts[g][t] += 1
    by_group: dict = defaultdict(list)
    for r in got:
        by_group[r["g"]].append(r)
    assert set(by_group) == set(counts)
    for g, c in counts.items():
        n = sum(c.values())
        ranked = sorted(c.values(), reverse=True)
        f3 = ranked[2] if len(ranked) >= 3 else 0
        reported = sorted(by_group[g], key=lambda r: r["rank"])
        assert [r["rank"] for r in reported] == list(range(1, min(3, len(c)) + 1))
        ests = [r["est_freq"] for r in reported]
        assert ests == sorted(ests, reverse=True)
        for r in reported:
            f = c[r["term"]]
            assert f <= r["est_freq"] <= f + error * n
            assert f >= f3 - error * n
        names = {r["term"] for r in reported}
        for t, f in c.items():
            if f > f3 + error * n:
                assert t in names


def test_equally_rare_terms(spark):
    """Far more different terms than the sketch keeps, none frequent."""
    df = spark.range(20_000).selectExpr("'flat' g", "concat('w', id) term").unionByName(spark.range(9).selectExpr("'flat' g", "'often' term"))
    got = [(r["rank"], r["term"], r["est_freq"]) for r in approx_top_terms(df, ["g"], k=3, error=0.05).orderBy("rank").collect()]
    assert [rank for rank, _, _ in got] == [1, 2, 3]
    assert all((9 if term == "often" else 1) <= estimate <= 1000 for _, term, estimate in got)
    assert approx_top_terms(df.limit(0), ["g"]).count() == 0
