from __future__ import annotations

import math

import pytest

from lotlens.plans.history import STATE, listing_history, listing_history_job
from lotlens.streaming.feed import FEED_SCHEMA
from tests.test_deliveries import listings, rising


def same(a, b):
    return [rising(v) for v in a] == [rising(v) for v in b]


def plain_history(rows):
    """Versions found listing by listing; rows are in feed order of columns."""
    latest = {}
    for row in rows:
        key, state = (row[0], row[2]), row[1:2] + row[3:]
        if key not in latest or [rising(v) for v in state] > [rising(v) for v in latest[key]]:
            latest[key] = state
    versions = {}
    for (listing, arrived), state in sorted(latest.items(), key=lambda item: item[0]):
        own = versions.setdefault(listing, [])
        if not own or not same(own[-1][1], state):
            own.append((arrived, state))
    at = STATE.index("price")
    for listing, own in versions.items():
        for i, (start, state) in enumerate(own):
            prices = [own[j][1][at] for j in (i - 1, i)] if i else [None]
            change = prices[1] - prices[0] if all(p is not None and not math.isnan(p) for p in prices) else None
            yield (listing, start, own[i + 1][0] if i + 1 < len(own) else None, *state[: at + 1], change, *state[at + 1 :])


@pytest.mark.parametrize("seed", range(3))
def test_matches_plain_history(spark, seed):
    frame = spark.createDataFrame(listings(seed), FEED_SCHEMA)
    got = listing_history(frame.repartition(4))
    rows = [tuple(r) for r in frame.collect()]
    expected = spark.createDataFrame(list(plain_history(rows)), got.schema)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_feed_history(spark, sf0001, tmp_path):
    got = listing_history_job(spark, sf0001, str(tmp_path / "history"))
    rows = [tuple(r) for r in spark.read.schema(FEED_SCHEMA).parquet(f"{sf0001}/listing_feed.parquet").select(FEED_SCHEMA.names).collect()]
    expected = spark.createDataFrame(list(plain_history(rows)), got.schema)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    assert spark.read.parquet(str(tmp_path / "history")).count() == got.count()
    assert listing_history(spark.createDataFrame([], FEED_SCHEMA)).count() == 0
