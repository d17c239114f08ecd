"""Band reports recomputed row by row in plain Python, on the regular tables
and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from lotlens.plans import band_jobs
from tests.compare import rows_equal

BANDS = ["bassa", "media", "alta"]
WORDS = {
    "words": lambda text: re.findall(r"\w+", text),
    "ascii": lambda text: [w for w in re.findall(r"[a-z0-9_]+", text) if len(w) > 1],
    "stripped": lambda text: re.sub(r"[^\w\s]", "", text).split(),
    "stripped_ascii": lambda text: re.sub(r"[^a-z0-9_\s]", "", text).split(),
}


def rounded(days, places):
    if not days:
        return None
    mean = Fraction(sum(days), len(days))
    return float(math.floor(mean * 10**places + Fraction(1, 2))) / 10**places if places is not None else sum(days) / len(days)


def bands(rows, rule="words", times=1):
    """(city, year) to band to days on market of all rows and word counts."""
    cells = defaultdict(dict)
    for city, year, price, days, text in rows:
        band = 2 if price is None or not price <= 50000 else int(price >= 20000)
        all_days, words = cells[city, year].setdefault(band, ([], Counter()))
        all_days += [days] * times
        words.update(WORDS[rule]((text or "").lower()) * times)
    return cells


def top(words, sep=" "):
    return sep.join(w for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:3])


def report(cells, places=1, sep=" ", wordless=None, empty=(None, None, None), drop_wordless=False):
    out = []
    for key, found in cells.items():
        row = [*key]
        for band in range(3):
            days, words = found.get(band, ([], None))
            if not days or drop_wordless and not words:
                row += empty
            else:
                row += [len(days), rounded([d for d in days if d is not None], places), top(words, sep) if words else wordless]
        if any(c not in (None, 0, 0.0, "") for c in row[2:]):
            out.append(row)
    return out


def listings(spark, folder):
    columns = ["city", "year", "price", "daysonmarket", "description", "make_name", "model_name", "horsepower", "engine_displacement"]
    return [tuple(r) for r in spark.read.parquet(f"{folder}/car_listings.parquet").select(columns).collect()]


def number(x):
    return x is not None and not math.isnan(x)


def usable(rows):
    return [r[:5] for r in rows if r[0] is not None and r[1] is not None and number(r[2])]


def cleaned(rows, narrow=lambda x: x):
    kept = [r for r in rows if r[5] is not None and r[6] is not None and r[1] is not None and all(number(x) and narrow(x) > 0 for x in (r[2], r[7], r[8]))]
    return [(r[0], r[1], narrow(r[2]), *r[3:5]) for r in kept if r[0] is not None]


def expected(name, rows):
    if name == "mapreduce":
        rows = [((c or "").lstrip(), y, *rest) for c, y, *rest in (r[:5] for r in rows) if (c or "").lstrip() and number(rest[0]) and rest[1] is not None]
        return report(bands(rows), wordless="", empty=(0, 0.0, ""))
    if name == "hive":
        return report(bands(usable(rows), "ascii"), wordless="")
    if name == "rdd":
        rows = [(r[0] or "", *r[1:5]) for r in rows if r[1] is not None and number(r[2]) and r[3] is not None]
        return report(bands(rows, "stripped"), 2, "  ", drop_wordless=True)
    if name == "cleaned":
        return report(bands(cleaned(rows)))
    if name == "cleaned_float32":
        return report(bands(cleaned(rows, lambda x: float(np.float32(x)))))
    if name == "replicated":
        return report(bands(cleaned(rows), times=5))
    return report(bands(usable(rows)))


JOBS = {
    "default": band_jobs.band_report_job,
    "mapreduce": band_jobs.band_report_mapreduce_job,
    "hive": band_jobs.band_report_hive_job,
    "rdd": band_jobs.band_report_rdd_job,
    "cleaned": band_jobs.cleaned_band_report_job,
    "cleaned_float32": band_jobs.cleaned_float32_band_report_job,
    "replicated": band_jobs.replicated_band_report_job,
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_report(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    ok, why = rows_equal(JOBS[name](spark, folder).collect(), expected(name, listings(spark, folder)))
    assert ok, why


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_without_dropping_rows(spark, request, dataset):
    """Missing prices count as high; bands of a missing city or year have no words."""
    folder = request.getfixturevalue(dataset)
    cells = bands([r[:5] for r in listings(spark, folder)], "stripped_ascii")
    for key, found in cells.items():
        if None in key:
            for _, words in found.values():
                words.clear()
    ok, why = rows_equal(band_jobs.band_report_sql_job(spark, folder).collect(), report(cells, None, ", "))
    assert ok, why


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_stats_with_terms(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    cells = bands(usable(listings(spark, folder)))
    rows = [(*key, BANDS[b], len(days), rounded([d for d in days if d is not None], 1), top(words) or None) for key, found in cells.items() for b, (days, words) in found.items()]
    ok, why = rows_equal(band_jobs.band_stats_with_terms_job(spark, folder).collect(), rows)
    assert ok, why
    ok, why = rows_equal(band_jobs.band_stats_with_terms_inner_job(spark, folder).collect(), [r for r in rows if r[-1]])
    assert ok, why
