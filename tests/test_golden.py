"""Both reports on an eight-listing table built here, under the default
options and every preset. The rows cover band edges, padded keys, accents,
punctuation, missing days, a description without words, a missing price
and missing keys."""

from __future__ import annotations

import pytest

from lotlens.plans.band_report import band_report, band_stats_with_terms, top_terms_per_band
from lotlens.plans.model_report import model_price_summary

# Made-up listings for the test.
ROWS = [
    (1, "Ford", "Focus", 19999.0, 2018, "Austin", 10, "Clean car, clean title"),
    (2, "Ford", "Focus", 20000.0, 2019, "Austin", 20, "It's a 4-door car"),
    (3, "Ford", "Focus", 50000.0, 2019, "Austin", 25, "A/C, new tires; new car"),
    (4, " ford", "FOCUS ", 50001.0, 2019, "Austin", 7, "Città café CAFÉ"),
    (5, "Kia", "Rio", 9000.0, 2018, "Austin", None, "clean"),
    (6, "Kia", "Rio", 9500.0, 2018, "Boston", 3, "!!!"),
    (7, "Kia", "Rio", None, 2020, "Boston", 4, "call us"),
    (8, None, "Rio", 12000.0, 2020, None, 5, "no city"),
]
SCHEMA = "listing_id bigint, make_name string, model_name string, price double, year int, city string, daysonmarket bigint, description string"


@pytest.fixture(scope="module")
def cars(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_model_report_default(cars):
    got = [tuple(r) for r in model_price_summary(cars).collect()]
    assert got == [
        (" ford", "FOCUS ", 1, 50001.0, 50001.0, 50001.0, [2019]),
        ("Ford", "Focus", 3, 19999.0, 50000.0, 29999.67, [2018, 2019]),
        ("Kia", "Rio", 2, 9000.0, 9500.0, 9250.0, [2018]),
    ]


def test_model_report_mapreduce_merges_padded_keys(cars):
    got = [tuple(r) for r in model_price_summary(cars, "mapreduce").collect()]
    assert got == [
        ("FORD", "FOCUS", 4, 19999.0, 50001.0, 35000.0, [2018, 2019]),
        ("KIA", "RIO", 2, 9000.0, 9500.0, 9250.0, [2018]),
    ]


def test_model_report_rdd_keeps_missing_make(cars):
    got = sorted(tuple(r) for r in model_price_summary(cars, "rdd").collect())
    assert ("", "Rio", 1, 12000.0, 12000.0, 12000.0, [2020]) in got
    assert len(got) == 4


def test_model_report_sql_columns(cars):
    df = model_price_summary(cars, "sql")
    assert df.columns == ["make_name", "model_name", "count", "min_price", "max_price", "avg_price", "years_list"]
    ford = [r for r in df.collect() if r["make_name"] == "Ford"][0]
    assert ford["years_list"] == "2018;2019"
    assert ford["avg_price"] == pytest.approx(89999.0 / 3)


def test_model_report_hive_types(cars):
    df = model_price_summary(cars, "hive")
    assert dict(df.dtypes)["min_price"] == "float"
    assert [r["num_auto"] for r in df.collect()] == [1, 3, 2]


def band_cells(row, b, style="fascia_"):
    return (row[f"num_auto_{style}{b}"], row[f"avg_days_{style}{b}"], row[f"top3_term_{style}{b}"])


def test_band_report_default(cars):
    rows = band_report(cars).collect()
    assert [(r["city"], r["year"]) for r in rows] == [("Austin", 2018), ("Austin", 2019), ("Boston", 2018)]
    a18, a19, b18 = rows
    assert band_cells(a18, "bassa") == (2, 10.0, "clean car title")
    assert band_cells(a18, "media") == (None, None, None)
    assert band_cells(a19, "media") == (2, 22.5, "a car new")
    assert band_cells(a19, "alta") == (1, 7.0, "café città")
    assert band_cells(b18, "bassa") == (1, 3.0, None)


def test_band_report_mapreduce(cars):
    rows = {(r["city"], r["year"]): r for r in band_report(cars, "mapreduce").collect()}
    assert band_cells(rows[("Austin", 2018)], "bassa", "") == (1, 10.0, "clean car title")
    assert band_cells(rows[("Austin", 2018)], "media", "") == (0, 0.0, "")
    assert band_cells(rows[("Boston", 2018)], "bassa", "") == (1, 3.0, "")


def test_band_report_hive(cars):
    rows = {(r["city"], r["year"]): r for r in band_report(cars, "hive").collect()}
    assert band_cells(rows[("Austin", 2018)], "bassa")[0] == 2
    assert band_cells(rows[("Austin", 2019)], "media")[2] == "car new door"
    assert band_cells(rows[("Austin", 2019)], "alta")[2] == "caf citt"
    assert band_cells(rows[("Boston", 2018)], "bassa") == (1, 3.0, "")


def test_band_report_rdd(cars):
    rows = {(r["city"], r["year"]): r for r in band_report(cars, "rdd").collect()}
    assert set(rows) == {("Austin", 2018), ("Austin", 2019), ("", 2020)}
    assert band_cells(rows[("Austin", 2018)], "bassa")[0] == 1
    assert band_cells(rows[("Austin", 2019)], "media")[2] == "car  new  4door"
    assert band_cells(rows[("Austin", 2019)], "alta")[2] == "café  città"
    assert band_cells(rows[("", 2020)], "bassa")[2] == "city  no"


def test_band_report_sql(cars):
    rows = {(r["city"], r["year"]): r for r in band_report(cars, "sql").collect()}
    assert set(rows) == {("Austin", 2018), ("Austin", 2019), ("Boston", 2018), ("Boston", 2020), (None, 2020)}
    boston20 = rows[("Boston", 2020)]
    assert (boston20["num_auto_fascia_alta"], boston20["top3_term_fascia_alta"]) == (1, "call, us")
    assert rows[("Austin", 2019)]["top3_term_fascia_media"] == "car, new, 4door"
    assert rows[("Austin", 2019)]["top3_term_fascia_alta"] == "caf, citt"
    assert rows[(None, 2020)]["num_auto_fascia_bassa"] == 1
    assert rows[(None, 2020)]["top3_term_fascia_bassa"] is None
    assert "avg_daysonmarket_fascia_bassa" in band_report(cars, "sql").columns


def test_band_stats_with_terms_keeps_and_drops_wordless(cars):
    left = {(r["city"], r["year"], r["fascia"]): r["top3_terms"] for r in band_stats_with_terms(cars).collect()}
    inner = {(r["city"], r["year"], r["fascia"]) for r in band_stats_with_terms(cars, keep_wordless=False).collect()}
    assert left[("Boston", 2018, "bassa")] is None
    assert ("Boston", 2018, "bassa") not in inner
    assert len(left) == len(inner) + 1


def test_top_terms_per_band_order(cars):
    got = {(r["city"], r["year"], r["fascia"]): r["top3"] for r in top_terms_per_band(cars).collect()}
    assert got[("Austin", 2019, "media")] == ["a", "car", "new"]
    assert ("Boston", 2018, "bassa") not in got
