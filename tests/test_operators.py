"""Small operators on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotlens.functions.text import filter_tokens
from lotlens.operators.aggregates import collect_ranked, top_terms
from lotlens.operators.columns import cast_columns, order_by_keys, project_columns
from lotlens.operators.joins import join_stats_terms
from lotlens.operators.pivot import fill_missing_bands, pivot_bands
from lotlens.operators.sql import sql_views


def test_cast_columns_never_fails(spark):
    df = spark.createDataFrame([("2019",), ("2019.0",), ("n/a",), (None,)], "year string")
    assert [r[0] for r in cast_columns(df, {"year": "int"}).collect()] == [2019, None, None, None]


def test_project_and_order(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "k string, v int")
    assert project_columns(df, {"v": "value"}).columns == ["value"]
    assert [r[0] for r in order_by_keys(df, ["k"]).collect()] == [None, "a", "b"]


def test_filter_tokens(spark):
    df = spark.createDataFrame([(["", "a", "bb", None, "ccc"],)], "t array<string>")
    assert df.select(filter_tokens("t", 2)).first()[0] == ["bb", "ccc"]
    assert df.select(filter_tokens("t")).first()[0] == ["a", "bb", "ccc"]


def test_join_stats_terms_left_and_inner(spark):
    stats = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], "g string, n long")
    terms = spark.createDataFrame([("x", "w"), (None, "z")], "g string, words string")
    left = sorted(join_stats_terms(stats, terms, ["g"], "left").collect(), key=lambda r: str(r[0]))
    assert [(r["g"], r["words"]) for r in left] == [(None, None), ("x", "w"), ("y", None)]
    assert [r["g"] for r in join_stats_terms(stats, terms, ["g"], "inner").collect()] == ["x"]


def test_pivot_and_fill(spark):
    df = spark.createDataFrame([("a", "bassa", 1, 2.0), ("a", "alta", 3, 4.0), ("b", "media", 5, None)], "k string, band string, n long, d double")
    wide = pivot_bands(df, ["k"], "band", ["bassa", "media", "alta"], ["n", "d"])
    rows = {r["k"]: r for r in wide.collect()}
    assert (rows["a"]["n__bassa"], rows["a"]["n__media"], rows["a"]["d__alta"]) == (1, None, 4.0)
    filled = {r["k"]: r for r in fill_missing_bands(wide, {"n__media": 0, "d__media": 0.0}).collect()}
    assert (filled["a"]["n__media"], filled["b"]["d__media"], filled["b"]["n__media"]) == (0, 0.0, 5)


def test_ranked_collect_and_top_terms(spark):
    freq = spark.createDataFrame(
        [("g", "b", 2), ("g", "a", 2), ("g", "c", 5), ("g", "d", 1), ("h", "x", 1)], "k string, term string, freq long"
    )
    top = top_terms(freq, ["k"], 3)
    lists = {r["k"]: r["top"] for r in collect_ranked(top, ["k"], name="top").collect()}
    assert lists == {"g": ["c", "a", "b"], "h": ["x"]}


def test_sql_views(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    out = sql_views(spark, {"left_side": a}, "SELECT v FROM left_side WHERE id > 1")
    assert [r[0] for r in out.collect()] == ["y"]


def test_simple_group_aggregates(spark):
    from lotlens.operators.aggregates import group_avg, group_count, group_min_max

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", 5.0)], "k string, p double")
    counts = dict(group_count(df, ["k"]).collect())
    assert counts == {"a": 3, "b": 1}
    ranges = {r["k"]: (r["min_p"], r["max_p"]) for r in group_min_max(df, ["k"], "p").collect()}
    assert ranges == {"a": (1.0, 2.0), "b": (5.0, 5.0)}
    means = dict(group_avg(df, ["k"], "p", "m", 1).collect())
    assert means == {"a": 1.5, "b": 5.0}


def test_table_scan(spark):
    from lotlens.sources.tables import table_scan

    spark.range(10).createOrReplaceTempView("ten_rows")
    assert table_scan(spark, "ten_rows").count() == 10


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from lotlens.__main__ import jobs, main

    assert "band_report" in jobs() and "stream_band_report" in jobs()
    assert main(["clean_audit", sf0001, "--output", str(tmp_path)]) == 0


def test_output_locations_follow_the_session(spark):
    from lotlens.paths import OUTPUT_DIR_CONF, checkpoint_dir, output_path, output_root, source_tag

    saved = spark.conf.get(OUTPUT_DIR_CONF, None)
    try:
        spark.conf.set(OUTPUT_DIR_CONF, "/shared/out/")
        assert output_root(spark) == "/shared/out"
        assert output_path(spark, "band_report", "/x/") == "/shared/out/band_report/x"
        spark.conf.unset(OUTPUT_DIR_CONF)
        assert output_root(spark) == checkpoint_dir(spark) + "/lotlens"
    finally:
        if saved is not None:
            spark.conf.set(OUTPUT_DIR_CONF, saved)
    assert source_tag("/data/a/") == source_tag("/data/a") != source_tag("/data/b")


def test_delimited_text_sink(spark, tmp_path):
    from lotlens.sources.sinks import delimited_text_sink

    df = spark.createDataFrame([("FORD", "FOCUS", 4), ("KIA", None, 2)], "make string, model string, n long")
    out = str(tmp_path / "lines")
    key = F.concat_ws("::", F.col("make"), F.coalesce(F.col("model"), F.lit("")))
    delimited_text_sink(df, out, [key, F.col("n")], sep="\t", header=["key", "n"], ordered_by=[F.col("make")])
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(["key\tn", "FORD::FOCUS\t4", "KIA::\t2"])
