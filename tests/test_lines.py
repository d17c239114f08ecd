"""Raw export lines to records and fields, checked against Python's csv
reader over the same text."""

from __future__ import annotations

import csv
import io
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotlens.sources.lines import (
    drop_header_rows,
    export_records,
    split_fields,
    unquote,
)


def lines_frame(spark, files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def read_back(spark, text, chunk_lines, record_start=None):
    records = export_records(lines_frame(spark, {"f": text}), chunk_lines=chunk_lines, record_start=record_start).orderBy("line_number")
    return [r["fields"] for r in records.select(F.transform(split_fields("record"), unquote).alias("fields")).collect()]


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1 << 18])
def test_stray_quotes_leave_other_records_alone(spark, chunk_lines):
    """Deliberately careless quotes, made up for the test."""
    text = "\n".join(["h,i", 'a,19" wheels', "b,x", 'c,"19\\" wheels"', 'd,"two\nlines, ""both"" kept"', 'e,"clean" title', "f,z"])
    assert read_back(spark, text, chunk_lines) == [
        ["a", '19" wheels'], ["b", "x"], ["c", '19\\ wheels"'], ["d", 'two\nlines, "both" kept'], ["e", "clean title"], ["f", "z"]
    ]


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1 << 18])
def test_unclosed_text_ends_where_a_record_must_start(spark, chunk_lines):
    text = "\n".join(["h,i", "K1,x", 'K2,"never closed, \nsecond line', 'K3,"two\nlines"', "K4,y", 'K5,"19\\""', "K6,z", 'K7,"open'])
    assert read_back(spark, text, chunk_lines, record_start="^K[0-9],") == [
        ["K1", "x"], ["K2", "never closed, \nsecond line"], ["K3", "two\nlines"], ["K4", "y"], ["K5", '19\\"'], ["K6", "z"], ["K7", "open"]
    ]


@pytest.mark.parametrize("chunk_lines", [1, 3, 7])
def test_any_quotes_are_read_as_python_does(spark, chunk_lines):
    rng = random.Random(chunk_lines)
    files = {f"f{i}": "h\n" + "".join(rng.choice('ab,,"""\n\n\\') for _ in range(rng.randint(1, 60))) for i in range(150)}
    got = {}
    records = export_records(lines_frame(spark, files), chunk_lines=chunk_lines).orderBy("file_name", "line_number")
    for r in records.select("file_name", F.transform(split_fields("record"), unquote).alias("fields")).collect():
        got.setdefault(r["file_name"], []).append(r["fields"])
    for name, text in files.items():
        assert got.get(name, []) == [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec and rec != ["h"]], text


def test_header_removal_moves_no_lines(spark, sf001):
    """Also where nothing is small enough to be broadcast."""
    lines = spark.read.parquet(os.path.join(sf001, "listing_lines.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = drop_header_rows(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Join" not in plan and "hashpartitioning" not in plan


def test_field_split_round_trips_random_records(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list('ab ,"\n\r\t\\xé²') + [" "])
    field = st.text(alphabet, max_size=8)
    records = st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=40)
    seen: list[list[list[str]]] = []

    @settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
    @given(records)
    def collect(batch):
        seen.append(batch)

    collect()
    rows = []
    for b, batch in enumerate(seen):
        for i, values in enumerate(batch):
            out = io.StringIO()
            csv.writer(out, lineterminator="").writerow(values)
            rows.append((b, i, out.getvalue(), values))
    df = spark.createDataFrame([(b, i, text) for b, i, text, _ in rows], "b int, i int, record string")
    got = {
        (r["b"], r["i"]): r["fields"]
        for r in df.select("b", "i", F.transform(split_fields("record"), unquote).alias("fields")).collect()
    }
    for b, i, text, values in rows:
        expected = next(csv.reader(io.StringIO(text, newline="")))
        assert got[(b, i)] == expected, (text, values)


def test_many_escaped_quotes_in_one_field(spark):
    """A field with 100,000 doubled quotes is split like any other."""
    from pyspark.sql import functions as F

    from lotlens.sources.lines import FIELD_WITH_COMMA

    line = ',"' + '""' * 100_000 + '",b'
    found = spark.createDataFrame([(line,)], "line string").select(F.regexp_extract_all("line", F.lit(FIELD_WITH_COMMA), F.lit(1)).alias("f")).first()["f"]
    assert found == [line[1:-2], "b"]
