from __future__ import annotations

import math
import re

import pytest

from lotlens.plans.salvage import salvage_damaged_export_job, salvaged_records


def fields_of(record):
    """Fields of one record, read sign by sign."""
    fields, at = [], 0
    while True:
        value = ""
        if record[at : at + 1] == '"':
            at += 1
            while at < len(record):
                if record[at] != '"':
                    value += record[at]
                elif record[at + 1 : at + 2] == '"':
                    value += '"'
                    at += 1
                else:
                    at += 1
                    break
                at += 1
        end = record.find(",", at)
        fields.append(value + (record[at:end] if end >= 0 else record[at:]))
        if end < 0:
            return fields
        at = end + 1


def plain_rows(lines):
    """The expected table from ``(file_name, line_number, line)`` in order."""
    records = []
    for file, number, line in lines:
        if re.match("[A-Z0-9]{17},", line):
            records.append([file, number, line])
        elif records and records[-1][0] == file:
            records[-1][2] += "\n" + line
    for file, number, record in records:
        fields = fields_of(record)
        reason = None
        if len(fields) < 66:
            reason = "fields"
        elif not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", fields[48]) or math.isinf(float(fields[48])):
            reason = "price"
        elif not re.fullmatch(r"\s*[+-]?\d+\s*", fields[65]):
            reason = "year"
        rest = (None,) * 5 if reason else (fields[42] or None, fields[45] or None, float(fields[48]), int(fields[65]), fields[12] or None)
        yield (file, number, reason, *rest)


def test_damaged_table(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/damaged_lines.parquet")
    expected = list(plain_rows(map(tuple, lines.select("file_name", "line_number", "line").orderBy("file_name", "line_number").collect())))
    got = salvage_damaged_export_job(spark, sf001, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == expected
    rejected = [r for r in expected if r[2]]
    assert rejected and tuple(spark.read.parquet(str(tmp_path / "counts")).first()) == (len(expected) - len(rejected), len(rejected))
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == len(expected) - len(rejected)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r["file_name"], r["line_number"], r["reject_reason"]) for r in quarantine) == [r[:3] for r in rejected]
    assert all(re.match("[A-Z0-9]{17},", r["record"]) for r in quarantine)


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1000])
def test_damage_of_every_kind(spark, chunk_lines):
    """Records with deliberately broken text, and made-up vehicle numbers."""
    texts = ["plain", '19" wheels', '"clean" title', '"a \\" b"', '"19\\""', '"never closed', '"two\n\nlines, ""fine"""', "", '"' + '""' * 30_000 + '"', '"']
    records = []
    for i, text in enumerate(texts * 2):
        price = ["9000", " 2.5e4 ", "n/a", "1e999", "-5", "", "NaN"][i % 7]
        year = ["2018", " 2017", "2019.0", "+2020", ""][i % 5]
        records.append(",".join([f"MADEUP{i:011d}", *[""] * 11, text, *[""] * 29, "Mk", "", "", "Md", "", "", price, *[""] * 16, year, *["more"] * (i % 3 == 2)]))
    records[3] = records[3].rsplit(",", 3)[0]
    lines = [("b", i, line) for i, line in enumerate(("vin,header\n\n" + "\n".join(records)).split("\n"), 1)] + [("a", 1, "no record here"), ("c", 1, records[0])]
    table = spark.createDataFrame(lines[::-1], "file_name string, line_number long, line string")
    got = salvaged_records(table, chunk_lines).drop("record").collect()
    assert sorted(map(tuple, got)) == sorted(plain_rows(sorted(lines)))


def test_no_lines(spark):
    assert salvaged_records(spark.createDataFrame([], "file_name string, line_number long, line string")).collect() == []
