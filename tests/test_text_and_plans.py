"""Text renderings of the reports, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest

from lotlens.plans.band_jobs import band_report_text_lines, model_summary_text_lines
from lotlens.plans.band_report import band_report
from lotlens.plans.model_report import model_price_summary
from tests.test_golden import ROWS, SCHEMA


@pytest.fixture(scope="module")
def cars(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_model_summary_text_lines(cars):
    lines = sorted(r[0] for r in model_summary_text_lines(model_price_summary(cars, "mapreduce")).collect())
    assert lines == [
        "FORD::FOCUS\t4\t19999.0\t50001.0\t35000.0\t2018|2019",
        "KIA::RIO\t2\t9000.0\t9500.0\t9250.0\t2018",
    ]


def test_band_text_lines_rdd(cars):
    lines = [r[0] for r in band_report_text_lines(band_report(cars, "rdd")).collect()]
    header = "city,year,num_auto_fascia_bassa,avg_days_fascia_bassa,top3_term_fascia_bassa,num_auto_fascia_media,avg_days_fascia_media,top3_term_fascia_media,num_auto_fascia_alta,avg_days_fascia_alta,top3_term_fascia_alta"
    assert lines.count(header) == 1
    body = sorted(line for line in lines if line != header)
    assert ",2020,1,5.0,city  no,,,,,," in body
    assert all(len(line.split(",")) == 11 for line in body)


def test_band_text_lines_mapreduce_order(cars):
    report = band_report(cars, "mapreduce", order=False)
    lines = [r[0] for r in band_report_text_lines(report, prefix="", sanitize=False, ordered=True).collect()]
    assert lines[0].startswith("city,year,num_auto_bassa,avg_days_bassa,top3_term_bassa,")
    assert lines[1:] == [
        "Austin,2018,1,10.0,clean car title,0,0.0,,0,0.0,",
        "Austin,2019,0,0.0,,2,22.5,a car new,1,7.0,café città",
        "Boston,2018,1,3.0,,0,0.0,,0,0.0,",
    ]


def test_mapreduce_report_is_written_as_lines(spark, sf0001, tmp_path):
    from lotlens.plans.band_jobs import band_report_mapreduce_job

    report = band_report_mapreduce_job(spark, sf0001, str(tmp_path / "lines")).collect()
    lines = [r["value"] for r in spark.read.text(str(tmp_path / "lines")).collect()]
    assert len(lines) == len(report) + 1
    assert sum(line.startswith("city,year,num_auto_bassa,avg_days_bassa,top3_term_bassa,") for line in lines) == 1
    first = report[0]
    assert any(line.startswith(f"{first['city']},{'' if first['year'] is None else first['year']},{first['num_auto_bassa']},") for line in lines)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_prune(spark, sf001):
    listings = spark.read.parquet(os.path.join(sf001, "car_listings.parquet"))
    band = band_report(listings)
    band.collect()
    text = plan_text(band)
    assert "Python" not in text and "ArrowEval" not in text
    assert "WindowGroupLimit" in text
    model = model_price_summary(listings)
    model.collect()
    mtext = plan_text(model)
    assert "Python" not in mtext
    assert "ReadSchema: struct<make_name:string,model_name:string,price:double,year:int>" in mtext


def test_line_assembly_reads_the_text_once(spark, sf001):
    from lotlens.sources.lines import export_records

    lines = spark.read.parquet(os.path.join(sf001, "listing_lines.parquet"))
    records = export_records(lines)
    records.collect()
    # The outer plan's final form; the header subquery inside has both forms of its own.
    final = plan_text(records).split("\n+- == Initial Plan ==")[0]
    # Text and quote rules: one scan each, the rest reused.
    assert final.count("FileScan parquet [file_name") == 2
    assert final.count("ReusedExchange [file_name") == 2
    # The header lines are looked up once.
    assert final.count("+- Subquery") == 1 and "ReusedSubquery" in final
