"""Inputs that must stop a job rather than give a quiet wrong answer."""

import os

import pytest

from viewcast.plans import jobs
from viewcast.sources import model_text

SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def test_unparsable_likelihood_line_fails(spark):
    # Made-up export lines; the third has a bucket that is not an integer.
    rows = [("export/RANGE-r-00000", 1, "Main 0 2"), ("export/TOTAL-r-00000", 1, "0 6"),
            ("export/RANGE-r-00000", 2, "Page x 3")]
    lines = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(Exception, match="unparsable likelihood line"):
        model_text.import_likelihoods(lines).collect()


def test_bad_total_lines_are_skipped_and_repeats_summed(spark):
    rows = [("export/TOTAL-r-00000", 1, "17 n/a"), ("export/TOTAL-r-00001", 1, "x 12"),
            ("export/TOTAL-r-00002", 1, ""), ("export/TOTAL-r-00002", 2, "3 398"),
            ("export/TOTAL-r-00003", 1, "3 2"), ("export/_logs/job.log", 1, "task 1 done")]
    totals = model_text.import_bucket_totals(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in totals] == [(3, 400)]


def test_export_without_totals_fails(spark):
    rows = [("export/RANGE-r-00000", 1, "Main 0 2")]
    with pytest.raises(FileNotFoundError):
        jobs.stored_model(spark, spark.createDataFrame(rows, SCHEMA))


def test_missing_model_folder_fails(spark, scratch):
    with pytest.raises(Exception):
        model_text.read_model_text(spark, os.path.join(scratch, "absent")).collect()


def test_report_refuses_an_existing_path(spark, scratch):
    from viewcast.sources.store import write_report
    df = spark.createDataFrame([("a",)], "w STRING")
    out = os.path.join(scratch, "words")
    write_report(df, out)
    with pytest.raises(Exception):
        write_report(df, out)
