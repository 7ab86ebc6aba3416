"""Sinks read back: model text export, stored model, per-title prediction layout."""

import os

import pytest

from conftest import data_dir
from golden import golden_lines
from viewcast.plans import jobs, pipeline
from viewcast.sources import model_text, store


@pytest.fixture(scope="module")
def trained(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/pagecount_lines.parquet")
    return pipeline.train_on_log(lines)


def test_export_reads_back_as_the_same_model(spark, trained, scratch):
    out = os.path.join(scratch, "model")
    jobs.export_model(spark, trained, out)
    exported = model_text.read_model_text(spark, f"{out}/export")
    back = {(r["word"], r["bucket"]): r["inverse_p"]
            for r in jobs.published_likelihoods(exported).collect()}
    want = {(r["word"], r["bucket"]): r["inverse_p"] for r in trained.likelihoods.collect()}
    assert back.keys() == want.keys()
    assert all(abs(back[k] - want[k]) <= 1e-12 * want[k] for k in want)
    totals = {r["bucket"]: r["total"] for r in model_text.import_bucket_totals(exported).collect()}
    assert totals == {r["bucket"]: r["total"] for r in trained.totals.collect()}
    lines = [r["value"] for r in spark.read.text(f"{out}/export/dataset=RANGE").collect()]
    assert all("E" not in ln.split(" ")[2] and not ln.endswith(".") for ln in lines)


def test_plain_decimal_format(spark):
    from viewcast.functions import plain_decimal
    df = spark.createDataFrame([(3.0,), (2.5,), (12360740.0,), (1 / 3,)], "x DOUBLE")
    got = [r[0] for r in df.select(plain_decimal("x")).collect()]
    assert got[:3] == ["3", "2.5", "12360740"]
    assert float(got[3]) == pytest.approx(1 / 3, rel=1e-15)


def test_second_publish_replaces_the_first(spark, scratch):
    root = os.path.join(scratch, "stored")
    first = spark.createDataFrame([("Old", 1, 2.0)], "word STRING, bucket INT, inverse_p DOUBLE")
    second = spark.createDataFrame([("New", 3, 4.0)], "word STRING, bucket INT, inverse_p DOUBLE")
    store.publish_model(spark, root, first)
    store.publish_model(spark, root, second)
    rows = [tuple(r) for r in store.read_stored_likelihoods(spark, root).collect()]
    assert rows == [("New", 3, 4.0)]


def test_lookup_pushes_word_filter(spark, scratch, capsys):
    root = os.path.join(scratch, "stored")
    stored = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 3.0), ("a", 2, 1.0)],
                                   "word STRING, bucket INT, inverse_p DOUBLE")
    store.publish_model(spark, root, stored)
    found = store.lookup_model_words(store.read_stored_likelihoods(spark, root), ["a", "c", "a"])
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, 2.0), ("a", 2, 1.0)]
    found.explain("formatted")
    assert "In(word, [a,c])" in capsys.readouterr().out


def test_per_title_layout_keeps_text_titles(spark, scratch):
    ranked = spark.createDataFrame(
        [("007", 1, 5, 1.0), ("007", 2, 3, 2.0), ("", 1, 0, 1.0), ("Caf%C3%A9", 1, 2, 0.5)],
        "title STRING, rank INT, bucket INT, log_score DOUBLE")
    out = os.path.join(scratch, "per-title")
    store.write_predictions(ranked, out, per_title=True)
    back = sorted(tuple(r) for r in store.read_predictions_layout(spark, out).collect())
    assert back == [("", 1, 0), ("007", 1, 5), ("007", 2, 3), ("Caf%C3%A9", 1, 2)]


def test_text_log_files_by_prefix(spark, scratch):
    import gzip
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "pagecounts-1"), "w") as f:
        f.write("en A 5 1\nen B 6 1\n")
    with gzip.open(os.path.join(folder, "pagecounts-2.gz"), "wt") as f:
        f.write("en C 7 1\n")
    with open(os.path.join(folder, "projectcounts-1"), "w") as f:
        f.write("en - 9 1\n")
    from viewcast.sources.logs import parse_log_records, read_log_text
    titles = sorted(r["title"] for r in parse_log_records(read_log_text(spark, folder)).collect())
    assert titles == ["A", "B", "C"]


def test_golden_report_text(spark, scratch):
    out = os.path.join(scratch, "profile")
    jobs.profile_job(golden_lines(spark), out)
    assert [r["value"] for r in spark.read.text(out).collect()] == [
        "3000000000 Internationalization 20"]
    with pytest.raises(Exception):
        jobs.profile_job(golden_lines(spark), out)
