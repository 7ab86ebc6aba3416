"""Operators on the hand-made log, against answers worked out by hand."""

import math

import pytest

from golden import golden_lines
from viewcast.operators import corpus, evaluation, features, model, scoring
from viewcast.plans import pipeline
from viewcast.sources import logs


@pytest.fixture(scope="module")
def lines(spark):
    return golden_lines(spark)


def test_parse_filter_bucket_counts(lines):
    records = logs.parse_log_records(lines)
    assert records.count() == 14
    assert features.valid_title_records(records).count() == 12
    assert features.view_buckets(records).count() == 10


def test_parsed_fields(lines):
    rows = {r["line_no"]: r for r in logs.parse_log_records(lines).collect()}
    assert rows[15]["views"] == 50 and rows[15]["bytes"] is None
    assert rows[12]["views"] is None
    assert rows[16]["views"] == 3_000_000_000


def test_profile(lines):
    row = corpus.corpus_profile(pipeline.log_records(lines)).first()
    assert tuple(row) == (3_000_000_000, "Internationalization", 20)


def test_vocabulary_and_stats(lines):
    words = sorted(r["word"] for r in corpus.vocabulary(pipeline.log_records(lines)).collect())
    assert words == ["Broken", "Crash", "Huge", "Main", "New", "Page", "Street", "Views",
                     "York", "dummy"]
    stats = corpus.vocabulary_stats(pipeline.valid_records(lines)).first()
    assert (stats["vocab_size"], stats["token_count"]) == (10, 23)


def test_popular_titles(lines):
    titles = sorted(r["title"] for r in pipeline.pick_titles(lines).collect())
    assert titles == ["Main_Page", "Main_Page", "New_Page"]


def test_average_views(spark, lines):
    listed = spark.createDataFrame(
        [("Main_Page",), ("Main_Page",), ("Special:Search",), ("Missing",)], "title STRING")
    means = evaluation.average_views(pipeline.records_with_views(lines), listed)
    got = {r["title"]: r["avg_views"] for r in means.collect()}
    assert got == {"Main_Page": 140.0, "Special:Search": 9000.0}


def test_model(lines):
    trained = pipeline.train_on_log(lines)
    totals = {r["bucket"]: r["total"] for r in trained.totals.collect()}
    assert totals == {0: 6, 1: 3, 2: 1}
    got = {(r["bucket"], r["word"]): r["inverse_p"] for r in trained.likelihoods.collect()}
    want = {(0, "Main"): 2, (0, "Page"): 3, (0, "Crash"): 6, (0, "New"): 6, (0, "Street"): 6,
            (0, "York"): 6, (0, "dummy"): 6, (1, "New"): 1.5, (1, "Page"): 1.5, (1, "Main"): 3,
            (1, "York"): 3, (2, "Main"): 1, (2, "Page"): 1}
    assert got == want
    priors = {r["bucket"]: r["inverse_prior"] for r in model.bucket_priors(trained.totals).collect()}
    assert priors == pytest.approx({0: 10 / 6, 1: 10 / 3, 2: 10.0})


def test_predictions_with_small_vocabulary(spark, lines):
    trained = pipeline.train_on_log(lines, vocab_size=10)
    titles = ["New_York", "Main_Page", "New_New", "New__York", "New_York__", "Street_Zzz", "main"]
    ranked = scoring.predict_titles(spark.createDataFrame([(t,) for t in titles], "title STRING"),
                                    trained)
    got = {}
    for r in ranked.orderBy("title", "rank").collect():
        got.setdefault(r["title"], []).append((r["bucket"], round(math.exp(r["log_score"]), 6)))
    assert got == {
        "New_York": [(1, 15.0), (0, 60.0)],
        "Main_Page": [(0, 10.0), (2, 10.0), (1, 15.0)],
        "New_New": [(1, 7.5), (0, 60.0)],
        "New__York": [(1, 195.0), (0, 960.0)],
        "New_York__": [(1, 15.0), (0, 60.0)],
        "Street_Zzz": [(0, 160.0)],
    }


def test_view_edge_cases(spark):
    lines = golden_lines(spark, ["en A +5 1", "en B 007 1", "en C -50 1", "en D -150 1",
                                 "en E 1.5 1", "en F 1e2 1", "en G 1_000 1", "en H 5\t 1"])
    got = {r["title"]: r["views"] for r in logs.parse_log_records(lines).collect()}
    assert got == {"A": 5, "B": 7, "C": -50, "D": -150, "E": None, "F": None, "G": None,
                   "H": None}
    buckets = {r["title"]: r["bucket"] for r in pipeline.training_records(lines).collect()}
    assert buckets == {"A": 0, "B": 0, "C": 0, "D": -1}


def test_empty_title_and_underscores(spark):
    lines = golden_lines(spark, ["en  5 10", "en ___ 5 10"])
    training = pipeline.training_records(lines)
    assert training.count() == 2
    totals = {r["bucket"]: r["total"] for r in model.bucket_totals(training).collect()}
    assert totals == {0: 2}
    tokens = features.title_tokens(pipeline.log_titles(lines)).collect()
    assert [(r["title"], r["pos"], r["word"]) for r in tokens] == [("", 0, "")]


def test_mean_does_not_wrap(spark):
    lines = golden_lines(spark, ["en Big 2000000000 1", "de Big 2000000000 1"])
    listed = spark.createDataFrame([("Big",)], "title STRING")
    row = evaluation.average_views(pipeline.records_with_views(lines), listed).first()
    assert row["avg_views"] == 2_000_000_000.0


def test_empty_log(spark):
    lines = golden_lines(spark, ["only three fields"])
    assert tuple(corpus.corpus_profile(pipeline.log_records(lines)).first()) == (0, "", 0)
    stats = corpus.vocabulary_stats(pipeline.valid_records(lines)).first()
    assert (stats["vocab_size"], stats["token_count"]) == (0, 0)
    assert pipeline.training_records(lines).count() == 0


def test_many_unseen_words_stay_finite(spark):
    lines = golden_lines(spark, ["en Known 5 1"])
    trained = pipeline.train_on_log(lines, vocab_size=12_360_740)
    title = "_".join(["Known"] + [f"zz{i}" for i in range(50)])
    ranked = scoring.predict_titles(spark.createDataFrame([(title,)], "title STRING"), trained)
    score = ranked.first()["log_score"]
    assert math.isfinite(score) and score > 0


def test_copies_count_once(spark):
    rows = [("pagecounts-20260302-000000-000", 1, "en Same 150 1", None)] * 3
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING, "
                                        "landed_at TIMESTAMP")
    assert pipeline.pick_titles(lines).count() == 1
    assert model.bucket_totals(pipeline.training_records(lines)).first()["total"] == 1


def test_prefix_selects_log_files(spark):
    rows = [("pagecounts-1", 1, "en A 5 1", None), ("pagecounts-2.gz", 1, "en B 5 1", None),
            ("projectcounts-1", 1, "en - 5 1", None)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING, "
                                        "landed_at TIMESTAMP")
    names = sorted(r["file_name"] for r in logs.scan_pagecount_files(lines).collect())
    assert names == ["pagecounts-1", "pagecounts-2.gz"]
