"""Releases, best buckets, balanced ranges and periods, on made-up logs with worked answers."""

import random

import pytest
from pyspark.sql import functions as F

from viewcast.operators import best_bucket, features, ranges, scoring
from viewcast.operators.model import Model
from viewcast.plans import periods, pipeline, releases
from viewcast.sources import store
from viewcast.sources.logs import LINES_SCHEMA


def log(spark, days):
    """``days``: day of March 2026 -> its lines, all of one file; every line stands twice."""
    rows = [(f"pagecounts-202603{day:02}-100000.gz", i + 1, line, None) for day, lines in days.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows * 2, LINES_SCHEMA)


def published(spark, root, word_bucket):
    """Store a model that puts every title with ``word`` into ``bucket``."""
    word, bucket = word_bucket
    model = Model(spark.createDataFrame([(word, bucket, 1.0)], "word string, bucket int, inverse_p double"),
                  spark.createDataFrame([(bucket, 5)], "bucket int, total long"), 100)
    store.publish_model(spark, root, model.likelihoods, model.totals, model.metadata(spark))


@pytest.mark.parametrize("word_bucket, rows", [
    # The day's means are 150 for Red_Cat (bucket 1) and 450 for Blue_Dog (bucket 4). The new model knows both.
    (("Cat", 1), {("new", 2, 2, 2, True), ("stored", 2, 1, 1, False)}),
    (("Cat", 3), {("new", 2, 2, 2, True), ("stored", 2, 1, 0, False)}),
])
def test_a_better_model_replaces_the_stored_one(spark, scratch, word_bucket, rows):
    published(spark, scratch, word_bucket)
    before = store.current_version(spark, scratch)
    lines = log(spark, {1: ["en Red_Cat 150 1", "en Blue_Dog 420 1"], 2: ["en Red_Cat 120 1", "en Red_Cat 180 1", "en Blue_Dog 450 1"]})
    assert {tuple(r) for r in releases.publish_if_better(spark, lines, scratch).collect()} == rows
    assert store.current_version(spark, scratch) != before
    assert {r["bucket"] for r in store.load_model(spark, scratch).totals.collect()} == {1, 4}


def test_a_model_that_is_no_better_changes_nothing(spark, scratch):
    published(spark, scratch, ("Cat", 1))
    before = store.current_version(spark, scratch)
    lines = log(spark, {1: ["en Red_Cat 150 1"], 2: ["en Red_Cat 160 1"]})
    found = {tuple(r) for r in releases.publish_if_better(spark, lines, scratch).collect()}
    assert found == {("new", 1, 1, 1, False), ("stored", 1, 1, 1, True)}
    assert store.current_version(spark, scratch) == before
    with pytest.raises(RuntimeError):      # someone else published since
        store.publish_tables(spark, scratch, {"totals": (spark.range(1), None)}, replaces=before + "-earlier")
    assert store.current_version(spark, scratch) == before


def test_best_buckets_equal_rank_one_and_open_fewer_rows(spark):
    rng = random.Random(1)
    totals = [(b, rng.choice([1, 3, 40, 5000]) + b % 3) for b in range(-1, 700)]
    words = [f"w{i}" for i in range(60)]
    likelihoods = [(w, b, float(rng.uniform(1, n))) for w in words for b, n in totals if rng.random() < 0.5] + [("w1", 9999, 1.0)]
    model = Model(spark.createDataFrame(likelihoods, "word string, bucket int, inverse_p double"),
                  spark.createDataFrame(totals, "bucket int, total long"), 50)
    titles = ["_".join(rng.choice(words + ["new", ""]) for _ in range(rng.randrange(1, 6))) for _ in range(150)]
    table = spark.createDataFrame([(t,) for t in titles + titles[:9]], "title string")
    for vocab_size in (1, 50, 12_360_740):
        model.vocab_size = vocab_size
        wanted = {(r["title"], r["bucket"], round(r["log_score"], 8)) for r in scoring.predict_titles(table, model).where("rank = 1").collect()}
        found = {(r["title"], r["bucket"], round(r["log_score"], 8)) for r in best_bucket.best_buckets(table, model).collect()}
        assert found == wanted
    # Of all candidates of a title, few stand in blocks whose bound reaches its best score.
    blocked = best_bucket.blocked_model(model)
    tokens = scoring.scoring_tokens(table.distinct()).where("word <> ''")
    bounds = best_bucket.block_bounds(tokens, blocked)
    every = best_bucket.bucket_scores_in(bounds, tokens, blocked)
    limits = every.groupBy("title").agg(F.min("score").alias("limit"))
    opened = best_bucket.bucket_scores_in(bounds.join(limits, "title").where("score <= limit"), tokens, blocked)
    assert opened.count() < every.count() / 2


def test_coverage_names_every_reason(spark):
    likelihoods = spark.createDataFrame([("Cat", 1, 2.0), ("Cat", 2, 2.0), ("Dog", 7, 2.0)], "word string, bucket int, inverse_p double")
    totals = spark.createDataFrame([(1, 4), (2, 4)], "bucket int, total long")
    titles = spark.createDataFrame([("Cat__Cat",), ("Cat__Cat",), ("Dog",), ("cat_x",), ("__",)], "title string")
    assert {tuple(r) for r in scoring.forecast_coverage(titles, likelihoods, totals).collect()} == {
        ("Cat__Cat", 3, 2, 2, "forecast"), ("Dog", 1, 1, 0, "no_total"), ("cat_x", 2, 0, 0, "unknown_words"), ("__", 0, 0, 0, "no_words")}


def test_ranges_hold_equally_many_records(spark):
    views = [int(1.02 ** i) for i in range(1000)]
    training = spark.createDataFrame([(v,) for v in views], "views int")
    borders = ranges.range_borders(training)
    for i, border in enumerate(borders, 10 - len(borders)):
        assert border in views
        assert sum(v < border for v in views) <= (i / 10 + 0.01) * 1000 and sum(v <= border for v in views) >= (i / 10 - 0.01) * 1000
    limits = ranges.range_limits(ranges.label_ranges(training, borders)).orderBy("bucket").collect()
    assert [r["upper_views"] for r in limits[:-1]] == borders and limits[0]["lower_views"] == 1
    assert all(a["upper_views"] < b["lower_views"] for a, b in zip(limits, limits[1:]))
    assert ranges.range_borders(training.limit(0)) == []


def test_balanced_forecast_stores_its_ranges(spark, scratch):
    lines = log(spark, {1: [f"en {'Rare' if v < 200 else 'Known'}_{v} {v} 1" for v in range(101, 301)]})
    best = releases.balanced_range_forecast(spark, lines, scratch).where("rank = 1 AND title = 'Rare_110'").first()
    assert best["lower_views"] <= 110 <= best["upper_views"] and best["upper_views"] - best["lower_views"] < 25
    assert store.read_current(spark, scratch, "ranges").count() == 10


def test_windows_equal_a_fresh_training_and_count_files_once(spark, scratch):
    days = {1: ["en A_B 5 1", "en A 150 1"], 2: ["en B 7 1", "en C_D x 1"], 5: ["en A_C 5 1"]}
    periods.rolling_window_train(spark, log(spark, {2: days[2]}), scratch)
    periods.rolling_window_train(spark, log(spark, days), scratch)           # day 1 is late, day 5 new
    found = periods.rolling_window_train(spark, log(spark, days), scratch)   # nothing new
    for end, inside in ((1, [1]), (2, [1, 2]), (5, [5])):
        fresh = pipeline.train_on_log(log(spark, {d: days[d] for d in inside}))
        rows = found.where(F.dayofmonth("window_end") == end).select("word", "bucket", "n", "total", "inverse_p")
        assert sorted(rows.collect()) == sorted(fresh.likelihoods.select(*rows.columns).collect())
        settings = periods.window_models(spark, f"{scratch}/counted")[1].where(F.dayofmonth("window_end") == end).first()
        assert (settings["vocab_size"], settings["records"]) == (fresh.vocab_size, fresh.record_count())


def test_periods_merge_hourly_summaries(spark):
    words = {1: range(0, 3000), 2: range(2000, 9000), 4: range(100, 200)}
    lines = log(spark, {day: [f"en w{i}_x {i} 1" for i in part] for day, part in words.items()} | {3: ["bad line"]})
    found = periods.vocabulary_by_period(periods.hourly_vocabulary(lines)).collect()
    assert len(found) == 10
    for r in found:
        inside = [words.get(d, ()) for d in range(r["first_day"].day, r["last_day"].day + 1)]
        exact = len(set().union(*inside)) + any(map(len, inside))
        assert r["token_count"] == 2 * sum(map(len, inside))
        assert abs(r["vocab_size_estimate"] - exact) <= 0.03 * exact
    assert periods.vocabulary_by_period(periods.hourly_vocabulary(lines.limit(0))).count() == 0


def test_samples_of_parts_merge_to_the_sample_of_all(spark):
    lines = spark.createDataFrame([(f"f{i % 7}", i, f"t{i * i % 90}") for i in range(400)], "file_name string, line_no long, title string")
    whole = features.smallest_draws(features.title_draws(lines), 20).collect()
    parts = [features.smallest_draws(features.title_draws(lines.where(F.col("line_no") % 3 == k)), 20) for k in range(3)]
    assert len(whole) == 20
    assert features.smallest_draws(parts[2].unionAll(parts[0]).unionAll(parts[1]), 20).collect() == whole
