"""Scoring spreads over tasks by the rows that titles match, not by the size of the title list."""

import pytest
from pyspark.sql import functions as F

from viewcast.operators import best_bucket, joins, scoring
from viewcast.operators.model import Model

TITLES = [f"a_b{i % 7}_{i}" for i in range(40)]


@pytest.fixture()
def model(spark):
    """Two hundred buckets know the word ``a``; some know others."""
    known = [("a", b, 1.0 + b % 5) for b in range(200)] + [(f"b{i}", 30 * i, 2.0) for i in range(6)]
    return Model(spark.createDataFrame(known, "word string, bucket int, inverse_p double"),
                 spark.createDataFrame([(b, 5 + b % 11) for b in range(200)], "bucket int, total long"), 100)


@pytest.fixture()
def titles(spark):
    return spark.createDataFrame([(t,) for t in TITLES], "title string")


def rows(df):
    return sorted((*r[:-1], round(r[-1], 8)) for r in df.collect())


def test_best_buckets_store_one_row_per_title(titles, model, monkeypatch):
    wanted = [(t, b, s) for t, rank, b, s in rows(scoring.predict_titles(titles, model)) if rank == 1]
    stored = []

    def store(df, keep=best_bucket.reliable_checkpoint):
        table = keep(df)
        stored.extend([table.count()] if "title" in table.columns else [])
        return table

    monkeypatch.setattr(best_bucket, "reliable_checkpoint", store)
    assert rows(best_bucket.best_buckets(titles, model)) == wanted
    assert stored and max(stored) <= len(TITLES)
    monkeypatch.setattr(joins, "SMALL_ROWS", 70)         # the model is joined in parts
    assert rows(best_bucket.best_buckets(titles, model)) == wanted


def test_few_titles_with_many_matches_use_many_tasks(titles, model, monkeypatch):
    wanted = rows(scoring.predict_titles(titles, model))
    assert len(wanted) == 200 * len(TITLES)
    monkeypatch.setattr(scoring, "TASK_ROWS", 500)
    spread = scoring.predict_titles(titles, model)
    assert rows(spread) == wanted
    assert spread.select(F.spark_partition_id()).distinct().count() > 4
    monkeypatch.setattr(joins, "SMALL_ROWS", 70)         # the model is joined in parts
    assert rows(scoring.predict_titles(titles, model)) == wanted


def test_coverage_uses_many_tasks_and_a_model_in_parts(titles, model, monkeypatch):
    covered = lambda: scoring.forecast_coverage(titles, model.likelihoods, model.totals)
    wanted = sorted(covered().collect())
    assert all(r["buckets"] == 200 for r in wanted)
    monkeypatch.setattr(scoring, "TASK_ROWS", 500)
    assert covered().select(F.spark_partition_id()).distinct().count() > 4
    monkeypatch.setattr(joins, "SMALL_ROWS", 70)
    assert sorted(covered().collect()) == wanted
