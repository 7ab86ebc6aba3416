"""Physical plans: built-in expressions only, no all-pairs joins, pruned and filtered scans."""

import pytest

from conftest import data_dir
from viewcast.operators import scoring
from viewcast.plans import pipeline

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/pagecount_lines.parquet")


def test_training_scan_is_pruned_and_filtered(lines, capsys):
    plan = _plan(pipeline.training_records(lines), capsys)
    assert "StringStartsWith(file_name,pagecounts-)" in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES)


def test_forecast_plan_has_no_python_or_pairs(lines, capsys):
    trained = pipeline.train_on_log(lines)
    ranked = scoring.predict_titles(pipeline.pick_titles(lines), trained)
    plan = _plan(ranked, capsys)
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES)
    assert "BroadcastHashJoin" in plan


def test_results_do_not_depend_on_partitioning(spark, lines):
    def forecast():
        trained = pipeline.train_on_log(lines)
        ranked = scoring.predict_titles(pipeline.pick_titles(lines), trained)
        return sorted((r["title"], r["rank"], r["bucket"]) for r in ranked.collect())

    before = forecast()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = forecast()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from viewcast.operators.joins import is_small
    titles = spark.createDataFrame([("x" * 300,)] * 50, "title STRING")
    assert is_small(titles, max_rows=100)
    assert not is_small(titles, max_rows=10)
    assert not is_small(titles, max_rows=100, max_bytes=1000)


def test_top_words_limit_runs_before_the_shuffle(lines, capsys):
    from viewcast.operators.model import top_words_per_bucket
    trained = pipeline.train_on_log(lines)
    plan = _plan(top_words_per_bucket(trained.likelihoods), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
