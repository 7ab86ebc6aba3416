"""Forecasts are stored before they are laid out in a folder per title, which reads them twice."""

from pyspark.sql import functions as F

from conftest import data_dir
from viewcast.plans import queries
from viewcast.sources import store


def test_layout_reads_stored_forecasts(spark, monkeypatch, capsys):
    given = []

    def write(ranked, path, per_title, keep=store.write_predictions):
        given.append(ranked)
        keep(ranked.where("rank = 1").limit(3), path, per_title=per_title)

    monkeypatch.setattr(store, "write_predictions", write)
    assert queries.predictions_per_title_layout(spark, data_dir("sf0.001")).count() == 3
    given[0].explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Join" not in plan and "Window" not in plan


def test_many_title_folders_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "TASK_FOLDERS", 5)
    ranked = spark.range(60).selectExpr("concat('t', id % 30) AS title", "int(id / 30) + 1 AS rank", "int(id) AS bucket")
    store.write_predictions(ranked, f"{scratch}/out", per_title=True)
    tasks = spark.read.text(f"{scratch}/out/buckets").select(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1))
    assert tasks.distinct().count() > 2
    assert sorted(store.read_predictions_layout(spark, f"{scratch}/out").collect()) == sorted(ranked.collect())
