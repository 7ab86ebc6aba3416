"""Resumable jobs: hourly backfill, file merges and the full chain give the same
rows after a stop and a rerun."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from conftest import data_dir
from viewcast.plans import incremental, jobs, pipeline
from viewcast.plans.reference_sql import INCREMENTAL_TRAIN_MERGE_SQL, TRAIN_JOB_SQL
from viewcast.sources.logs import LINES_SCHEMA


@pytest.fixture(scope="module")
def lines(spark):
    # The first two days of the smallest log keep the hourly loop short.
    table = spark.read.parquet(f"{data_dir('sf0.001')}/pagecount_lines.parquet")
    return table.where(F.col("file_name") < "pagecounts-20260303-000000")


@pytest.fixture(scope="module")
def tables(spark, lines, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("subset"))
    lines.write.parquet(f"{folder}/pagecount_lines.parquet")
    return duckdb_tables_only_lines(folder)


def duckdb_tables_only_lines(folder):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pagecount_lines AS SELECT * FROM read_parquet('{folder}/pagecount_lines.parquet')")
    return con


def test_backfill_resumes_after_a_stop(spark, lines, tables, scratch):
    root = os.path.join(scratch, "ingested")
    incremental.ingest_log_files(spark, lines, root)
    records = incremental.read_ingested(spark, root)
    run = os.path.join(scratch, "backfill")
    assert incremental.backfill_by_hour(spark, records, run, stop_after=5) is None
    assert incremental.backfill_by_hour(spark, records, run, stop_after=3) is None
    final = incremental.backfill_by_hour(spark, records, run)
    assert compare(final, tables, TRAIN_JOB_SQL) is None


def test_merge_applies_each_file_once(spark, lines, tables, scratch):
    root = os.path.join(scratch, "merge")
    assert incremental.merge_landed_files(spark, lines, root, max_files=10) == 10
    first = incremental.merge_all_landed(spark, lines, root, max_files=10)
    assert incremental.merge_landed_files(spark, lines, root) == 0
    assert compare(first, tables, INCREMENTAL_TRAIN_MERGE_SQL) is None


def test_merge_stopped_before_its_counts_is_finished(spark, scratch):
    rows = [(f"pagecounts-20260302-0{hour}0000.gz", 1, f"en A_{hour} 5 1", None) for hour in range(4)]
    log = spark.createDataFrame(rows, LINES_SCHEMA)
    assert incremental.merge_landed_files(spark, log, scratch, max_files=2) == 2
    files, _ = incremental._merge_tables(spark, scratch)
    files.add(1, log.where("file_name LIKE '%-020000.gz'").select("file_name", "landed_at"))
    # The file that the stopped merge had taken comes first, then the rest.
    assert [incremental.merge_landed_files(spark, log, scratch, max_files=2) for _ in range(3)] == [1, 1, 0]
    counts = {r["word"]: r["n"] for r in incremental.merged_counts(spark, scratch).collect()}
    assert counts == {None: 4, "A": 4, "0": 1, "1": 1, "2": 1, "3": 1}
    likelihoods = {r["word"]: r["inverse_p"] for r in incremental.merged_likelihoods(spark, scratch).collect()}
    assert likelihoods["A"] == 1 and likelihoods["3"] == 4


def test_chain_parses_the_log_once(spark, lines, scratch):
    """Once its valid records are stored, the chain needs no log line any more."""
    jobs.retrain_and_forecast(spark, lines, scratch)
    unreadable = lines.withColumn("line", F.raise_error(F.lit("the log was read again")).cast("string"))
    assert jobs.forecast_vs_truth(spark, unreadable, scratch).count() > 0


def test_chain_rerun_gives_same_predictions(spark, lines, scratch):
    run = os.path.join(scratch, "chain")
    first = sorted(tuple(r) for r in jobs.retrain_and_forecast(spark, lines, run).collect())
    again = sorted(tuple(r) for r in jobs.retrain_and_forecast(spark, lines, run).collect())
    assert first == again
    direct = jobs.popular_title_forecast(lines)
    assert len(first) <= direct.count()


def test_ingest_rerun_replaces(spark, lines, scratch):
    root = os.path.join(scratch, "ingest")
    incremental.ingest_log_files(spark, lines, root)
    incremental.ingest_log_files(spark, lines, root)
    ingested = incremental.read_ingested(spark, root)
    assert ingested.count() == ingested.select("file_name", "line_no").distinct().count()
    assert ingested.count() == pipeline.log_records(lines).dropDuplicates(
        ["file_name", "line_no"]).count()


def test_ingest_quarantine_holds_field_count_lines(spark, lines, scratch):
    from viewcast.operators.quality import quarantine_lines
    from viewcast.sources.logs import scan_pagecount_files
    root = os.path.join(scratch, "ingest")
    incremental.ingest_log_files(spark, lines, root)
    got = sorted(tuple(r) for r in incremental.read_ingest_quarantine(spark, root).collect())
    want = sorted(tuple(r) for r in quarantine_lines(scan_pagecount_files(lines)).where(
        F.col("reason") == "field_count").collect())
    assert got == want


def test_ledger_reuses_finished_steps_and_redoes_failed_ones(spark, scratch):
    from viewcast.plans.ledger import RunLedger
    run = os.path.join(scratch, "ledger")
    calls = []

    def write(tag):
        def step(path):
            calls.append(tag)
            spark.createDataFrame([(tag,)], "v STRING").write.parquet(path)
        return step

    def broken(path):
        calls.append("broken")
        raise RuntimeError("stopped before the step finished")

    ledger = RunLedger(spark, run)
    first = ledger.run("a", write("a"))
    with pytest.raises(RuntimeError):
        ledger.run("b", broken)
    again = RunLedger(spark, run)
    assert again.run("a", write("a-again")) == first
    second = again.run("b", write("b"))
    assert calls == ["a", "broken", "b"]
    assert [r["v"] for r in spark.read.parquet(second).collect()] == ["b"]
