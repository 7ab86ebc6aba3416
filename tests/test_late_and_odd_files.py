"""Late, misdated and unnamed log files, long titles and broken exports lose nothing silently."""

import datetime

import pytest

from viewcast.operators import scoring
from viewcast.operators.model import Model
from viewcast.plans import incremental, jobs
from viewcast.sources import model_text, store
from viewcast.sources.logs import LINES_SCHEMA


def lines(spark, *rows):
    return spark.createDataFrame([(name, no, line, None) for name, no, line in rows], LINES_SCHEMA)


def test_titles_of_any_length_have_a_folder(spark, scratch):
    titles = ["x" * 317, "007", "", "a/b=c"]
    ranked = spark.createDataFrame([(t, r, 10 - r, 0.5) for t in titles for r in (1, 2)],
                                   "title STRING, rank INT, bucket INT, log_score DOUBLE")
    store.write_predictions(ranked, f"{scratch}/p", per_title=True)
    back = {tuple(r) for r in store.read_predictions_layout(spark, f"{scratch}/p").collect()}
    assert back == {(t, r, 10 - r) for t in titles for r in (1, 2)}


def test_hours_stay_apart_when_clocks_go_back(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = lines(spark, *[(f"pagecounts-20261101-{h:02}0000.gz", 1, f"en A{h} 5 1") for h in (4, 5, 6, 7)])
        incremental.ingest_log_files(spark, log, f"{scratch}/i")
        records = incremental.read_ingested(spark, f"{scratch}/i")
        assert records.select("file_hour").distinct().count() == 4
        assert incremental.backfill_by_hour(spark, records, f"{scratch}/b").count() == 4
        assert incremental.read_ingest_quarantine(spark, f"{scratch}/i").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_backfill_redoes_a_half_written_hour_and_reports_names_without_one(spark, scratch):
    hour = datetime.datetime(2026, 3, 2, 5)
    kind = "file_name STRING, line_no BIGINT, file_hour TIMESTAMP, project STRING, title STRING, views BIGINT, bytes BIGINT"
    records = spark.createDataFrame([("f", 1, hour, "en", "A_B_C_D", 5, 1)], kind)
    seconds = records.selectExpr("unix_seconds(file_hour)").first()[0]
    spark.createDataFrame([(0, "A", 1)], incremental.COUNTS_SCHEMA).write.parquet(f"{scratch}/hours/{seconds}/attempt-x")
    assert incremental.backfill_by_hour(spark, records, scratch).count() == 4
    unnamed = spark.createDataFrame([("pagecounts-backfill.gz", 1, None, "en", "A", 5, 1)], kind)
    with pytest.raises(ValueError, match="pagecounts-backfill"):
        incremental.backfill_by_hour(spark, unnamed, f"{scratch}/other")


def test_imported_models_may_hold_long_words(spark):
    likelihoods = spark.createDataFrame([("Internationalization", 3, 2.0)], "word STRING, bucket INT, inverse_p DOUBLE")
    totals = spark.createDataFrame([(3, 4)], "bucket INT, total BIGINT")
    titles = spark.createDataFrame([("Internationalization",)], "title STRING")
    assert scoring.predict_titles(titles, Model(likelihoods, totals, 10)).count() == 1


def test_broken_exports_fail(spark):
    kind = "file_name STRING, line_no BIGINT, line STRING"
    bad = spark.createDataFrame([("export/RANGE-r-00000", 1, "word x 2.5")], kind)
    with pytest.raises(Exception, match="unparsable likelihood line"):
        model_text.import_likelihoods(bad).count()
    with pytest.raises(FileNotFoundError):
        jobs.stored_model(spark, spark.createDataFrame([("export/TOTAL-r-00000", 1, "3 4")], kind))
