"""Models and vocabularies of single days and periods, from small stored summaries of the log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewcast.functions import feature_words
from viewcast.operators.features import DEFAULT_MAX_LEN, title_word_occurrences, view_buckets
from viewcast.plans import pipeline
from viewcast.plans.ledger import RunLedger
from viewcast.session import reliable_checkpoint
from viewcast.sources.logs import LOG_PREFIX, name_hour

WINDOW_DAYS = 3
SKETCH_LG_SIZE = 15      # 2^15 registers, about 16 KB an hour; the error is 0.6%
DELTA_SCHEMA = "day DATE, bucket INT, word STRING, n BIGINT"


def count_new_files(spark: SparkSession, lines: DataFrame, run_dir: str) -> int:
    """Add the daily counts of log files that are not counted yet; returns how many files there were.

    Per day and bucket the records with each word are kept, and under a NULL word all of
    them. A NULL bucket holds the words of all valid titles, whatever their views: the
    vocabulary. The files and their counts are one step of the run's ledger, so a file is
    counted once, however often the job runs or stops.
    """
    ledger = RunLedger(spark, run_dir)
    done = list(ledger.completed().values())
    files = lines.where(F.col("file_name").startswith(LOG_PREFIX)).select("file_name").distinct()
    if done:
        files = files.join(spark.read.parquet(*[f"{path}/files" for path in done]), "file_name", "left_anti")
    files = reliable_checkpoint(files)
    found = files.count()
    if found:
        valid = pipeline.shared_valid_records(lines.join(files, "file_name", "left_semi"))
        day = F.to_date(name_hour("file_name")).alias("day")
        words = F.concat(feature_words("title", DEFAULT_MAX_LEN), F.array(F.lit(None).cast("string")))
        records = view_buckets(valid).select(day, "bucket", F.explode(words).alias("word"))
        known = valid.select(day, F.lit(None).cast("int").alias("bucket"), F.explode(feature_words("title", DEFAULT_MAX_LEN)).alias("word"))
        counts = records.unionByName(known).where("day IS NOT NULL").groupBy("day", "bucket", "word").agg(F.count(F.lit(1)).alias("n"))

        def write(path: str) -> None:
            counts.write.parquet(f"{path}/counts")
            files.write.parquet(f"{path}/files")

        ledger.run(f"files/{uuid.uuid4().hex}", write)
    return found


def window_models(spark: SparkSession, run_dir: str, days: int = WINDOW_DAYS) -> tuple[DataFrame, DataFrame]:
    """The model of every window of ``days`` days, from the daily counts alone.

    A window ends on each day with a log file. Returns the likelihoods ``window_end, word,
    bucket, n, total, inverse_p`` and the settings ``window_end, vocab_size, records``.
    """
    done = list(RunLedger(spark, run_dir).completed().values())
    if not done:
        return (spark.createDataFrame([], "window_end DATE, word STRING, bucket INT, n BIGINT, total BIGINT, inverse_p DOUBLE"),
                spark.createDataFrame([], "window_end DATE, vocab_size BIGINT, records BIGINT"))
    ends = (spark.read.parquet(*[f"{path}/files" for path in done])
            .select(F.to_date(name_hour("file_name")).alias("window_end")).where("window_end IS NOT NULL").distinct())
    daily = spark.read.schema(DELTA_SCHEMA).parquet(*[f"{path}/counts" for path in done])
    inside = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("window_end")
    counts = reliable_checkpoint(
        daily.groupBy("day", "bucket", "word").agg(F.sum("n").alias("n")).select(inside, "bucket", "word", "n")
        .join(F.broadcast(ends), "window_end", "left_semi").groupBy("window_end", "bucket", "word").agg(F.sum("n").alias("n")))
    totals = counts.where("word IS NULL").select("window_end", "bucket", F.col("n").alias("total"))
    model = counts.where("word IS NOT NULL").join(totals, ["window_end", "bucket"]).select(
        "window_end", "word", "bucket", "n", "total", (F.col("total") / F.col("n")).alias("inverse_p"))
    settings = ends.join(counts.groupBy("window_end").agg(
        F.count_if(F.col("bucket").isNull()).alias("vocab_size"),
        F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("records")), "window_end", "left").fillna(0)
    return model, settings


def rolling_window_train(spark: SparkSession, lines: DataFrame, run_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Count the files that are new since the last run and store the model of every window."""
    count_new_files(spark, lines, f"{run_dir.rstrip('/')}/counted")
    model, settings = window_models(spark, f"{run_dir.rstrip('/')}/counted", days)
    version = f"{run_dir.rstrip('/')}/windows/{uuid.uuid4().hex}"
    settings.write.parquet(f"{version}/settings")
    model.write.parquet(f"{version}/likelihoods")
    return spark.read.parquet(f"{version}/likelihoods")


def hourly_vocabulary(lines: DataFrame) -> DataFrame:
    """A small summary per hour with a log file: ``file_hour, words, token_count``.

    ``words`` is a sketch of the distinct title words, NULL in an hour without any.
    """
    hours = lines.where(F.col("file_name").startswith(LOG_PREFIX)).select(name_hour("file_name").alias("file_hour")).distinct()
    words = title_word_occurrences(pipeline.valid_records(lines)).groupBy(name_hour("file_name").alias("file_hour")).agg(
        F.hll_sketch_agg("word", SKETCH_LG_SIZE).alias("words"), F.count(F.lit(1)).alias("token_count"))
    return hours.where("file_hour IS NOT NULL").join(words, "file_hour", "left").fillna(0, ["token_count"])


def vocabulary_by_period(hourly: DataFrame) -> DataFrame:
    """Estimated vocabulary size and exact word count of every period of whole days.

    ``hourly`` is the table of :func:`hourly_vocabulary`; the log is not read. Returns
    ``first_day, last_day, vocab_size_estimate, token_count`` per pair of days with a file.
    """
    daily = reliable_checkpoint(hourly.groupBy(F.to_date("file_hour").alias("last_day")).agg(
        # A day without words has no summary: an empty one would be of another size.
        F.when(F.count("words") > 0, F.hll_union_agg("words")).alias("words"), F.sum("token_count").alias("token_count")))
    days = [r["last_day"] for r in daily.select("last_day").collect()]
    if not days:
        return daily.sparkSession.createDataFrame(
            [], "first_day DATE, last_day DATE, vocab_size_estimate BIGINT, token_count BIGINT")
    # A period grows by one day at a time, so each one adds a single summary to the one before.
    started = daily.withColumn("first_day", F.explode(F.filter(F.lit(days), lambda d: d <= F.col("last_day"))))
    growing = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return started.select("first_day", "last_day", F.hll_union_agg("words").over(growing).alias("words"),
                          F.sum("token_count").over(growing).alias("token_count")).select(
        "first_day", "last_day", F.coalesce(F.hll_sketch_estimate("words"), F.lit(0)).cast("bigint").alias("vocab_size_estimate"),
        "token_count")
