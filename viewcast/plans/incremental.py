"""Incremental jobs: ingest landed files, merge them into the model, backfill by hour.

All three keep their state under a root folder and commit by publishing a new
version (see :mod:`viewcast.sources.store`) or by recording a finished part or
step, so a rerun or a restart after a stop never applies a file or an
hour twice and never deletes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from viewcast.functions import fields, file_hour, strict_long
from viewcast.operators.features import DEFAULT_MAX_LEN, DEFAULT_WIDTH, view_buckets
from viewcast.operators.model import bucket_word_counts, split_counts, word_likelihoods
from viewcast.plans.growing import GrowingTable, sum_by
from viewcast.plans.ledger import RunLedger
from viewcast.sources import store
from viewcast.sources.logs import LOG_PREFIX, log_lines, once_per_line, parse_lines
from viewcast.session import reliable_checkpoint

COUNTS_SCHEMA = "bucket INT, word STRING, n BIGINT"
MERGED_SCHEMA = "file_name STRING, landed_at TIMESTAMP"


def ingest_log_files(spark: SparkSession, lines: DataFrame, root: str,
                     slots: int = 1024) -> str:
    """Load raw log lines into a typed records table partitioned by file hour.

    Lines that are not four fields go to a quarantine table beside it. Copies
    are removed first (collapsed within each task before their shuffle), then
    rows are range-partitioned on (file_hour, slot), where the slot is a hash
    of the line's key: each task holds a contiguous run of hours and writes
    few files, and an hour, even one file holding a large share of the log,
    spreads over as many tasks as its size needs. A rerun publishes a new
    version that replaces the old one for every reader.
    """
    # Hours are stored as seconds: as local times, two of them share a name when clocks go back.
    raw = log_lines(lines, LOG_PREFIX).withColumn("file_hour", F.unix_seconds(file_hour("file_name")))
    slot = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(slots))
    once = once_per_line(raw).withColumn("_slot", slot).repartitionByRange("file_hour", "_slot")
    # Records and quarantined lines leave in one pass: one scan, one shuffle
    # and one write, split into kind=record and kind=quarantine folders.
    split = once.select("file_name", "line_no", "file_hour", "line",
                        fields("line").alias("_f"))
    is_record = F.size("_f") == 4
    rows = split.select(
        F.when(is_record, F.lit("record")).otherwise(F.lit("quarantine")).alias("kind"),
        # Quarantined lines are few; they share one folder instead of one per hour.
        "file_name", "line_no", F.when(is_record, F.col("file_hour")).alias("file_hour"),
        F.when(is_record, F.get("_f", 0)).alias("project"),
        F.when(is_record, F.get("_f", 1)).alias("title"),
        F.when(is_record, strict_long(F.get("_f", 2))).alias("views"),
        F.when(is_record, strict_long(F.get("_f", 3))).alias("bytes"),
        F.when(~is_record, F.col("line")).alias("line"),
        F.when(~is_record, F.lit("field_count")).alias("reason"),
    )
    return store.publish_tables(spark, root, {"lines": (rows, ["kind", "file_hour"])})


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The current ingested records table, columns in their natural order."""
    folder = store.current_version(spark, root)
    table = spark.read.option("basePath", f"{folder}/lines/kind=record").parquet(
        f"{folder}/lines/kind=record")
    hour = F.timestamp_seconds(F.col("file_hour").cast("bigint")).alias("file_hour")
    return table.select("file_name", "line_no", hour, "project", "title", "views", "bytes")


def read_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines the current ingest set aside: ``file_name, line_no, line, reason``."""
    folder = store.current_version(spark, root)
    schema = "file_name STRING, line_no BIGINT, line STRING, reason STRING"
    try:
        table = spark.read.schema(schema).parquet(f"{folder}/lines/kind=quarantine")
    except AnalysisException:  # a clean log has no such folder
        return spark.createDataFrame([], schema)
    return table.select("file_name", "line_no", "line", "reason")


def _file_counts(lines: DataFrame, width: int, max_len: int) -> DataFrame:
    """Word counts and totals (NULL word) of the given log lines."""
    training = once_per_line(view_buckets(parse_lines(log_lines(lines, LOG_PREFIX)), width))
    return bucket_word_counts(training, max_len)


def _merge_tables(spark: SparkSession, root: str) -> tuple[GrowingTable, GrowingTable]:
    """The files taken by each merge, and the counts that each merge added."""
    return (GrowingTable(spark, f"{root}/files", MERGED_SCHEMA, DataFrame.distinct),
            GrowingTable(spark, f"{root}/counts", COUNTS_SCHEMA, sum_by("bucket", "word")))


def merge_landed_files(spark: SparkSession, lines: DataFrame, root: str,
                       max_files: int = 64, width: int = DEFAULT_WIDTH,
                       max_len: int = DEFAULT_MAX_LEN) -> int:
    """Merge up to ``max_files`` not-yet-merged log files into the stored counts.

    Files are taken in landing order (unknown landing times last). A merge first records
    which files it takes and then appends their counts; the counts before it are not
    rewritten, but summed up in a snapshot now and then. After a stop between the two
    records, the next call finishes that merge. Returns the number of files merged.
    """
    files, counts = _merge_tables(spark, root)
    number = counts.next_number()
    if files.next_number() == number:
        landed = lines.where(F.col("file_name").startswith(LOG_PREFIX)).groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"))
        pending = landed.join(files.read().select("file_name"), "file_name", "left_anti")
        taken = reliable_checkpoint(
            pending.orderBy(F.col("landed_at").asc_nulls_last(), "file_name").limit(max_files))
        if taken.isEmpty():
            return 0
        files.add(number, taken)
    names = [r["file_name"] for r in files.part(number).select("file_name").collect()]
    counts.add(number, _file_counts(lines.where(F.col("file_name").isin(names)), width, max_len))
    return len(names)


def merged_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all merged files: ``bucket, word, n``, with bucket totals under a NULL word."""
    return _merge_tables(spark, root)[1].read()


def merged_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihoods of the model that the merged files make."""
    return word_likelihoods(*split_counts(merged_counts(spark, root)))


def merge_all_landed(spark: SparkSession, lines: DataFrame, root: str,
                     max_files: int = 64) -> DataFrame:
    """Merge every landed file, a bounded batch at a time; return the counts."""
    while merge_landed_files(spark, lines, root, max_files):
        pass
    return merged_counts(spark, root)


def backfill_by_hour(spark: SparkSession, records: DataFrame, run_dir: str,
                     width: int = DEFAULT_WIDTH, max_len: int = DEFAULT_MAX_LEN,
                     stop_after: int | None = None) -> DataFrame | None:
    """Fold ingested records into the model one file hour at a time, oldest first.

    ``records`` is the ingested table (see :func:`ingest_log_files`): each line
    once, partitioned by ``file_hour``, so every step reads only its own hour.
    Each hour's counts are one step of the run's ledger, recorded only after its
    write has returned, so a half-written hour is redone and never read. A rerun
    with the same ``run_dir`` resumes at the first unrecorded hour. Records of a
    file without an hour in its name belong to no step, so they stop the job.
    ``stop_after`` ends the run after that many new hours and returns ``None``
    while hours remain; otherwise the likelihoods of the whole log are returned.
    """
    hours = [r["hour"] for r in records.select(F.unix_seconds("file_hour").alias("hour")).distinct().collect()]
    if None in hours:
        names = records.where("file_hour IS NULL").select("file_name").distinct().limit(5).collect()
        raise ValueError(f"no hour in the names of log files such as {[r['file_name'] for r in names]}")
    ledger = RunLedger(spark, run_dir)
    done = ledger.completed()
    folded = 0
    for hour in sorted(hours):
        step = f"hours/{hour}"
        if step in done:
            continue
        if stop_after is not None and folded >= stop_after:
            return None
        moment = F.timestamp_seconds(F.lit(hour))
        delta = bucket_word_counts(view_buckets(records.where(F.col("file_hour") == moment), width), max_len)
        done[step] = ledger.run(step, delta.write.parquet, done)
        folded += 1
    paths = [done[f"hours/{hour}"] for hour in hours]
    committed = (spark.read.schema(COUNTS_SCHEMA).parquet(*paths) if paths
                 else spark.createDataFrame([], COUNTS_SCHEMA))
    counts = committed.groupBy("bucket", "word").agg(F.sum("n").cast("bigint").alias("n"))
    words, totals = split_counts(reliable_checkpoint(counts))
    return word_likelihoods(words, totals).select("word", "bucket", "inverse_p")


def backfill_log(spark: SparkSession, lines: DataFrame, run_dir: str,
                 width: int = DEFAULT_WIDTH, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Ingest the log once under ``run_dir``, then backfill it hour by hour.

    A rerun reuses the ingested version it finds and resumes the backfill.
    """
    root = f"{run_dir.rstrip('/')}/ingested"
    if not store.has_version(spark, root):
        ingest_log_files(spark, lines, root)
    return backfill_by_hour(spark, read_ingested(spark, root), run_dir, width, max_len)
