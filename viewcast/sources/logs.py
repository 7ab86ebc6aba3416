"""Page-view log sources: raw lines, file selection, parsing into records.

A log arrives as lines of hourly files named ``pagecounts-yyyyMMdd-HH0000-…``
(gzip or plain), each line ``project title views bytes``. The lines table has
one row per landed line: ``file_name, line_no, line`` and, when known, the
landing time ``landed_at``. A retried landing can deliver a line twice; a
``(file_name, line_no)`` always carries the same text, so every job counts
each such key once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import fields, strict_long

LOG_PREFIX = "pagecounts-"
LINE_KEY = ["file_name", "line_no"]
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"
RECORD_COLUMNS = ["file_name", "line_no", "project", "title", "views", "bytes"]


def name_hour(file_name: str) -> Column:
    """The UTC hour written directly after the prefix; NULL when no real one stands there."""
    part = lambda start, size: F.substring(
        F.regexp_extract(file_name, rf"^{LOG_PREFIX}(\d{{8}}-\d{{2}})", 1), start, size).try_cast("int")
    return F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), F.lit(0), F.lit(0), F.lit("UTC"))


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed lines table stored as Parquet."""
    return spark.read.parquet(path)


def read_log_text(spark: SparkSession, path: str, prefix: str | None = LOG_PREFIX) -> DataFrame:
    """Read raw log text files (plain or gzip) from a folder.

    Only files whose names start with ``prefix`` are listed; ``None`` reads the
    path as given. Text files carry no line numbers, so each line gets a unique
    negative surrogate in ``line_no`` and no line is ever merged with another.
    """
    reader = spark.read.format("text")
    if prefix:
        reader = reader.option("pathGlobFilter", f"{prefix}*")
    raw = reader.load(path)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        (-F.monotonically_increasing_id() - 1).alias("line_no"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp").alias("landed_at"),
    )


def log_lines(lines: DataFrame, prefix: str | None = LOG_PREFIX) -> DataFrame:
    """Lines of the files whose names start with ``prefix`` (case-sensitive).

    The prefix test is pushed to the Parquet scan as a string-prefix filter.
    Copies are not removed here; see :func:`once_per_line`.
    """
    selected = lines.select("file_name", "line_no", "line")
    if prefix:
        selected = selected.where(F.col("file_name").startswith(prefix))
    return selected


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``(file_name, line_no)``.

    Every column of ``df`` must be derived from the line and its key, as all
    columns of a parsed or filtered log are: copies then agree on every
    column, and removing whole-row repeats removes exactly the copies. That
    plans a hash aggregate keyed on the columns, with no per-row ``first``
    buffers that would force a sort-based one.

    Apply it after filters and projections: copies pass or fail every filter
    together, and the shuffle then carries only the columns still needed. The
    map-side partial aggregate collapses copies within each task before the
    shuffle, so even a line landed so often that its copies are a large share
    of the log reaches its reducer as one row per task.
    """
    return df.distinct()


def scan_pagecount_files(lines: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """Raw lines of all log files named ``prefix*``, each ``(file_name, line_no)`` once."""
    return once_per_line(log_lines(lines, prefix))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed records from raw lines, one per line with exactly four fields.

    Fields are split on single spaces after trailing spaces are dropped. The
    project and title are verbatim; views and bytes are 64-bit integers when
    the whole field is an optional sign and ASCII digits that fit, else NULL.
    """
    split = lines.select("file_name", "line_no", fields("line").alias("_f"))
    return split.where(F.size("_f") == 4).select(
        "file_name",
        "line_no",
        F.get("_f", 0).alias("project"),
        F.get("_f", 1).alias("title"),
        strict_long(F.get("_f", 2)).alias("views"),
        strict_long(F.get("_f", 3)).alias("bytes"),
    )


def parse_log_records(lines: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """One typed record per distinct four-field line of the log files."""
    return once_per_line(parse_lines(log_lines(lines, prefix)))
