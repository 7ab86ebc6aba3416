"""How titles' popularity moves from hour to hour, and whether log files landed whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewcast.session import reliable_checkpoint, table_path
from viewcast.sources.logs import LOG_PREFIX, name_hour, parse_log_records, scan_pagecount_files

TRENDING = 10


def hourly_views(lines: DataFrame) -> DataFrame:
    """Records and summed 32-bit views per title and hour: ``title, file_hour, records, total_views``."""
    counted = parse_log_records(lines).where(F.col("views").between(-2**31, 2**31 - 1))
    return (counted.groupBy("title", name_hour("file_name").alias("file_hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("views").alias("total_views")))


def rising_titles(hourly: DataFrame, most: int = TRENDING) -> DataFrame:
    """The ``most`` titles per hour whose views rose most over the hour before.

    ``hourly`` is the table of ``hourly_views``. An hour without any row in the hour
    before it gives none, since every title would seem to rise. Ties go to the
    smaller title.
    """
    known = hourly.where("file_hour IS NOT NULL").select("title", "file_hour", "total_views")
    next_hour = F.col("file_hour") + F.expr("INTERVAL 1 HOUR")
    before = known.select("title", next_hour.alias("file_hour"), F.col("total_views").alias("earlier"))
    rises = (known.join(before.select("file_hour").distinct(), "file_hour", "left_semi")
             .join(before, ["title", "file_hour"], "left")
             .withColumn("rise", F.col("total_views") - F.coalesce("earlier", F.lit(0))).where("rise > 0"))
    rank = F.row_number().over(Window.partitionBy("file_hour").orderBy(F.desc("rise"), "title"))
    return (rises.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("file_hour", "rank", "title", "total_views", "rise"))


def landing_audit(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each log file with what its sender says it holds: one row per file of either side."""
    landed = (scan_pagecount_files(lines).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("landed_lines"),
                   F.sum(F.octet_length("line").cast("long") + 1).alias("landed_bytes")))
    sent = manifest.where(F.col("file_name").startswith(LOG_PREFIX)).select(
        "file_name", F.col("line_count").alias("expected_lines"), F.col("byte_count").alias("expected_bytes"))
    both = sent.join(landed, "file_name", "full").fillna(0, ["landed_lines", "landed_bytes"])
    whole = (F.col("landed_lines") == F.col("expected_lines")) & (F.col("landed_bytes") == F.col("expected_bytes"))
    status = (F.when(F.col("expected_lines").isNull(), "unlisted").when(F.col("landed_lines") == 0, "missing")
              .when(whole, "complete").otherwise("mismatch"))
    return both.select("file_name", "expected_lines", "landed_lines", "expected_bytes", "landed_bytes",
                       status.alias("status"))


def title_hourly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's records and views per hour of the log."""
    return hourly_views(spark.read.parquet(table_path(folder, "pagecount_lines")))


def trending_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten titles whose views rose most in each hour of the log."""
    return rising_titles(reliable_checkpoint(title_hourly_views(spark, folder)))


def audit_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of all log files, stored as a table that ingestion can consult."""
    return reliable_checkpoint(landing_audit(spark.read.parquet(table_path(folder, "pagecount_lines")),
                                             spark.read.parquet(table_path(folder, "log_manifest"))))
