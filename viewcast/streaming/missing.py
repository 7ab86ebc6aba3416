"""Log lines that the sender must send again, while files land late, in part or twice.

Landed lines are remembered as bitmaps: one bit per line, 32,768 lines in 4 KB, instead of one
stored key per line. Setting a bit twice changes nothing, so copies, late files and
repeated micro-batches need no further care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from viewcast.sources.logs import LOG_PREFIX
from viewcast.streaming.landed import BITMAPS_SCHEMA, landed_bitmaps, read_latest, start_upsert

PART_LINES = 32_768      # lines in one of Spark's bitmaps


def start_landed_lines(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the bitmaps of landed lines current; batches store only those that changed."""
    return start_upsert(landed_bitmaps(lines), out, checkpoint)


def _digits(bits: Column) -> Column:
    """A bitmap as a string of 0 and 1, the first line first."""
    # Each hexadecimal digit holds four lines, the first in its lowest bit; the lower digit of a byte comes second.
    text = F.translate(F.regexp_replace(F.hex(bits), "(.)(.)", "$2$1"), "0123456789ABCDEF", "ghijklmnopqrstuv")
    for value in range(16):
        text = F.replace(text, F.lit(chr(ord("g") + value)), F.lit(f"{value:04b}"[::-1]))
    return text


def missing_runs(bitmaps: DataFrame, manifest: DataFrame) -> DataFrame:
    """Unbroken runs of listed lines that have not landed: ``file_name, first_line, last_line``."""
    sent = manifest.where(F.col("file_name").startswith(LOG_PREFIX) & (F.col("line_count") >= 1))
    parts = sent.select("file_name", "line_count", F.explode(F.sequence(
        F.lit(1).cast("bigint"), F.ceil(F.col("line_count") / PART_LINES))).alias("part"))
    before = (F.col("part") - 1) * PART_LINES
    size = F.least(F.lit(PART_LINES), F.col("line_count") - before).cast("int")
    digits = F.coalesce(F.substring(_digits(F.col("bits")), F.lit(1), size), F.repeat(F.lit("0"), size))
    stretches = parts.join(bitmaps, ["file_name", "part"], "left").select(
        "file_name", "part", before.alias("before"), F.posexplode(F.regexp_extract_all(digits, F.lit("0+|1+"), F.lit(0))).alias("i", "run"))
    within = Window.partitionBy("file_name", "part").orderBy("i")
    last = F.col("before") + F.sum(F.length("run")).over(within)
    runs = (stretches.select("file_name", "run", last.alias("last_line"))
            .where(F.col("run").startswith("0"))
            .select("file_name", (F.col("last_line") - F.length("run") + 1).alias("first_line"), "last_line"))
    # A run may go on in the next part.
    in_file = Window.partitionBy("file_name").orderBy("first_line")
    new = F.coalesce(F.lag("last_line").over(in_file) + 1 != F.col("first_line"), F.lit(True)).cast("int")
    return (runs.withColumn("new", new).withColumn("run", F.sum("new").over(in_file)).groupBy("file_name", "run")
            .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("run"))


def read_missing_lines(spark: SparkSession, out: str, manifest: DataFrame) -> DataFrame:
    """The runs of lines in ``manifest(file_name, line_count)`` that have not landed so far."""
    try:
        bitmaps = read_latest(spark, out, ["file_name", "part"])
    except AnalysisException:      # nothing has landed
        bitmaps = spark.createDataFrame([], BITMAPS_SCHEMA)
    return missing_runs(bitmaps, manifest)
