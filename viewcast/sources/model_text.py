"""Text form of a trained model, as exported and re-imported.

An export holds two line formats: ``RANGE`` lines ``word bucket inverse_p``
(inverse likelihoods) and ``TOTAL`` lines ``bucket total`` (records per view
bucket). A model lines table has ``file_name, line_no, line``; stray job logs
may sit beside the model files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import fields, plain_decimal, strict_int, strict_long

# A plain decimal number: digits with an optional point, no exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under an export folder into ``file_name, line_no, line``.

    Text files carry no line numbers; each line gets a unique surrogate.
    """
    raw = spark.read.option("recursiveFileLookup", "true").format("text").load(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def likelihood_lines(model_lines: DataFrame) -> DataFrame:
    """Three-field lines, typed; NULL where the bucket or number does not parse."""
    split = model_lines.select("file_name", "line_no", "line", fields("line").alias("_f"))
    number = F.get("_f", 2)
    return split.where(F.size("_f") == 3).select(
        "file_name",
        "line_no",
        "line",
        F.get("_f", 0).alias("word"),
        strict_int(F.get("_f", 1)).alias("bucket"),
        F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double")).alias("inverse_p"),
    )


def import_likelihoods(model_lines: DataFrame) -> DataFrame:
    """Likelihood lines of an export: ``word, bucket, inverse_p`` per three-field line.

    Two-field totals and stray lines give nothing. A three-field line whose
    bucket or number does not parse fails the query. Repeated keys stay.
    """
    typed = likelihood_lines(model_lines)
    bad = F.col("bucket").isNull() | F.col("inverse_p").isNull()
    message = F.concat(F.lit("unparsable likelihood line: "), F.col("line"))
    # As a filter, the check also runs when no column is read, as in a count.
    checked = typed.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return checked.select("file_name", "line_no", "word", "bucket", "inverse_p")


def total_lines(model_lines: DataFrame) -> DataFrame:
    """Two-field lines that parse as a 32-bit bucket and a 64-bit total."""
    split = model_lines.select("file_name", "line_no", "line", fields("line").alias("_f"))
    typed = split.where(F.size("_f") == 2).select(
        "file_name",
        "line_no",
        "line",
        strict_int(F.get("_f", 0)).alias("bucket"),
        strict_long(F.get("_f", 1)).alias("total"),
    )
    return typed.where(F.col("bucket").isNotNull() & F.col("total").isNotNull())


def import_bucket_totals(model_lines: DataFrame) -> DataFrame:
    """Bucket totals of an export; unparsable lines are skipped, repeats summed."""
    return total_lines(model_lines).groupBy("bucket").agg(F.sum("total").alias("total"))


def model_text_lines(likelihoods: DataFrame, totals: DataFrame) -> DataFrame:
    """The export as ``dataset, line``: RANGE likelihood lines and TOTAL bucket lines."""
    ranges = likelihoods.select(
        F.lit("RANGE").alias("dataset"),
        F.concat_ws(" ", "word", F.col("bucket").cast("string"),
                    plain_decimal("inverse_p")).alias("line"),
    )
    tots = totals.select(
        F.lit("TOTAL").alias("dataset"),
        F.concat_ws(" ", F.col("bucket").cast("string"), F.col("total").cast("string")).alias("line"),
    )
    return ranges.unionByName(tots)


def write_model_text(text_lines: DataFrame, path: str) -> None:
    """Write the export as headerless text, one folder per dataset
    (``dataset=RANGE`` and ``dataset=TOTAL``), in one job. Fails if the path exists."""
    text_lines.write.mode("errorifexists").partitionBy("dataset").text(path)
