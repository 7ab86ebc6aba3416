"""Data quality: quarantined log lines, per-file validation, model export checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import fields, in_int32, strict_int, strict_long, valid_title
from viewcast.operators.joins import bounded_broadcast
from viewcast.sources.model_text import DECIMAL_PATTERN, likelihood_lines, total_lines

REASONS = ["field_count", "invalid_title", "views_not_integer", "views_over_32_bits"]


def line_reasons(lines: DataFrame) -> DataFrame:
    """Each line with the first reason it cannot be a training record, or NULL.

    Checked in order: not four fields, invalid title, views not an integer,
    views outside the 32-bit range. One pass, no shuffle.
    """
    split = lines.select("file_name", "line_no", "line", fields("line").alias("_f"))
    views = strict_long(F.get("_f", 2))
    reason = (
        F.when(F.size("_f") != 4, F.lit("field_count"))
        .when(~valid_title(F.get("_f", 1)), F.lit("invalid_title"))
        .when(views.isNull(), F.lit("views_not_integer"))
        .when(~in_int32(views), F.lit("views_over_32_bits"))
    )
    return split.select("file_name", "line_no", "line", reason.alias("reason"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not training records, each with its first failing reason."""
    return line_reasons(lines).where(F.col("reason").isNotNull())


def validation_summary(lines: DataFrame) -> DataFrame:
    """Per log file: distinct lines, training records and quarantined lines by reason.

    Each ``(file_name, line_no)`` counts once. Lines are reduced to their reason first, so
    their text is not shuffled.
    """
    reasons = line_reasons(lines).select("file_name", "line_no", "reason").distinct()
    counts = [F.count(F.lit(1)).alias("lines"),
              F.count_if(F.col("reason").isNull()).alias("training")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return reasons.groupBy("file_name").agg(*counts)


def validate_model_export(model_lines: DataFrame) -> DataFrame:
    """Export lines that break the model's laws, first problem only.

    ``bad_line``: a non-empty line outside ``export/_logs/`` that is neither a
    likelihood nor a total. ``repeated_key``: a likelihood whose (word, bucket)
    is on another line too. ``no_total``: its bucket has no total.
    ``out_of_range``: inverse_p below 1 or above the bucket's summed total.
    """
    likes = likelihood_lines(model_lines).where(
        F.col("bucket").isNotNull() & F.col("inverse_p").isNotNull())
    totals = total_lines(model_lines).groupBy("bucket").agg(F.sum("total").alias("total"))
    # Keys on more than one line, counted with partial aggregation (a key
    # repeated on a large share of the lines never gathers in one task) and
    # joined back; repeats are rare, so the list is usually broadcast.
    repeated = likes.groupBy("word", "bucket").agg(F.count(F.lit(1)).alias("_copies")) \
        .where(F.col("_copies") > 1).select("word", "bucket", F.lit(True).alias("_repeated"))
    likes = likes.join(bounded_broadcast(repeated), ["word", "bucket"], "left")
    likes = likes.join(bounded_broadcast(totals), "bucket", "left")
    like_problem = (
        F.when(F.col("_repeated"), F.lit("repeated_key"))
        .when(F.col("total").isNull(), F.lit("no_total"))
        .when((F.col("inverse_p") < 1) | (F.col("inverse_p") > F.col("total")),
              F.lit("out_of_range"))
    )
    like_rows = likes.select("file_name", "line_no", "line", like_problem.alias("problem"))

    split = model_lines.select("file_name", "line_no", "line", fields("line").alias("_f"))
    is_likelihood = (F.size("_f") == 3) & strict_int(F.get("_f", 1)).isNotNull() & \
        F.get("_f", 2).rlike(DECIMAL_PATTERN)
    is_total = (F.size("_f") == 2) & strict_int(F.get("_f", 0)).isNotNull() & \
        strict_long(F.get("_f", 1)).isNotNull()
    bad = split.where((F.col("line") != "") & ~F.col("file_name").contains("export/_logs/")
                      & ~is_likelihood & ~is_total).select(
        "file_name", "line_no", "line", F.lit("bad_line").alias("problem"))
    return bad.unionByName(like_rows.where(F.col("problem").isNotNull()))
