"""Evaluation: records of listed titles, observed mean views, forecast hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.operators.features import DEFAULT_WIDTH, with_int32_views
from viewcast.operators.joins import is_small
from viewcast.sources.logs import once_per_line

TITLE_LIST_BROADCAST_ROWS = 1_000_000


def restrict_to_titles(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Records with 32-bit views whose title equals a listed title, byte for byte.

    A semi join, so list duplicates never multiply records. The distinct list
    is broadcast when checked small; otherwise both sides are shuffled on the
    title and adaptive execution splits the partition of a hot title.
    """
    listed = titles.select("title").distinct()
    if is_small(listed, TITLE_LIST_BROADCAST_ROWS):
        listed = F.broadcast(listed)
    kept = with_int32_views(records).join(listed, "title", "left_semi")
    return kept.select("file_name", "line_no", "title", "views")


def average_views(records: DataFrame, titles: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Mean views per listed title over all files and projects: ``title, avg_views, lines``.

    ``records`` may still hold line copies; each ``(file_name, line_no)``
    counts once (pass ``deduplicate=False`` for records already unique).
    With a small list the records are filtered first, so only listed titles
    reach the de-duplication shuffle. With a large list the
    records are summed per title first (partial aggregation turns a title on a
    third of all lines into one row per task) and then joined, both sides
    unique on the title, so no join key is hot.
    """
    listed = titles.select("title").distinct()
    if is_small(listed, TITLE_LIST_BROADCAST_ROWS):
        kept = with_int32_views(records).join(F.broadcast(listed), "title", "left_semi")
        sums = kept.select("file_name", "line_no", "title", "views")
        sums = once_per_line(sums) if deduplicate else sums
        per_title = sums.groupBy("title").agg(F.sum("views").alias("_sum"),
                                               F.count(F.lit(1)).alias("lines"))
    else:
        once = with_int32_views(records).select("file_name", "line_no", "title", "views")
        once = once_per_line(once) if deduplicate else once
        per_title = once.groupBy("title").agg(F.sum("views").alias("_sum"),
                                              F.count(F.lit(1)).alias("lines"))
        per_title = per_title.join(listed, "title", "left_semi")
    return per_title.select(
        "title",
        (F.col("_sum").cast("double") / F.col("lines").cast("double")).alias("avg_views"),
        "lines",
    )


def forecast_vs_truth(predictions: DataFrame, means: DataFrame,
                      width: int = DEFAULT_WIDTH) -> DataFrame:
    """Each predicted title's rank-1 bucket against the bucket of its mean views.

    ``actual_bucket`` truncates ``avg_views / width`` toward zero.
    """
    top = predictions.where(F.col("rank") == 1).select(
        "title", F.col("bucket").alias("predicted_bucket"))
    joined = top.join(means.select("title", "avg_views"), "title")
    actual = (F.col("avg_views") / F.lit(float(width))).cast("int")
    return joined.select(
        "title", "predicted_bucket", "avg_views", actual.alias("actual_bucket"),
        (F.col("predicted_bucket") == actual).alias("hit"),
    )


def forecast_accuracy(comparison: DataFrame) -> DataFrame:
    """One row summarising :func:`forecast_vs_truth`: titles compared, hits, hit
    rate and mean absolute distance between predicted and actual bucket."""
    distance = F.abs(F.col("predicted_bucket").cast("bigint") - F.col("actual_bucket"))
    return comparison.agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if("hit").alias("hits"),
        F.avg(F.col("hit").cast("double")).alias("hit_rate"),
        F.avg(distance.cast("double")).alias("mean_bucket_error"),
    )


def bucket_confusion(comparison: DataFrame) -> DataFrame:
    """Titles per (predicted bucket, actual bucket) pair of :func:`forecast_vs_truth`."""
    return comparison.groupBy("predicted_bucket", "actual_bucket").agg(
        F.count(F.lit(1)).alias("titles"))
