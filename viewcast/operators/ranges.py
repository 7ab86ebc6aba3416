"""View ranges that hold about equally many records, in place of fixed-width buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 10
ACCURACY = 10_000        # a border's rank is off by at most one in this many records


def range_borders(training: DataFrame, ranges: int = RANGES) -> list[int]:
    """Distinct upper borders of all but the last range, rising.

    They come from Spark's quantile sketch: each task summarises its records in bounded
    space and the summaries are merged.
    """
    shares = [i / ranges for i in range(1, ranges)]
    found = training.agg(F.percentile_approx("views", shares, ACCURACY)).first()[0]
    return sorted(set(found or []))


def label_ranges(training: DataFrame, borders: list[int]) -> DataFrame:
    """Replace ``bucket`` by the number of the range, from 0; a border belongs to the range below it."""
    known = F.lit(borders) if borders else F.array().cast("array<int>")
    return training.withColumn("bucket", F.size(F.filter(known, lambda b: b < F.col("views"))))


def range_limits(labelled: DataFrame) -> DataFrame:
    """Least and greatest views of each range: ``bucket, lower_views, upper_views``."""
    return labelled.groupBy("bucket").agg(F.min("views").alias("lower_views"), F.max("views").alias("upper_views"))
