"""Record filters, title tokens and words, view buckets, popular titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import (
    bucket_of,
    feature_words,
    in_int32,
    seeded_uniform,
    title_token_array,
    valid_title,
)

DEFAULT_WIDTH = 100
DEFAULT_MAX_LEN = 10
POPULAR_THRESHOLD = 100
SAMPLE_FRACTION = 0.04758
SAMPLE_SEED = 42


def valid_title_records(records: DataFrame) -> DataFrame:
    """Records whose title has only ASCII letters, digits and '_' (empty passes)."""
    return records.where(valid_title("title"))


def with_int32_views(records: DataFrame) -> DataFrame:
    """Records whose views parsed and fit a signed 32-bit integer, views as INT."""
    return records.where(in_int32("views")).withColumn("views", F.col("views").cast("int"))


def view_buckets(records: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Training records: valid title, 32-bit views, labelled with ``bucket``.

    bucket = views / width truncated toward zero, with no upper cap.
    """
    trained = with_int32_views(valid_title_records(records))
    return trained.select("file_name", "line_no", "title", "views",
                          bucket_of("views", width).alias("bucket"))


def title_tokens(titles: DataFrame) -> DataFrame:
    """One row per (title, pos) token: trailing '_' removed, split on '_'.

    Repeats and leading or inner empty tokens stay; the empty title has one
    empty token and an all-underscore title has none.
    """
    return titles.select("title", F.posexplode(title_token_array("title")).alias("pos", "word"))


def title_features(training: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """One row per training record and distinct title word of 1 to ``max_len`` characters."""
    return training.select("file_name", "line_no", "bucket",
                           F.explode(feature_words("title", max_len)).alias("word"))


def title_word_occurrences(records: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Every occurrence of a 1-to-``max_len``-character word, with its position."""
    tokens = records.select("file_name", "line_no",
                            F.posexplode(F.split("title", "_", -1)).alias("pos", "word"))
    return tokens.where(F.length("word").between(1, max_len))


def popular_records(records: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Valid records with 32-bit views strictly above ``threshold``.

    Their titles, one per record, form the popular-title list, so a title
    repeats once per popular line. Unparsable or oversized views are skipped.
    """
    return with_int32_views(valid_title_records(records)).where(F.col("views") > threshold)


def sample_titles(titles: DataFrame, fraction: float = SAMPLE_FRACTION,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample of a title list, drawn per line and then deduplicated.

    A title listed ``m`` times is kept when its draw ``u`` (a hash of the seed
    and title in [0, 1)) is below ``1 - (1 - fraction)^m``: the chance that at
    least one of its lines is drawn. Counting lines is a partial aggregation,
    so a title on a third of all lines costs one row per task.
    """
    counted = titles.groupBy("title").agg(F.count(F.lit(1)).alias("_m"))
    chance = F.lit(1.0) - F.pow(F.lit(1.0 - fraction), F.col("_m"))
    return counted.where(seeded_uniform(seed, "title") < chance).select("title")


def title_draws(lines: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """A draw per title of ``lines(file_name, line_no, title)``: the smallest md5 of its lines' keys.

    Each further line raises a title's chance of a small draw. Copies of a line change nothing.
    """
    draw = F.md5(F.concat(F.lit(f"{seed}:"), "file_name", F.lit(":"), F.col("line_no").cast("string")))
    return lines.groupBy("title").agg(F.min(draw).alias("draw"))


def smallest_draws(draws: DataFrame, size: int) -> DataFrame:
    """The ``size`` titles with the smallest draws: a sample that can be merged.

    The union of samples of separate logs, put through this again, is the sample of all of them.
    """
    return draws.groupBy("title").agg(F.min("draw").alias("draw")).orderBy("draw", "title").limit(size)
