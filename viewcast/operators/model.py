"""The word-to-view-range model: counts, totals, likelihoods and priors.

Training records fall into view buckets ``k``. ``N_k`` counts the records in
bucket ``k`` and ``c(w, k)`` those whose title contains word ``w``; the model
stores only observed pairs, with the inverse likelihood ``N_k / c(w, k)``.
Unseen pairs are smoothed at scoring time with ``V + N_k``, where ``V`` is the
vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions import feature_words
from viewcast.operators.features import DEFAULT_MAX_LEN, DEFAULT_WIDTH
from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

FIXED_VOCAB_SIZE = 12_360_740  # fixed smoothing vocabulary size for models read from text exports


def bucket_totals(training: DataFrame) -> DataFrame:
    """Training records per bucket (``N_k``), including records with no usable word."""
    return training.groupBy("bucket").agg(F.count(F.lit(1)).alias("total"))


def word_bucket_counts(features: DataFrame) -> DataFrame:
    """Training records per (bucket, word): ``c(w, k)``. Counts records, not views."""
    return features.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("n"))


def bucket_word_counts(training: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Word counts and bucket totals in a single aggregation.

    Each record emits its distinct words plus one NULL word, so one shuffle on
    ``(bucket, word)`` yields ``c(w, k)`` rows and, under a NULL word, ``N_k``.
    Partial aggregation collapses hot words and the busiest bucket to one row
    per task before the shuffle.
    """
    words = F.concat(feature_words("title", max_len), F.array(F.lit(None).cast("string")))
    exploded = training.select("bucket", F.explode(words).alias("word"))
    return exploded.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("n"))


def split_counts(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`bucket_word_counts` into (word counts, bucket totals)."""
    words = counts.where(F.col("word").isNotNull()).select("bucket", "word", "n")
    totals = counts.where(F.col("word").isNull()).select("bucket", F.col("n").alias("total"))
    return words, totals


def word_likelihoods(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``inverse_p = N_k / c(w, k)`` for every observed pair whose bucket has a total.

    Totals hold one row per bucket and are broadcast after a size check.
    """
    joined = counts.join(bounded_broadcast(totals), "bucket")
    return joined.select(
        "word", "bucket", "n", "total",
        (F.col("total").cast("double") / F.col("n").cast("double")).alias("inverse_p"),
    )


def total_records(totals: DataFrame) -> int:
    """``N``, the sum of all bucket totals (0 for an empty model)."""
    value = totals.agg(F.sum("total")).first()[0]
    return int(value or 0)


def bucket_priors(totals: DataFrame, records: int | None = None) -> DataFrame:
    """``inverse_prior = N / N_k`` per bucket, as a double."""
    n = total_records(totals) if records is None else records
    return totals.select(
        "bucket", "total",
        (F.lit(float(n)) / F.col("total").cast("double")).alias("inverse_prior"),
    )


@dataclass
class Model:
    """A trained or loaded model.

    ``likelihoods`` has ``word, bucket, inverse_p`` (and ``n, total`` when
    trained here); ``totals`` has ``bucket, total``. ``vocab_size`` is the
    smoothing ``V`` and ``records`` is ``N``.
    """

    likelihoods: DataFrame
    totals: DataFrame
    vocab_size: int
    width: int = DEFAULT_WIDTH
    max_word_length: int = DEFAULT_MAX_LEN
    records: int | None = None

    def record_count(self) -> int:
        if self.records is None:
            self.records = total_records(self.totals)
        return self.records

    def metadata(self, spark: SparkSession) -> DataFrame:
        """The one-row settings stored with the model."""
        return metadata_frame(spark, self)


def metadata_frame(spark: SparkSession, model: Model) -> DataFrame:
    """One row: vocab_size, width, max_word_length, records, buckets, pairs."""
    buckets = model.totals.count()
    pairs = model.likelihoods.count()
    row = [(int(model.vocab_size), int(model.width), int(model.max_word_length),
            int(model.record_count()), int(buckets), int(pairs))]
    schema = ("vocab_size BIGINT, width INT, max_word_length INT, records BIGINT, "
              "buckets BIGINT, pairs BIGINT")
    return spark.createDataFrame(row, schema)


def train_model(training: DataFrame, vocab_size: int, width: int = DEFAULT_WIDTH,
                max_len: int = DEFAULT_MAX_LEN, materialize: bool = True) -> Model:
    """Train from bucketed training records (see ``view_buckets``).

    The combined counts are checkpointed to the shared folder, so totals and
    likelihoods come from one scan and a lost executor does not recompute the
    log. ``vocab_size`` is the smoothing ``V`` (see ``vocabulary_stats``).
    """
    counts = bucket_word_counts(training, max_len)
    if materialize:
        counts = reliable_checkpoint(counts)
    words, totals = split_counts(counts)
    likelihoods = word_likelihoods(words, totals)
    return Model(likelihoods, totals, int(vocab_size), width, max_len)


def model_invariants(likelihoods: DataFrame, totals: DataFrame, vocab: DataFrame,
                     training_records: int) -> DataFrame:
    """One row of law violations; all zero for a correct model.

    ``missing_words``: likelihood words absent from the vocabulary.
    ``bad_ratios``: rows with ``inverse_p`` below 1 or above the bucket total.
    ``records_gap``: training records minus the sum of totals.
    """
    missing = likelihoods.select("word").distinct().join(vocab, "word", "left_anti")
    with_total = likelihoods.select("bucket", "inverse_p").join(bounded_broadcast(totals), "bucket")
    bad = with_total.where((F.col("inverse_p") < 1) | (F.col("inverse_p") > F.col("total")))
    counts = [missing.count(), bad.count(), training_records - total_records(totals)]
    spark = likelihoods.sparkSession
    return spark.createDataFrame([tuple(int(c) for c in counts)],
                                 "missing_words BIGINT, bad_ratios BIGINT, records_gap BIGINT")


def top_words_per_bucket(likelihoods: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each bucket: smallest ``inverse_p``, ties by word.

    Written as a row-number filter, which Spark plans with a group limit in
    every task before the shuffle, so even the busiest bucket sends at most
    ``k`` rows per task.
    """
    order = Window.partitionBy("bucket").orderBy(F.col("inverse_p"), F.col("word"))
    ranked = likelihoods.select("bucket", "word", "inverse_p",
                                F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("bucket", "rank", "word", "inverse_p")
