"""Corpus statistics: the log profile and the vocabulary of title words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.functions import feature_words, fields, strict_long, title_token_array, valid_title
from viewcast.operators.features import DEFAULT_MAX_LEN, title_word_occurrences
from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

PROFILE_MAX_WORD = 20


def longest_token(title: Column | str, max_len: int = PROFILE_MAX_WORD) -> Column:
    """The title's longest token of at most ``max_len`` code points, as a struct
    ``(neg_len, word)`` whose minimum is the longest word, ties to the smallest."""
    tokens = F.filter(title_token_array(title), lambda w: F.length(w) <= max_len)
    keyed = F.transform(tokens, lambda w: F.struct((-F.length(w)).alias("neg_len"), w.alias("word")))
    return F.array_min(keyed)


def _profile_columns(views: Column, best: Column) -> list[Column]:
    top = F.max(views)
    longest = F.min(best)
    return [
        F.greatest(F.coalesce(top, F.lit(0)), F.lit(0)).cast("bigint").alias("max_views"),
        F.coalesce(longest["word"], F.lit("")).alias("longest_word"),
        F.coalesce(-longest["neg_len"], F.lit(0)).cast("bigint").alias("longest_word_length"),
    ]


def corpus_profile(records: DataFrame, max_len: int = PROFILE_MAX_WORD) -> DataFrame:
    """Highest views (never below 0) and, independently, the longest title token.

    Uses records with parsed views; titles are not checked. Both parts are a
    maximum or minimum, so line copies cannot change them and the plan needs no
    de-duplication: one partial aggregate per task and a one-row merge.
    """
    kept = records.where(F.col("views").isNotNull())
    return kept.agg(*_profile_columns(F.col("views"), longest_token("title", max_len)))


def hourly_profile(lines: DataFrame, max_len: int = PROFILE_MAX_WORD) -> DataFrame:
    """The profile of each log file on its own, for every file with a line.

    Lines that are not records with parsed views simply contribute nothing. Highest views
    and greatest word length need one small row per file in every task. Words are then
    compared only among those of their file's greatest length.
    """
    parsed = lines.select("file_name", fields("line").alias("_f"))
    views = strict_long(F.get("_f", 2))
    is_record = (F.size("_f") == 4) & views.isNotNull()
    words = parsed.select("file_name", F.when(is_record, views).alias("views"),
                          F.when(is_record, longest_token(F.get("_f", 1), max_len)).alias("best"))
    tops = reliable_checkpoint(words.groupBy("file_name").agg(
        F.max("views").alias("views"), F.min("best.neg_len").alias("neg_len")))
    longest = (words.select("file_name", "best.neg_len", "best.word")
               .join(bounded_broadcast(tops.select("file_name", "neg_len")), ["file_name", "neg_len"])
               .groupBy("file_name").agg(F.min("word").alias("word")))
    return tops.join(longest, "file_name", "left").select(
        "file_name", F.greatest(F.coalesce("views", F.lit(0)), F.lit(0)).cast("bigint").alias("max_views"),
        F.coalesce("word", F.lit("")).alias("longest_word"),
        F.coalesce(-F.col("neg_len"), F.lit(0)).cast("bigint").alias("longest_word_length"))


def vocabulary(records: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Distinct words of 1 to ``max_len`` characters in valid titles; views ignored.

    Duplicates cannot add words, so lines need no de-duplication; each record
    contributes its distinct words and partial aggregation does the rest.
    """
    valid = records.where(valid_title("title"))
    return valid.select(F.explode(feature_words("title", max_len)).alias("word")).distinct()


def vocabulary_stats(records: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Exact number of distinct words and of word occurrences in valid titles.

    ``records`` must hold each line once, since occurrences are counted.
    """
    occurrences = title_word_occurrences(records.where(valid_title("title")), max_len)
    return occurrences.agg(
        F.count_distinct("word").cast("bigint").alias("vocab_size"),
        F.count(F.lit(1)).cast("bigint").alias("token_count"),
    )


def approx_vocabulary_stats(records: DataFrame, max_len: int = DEFAULT_MAX_LEN,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size, with the exact occurrence count.

    No shuffle of words: every task keeps one sketch, merged once.
    """
    valid = records.where(valid_title("title"))
    words = valid.select(feature_words("title", max_len, distinct=False).alias("_w"))
    exploded = words.select(F.explode("_w").alias("word"))
    return exploded.agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("vocab_size_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("token_count"),
    )
