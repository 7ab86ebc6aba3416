"""The best view bucket of each title, without scoring all of its candidates.

Buckets with similar totals form blocks. For every word and block the model keeps the
smallest inverse likelihood, which bounds the score of all the block's buckets from below.
A title's most promising block is opened first; its best bucket then rules out every
block whose bound is worse, and only the others are opened.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.operators.joins import bounded_broadcast, broadcast_parts
from viewcast.operators.model import Model, bucket_priors
from viewcast.operators.scoring import RANK_DECIMALS, distinct_titles, scoring_tasks, scoring_tokens
from viewcast.session import reliable_checkpoint

BLOCK_BUCKETS = 64       # neighbouring buckets that may share a block
SLACK = 1e-6             # more than the rounding of scores


class BlockedModel(NamedTuple):
    """``rows``: the likelihoods with all that a score needs; ``lists``: the bound per word and
    block; ``blocks``: the smallest prior and smoothing terms per block. All are logarithms."""

    rows: DataFrame
    lists: DataFrame
    blocks: DataFrame


def blocked_model(model: Model) -> BlockedModel:
    """Arrange a model's likelihoods in blocks of buckets."""
    size = F.floor(F.log2("total") * 2)
    terms = reliable_checkpoint(bucket_priors(model.totals, model.record_count()).select(
        "bucket", F.xxhash64(size, F.floor(F.col("bucket") / BLOCK_BUCKETS)).alias("block"),
        F.log("inverse_prior").alias("prior"),
        F.log(F.lit(float(model.vocab_size)) + F.col("total")).alias("unseen")))
    rows = reliable_checkpoint(model.likelihoods.select("word", "bucket", F.log("inverse_p").alias("seen"))
                               .join(bounded_broadcast(terms), "bucket"))
    lists = reliable_checkpoint(rows.groupBy("word", "block").agg(F.min("seen").alias("seen")))
    return BlockedModel(rows, lists, terms.groupBy("block").agg(F.min("prior").alias("prior"), F.min("unseen").alias("unseen")))


def _score(rows: DataFrame, key: str) -> DataFrame:
    """Sum the terms of a title's matched tokens per bucket or block; the other tokens are unseen."""
    summed = rows.groupBy("title", key).agg(
        F.max("n_tokens").alias("n"), F.count(F.lit(1)).alias("m"), F.sum("seen").alias("seen"),
        F.max("prior").alias("prior"), F.max("unseen").alias("unseen"))
    return summed.select("title", key, (F.col("prior") + F.col("seen") + (F.col("n") - F.col("m")) * F.col("unseen")).alias("score"))


def block_bounds(tokens: DataFrame, blocked: BlockedModel) -> DataFrame:
    """``title, block, score``: no bucket of the block scores lower for the title."""
    # A token that only some of the block's buckets know may count as unseen in the best one.
    matched = tokens.join(blocked.lists, "word").join(bounded_broadcast(reliable_checkpoint(blocked.blocks)), "block")
    return _score(matched.withColumn("seen", F.least("seen", "unseen")), "block")


def bucket_scores_in(opened: DataFrame, tokens: DataFrame, blocked: BlockedModel) -> DataFrame:
    """``title, bucket, score`` of the candidate buckets in the opened ``(title, block)`` pairs."""
    return _score(opened.select("title", "block").join(tokens, "title").join(blocked.rows, ["word", "block"]), "bucket")


def _smallest(scores: DataFrame) -> DataFrame:
    """The best bucket per title: ``title, best(rounded, bucket, score)``."""
    return scores.groupBy("title").agg(F.min(F.struct(F.round("score", RANK_DECIMALS).alias("rounded"), "bucket", "score")).alias("best"))


def best_buckets(titles: DataFrame, model: Model) -> DataFrame:
    """``title, bucket, log_score`` of each distinct title's best bucket.

    Equals rank 1 of :func:`viewcast.operators.scoring.predict_titles`; titles without a
    candidate give no row. Bounds and scores stay in the task that holds their title; only
    a row per title is stored.
    """
    blocked = blocked_model(model)
    once = reliable_checkpoint(distinct_titles(titles))
    tasks = scoring_tasks(once, blocked.lists)
    tokens = scoring_tokens(once.repartition(tasks, "title")).where("word <> ''").select("title", "n_tokens", "word")
    blocks = reliable_checkpoint(blocked.blocks)
    parts = [BlockedModel(rows, lists, blocks) for rows, lists in broadcast_parts("block", blocked.rows, blocked.lists)]

    def together(derive: Callable[[BlockedModel], DataFrame]) -> DataFrame:
        return functools.reduce(DataFrame.unionByName, map(derive, parts))

    first = together(lambda part: block_bounds(tokens, part).groupBy("title").agg(
        F.min_by("block", "score").alias("block"), F.min("score").alias("score")))
    first = reliable_checkpoint(first.groupBy("title").agg(F.min_by("block", "score").alias("block")))
    opened = first.repartition(tasks, "title")
    found = reliable_checkpoint(_smallest(together(lambda part: bucket_scores_in(opened, tokens, part))))
    limits = (first.withColumnRenamed("block", "first").join(found.select("title", F.col("best.score").alias("limit")), "title")
              .repartition(tasks, "title"))

    def others(part: BlockedModel) -> DataFrame:
        still = block_bounds(tokens, part).join(limits, "title").where(
            (F.col("block") != F.col("first")) & (F.col("score") <= F.col("limit") + SLACK))
        return _smallest(bucket_scores_in(still, tokens, part))

    best = found.unionByName(together(others)).groupBy("title").agg(F.min("best").alias("best"))
    return best.select("title", "best.bucket", F.col("best.score").alias("log_score"))
