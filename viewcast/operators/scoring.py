"""Scoring titles against the model and ranking their view buckets.

For a title with tokens ``w_1..w_L`` and a candidate bucket ``k``:

    log_score(t, k) = ln(N / N_k) + sum_i ln(f(w_i, k)),
    f(w, k) = inverse_p(w, k) if the pair was seen, else V + N_k.

Lower is better. Candidates are the buckets with a total in which at least one
token was seen; titles with no known token get no rows. Scores are summed in
log space, so many unseen tokens never overflow.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.functions import title_token_array
from viewcast.operators.joins import bounded_broadcast, broadcast_parts
from viewcast.operators.model import Model, bucket_priors
from viewcast.session import reliable_checkpoint

RANK_DECIMALS = 9
TASK_ROWS = 500_000      # matching (token, bucket) rows that one task scores


def distinct_titles(titles: DataFrame) -> DataFrame:
    """Each title once; repeats would otherwise be scored and summed twice."""
    return titles.select("title").distinct()


def scoring_tasks(titles: DataFrame, likelihoods: DataFrame) -> int:
    """How many tasks the rows need that the words of ``titles`` have in ``likelihoods``.

    A few short titles can match millions of rows, so the size of the title list says little.
    """
    words = titles.select(F.explode(title_token_array("title")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = likelihoods.groupBy("word").agg(F.count(F.lit(1)).alias("rows"))
    matches = words.join(known, "word").agg(F.sum(F.col("n") * F.col("rows"))).first()[0] or 0
    return max(1, math.ceil(matches / TASK_ROWS))


def dealt_titles(titles: DataFrame, likelihoods: DataFrame) -> DataFrame:
    """Each title once, dealt to as many tasks as scoring needs.

    A task holds whole titles, so what it joins and sums up per title is never shuffled.
    """
    once = reliable_checkpoint(distinct_titles(titles))
    return once.repartition(scoring_tasks(once, likelihoods), "title")


def scoring_tokens(titles: DataFrame) -> DataFrame:
    """``title, n_tokens, pos, word`` for each token of each title."""
    arr = title_token_array("title")
    with_tokens = titles.select("title", arr.alias("_t"))
    return with_tokens.select("title", F.size("_t").alias("n_tokens"),
                              F.posexplode("_t").alias("pos", "word"))


def candidate_buckets(tokens: DataFrame, likelihoods: DataFrame, totals: DataFrame) -> DataFrame:
    """``(title, bucket)`` pairs where the bucket has a total and shares a word.

    The model decides which words count, whatever their length.
    """
    matched = tokens.where("word <> ''").select("title", "word").join(
        likelihoods.select("word", "bucket"), "word")
    pairs = matched.select("title", "bucket").distinct()
    kept = pairs.join(bounded_broadcast(totals.select("bucket")), "bucket", "left_semi")
    return kept.select("title", "bucket")


def smoothed_factors(candidates: DataFrame, tokens: DataFrame, likelihoods: DataFrame,
                     totals: DataFrame, vocab_size: int) -> DataFrame:
    """One row per candidate (title, bucket) and token position with its factor.

    ``factor`` is the pair's inverse likelihood when seen, else ``V + N_k``.
    The join fans out per title (its tokens times its candidate buckets), so
    no key concentrates: titles are distinct.
    """
    per_pos = candidates.join(tokens.select("title", "pos", "word"), "title")
    with_total = per_pos.join(bounded_broadcast(totals.select("bucket", "total")), "bucket")
    looked_up = with_total.join(likelihoods.select("word", "bucket", "inverse_p"), ["bucket", "word"], "left")
    factor = F.coalesce(F.col("inverse_p"),
                        F.lit(float(vocab_size)) + F.col("total").cast("double"))
    return looked_up.select("title", "bucket", "pos", "word", factor.alias("factor"))


def scores_from_factors(factors: DataFrame, priors: DataFrame) -> DataFrame:
    """``ln(inverse_prior) + sum(ln(factor))`` per (title, bucket)."""
    summed = factors.groupBy("title", "bucket").agg(F.sum(F.log("factor")).alias("_s"))
    joined = summed.join(bounded_broadcast(priors.select("bucket", "inverse_prior")), "bucket")
    return joined.select("title", "bucket",
                         (F.log("inverse_prior") + F.col("_s")).alias("log_score"))


def bucket_scores(tokens: DataFrame, likelihoods: DataFrame, priors: DataFrame,
                  vocab_size: int) -> DataFrame:
    """Log score per title and candidate bucket, from matched tokens only.

    Unseen tokens all share the factor ``V + N_k``, so a title's score needs
    only the sum over its matched tokens and their number ``m``:
    ``ln(N/N_k) + sum_matched ln(inverse_p) + (L - m) ln(V + N_k)``. The
    token-to-model join therefore emits one row per matching (token, bucket)
    instead of every token for every candidate bucket.
    """
    matched = tokens.where("word <> ''").join(
        likelihoods.select("word", "bucket", "inverse_p"), "word")
    per_pair = matched.groupBy("title", "bucket").agg(
        F.max("n_tokens").alias("_len"),
        F.sum(F.log("inverse_p")).alias("_seen"),
        F.count(F.lit(1)).alias("_m"),
    )
    joined = per_pair.join(
        bounded_broadcast(priors.select("bucket", "total", "inverse_prior")), "bucket")
    unseen = (F.col("_len") - F.col("_m")).cast("double") * F.log(
        F.lit(float(vocab_size)) + F.col("total").cast("double"))
    score = F.log("inverse_prior") + F.col("_seen") + unseen
    return joined.select("title", "bucket", score.alias("log_score"))


def rank_buckets(scores: DataFrame) -> DataFrame:
    """Rank every candidate of a title, best (lowest score) first, no cut-off.

    Scores are compared rounded to 9 decimals, so products that are equal in
    exact arithmetic tie; ties go to the lower bucket.
    """
    order = Window.partitionBy("title").orderBy(
        F.round("log_score", RANK_DECIMALS), F.col("bucket"))
    return scores.select("title", F.row_number().over(order).alias("rank"),
                         "bucket", "log_score")


def predict_titles(titles: DataFrame, model: Model) -> DataFrame:
    """Rank the view buckets of every distinct title: ``title, rank, bucket, log_score``.

    Titles are not validity-checked. One plan serves the whole table.
    """
    tokens = scoring_tokens(dealt_titles(titles, model.likelihoods))
    priors = bucket_priors(model.totals, model.record_count())
    scores = [bucket_scores(tokens, part, priors, model.vocab_size)
              for part, in broadcast_parts("bucket", model.likelihoods)]
    return rank_buckets(functools.reduce(DataFrame.unionByName, scores))


def forecast_coverage(titles: DataFrame, likelihoods: DataFrame, totals: DataFrame) -> DataFrame:
    """Whether each distinct title can be forecast, and if not, why.

    Returns ``title, tokens, known_tokens, buckets, status``: its tokens, those with a
    likelihood in any bucket, and its candidate buckets. ``status`` is ``no_words``,
    ``unknown_words``, ``no_total`` (no bucket that knows a word has a total) or ``forecast``.
    """
    once = dealt_titles(titles, likelihoods)
    tokens = scoring_tokens(once)
    words = bounded_broadcast(reliable_checkpoint(likelihoods.select("word").distinct()))
    known = tokens.join(words, "word", "left_semi").groupBy("title").agg(F.count(F.lit(1)).alias("known_tokens"))
    found = [candidate_buckets(tokens, part, totals).groupBy("title").agg(F.count(F.lit(1)).alias("buckets"))
             for part, in broadcast_parts("bucket", likelihoods)]
    buckets = functools.reduce(DataFrame.unionByName, found).groupBy("title").agg(F.sum("buckets").alias("buckets"))
    counted = (once.withColumn("tokens", F.size(title_token_array("title")).cast("bigint"))
               .join(known, "title", "left").join(buckets, "title", "left").fillna(0, ["known_tokens", "buckets"]))
    status = (F.when(F.col("tokens") == 0, "no_words").when(F.col("known_tokens") == 0, "unknown_words")
              .when(F.col("buckets") == 0, "no_total").otherwise("forecast"))
    return counted.select("title", "tokens", "known_tokens", "buckets", status.alias("status"))
