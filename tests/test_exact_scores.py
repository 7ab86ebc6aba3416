"""Ranks from log-space scores against a brute-force scorer in exact fractions."""

from collections import defaultdict
from fractions import Fraction

from conftest import data_dir
from viewcast.operators import scoring
from viewcast.plans import pipeline


def _tokens(title):
    stripped = title.rstrip("_")
    if stripped == "" and title != "":
        return []
    return stripped.split("_")


def test_ranks_match_exact_arithmetic(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/pagecount_lines.parquet")
    trained = pipeline.train_on_log(lines)
    titles = pipeline.pick_titles(lines).distinct()
    got = scoring.predict_titles(titles, trained).collect()

    totals = {r["bucket"]: r["total"] for r in trained.totals.collect()}
    n_all = sum(totals.values())
    model = defaultdict(dict)
    for r in trained.likelihoods.collect():
        model[r["bucket"]][r["word"]] = Fraction(r["total"], r["n"])
    v = trained.vocab_size
    want = []
    for (title,) in titles.collect():
        toks = _tokens(title)
        cands = sorted(k for k in totals if any(t in model[k] for t in toks))
        scores = []
        for k in cands:
            s = Fraction(n_all, totals[k])
            for t in toks:
                s *= model[k].get(t, Fraction(v + totals[k]))
            scores.append((s, k))
        for rank, (_, k) in enumerate(sorted(scores), start=1):
            want.append((title, rank, k))
    assert sorted((r["title"], r["rank"], r["bucket"]) for r in got) == sorted(want)


def test_matched_token_scores_equal_per_position_scores(spark):
    from viewcast.operators import model as model_ops
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/pagecount_lines.parquet")
    trained = pipeline.train_on_log(lines)
    titles = scoring.distinct_titles(pipeline.pick_titles(lines))
    tokens = scoring.scoring_tokens(titles)
    priors = model_ops.bucket_priors(trained.totals)
    fast = {(r["title"], r["bucket"]): r["log_score"] for r in scoring.bucket_scores(
        tokens, trained.likelihoods, priors, trained.vocab_size).collect()}
    candidates = scoring.candidate_buckets(tokens, trained.likelihoods, trained.totals)
    factors = scoring.smoothed_factors(candidates, tokens, trained.likelihoods, trained.totals,
                                       trained.vocab_size)
    slow = {(r["title"], r["bucket"]): r["log_score"]
            for r in scoring.scores_from_factors(factors, priors).collect()}
    assert fast.keys() == slow.keys()
    assert all(abs(fast[k] - slow[k]) <= 1e-9 * max(1.0, abs(slow[k])) for k in slow)
