"""Quality rules whose cutoffs are certified on labelled documents.

Each document gets a few counts of its whole text. Two base rules drop very
short and very repetitive texts. The other rules compare a measure of the text
with a cutoff, and the cutoff is chosen per stratum (language) from labelled
documents so that the share of good documents it rejects is limited:

- Every rule has a fixed grid of ``STEPS`` cutoffs. For each one the good and bad
  labelled documents beyond it are counted.
- A cutoff is *certified* when the exact binomial test rejects the hypothesis
  that it loses more than ``limit / number of rules`` of the good documents. The
  test level is divided by all cutoffs, rules and strata tested, so with
  probability ``1 - error`` all certified cutoffs hold at once, and the rules
  together reject at most ``limit`` of a stratum's good documents.
- Of the certified cutoffs, the one that rejects the most bad documents is used,
  where a good document weighs ``GOOD_WEIGHT`` bad ones. A stratum with too few
  labels has no certified cutoff, so only the base rules apply there.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
STEPS = 50
LIMIT = 0.05
ERROR = 0.05
GOOD_WEIGHT = 10
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What each rule measures, by name: a part and its whole. A share above 1 counts as 1.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "n_words"),
}


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: returns ``doc``, a struct of the given row, and the counts.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts words in three-word windows found at least twice, the first included.
    A null text counts as empty.
    """
    text = F.coalesce("doc.text", F.lit(""))
    count = lambda chars: (F.length("marked") - F.length(F.translate("marked", chars, ""))).cast("long")
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    df = df.withColumns({
        "words": _words(text),
        "lines": F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0),
        "marked": F.regexp_replace(text, r"[^#*$%&|<>!?\p{Lu}]+", "")})
    # Three-word windows are hashed and sorted with their position, so equal ones become neighbours.
    df = df.withColumn("hashes", F.when(F.size("words") > 3, F.transform("words", lambda w: F.xxhash64(w))))
    df = df.withColumn("windows", F.transform(F.slice("hashes", 1, F.size("hashes") - 2), lambda h, i: F.xxhash64(
        h, F.get("hashes", i + 1), F.get("hashes", i + 2))))
    df = df.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.arrays_zip(F.col("windows").alias("h"),
                                  F.sequence(F.lit(0), F.size("windows") - 1).alias("i")))))
    pairs = F.zip_with(F.slice("windows", 1, F.size("windows") - 1), F.slice("windows", 2, F.size("windows") - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    df = df.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs)))))
    covered = F.aggregate(
        F.transform("starts", lambda i, j: F.least(F.lit(3), i - F.coalesce(F.get("starts", j - 1), F.lit(-3)))),
        F.lit(0), lambda total, new: total + new)
    return df.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("marked") - count(SYMBOLS + "!?")).cast("long").alias("n_capitals"),
        count("!?").alias("n_marks"))


def _step(rule: str) -> Column:
    """The measure in steps of the grid, rounded up: cutoff ``k`` rejects steps above ``k``."""
    part, whole = RULES[rule]
    share = F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return F.ceil(F.least(share, F.lit(1.0)) * STEPS).cast("int")


def _binomial_tail(lost: str, of: str, share: float) -> Column:
    """P(at most ``lost`` of ``of`` are rejected) if each one is with probability ``share``."""
    odds = math.log(share / (1 - share))
    start = F.col(of) * math.log1p(-share)
    return F.aggregate(
        F.sequence(F.lit(0), F.col(lost)), F.struct(start.alias("term"), F.lit(0.0).alias("total")),
        lambda s, j: F.struct(
            F.when(j == 0, s["term"]).otherwise(
                s["term"] + F.log((F.col(of) - j + 1) / F.greatest(j, F.lit(1))) + odds).alias("term"),
            (s["total"] + F.exp(F.when(j == 0, s["term"]).otherwise(
                s["term"] + F.log((F.col(of) - j + 1) / F.greatest(j, F.lit(1))) + odds))).alias("total")),
        lambda s: s["total"])


def certified_cutoffs(labelled: DataFrame, limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """Choose a certified cutoff per stratum and rule from labelled counts.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the columns of
    ``text_counts``. Returns ``stratum, rule, cutoff, good_lost, good, bad_lost``,
    without a row where no certified cutoff rejects enough bad documents.
    """
    share = limit / len(RULES)
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _step(r).alias("step")) for r in RULES]))
    bins = (labelled.where("good IS NOT NULL").select("stratum", "good", steps.alias("x"))
            .groupBy("stratum", "x.rule", "x.step")
            .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    each = Window.partitionBy("stratum", "rule")
    above = each.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy(F.lit(1))))
    cuts = bins.select("stratum", "rule", (F.col("step") - 1).alias("cutoff"),
                       F.sum("good").over(above).alias("good_lost"), F.sum("bad").over(above).alias("bad_lost"),
                       F.sum("good").over(each).alias("good"), strata.alias("strata"))
    level = error / (len(RULES) * STEPS) / F.col("strata")
    gain = F.col("bad_lost") - GOOD_WEIGHT * F.col("good_lost")
    chosen = (cuts.where((F.col("cutoff") >= 0) & (F.col("good_lost") < F.col("good") * share) & (gain > 0))
              .where(_binomial_tail("good_lost", "good", share) <= level))
    return (chosen.groupBy("stratum", "rule")
            .agg(F.max_by(F.struct("cutoff", "good_lost", "good", "bad_lost"),
                          F.struct(gain, "cutoff")).alias("best")).select("stratum", "rule", "best.*"))


def judge_documents(docs: DataFrame, labels: DataFrame, limit: float = LIMIT, error: float = ERROR,
                    stratum: str = "lang") -> DataFrame:
    """Counts and verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with nulls are
    not used). Returns ``doc`` (the given row as a struct), the counts,
    ``base_failed`` and ``kept``. Null strata form one stratum, and every row
    of ``docs`` gets one row, repeated ones too. Copies of a labelled text are one piece of
    evidence, as the bounds need independent ones; labelled both ways, it counts as good.
    """
    counted = reliable_checkpoint(text_counts(docs))
    counted = counted.withColumn("stratum", F.coalesce(F.col(f"doc.`{stratum}`").cast("string"), F.lit("")))
    known = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
             .groupBy("doc_id").agg((F.min("quality") == 1).alias("good")))
    measures = ["stratum", *COUNTS, "n_lines", "n_capitals", "n_marks"]
    labelled = (counted.select(F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("copy"), *measures)
                .join(known, "doc_id").groupBy("copy", *measures).agg(F.max("good").alias("good")))
    cutoffs = (certified_cutoffs(labelled, limit, error).groupBy("stratum")
               .agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"cut_{r}") for r in RULES]))
    base = ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))
    beyond = [F.coalesce(_step(r) > F.col(f"cut_{r}"), F.lit(False)) for r in RULES]
    return (counted.join(bounded_broadcast(reliable_checkpoint(cutoffs)), "stratum", "left")
            .withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & ~functools.reduce(operator.or_, beyond))
            .select("doc", *COUNTS, "base_failed", "kept"))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, counts and verdict of every document."""
    return judge_documents(docs.select("doc_id", "text", "lang"), labels).select(
        "doc.doc_id", *COUNTS, "base_failed", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns."""
    return judge_documents(docs, labels).where("kept").select("doc.*")
