"""Mixing documents to target weights through a domain-language-source tree.

A token budget flows down the tree. At each node it is divided among the children
by weight, and a child takes at most what it can give: its tokens times
``MAX_EPOCHS``. What a child cannot use goes to its siblings first, and only what
all of them cannot use had already been given to the relatives of their parent,
because a parent's own limit is the sum of its children's.

Each leaf then takes whole epochs of its documents and, of one more, a prefix in an
order that is seeded per epoch. The prefix is cut in two steps, over slices of the
order and then inside one slice, so that no leaf is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

LEVELS = ["domain", "lang", "source"]
MAX_EPOCHS = 4
BUDGET_SHARE = 1.0
SLICES = 4096
# Weights by path from the top, as domain/lang/source; "*" stands for any parent. Others weigh 1.
WEIGHTS = {"book": 2.0, "article": 4.0, "note": 1.0, "*/en": 4.0}


def text_tokens(text: Column) -> Column:
    """Tokens of a text, counted as words: runs without ASCII white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_domain(tokens: Column) -> Column:
    """The domain of a text by its length: note, article or book."""
    return F.when(tokens < 200, "note").when(tokens < 2000, "article").otherwise("book")


def _divide(nodes: DataFrame, parent: list[str], weights: dict[str, float]) -> DataFrame:
    """Divide each parent's ``budget`` among its children ``node`` with limits ``most``.

    Each child gets weight times a common level, but at most its limit. Children are
    taken by how soon they are full: while the next one is full, taking it out raises
    the level of the rest, so the highest level met is the common one.
    """
    known = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])
    weight = F.coalesce(known[F.concat_ws("/", *parent, "node")], known[F.concat_ws("/", *[F.lit("*") for _ in parent], "node")],
                        F.lit(1.0))
    group = Window.partitionBy(*parent)
    order = group.orderBy(F.col("most") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (nodes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("budget", F.least("most", F.col("weight") * F.max("level").over(group)))
            .drop("weight", "level"))


def leaf_budgets(leaves: DataFrame, share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
                 weights: dict[str, float] | None = None) -> DataFrame:
    """Add ``budget`` to ``leaves`` (the tree's levels and ``tokens``), ``share`` of all tokens in sum."""
    weights = WEIGHTS if weights is None else weights
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * share
    given = None
    for depth, level in enumerate(LEVELS):
        parents = LEVELS[:depth]
        nodes = leaves.groupBy(*LEVELS[:depth + 1]).agg((F.sum("tokens") * float(max_epochs)).alias("most"))
        nodes = (nodes.withColumn("budget", F.lit(float(total))) if given is None
                 else nodes.join(given, parents)).withColumn("node", F.col(level))
        given = _divide(nodes, parents, weights).drop("most", "node")
    return leaves.join(given, LEVELS)


def mix_documents(docs: DataFrame, share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
                  weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """How often each document is taken: ``row, doc_id, domain, lang, source, tokens, epochs``.

    ``row`` is a hash of the id and text. Null languages and sources form leaves of
    their own, named ''. Documents without tokens are never taken (``epochs`` 0).
    Every row of ``docs(doc_id, text, lang, source)`` gives one row, repeated ones too.
    Its ``domain`` is taken from that column if there is one, else from the text's length.
    A leaf's last document is taken if it begins inside the budget.
    """
    text = F.col("text")
    domain = F.coalesce(F.col("domain").cast("string"), F.lit("")) if "domain" in docs.columns else text_domain(text_tokens(text))
    sized = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("source", F.lit("")).alias("source"), text_tokens(text).alias("tokens"), domain.alias("domain"))
    sized = reliable_checkpoint(sized)
    leaves = reliable_checkpoint(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, share, max_epochs, weights).where("tokens > 0")
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    budgets = reliable_checkpoint(budgets.select(
        *LEVELS, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("part")))
    placed = sized.join(bounded_broadcast(budgets), LEVELS, "left")
    order = F.xxhash64(F.lit(seed), "whole", "row", "doc_id")
    placed = placed.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES)).cast("int"))
    slices = placed.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("held"), F.first("part").alias("part"))
    upto = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = (slices.withColumn("before", F.coalesce(F.sum("held").over(upto), F.lit(0)))
           .where("before < part AND before + held >= part").select(*LEVELS, F.col("slice").alias("cut"), "before"))
    placed = placed.join(bounded_broadcast(reliable_checkpoint(cut)), LEVELS, "left")
    edge = placed.where("slice = cut")
    inside = Window.partitionBy(*LEVELS).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = edge.withColumn("extra", (F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
                                     < F.col("part")).cast("int"))
    rest = placed.where("cut IS NULL OR slice <> cut").withColumn(
        "extra", F.coalesce(F.col("slice") < F.col("cut"), F.lit(False)).cast("int"))
    return edge.unionByName(rest).select(
        "row", "doc_id", *LEVELS, "tokens",
        F.when(F.col("tokens") > 0, F.coalesce(F.col("whole") + F.col("extra"), F.lit(0))).otherwise(0).alias("epochs"))


def take_mix(docs: DataFrame, share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
             weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, with its columns."""
    taken = reliable_checkpoint(mix_documents(docs, share, max_epochs, weights, seed)
                                .groupBy("row").agg(F.max("epochs").alias("epochs")))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.xxhash64("doc_id", "text").alias("row"))
    return (whole.join(bounded_broadcast(taken), "row")
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("epochs")))).select("doc.*"))
