"""Exact n-gram Jaccard self-join of documents through a token-group matrix.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least ``THRESHOLD`` percent. The join returns the components of
those links and loses none:

1. Documents with equal sets form one node. A node's *prefix* is the part of
   its set, in a global token order with frequent tokens last, that must share
   a token with the prefix of any set it links to.
2. Similar nodes are grouped: nodes with a common min-hash are compared with
   the smallest of them. The components of the links found are *kernels*, whose
   members never need to be compared again. A kernel that is similar to another
   one, but not enough for a link, joins its group, so that near misses of one
   text do not each form a group of their own.
3. The token-group matrix holds, per group, the union of its members' prefix
   tokens. A node of a smaller group counts its tokens in each larger group's
   union; that count bounds its overlap with every member. Only groups whose
   bound reaches the needed overlap are opened and compared member by member.
   Nodes outside the largest kernel of their group open their own group too.

The token order only decides how much work is saved: ``FREQUENT`` bounds the
list of frequent tokens that tasks receive, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.graph import components
from viewcast.llm.shingles import WIDTH, mix, shingle_set
from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

THRESHOLD = 75          # percent of the union that two sets must share
SIMILAR = 50            # percent from which unlinked nodes may share a group
FREQUENT = 1 << 20      # most frequent tokens that are ordered last
MIN_HASHES = 4          # grouping keys of a node
PARTS = 16              # parts of a group that are compared apart
_CHUNK_TOKENS = 4_000_000


def _frequent_tokens(docs: DataFrame, width: int) -> np.ndarray:
    """Tokens that recur within a task's documents, rarest first, at most ``FREQUENT``."""
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0

        def flush() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
            again = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(tokens[again].view(np.int64)), pa.array(counts[again].astype(np.int64))],
                ["token", "times"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                sets.append(shingle_set(text, width))
                held += len(sets[-1])
                if held > _CHUNK_TOKENS:
                    yield flush()
                    sets, held = [], 0
        if held:
            yield flush()

    counted = reliable_checkpoint(docs.select("text").mapInArrow(repeated, "token long, times long")
                                  .groupBy("token").agg(F.sum("times").alias("times")))
    # The least count whose tokens fit the bound; counts are grouped by powers of 2^(1/4).
    step = F.floor(F.log2("times") * 4).cast("int")
    sizes = sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True)
    least, total = 1 << 30, 0
    for row in sizes:
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["step"]
    # As columns, the bounded list takes 16 bytes a token; as rows it would take hundreds.
    kept = counted.where(step >= least).toArrow()
    tokens, times = (kept.column(c).to_numpy() for c in ("token", "times"))
    return tokens[np.lexsort((tokens, times))].view(np.uint64)


def document_sets(docs: DataFrame, width: int = WIDTH, threshold: int = THRESHOLD) -> DataFrame:
    """Size, 128-bit signature, grouping keys and prefix of every document's shingle set."""
    ranked = _frequent_tokens(docs, width)
    by_value = np.argsort(ranked, kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast((ranked[by_value], by_value))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = shared.value
        for batch in batches:
            size, one, two, keys, prefixes = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingle_set(text, width)
                n = len(tokens)
                size.append(n)
                one.append(int(mix(tokens, 1).sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(tokens, 2).sum(dtype=np.uint64).view(np.int64)))
                keys.append([int(mix(tokens, 3 + i).min().view(np.int64)) for i in range(MIN_HASHES)]
                            if n else [])
                length = n - -(-threshold * n // 100) + 1 if n else 0
                if n and len(frequent):
                    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
                    common = frequent[at] == tokens
                    rare = tokens[~common][:length]
                    if len(rare) < length:
                        last = np.sort(rank[at[common]])[:length - len(rare)]
                        rare = np.concatenate((rare, ranked_of(frequent, rank, last)))
                    tokens = rare
                prefixes.append(tokens[:length].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "sig1", "sig2", "keys", "prefix"])

    def ranked_of(frequent: np.ndarray, rank: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        place = np.empty(len(rank), dtype=np.int64)
        place[rank] = np.arange(len(rank))
        return frequent[place[ranks]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sets, f"doc_id {kind}, n_shingles long, sig1 long, sig2 long, keys array<long>, prefix array<long>")


def compared(pairs: DataFrame, docs: DataFrame, width: int, least: int) -> DataFrame:
    """The pairs ``a, b`` whose whole texts share at least ``least`` percent, with that ``percent``."""
    pairs = reliable_checkpoint(pairs.select("a", "b").distinct())
    ids = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").join(
        bounded_broadcast(reliable_checkpoint(ids)), "doc_id").dropDuplicates(["doc_id"])
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            percent, last, left = [], None, None
            for a, one, other in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if a != last:
                    last, left = a, shingle_set(one, width)
                right = shingle_set(other, width)
                common = len(np.intersect1d(left, right, assume_unique=True))
                percent.append(100 * common // max(1, len(left) + len(right) - common))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(percent, pa.int64())], ["a", "b", "percent"])

    kind = pairs.schema["a"].dataType.simpleString()
    return reliable_checkpoint(
        both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}, percent long")
        .where(F.col("percent") >= least))


def verified_links(pairs: DataFrame, docs: DataFrame, width: int = WIDTH,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Keep the pairs ``a, b`` whose whole texts reach the threshold."""
    return compared(pairs, docs, width, threshold).select("a", "b")


def _hub_pairs(nodes: DataFrame, docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Similarity of nodes to the smallest node that has a min-hash in common with them."""
    keyed = nodes.select("node", "n_shingles", F.posexplode("keys").alias("i", "key"))
    first = (keyed.groupBy("i", "key").agg(F.min(F.struct("node", "n_shingles")).alias("first"),
                                           F.count(F.lit(1)).alias("times"))
             .where("times > 1").select("i", "key", F.col("first.node").alias("a"),
                                        F.col("first.n_shingles").alias("size")))
    pairs = keyed.join(first, ["i", "key"]).where(
        (F.col("a") != F.col("node"))
        & (F.greatest("size", "n_shingles") * threshold <= F.least("size", "n_shingles") * 100))
    return compared(pairs.select("a", F.col("node").alias("b")), docs, width, min(SIMILAR, threshold))


def _grouped(kernels: DataFrame, similar: DataFrame) -> DataFrame:
    """Kernel and group of every node that has company: ``node, kernel, grp, members, main``.

    ``similar(a, b)`` are pairs without a link. A kernel joins the smallest earlier kernel
    that it is similar to. ``main`` is the largest kernel of the group.
    """
    alone = similar.select(F.explode(F.array("a", "b")).alias("node"))
    named = reliable_checkpoint(kernels.select("node", F.col("component").alias("kernel"))
                                .unionAll(alone.select("node", F.col("node").alias("kernel")))
                                .groupBy("node").agg(F.min("kernel").alias("kernel")))
    moved = (similar.join(named.withColumnsRenamed({"node": "a", "kernel": "to"}), "a")
             .join(named.withColumnRenamed("node", "b"), "b").where("to < kernel")
             .groupBy("kernel").agg(F.min("to").alias("to")))
    placed = reliable_checkpoint(named.join(moved, "kernel", "left")
                                 .select("node", "kernel", F.coalesce("to", "kernel").alias("grp")))
    sizes = (placed.groupBy("grp", "kernel").count().groupBy("grp")
             .agg(F.sum("count").alias("members"), F.max(F.struct("count", "kernel"))["kernel"].alias("main")))
    return reliable_checkpoint(placed.join(sizes, "grp"))


def _may_link(shared: F.Column, size: F.Column, low: F.Column, high: F.Column,
              threshold: int) -> F.Column:
    """Whether ``shared`` common prefix tokens can still reach the needed overlap.

    ``size`` is the query's set size; members have ``low`` to ``high`` tokens. Beyond
    the shorter prefix at most ``t`` of that set's tokens can be common, and
    ``t / (1 + t)`` of both sizes must be. One token of slack covers rounding.
    """
    t = threshold / 100
    low, high = F.greatest(low, size * t), F.least(high, size / t)
    spare = F.greatest(size * t - (size + low) * (t / (1 + t)), high * t - (size + high) * (t / (1 + t)))
    return shared + spare + 1 >= 0


def _residual_links(nodes: DataFrame, groups: DataFrame, docs: DataFrame, width: int,
                    threshold: int) -> DataFrame:
    """Links between nodes of different kernels, through the token-group matrix."""
    placed = (nodes.join(bounded_broadcast(groups), "node", "left")
              .select("node", F.col("n_shingles").alias("n"), "prefix", F.coalesce("kernel", "node").alias("kernel"),
                      F.coalesce("grp", "node").alias("grp"), F.coalesce("members", F.lit(1)).alias("members")))
    tokens = placed.select("node", "n", "kernel", "grp", "members", F.explode("prefix").alias("token"))
    spread = tokens.groupBy("token").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).where("lo < hi")
    # Few tokens stand in several groups; while their list is small, all others need not be shuffled.
    tokens = reliable_checkpoint(tokens.join(bounded_broadcast(reliable_checkpoint(spread.select("token"))), "token", "left_semi"))
    matrix = tokens.groupBy("token", "grp", "members").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.min("node").alias("first"), F.max("node").alias("last"))
    q, m = tokens.alias("q"), matrix.alias("m")
    fits = lambda low, high: ((F.col(high) * 100 >= F.col("q.n") * threshold)
                              & (F.col(low) * threshold <= F.col("q.n") * 100))
    opened = (q.join(m, (F.col("q.token") == F.col("m.token"))
                     & (F.struct("q.members", "q.grp") < F.struct("m.members", "m.grp"))
                     & fits("m.low", "m.high"))
              .groupBy("q.node", "q.n", "m.grp")
              .agg(F.count(F.lit(1)).alias("shared"), F.min("low").alias("low"), F.max("high").alias("high"),
                   F.array_distinct(F.array(F.min("first"), F.max("first"), F.min("last"), F.max("last"))).alias("some"))
              .where(_may_link(F.col("shared"), F.col("n"), F.col("low"), F.col("high"), threshold)))
    opened = reliable_checkpoint(opened.select("node", F.col("grp").alias("other"), "some"))
    # One link joins a node to a whole kernel, so a few members are tried before all others.
    tried = verified_links(opened.select(F.explode("some").alias("a"), F.col("node").alias("b")), docs, width, threshold)
    mixed = groups.where("kernel <> main")
    linked = (tried.join(groups.select(F.col("node").alias("a"), "grp"), "a", "left")
              .select(F.col("b").alias("node"), F.coalesce("grp", "a").alias("other"))
              .join(mixed.select(F.col("grp").alias("other")).distinct(), "other", "left_anti").distinct())
    opened = (opened.select("node", "other").join(bounded_broadcast(reliable_checkpoint(linked)), ["node", "other"], "left_anti")
              .unionAll(mixed.select("node", F.col("grp").alias("other"))))
    # Each opened group is dealt over PARTS, so that no task compares a whole large group.
    opened = reliable_checkpoint(opened)
    asked = (placed.join(bounded_broadcast(opened), "node").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).alias("q"))
    members = (placed.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int"))
               .join(bounded_broadcast(reliable_checkpoint(opened.select(F.col("other").alias("grp")).distinct())), "grp", "left_semi")
               .alias("m"))
    shared = F.size(F.array_intersect("q.prefix", "m.prefix"))
    pairs = asked.join(members, (F.col("q.other") == F.col("m.grp")) & (F.col("q.part") == F.col("m.part"))
                       & (F.col("q.kernel") != F.col("m.kernel")) & fits("m.n", "m.n") & (shared > 0)
                       & _may_link(shared, F.col("q.n"), F.col("m.n"), F.col("m.n"), threshold))
    pairs = pairs.select(F.least("m.node", "q.node").alias("a"), F.greatest("m.node", "q.node").alias("b"))
    return tried.unionAll(verified_links(pairs, docs, width, threshold))


def similar_documents(docs: DataFrame, width: int = WIDTH, threshold: int = THRESHOLD) -> DataFrame:
    """Component of similar documents for every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id``: the set size and the smallest
    ``doc_id`` reachable over links, the document itself included. Null and
    wordless texts have an empty set and link with nothing. Rows with a null
    ``doc_id`` link with nothing and have a null component. Repeated rows come
    back as often as they came; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = reliable_checkpoint(document_sets(docs, width, threshold))
    same = ["sig1", "sig2", "n_shingles"]
    classes = reliable_checkpoint(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                                  .agg(F.min("doc_id").alias("node")))
    nodes = sets.join(bounded_broadcast(classes.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
    nodes = nodes.withColumnRenamed("doc_id", "node")
    pairs = _hub_pairs(nodes, docs, width, threshold)
    kernels = reliable_checkpoint(components(pairs.where(F.col("percent") >= threshold)))
    groups = _grouped(kernels, pairs.where(F.col("percent") < threshold))
    more = _residual_links(nodes, groups, docs, width, threshold)
    placed = components(kernels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))
    named = reliable_checkpoint(
        classes.join(bounded_broadcast(reliable_checkpoint(placed)), "node", "left")
        .select(*same, F.coalesce("component", "node").alias("component_id")))
    return (sets.select("doc_id", *same).join(bounded_broadcast(named), same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def drop_similar_documents(docs: DataFrame, width: int = WIDTH, threshold: int = THRESHOLD) -> DataFrame:
    """Keep one document of every component: the one with the smallest ``doc_id``.

    All columns stay. Rows with a null ``doc_id`` stay; of repeated rows of a kept
    ``doc_id`` one stays.
    """
    gone = similar_documents(docs, width, threshold).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(bounded_broadcast(reliable_checkpoint(gone)), "doc_id", "left_anti")
    kept = kept.select(*[F.col(f"`{c}`") for c in docs.columns])
    named = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id IS NULL"))
