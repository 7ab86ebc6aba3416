"""Exact top-k inner-product search with dual cover trees.

Vectors are grouped around centres, like the top level of a cover tree. Each query first
searches its own group; its kth score there rules out all groups whose centre and radius
allow nothing better. Large groups are cut into blocks that a task can hold. In a task
queries and candidates are each indexed by a cover tree: the
children's centres are members of their node, far from each other, and a node's radius
covers all of its points. The search walks pairs of nodes and drops a pair when the
largest inner product that the centres and radii allow is below the worst kth score of
the node's queries. The best results of all groups are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

BLOCK = 16_384       # candidates in a block, about; a quarter as many queries meet them
MAX_GROUPS = 1024
SAMPLE = 8           # sampled vectors per centre
LEAF = 64
SPREAD = 12          # children of a node


class CoverNode:
    """Points ``rows`` around ``centre`` within ``radius``; ``children`` split them."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, first: int):
        self.rows, self.centre = rows, points[first]
        distance = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius, self.size = float(distance.max()), float(np.linalg.norm(self.centre))
        self.children: list[CoverNode] = []
        if len(rows) <= LEAF or not self.radius:
            return
        # Farthest points first: each new centre is the point that the others cover worst.
        centres, nearest = [first], np.zeros(len(rows), dtype=np.int64)
        while len(centres) < SPREAD and distance.max() > 0:
            centres.append(int(rows[distance.argmax()]))
            new = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            nearest[new < distance] = len(centres) - 1
            distance = np.minimum(distance, new)
        self.children = [CoverNode(points, rows[nearest == i], c) for i, c in enumerate(centres)]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray,
           k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates per query; missing ones score minus infinity.

    Ties go to the smaller id, and a candidate with the query's own id is left out.
    Candidates that score below the query's ``floor`` may be missing.
    """
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    best = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), dtype=np.int64)
    limit = lambda q, c: float(q.centre @ c.centre) + q.size * c.radius + c.size * q.radius + q.radius * c.radius
    start = [CoverNode(x, np.arange(len(x)), 0) for x in (queries, points)]
    todo = [(limit(*start), *start)]
    while todo:
        most, q, c = todo.pop()
        # Norms are rounded, scores are whole numbers: a margin below one keeps the bound safe.
        if most + 1e-9 * abs(most) + 0.5 < np.maximum(best[q.rows, -1], floor[q.rows]).min():
            continue
        if q.children or c.children:
            split_query = q.children and (not c.children or q.radius > c.radius)
            pairs = [(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]
            todo += sorted(((limit(*pair), *pair) for pair in pairs), key=lambda x: x[0])
            continue
        members = np.sort(c.rows)
        scores = queries[q.rows] @ points[members].T
        scores[query_ids[q.rows][:, None] == ids[members][None, :]] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.concatenate((best[q.rows], np.take_along_axis(scores, top, axis=1)), axis=1)
        names = np.concatenate((found[q.rows], ids[members][top]), axis=1)
        top = np.lexsort((names, -scores), axis=1)[:, :k]
        best[q.rows] = np.take_along_axis(scores, top, axis=1)
        found[q.rows] = np.take_along_axis(names, top, axis=1)
    return found, best


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` with ``v`` the components as ``floor(256 * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are left out.
    An id has one vector: of several, the greatest by its first differing component.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(value, lambda x: F.floor(x * 256).cast("double")).alias("v"))
        .groupBy("vec_id").agg(F.max("v").alias("v")))


def choose_centres(known: DataFrame, count: int) -> dict[int, np.ndarray]:
    """At most ``count`` centres, as a matrix per length of vector.

    They are picked from ``SAMPLE`` times as many vectors, each farthest from those before.
    The sample only shapes the groups: every vector is put in one, whatever the centres.
    """
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(SAMPLE * count).toPandas()["v"]
    centres = {}
    for dim in set(map(len, sample)):
        points = np.stack([v for v in sample if len(v) == dim])
        chosen, distance = [0], np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < max(1, count * len(points) // len(sample)) and distance.max() > 0:
            chosen.append(int(distance.argmax()))
            distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
        centres[dim] = points[chosen]
    return centres


def _nearest(known: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add ``near``, the nearest centre's number, and the distance to it; lengths without centres form group 0."""
    def assign(batches):
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                points = np.stack(rows["v"].to_numpy())
                around = centres.get(dim, np.zeros((1, dim)))
                squares = (around ** 2).sum(axis=1) - 2 * points @ around.T
                near = squares.argmin(axis=1)
                yield rows.assign(near=near, distance=np.linalg.norm(points - around[near], axis=1))
    return known.mapInPandas(assign, "vec_id long, v array<double>, dim int, near int, distance double")


def _visits(queries: DataFrame, centres: dict[int, np.ndarray], radius: dict[tuple[int, int], float]) -> DataFrame:
    """The groups that may hold a better match than a query's ``floor``, but for its own group.

    A member of a group is a centre plus at most the radius, which bounds its inner product.
    """
    def visit(batches):
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                if dim not in centres:
                    continue                    # such lengths have one group, searched already
                points = np.stack(rows["v"].to_numpy())
                wide = np.array([radius.get((dim, i), -np.inf) for i in range(len(centres[dim]))])
                there = np.isfinite(wide)
                most = points @ centres[dim].T + np.linalg.norm(points, axis=1)[:, None] * np.where(there, wide, 0)
                most += 1e-9 * np.abs(most) + 0.5
                open_ = there & (most >= rows["floor"].to_numpy()[:, None])
                open_[np.arange(len(rows)), rows["near"]] = False
                at, group = np.nonzero(open_)
                yield rows.iloc[at].assign(near=group)
    return queries.mapInPandas(visit, queries.schema)


def _meet(queries: DataFrame, candidates: DataFrame, k: int, block: int) -> DataFrame:
    """The best ``k`` candidates of each query's group ``near``: ``query_id, vec_id, score``.

    Groups are cut into blocks that a task can hold; groups without queries are not read further.
    """
    parts = lambda rows, size, name: rows.groupBy("dim", "near").agg(F.floor(F.count(F.lit(1)) / size + 1).cast("int").alias(name))
    sizes = reliable_checkpoint(parts(queries, block // 4 + 1, "query_parts").join(parts(candidates, block, "parts"), ["dim", "near"]))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(bounded_broadcast(sizes), ["dim", "near"]).select(
        "vec_id", "v", "floor", "dim", "near", place("query_parts").alias("query_part"), every("parts").alias("part"))
    right = candidates.join(bounded_broadcast(sizes), ["dim", "near"]).select(
        "vec_id", "v", "dim", "near", place("parts").alias("part"), every("query_parts").alias("query_part"))
    right = right.toDF(*right.columns)          # columns of its own, as queries come from the same table

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if left.empty or right.empty:
            return pd.DataFrame({c: np.empty(0, np.int64) for c in columns})
        names = left["vec_id"].to_numpy()
        found, best = search(names, np.stack(left["v"].to_numpy()), right["vec_id"].to_numpy(),
                             np.stack(right["v"].to_numpy()), k, left["floor"].to_numpy())
        there = np.isfinite(best)
        return pd.DataFrame(dict(zip(columns, (np.repeat(names, there.sum(axis=1)), found[there],
                                               best[there].astype(np.int64)))))

    keys = ["dim", "near", "part", "query_part"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score long")


def search_groups(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Matches ``query_id, vec_id, score`` that hold each query's best ``k``, and the further visits made for them."""
    known = reliable_checkpoint(whole_vectors(vectors).withColumn("dim", F.size("v")))
    centres = choose_centres(known, min(MAX_GROUPS, known.count() // block + 1))
    known = reliable_checkpoint(_nearest(known, centres))
    # One row per centre, and lengths without a centre are left out.
    held = known.where(F.col("dim").isin(list(centres))).groupBy("dim", "near").agg(F.max("distance").alias("radius"))
    radius = {(r["dim"], r["near"]): r["radius"] for r in held.collect()}
    queries = known.where(is_query).select("vec_id", "v", "dim", "near", F.lit(float("-inf")).alias("floor"))
    first = reliable_checkpoint(_meet(queries, known, k, block))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    floors = (first.withColumn("rank", rank).where(F.col("rank") == k)
              .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least")))
    queries = queries.join(floors, "vec_id", "left").select(
        "vec_id", "v", "dim", "near", F.coalesce("least", "floor").alias("floor"))
    visits = reliable_checkpoint(_visits(queries, centres, radius))
    return first.unionAll(_meet(visits, known, k, block)), visits


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries by
    ``vec_id``, and all other rows are candidates of each. Only vectors of equal length are
    compared. Returns ``query_id, rank, vec_id, score``, fewer rows if there are fewer
    candidates. Repeated rows count once. Other columns are ignored.
    """
    near, _ = search_groups(vectors, is_query, k, block)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
