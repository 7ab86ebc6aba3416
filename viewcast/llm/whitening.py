"""Whitens embeddings with the leading eigenvectors of their covariance.

The eigenvectors come from a block Jacobi-Davidson iteration that never forms the
covariance matrix. All it needs are products of the covariance with a few vectors, which
Spark sums over the centred rows. The driver holds only vectors of the embeddings' dimension:

1. A Rayleigh-Ritz step finds the best approximations in the present subspace. Those
   whose residual is as small as double precision allows are locked.
2. For each of the others, MINRES solves the correction equation, projected away from
   all locked and present vectors. The inner products of all vectors share one pass.
3. The corrections widen the subspace.

Entries are whole numbers far from zero, so rows are centred exactly, as ``n * x - sum``,
before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.session import reliable_checkpoint

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
INNER_STEPS = 4
MAX_ROUNDS = 100
_EPS = np.finfo(float).eps


def whole_entries(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` with ``x`` the entries as ``floor(SCALE * c) + SHIFT``.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out, and
    so are vectors that are not of the most frequent length (of equally frequent ones the longest).
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(finite & (F.size(entries) > 0)).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * SCALE) + F.lit(SHIFT)).alias("x"))
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("x") == (length["d"] if length else 0))


def _centred(batch: pa.RecordBatch, column: str, sums: np.ndarray, n: int) -> np.ndarray:
    x = batch.column(column).flatten().to_numpy().reshape(-1, len(sums))
    return (x * n - sums) / n


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], sums: np.ndarray, n: int) -> np.ndarray:
    """``part`` of the centred rows, a vector or matrix, summed over all rows of ``fit``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_centred(batch, "x", sums, n)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    rows = fit.select("x").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(rows.collect())])


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of ``right``."""
    tiny = np.finfo(float).tiny
    found = np.zeros_like(right)
    before, now = np.zeros_like(right), right
    w_before, w_now = np.zeros_like(right), np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    eta = beta.copy()
    c_before = c_now = np.ones_like(beta)
    s_before = s_now = np.zeros_like(beta)
    for _ in range(steps):
        unit = now / np.maximum(beta, tiny)
        image = product(unit)
        alpha = (unit * image).sum(axis=0)
        after = image - alpha * unit - beta * before
        next_beta = np.linalg.norm(after, axis=0)
        # Two earlier rotations and a new one keep the tridiagonal system triangular.
        diagonal = c_now * alpha - c_before * s_now * beta
        length = np.maximum(np.hypot(diagonal, next_beta), tiny)
        w_next = (unit - (s_now * alpha + c_before * c_now * beta) * w_now - s_before * beta * w_before) / length
        c_before, s_before, c_now, s_now = c_now, s_now, diagonal / length, next_beta / length
        found = found + c_now * eta * w_next
        eta = -s_now * eta
        before, now, beta, w_before, w_now = unit, after, next_beta, w_now, w_next
    return found


def _fresh(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to an orthonormal ``basis``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    left, size, _ = np.linalg.svd(vectors, full_matrices=False)
    left = left[:, size > 1e-10]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimension: int, count: int,
                       inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors.

    ``product`` multiplies the matrix with the columns of an array. The iteration ends when
    every residual is within the rounding errors of a product.
    """
    count = min(count, dimension)
    most = 4 * count + 8
    start = np.random.Generator(np.random.PCG64(7)).standard_normal((dimension, min(dimension, count + 4)))
    locked, values = np.empty((dimension, 0)), np.empty(0)
    basis = np.linalg.qr(start)[0]
    images = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ images
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = min(count - len(values), len(theta))
        residual = images[:, :wanted] - basis[:, :wanted] * theta[:wanted]
        scale = max(np.abs(theta).max(), values.max(initial=0))
        good = np.linalg.norm(residual - locked @ (locked.T @ residual), axis=0) <= 16 * _EPS * np.sqrt(dimension) * scale
        ready = wanted if good.all() else int(np.argmin(good))
        locked, values = np.hstack((locked, basis[:, :ready])), np.append(values, theta[:ready])
        basis, images, residual = basis[:, ready:], images[:, ready:], residual[:, ready:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        theta, open_ones = theta[ready:], wanted - ready
        if basis.shape[1] + open_ones > most:      # restart with the best of the subspace
            basis, images = basis[:, :open_ones + 4], images[:, :open_ones + 4]
        near = np.hstack((locked, basis[:, :open_ones]))
        away = lambda v: v - near @ (near.T @ v)
        shifted = lambda v: away(product(away(v)) - away(v) * theta[:open_ones])
        added = _fresh(np.hstack((locked, basis)), minres(shifted, -away(residual), inner_steps))
        if not added.shape[1]:                     # rounding errors are all that is left: start from new directions
            added = _fresh(np.hstack((locked, basis)), start[:, ::-1] ** 3)
        if added.shape[1]:
            basis, images = np.hstack((basis, added)), np.hstack((images, product(added)))
    raise ArithmeticError("the eigenvectors did not converge")


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``vectors(vec_id, embedding)``, one row per vector and component.

    The covariance is that of the distinct vectors, so copies do not weigh more. Returns
    ``vec_id, component`` (from 1, by falling eigenvalue), ``n`` (distinct vectors),
    ``deviation`` (sum of ``(n * x - sum)^2`` over the dimensions), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far
    the covariance of the result is from the identity at most). Directions without variance give
    no component. Repeated rows come back as often as they came, and other
    columns are ignored; see :func:`whole_entries` for the vectors that are left out.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = reliable_checkpoint(whole_entries(vectors))
    fit = reliable_checkpoint(rows.select("x").distinct())
    first = fit.first()
    if first is None:
        return rows.sparkSession.createDataFrame([], schema)
    dimension = len(first["x"])
    n, *found = fit.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(dimension)]).first()
    sums = np.array(found, dtype=np.int64)
    covariance = lambda block: _summed(fit, lambda x: x.T @ (x @ block), sums, n).reshape(block.shape) / n
    trace = _summed(fit, lambda x: np.atleast_1d((x * x).sum()), sums, n)[0] / n
    if not trace:
        return rows.sparkSession.createDataFrame([], schema)
    values, axes = leading_eigenpairs(covariance, dimension, components)
    kept = values > trace * dimension * _EPS
    values, axes = values[kept], axes[:, kept]
    project = axes / np.sqrt(values)
    gram = _summed(fit, lambda x: (x @ project).T @ (x @ project), sums, n).reshape(len(values), -1) / n
    error = float(np.abs(gram - np.eye(len(values))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in (b for b in batches if b.num_rows):
            each = np.repeat(np.arange(batch.num_rows), k)
            size = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size // k)),
                 pa.array(np.full(size, n, dtype=np.int64)), batch.column("deviation").take(pa.array(each)),
                 pa.array((_centred(batch, "x", sums, n) @ project).ravel()), pa.array(np.tile(values / trace, size // k)),
                 pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    # Whole numbers in Spark: a deviation that does not fit 64 bits fails instead of wrapping around.
    apart = F.transform("x", lambda x, i: x * F.lit(n) - F.get(F.lit(sums.tolist()), i))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    return rows.select("vec_id", "x", deviation.alias("deviation")).mapInArrow(apply, schema)
