"""Whiten embeddings: turn them so that their components are uncorrelated and of variance one.

Entries become integers first, so that sums and deviations are exact in
whatever order tasks finish.  One pass adds the vectors up, a second one adds up
the products of their centred entries.  That scatter matrix is small and is
decomposed on the driver: a Cholesky factorisation that takes the largest
remaining variance first gives a triangular factor, and one-sided Jacobi
rotations make its columns orthogonal.  Their norms then give the eigenvalues of
the covariance and their directions its components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.llm.frames import arrow_schema, map_arrow, record_batch, stored

#: Entries from this size on count as not finite: their sums could leave 64 bits.
LARGEST = 2.0 ** 32

COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def integer_vectors(column: pa.Array, scale: int, offset: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length in ``column``: the numbers of its usable rows, and their entries as ``floor(scale * entry) + offset``."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    entries = np.asarray(pc.fill_null(column.flatten().cast(pa.float64()), float("nan")))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        vectors = entries[starts[rows][:, None] + np.arange(length)]
        usable = (np.abs(vectors) < LARGEST).all(axis=1)
        yield rows[usable], np.floor(vectors[usable] * scale).astype(np.int64) + offset


def added_up(vectors: DataFrame, tables_of: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]], kind: str) -> pa.Table:
    """``part, a, b, value``: the sum of numbered tables (up to 2-d) over all batches, added up in each task first."""
    schema = f"part int, a int, b int, value {kind}"
    types = arrow_schema(vectors, schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in tables_of(batch.column("embedding")):
                sums[part] = sums[part] + values if part in sums else values
        for part, values in sums.items():
            a, b = np.indices(values.shape, np.int32)
            yield record_batch({"part": np.full(values.size, part), "a": a.ravel(), "b": b.ravel(), "value": values.ravel()}, types)

    return vectors.select("embedding").mapInArrow(add, schema).groupBy("part", "a", "b").agg(F.sum("value").alias("value")).toArrow()


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Columns ``L`` with ``L @ L.T == matrix``; its rows, in the order of the pivots, are a lower triangle.

    Stops where what remains is rounding, so there are as many columns as the matrix has rank.
    """
    rest, columns = matrix.copy(), []
    least = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    while (pivot := rest.diagonal().argmax()) >= 0 and rest[pivot, pivot] > least:
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, by rotating disjoint pairs of columns at once."""
    turned = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(turned.shape[1]), turned.shape[1] // 2
    close = len(factor) * np.finfo(float).eps
    largest = 1.0 if half else 0.0
    while largest > close:
        largest = 0.0
        for _ in range(max(1, len(order) - 1)):  # every column meets every other one
            p, q = order[:half], order[:half - 1:-1]
            x, y = turned[:, p], turned[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(xx * yy)
            cosine = np.divide(np.abs(xy), size, out=np.zeros(half), where=size > 0)
            largest = max(largest, cosine.max())
            ratio = np.divide(yy - xx, 2 * xy, out=np.full(half, np.inf), where=cosine > close / 2)
            tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
            cos = 1 / np.hypot(1, tangent)
            turned[:, p], turned[:, q] = cos * (x - tangent * y), cos * (tangent * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return turned[:, :factor.shape[1]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and unit eigenvectors as columns."""
    turned = orthogonal_columns(triangular_factor(covariance))
    norms = np.linalg.norm(turned, axis=0)
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, turned[:, order] / norms[order]


def whiten(embeddings: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """A row for each vector of ``embeddings (vec_id, embedding)`` and each of its first ``components`` whitened components.

    Rows with a NULL vector, or with an entry that is NULL, not finite or of
    size 2**32 and more, are left out, and so are vectors whose length is not
    the most frequent one (the longest of equals).  Repeated rows all count.

    ``component`` numbers from 1 by falling variance.  ``n`` is the number of
    vectors, ``deviation`` the exact sum of ``(n * x - sum of x)**2`` over the
    integer entries ``x``, NULL beyond 64 bits.  ``whitened`` is the component
    over its standard deviation, ``explained`` its share of the whole variance,
    and ``identity_error`` how far the covariance of all whitened vectors is
    from the identity at most.  Directions without variance, as in a table of
    equal vectors, have no component.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")

    def totals(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for _, x in integer_vectors(column, scale, offset):
            yield x.shape[1], np.append(x.sum(axis=0), len(x))[:, None]

    found = added_up(rows, totals, "long").to_pandas().sort_values(["part", "a"])
    by_length = {length: values.to_numpy() for length, values in found.groupby("part")["value"]}
    if not by_length or not any(v[-1] for v in by_length.values()):
        return embeddings.sparkSession.createDataFrame([], COLUMNS)
    length = max(by_length, key=lambda d: (by_length[d][-1], d))
    sums, n = by_length[length][:-1], int(by_length[length][-1])
    middle = np.round(sums / n).astype(np.int64)

    def products(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for _, x in integer_vectors(column, scale, offset):
            if x.shape[1] == length:
                centred = (x - middle).astype(float)
                yield 0, centred.T @ centred

    scatter = np.zeros((length, length))
    cells = added_up(rows, products, "double")
    scatter[cells["a"], cells["b"]] = cells["value"]
    beside = (sums - n * middle) / n  # what the integer centre lies beside the mean
    covariance = scatter / n - np.outer(beside, beside)
    variances, directions = principal_components(covariance)
    kept = min(components, len(variances))
    if not kept:
        return embeddings.sparkSession.createDataFrame([], COLUMNS)
    to_white = directions[:, :kept] / np.sqrt(variances[:kept])

    def project(batch: pa.RecordBatch) -> dict[str, object]:
        for at, x in integer_vectors(batch.column("embedding"), scale, offset):
            if x.shape[1] == length:
                from_mean = n * x - sums
                squares = (from_mean ** 2).sum(axis=1)  # exact modulo 2**64
                fits = (from_mean.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                return {"vec_id": batch.column("vec_id").take(pa.array(at)), "deviation": pa.array(squares, mask=~fits),
                        "whitened": list((from_mean / n) @ to_white)}
        return {"vec_id": [], "deviation": [], "whitened": []}

    white = stored(map_arrow(rows, project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    pairs = list(combinations_with_replacement(range(kept), 2))
    covariances = white.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    error = max(abs(c - (a == b)) for c, (a, b) in zip(covariances, pairs))
    explained = F.array(*[F.lit(float(v / covariance.trace())) for v in variances[:kept]])
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))
