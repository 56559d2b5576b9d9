"""Whitening embeddings: uncorrelated components of unit variance, the largest first.

The scatter of the centred vectors is summed up in Spark. Its pivoted Cholesky factor, a small
triangle, is then made orthogonal by one-sided Jacobi rotations: the norms of its columns give the
eigenvalues and the normalised columns the components, without forming a product again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.rows import pack, unpack
from stewardry.sources.publish import materialize

#: Rounds over all pairs of columns; it converges in about ten, and this ends it if rounding keeps it going.
_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == scatter``, a column for each dimension that isn't a mix of earlier ones.

    Each step takes the dimension with the most variance left, so the columns fall in size.
    """
    rest, columns = scatter.copy(), []
    least = np.finfo(float).eps * len(scatter) * np.diag(scatter).max(initial=0)
    for _ in range(len(scatter)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        own = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(own)
        rest -= np.outer(own, own)
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).T.reshape(len(scatter), len(columns))


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and their unit eigenvectors as columns.

    Pairs of columns are rotated until all are orthogonal to working precision.
    """
    turned = factor.T.copy()
    close = np.finfo(float).eps * max(len(turned), 1)
    for _ in range(_SWEEPS):
        moved = False
        for i in range(len(turned) - 1):
            for j in range(i + 1, len(turned)):
                a, b, c = turned[i] @ turned[i], turned[j] @ turned[j], turned[i] @ turned[j]
                if abs(c) <= close * np.sqrt(a * b):
                    continue
                moved = True
                slope = (b - a) / (2 * c)
                tangent = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                turned[i], turned[j] = cosine * (turned[i] - tangent * turned[j]), cosine * (turned[j] + tangent * turned[i])
        if not moved:
            break
    values = (turned**2).sum(axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], (turned[order] / np.sqrt(values[order])[:, None]).T


class Whitening(NamedTuple):
    """What whitens a vector: centre it, project it on the components and divide by the deviations."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - np.array([s / self.count for s in self.sums])
        return centred @ self.components / np.sqrt(self.variances)


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def summed_products(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of each changed vector's product with itself, over all rows of ``vector``.

    Every task adds up a matrix of its own; Spark adds these cell by cell.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                changed = change(_matrix(batch.column(0)))
                total += changed.T @ changed
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for r in cells.collect():
        out[r["cell"]] = r["value"]
    return out.reshape(size, size)


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening, float] | None:
    """The whitening of the distinct integer vectors in ``vector``, and how far it is from exact.

    The error is the largest entry by which the covariance of the whitened vectors, measured in another
    pass, differs from the identity. None if all vectors are equal, or there are none.
    """
    distinct = materialize(vectors.select("vector").distinct())
    sums = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    sums = sorted(sums.collect())
    if not sums:
        return None
    if len({r["n"] for r in sums}) > 1:
        raise ValueError("vectors differ in length")
    count, totals = sums[0]["n"], [int(r["s"]) for r in sums]
    mean = np.array([s / count for s in totals])
    scatter = summed_products(distinct, lambda x: x - mean, len(totals)) / count
    variances, axes = jacobi(pivoted_cholesky(scatter))
    if not len(variances):
        return None
    fitted = Whitening(count, totals, axes[:, :components], variances[:components], float(np.trace(scatter)))
    covariance = summed_products(distinct, fitted.apply, len(fitted.variances)) / count
    return fitted, float(np.abs(covariance - np.eye(len(covariance))).max())


def whole_units(vector: Column, scale: int = 256) -> Column:
    """The entries of a vector as whole numbers of ``1 / scale``, rounded down; null if any isn't a finite number."""
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Add ``whitened``: up to ``components`` uncorrelated coordinates of unit variance, the widest spread first.

    Vectors count in whole ``1 / scale``, and equal ones once, so that copies don't bend the result. Also adds
    ``n`` (distinct vectors), ``deviation`` (the exact squared distance from the mean, times ``n`` squared),
    ``explained`` (the share of all variance, by component) and ``identity_error`` (the largest entry by which
    the covariance of whitened vectors differs from the identity). Columns of those names are replaced.

    Rows go whose vector is null, empty, or holds entries that are null or not finite. The others must have one
    length. There are fewer components than asked for if the vectors span fewer dimensions, and no rows
    left if all vectors are equal. ``deviation`` must fit into 38 digits.
    """
    packed = pack(vectors, given=vector_col).withColumn("vector", whole_units(F.col("given"), scale)).where("vector is not null")
    fitted = fit_whitening(packed, components)
    whitening, error = fitted or (None, 0.0)

    @F.arrow_udf("struct<whitened:array<double>,deviation:decimal(38,0)>")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sums = np.array(whitening.sums, object)
        for rows in columns:
            whole = _matrix(rows) if len(rows) else np.zeros((0, len(sums)), np.int64)
            # Exact whatever the number of vectors, as Python's integers don't overflow.
            deviation = ((whole.astype(object) * whitening.count - sums) ** 2).sum(axis=1)
            fields = [pa.array(list(whitening.apply(whole)), pa.list_(pa.float64())), pa.array([int(d) for d in deviation], pa.decimal128(38, 0))]
            yield pa.StructArray.from_arrays(fields, names=["whitened", "deviation"])

    if whitening is None:
        none = F.lit(None)
        packed = packed.where(F.lit(False)).withColumn("found", F.struct(none.cast("array<double>").alias("whitened"), none.cast("decimal(38,0)").alias("deviation")))
        shares = []
    else:
        packed, shares = packed.withColumn("found", measure("vector")), (whitening.variances / whitening.total_variance).tolist()
    return unpack(
        packed,
        vectors.columns,
        {vector_col: F.col("given")},
        whitened=F.col("found.whitened"),
        n=F.lit(whitening.count if whitening else 0).cast("bigint"),
        deviation=F.col("found.deviation"),
        explained=F.array(*map(F.lit, shares)).cast("array<double>"),
        identity_error=F.lit(error),
    )
