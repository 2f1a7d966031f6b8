"""Whitening of embeddings that repeat.

Equal vectors are grouped first. The mean and the covariance are computed over the distinct
vectors, each weighted by its number of copies or by one, in centred matrix products per task.
Every distinct vector is whitened once, and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.array_sums import sum_arrays
from claimslake.llm.skew import join_to_groups
from claimslake.llm.texts import cut_lineage

#: Variances below this share of the largest one are rounding errors of zero.
NO_VARIANCE = 1e-12


def _matrices(batches):
    """Per batch and vector length: the length, the vectors as a matrix, and the other columns
    of the same rows. Batches start with the vectors and their ``width``."""
    for batch in batches:
        lists, widths = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        values, starts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            yield (int(width), values[starts[rows][:, None] + np.arange(sizes[rows[0]])],
                   *(column.take(pa.array(rows)) for column in batch.columns[2:]))


def _totals(vectors: DataFrame, kind: type, compute: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
            ) -> dict[int, np.ndarray]:
    """Per ``width``, the sum over all rows (vector, width, weight) of an array that
    ``compute`` makes of a matrix of vectors and their weights."""
    def partial(batches):
        sums = {}
        for width, matrix, weights in _matrices(batches):
            found = compute(width, matrix, weights.to_numpy(zero_copy_only=False))
            sums[width] = sums[width] + found if width in sums else found
        return sums

    return sum_arrays(vectors, partial, kind)


def _square(width: int, upper: np.ndarray) -> np.ndarray:
    """A symmetric matrix from its upper triangle."""
    square = np.zeros((width, width))
    square[np.triu_indices(width)] = upper
    return square + np.triu(square, 1).T


class Whitener:
    """The fitted mean and components of the vectors of one length."""

    def __init__(self, weight: int, sums: np.ndarray, covariance: np.ndarray, components: int):
        self.weight, self.sums, self.mean = weight, sums, sums / weight
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
        # The largest entry of every component is positive, so that reruns agree.
        largest = directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])]
        self.directions = directions * np.where(largest < 0, -1, 1)
        total = np.trace(covariance)
        self.varies = variances > NO_VARIANCE * max(variances[0], 0)
        self.explained = np.where(self.varies, variances / total if total > 0 else 0.0, 0.0)
        self.scales = np.sqrt(np.where(self.varies, variances, 1))

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """One column per component; NaN where the component has no variance."""
        return np.where(self.varies, (vectors - self.mean) @ self.directions / self.scales, np.nan)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Exact squared distances from the mean, times the squared weight; NULL beyond a long."""
        apart = self.weight * vectors - self.sums
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        return pa.array((apart ** 2).sum(axis=1), pa.int64(), mask=~fits)

    def identity_error(self, moments: np.ndarray) -> float:
        """The largest difference between the covariance of the whitened vectors and the
        identity, from the sums of these vectors and of their products."""
        count = len(self.varies)
        mean, products = moments[:count] / self.weight, moments[count:].reshape(count, count) / self.weight
        return float(np.abs(products - np.outer(mean, mean) - np.diag(self.varies)).max())


def whiten_vectors(rows: DataFrame, components: int = 4, count_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every row along the components of largest variance.

    ``rows`` needs ``vec_id`` and ``vector`` (array of whole numbers as longs). One row per row
    and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (total weight
    of the fit), ``deviation`` (sum over dimensions of (n x - S)^2, with S the weighted sum),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``: how far the
    covariance of the whitened vectors is from the identity, at most.

    Distinct vectors count once in the fit, or as often as they occur with ``count_copies``.
    Vectors that are NULL, empty or hold a NULL take no part. Vectors of different lengths are
    fitted apart. A component without variance, as when all vectors are equal, has ``whitened``
    NULL and ``explained`` 0. ``deviation`` is NULL where it exceeds a long. Rows that repeat,
    also with equal or NULL ids, each get their result.
    """
    used = (rows.filter("size(vector) > 0 and forall(vector, x -> x is not null)")
            .select("vec_id", "vector", F.unhex(F.md5(F.array_join("vector", ","))).alias("copy")))
    distinct = cut_lineage(used.groupBy("copy", "vector").agg(F.count("*").alias("copies")))
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    weighted = distinct.select("vector", F.size("vector").alias("width"), weight.alias("weight"))

    sums = _totals(weighted, np.int64, lambda width, x, w: np.append(w @ x, w.sum()))
    means = {width: found[:-1] / found[-1] for width, found in sums.items()}

    def products(width, x, w):
        centred = x - means[width]
        return ((centred * w[:, None]).T @ centred)[np.triu_indices(width)]

    spreads = _totals(weighted, np.float64, products)
    models = {width: Whitener(int(found[-1]), found[:-1], _square(width, spreads[width]) / found[-1], components)
              for width, found in sums.items()}

    def whiten(batches):
        for width, x, weights, copy, copies in _matrices(batches):
            found = models[width].whiten(x)
            lists = pa.ListArray.from_arrays(
                np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], pa.array(found.reshape(-1)))
            yield pa.RecordBatch.from_pydict({
                "whitened": lists, "width": pa.array(np.full(len(x), width), pa.int32()), "weight": weights,
                "copy": copy, "copies": copies, "deviation": models[width].deviations(x)})

    whitened = cut_lineage(distinct.select(
        "vector", F.size("vector").alias("width"), weight.alias("weight"), "copy", "copies").mapInArrow(
        whiten, "whitened array<double>, width int, weight long, copy binary, copies long, deviation long"))

    def moments(width, z, w):
        z = np.where(models[width].varies, z, 0)
        return np.concatenate([w @ z, ((z * w[:, None]).T @ z).reshape(-1)])

    errors = {width: models[width].identity_error(found) for width, found in _totals(
        whitened.select("whitened", "width", "weight"), np.float64, moments).items()}
    fitted = rows.sparkSession.createDataFrame(
        [(width, model.weight, number + 1, float(share), bool(varies), errors[width])
         for width, model in models.items()
         for number, (share, varies) in enumerate(zip(model.explained, model.varies))],
        "width int, n long, component int, explained double, varies boolean, identity_error double")
    joined = join_to_groups(used.select("vec_id", "copy"), whitened.drop("weight"), "copy", "copies")
    return joined.join(F.broadcast(fitted), "width").select(
        "vec_id", "component", "n", "deviation",
        F.when(F.col("varies"), F.get("whitened", F.col("component") - 1)).alias("whitened"),
        "explained", "identity_error")

