"""Whitening of embedding vectors along their leading principal components.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X: each step multiplies X with a direction and the transpose of X with the
outcome, both inside Spark tasks, and only sums as long as one vector reach the
driver. A left vector u has one entry per row, so it is never stored: it is always
X times some direction w, and the rows' entries are computed again from w where
they are needed. All left and right vectors are kept orthogonal in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.storage import StepTables

#: Vectors are compared and fitted as whole multiples of 1 / STEPS.
STEPS = 256
COMPONENTS = 4
#: A component counts as found once its residual is below this share of the largest singular value.
TOLERANCE = 1e-14
#: Singular values below this share of the largest one are rounding errors.
RANK_TOLERANCE = 1e-10


@dataclass
class Components:
    """Principal components of ``n`` different vectors: ``sums`` are their exact sums per
    dimension, ``directions`` the unit eigenvectors (columns) by falling ``variances``."""

    n: int
    sums: list[int]
    total_variance: float
    directions: np.ndarray
    variances: np.ndarray

    @property
    def center(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _whole_steps(vectors: pa.Array, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer vectors of the usable rows of a list column, by vector length."""
    vectors = pa.concat_arrays([vectors.cast(pa.large_list(pa.float64()))])
    values = vectors.values.to_numpy(zero_copy_only=False)
    bounds = vectors.offsets.to_numpy()
    lengths = np.where(vectors.is_null().to_numpy(zero_copy_only=False), 0, np.diff(bounds))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        scaled = np.floor(values[bounds[:-1][rows][:, None] + np.arange(length)] * steps)
        usable = (np.abs(scaled) < 2.0**62).all(axis=1)  # false for nulls, which read as NaN, and infinities
        yield rows[usable], scaled[usable].astype(np.int64)


def _integer_vectors(steps: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _whole_steps(batch.column(0), steps):
                bounds = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, x.ravel())], ["x"])

    return run


def _summed(fit: DataFrame, length: int, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``sums(batch)``, added up per place by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = fit.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in parts.orderBy("place").collect()])


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``v`` without its part in the span of the orthonormal columns of ``basis``."""
    for _ in range(2):  # once more removes what rounding leaves
        v = v - basis @ (basis.T @ v)
    return v


def _bidiagonalised(product: Callable[[np.ndarray], np.ndarray], length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading singular values and right singular vectors of X.

    ``product(w)`` gives the transpose of X times (X times w), followed by the squared length of X times w.
    """
    rng = np.random.default_rng(11)
    right = np.zeros((length, 0))  # v_1, v_2, ...
    ways = np.zeros((length, 0))  # w_j with u_j = X w_j
    images = np.zeros((length, 0))  # X' u_j
    diagonal, above = [], []
    exhausted = False
    v, way = rng.standard_normal(length), np.zeros(length)
    v /= np.linalg.norm(v)
    while True:
        right = np.column_stack([right, v])
        w = v - (above[-1] * way if above else 0)
        found = product(w)
        image, square = found[:-1], found[-1]
        overlap = ways.T @ image  # with the earlier left vectors
        w, image = w - ways @ overlap, image - images @ overlap
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        largest = max([alpha, *diagonal, *above])
        if alpha > RANK_TOLERANCE * largest:
            way, image = w / alpha, image / alpha
        else:
            alpha, way, image, exhausted = 0.0, np.zeros(length), np.zeros(length), True
        ways, images = np.column_stack([ways, way]), np.column_stack([images, image])
        diagonal.append(alpha)

        v = _orthogonal(image - alpha * v, right)
        beta = np.linalg.norm(v)
        small = np.diag(diagonal) + np.diag(above, 1)
        left, values, turned = np.linalg.svd(small)
        k = min(wanted, len(values))
        done = k == wanted and not exhausted and (beta * np.abs(left[-1, :k]) <= TOLERANCE * values[0]).all()
        if done or len(diagonal) == length:
            return values[:k], right @ turned[:k].T
        if beta <= RANK_TOLERANCE * largest:  # nothing new in this direction: go on with another one
            exhausted, beta = True, 0.0
            v = _orthogonal(rng.standard_normal(length), right)
            v /= np.linalg.norm(v)
        else:
            v = v / beta
        above.append(beta)


def principal_components(fit: DataFrame, length: int, wanted: int = COMPONENTS) -> Components | None:
    """The leading ``wanted`` components of the integer vectors in the only column of ``fit``.

    Fewer if the vectors span fewer dimensions; None if ``fit`` has no rows.
    """

    def halves(x: np.ndarray) -> np.ndarray:  # summed apart, so that no sum overflows
        return np.concatenate([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), [len(x)]])

    found = _summed(fit, length, halves, "long")
    if not len(found):
        return None
    *parts, n = (int(v) for v in found)
    sums = [(high << 32) + low for high, low in zip(parts[:length], parts[length:])]
    center = np.array([s / n for s in sums])

    def spread(x: np.ndarray) -> np.ndarray:
        return np.array([np.square(x - center).sum()])

    total = float(_summed(fit, length, spread, "double")[0])
    if not total:
        return Components(n, sums, 0.0, np.zeros((length, 0)), np.zeros(0))

    def product(w: np.ndarray) -> np.ndarray:
        def both_ways(x: np.ndarray) -> np.ndarray:
            centred = x - center
            u = centred @ w
            return np.append(u @ centred, u @ u)

        return _summed(fit, length, both_ways, "double")

    values, directions = _bidiagonalised(product, length, min(wanted, length))
    real = values > RANK_TOLERANCE * values[0]
    return Components(n, sums, total / n, directions[:, real], values[real] ** 2 / n)


def _deviations(x: np.ndarray, found: Components) -> pa.Array:
    """The exact sum of (n x - S)² for each row; null where it exceeds 64 bits."""
    sums = np.array(found.sums, dtype=object)
    reach = found.n * float(np.abs(x).max(initial=0)) + max(abs(float(s)) for s in found.sums)
    if x.shape[1] * reach**2 < 2.0**62:
        return pa.array(np.square(found.n * x - sums.astype(np.int64)).sum(axis=1))
    exact = np.square(found.n * x.astype(object) - sums).sum(axis=1)
    return pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())


def whitened(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    steps: int = STEPS,
) -> DataFrame:
    """Each vector's coordinates along the principal components, scaled to unit variance.

    Vectors are rounded down to multiples of 1 / ``steps``, and the components are those
    of the different vectors among them, so copies don't pull the fit. One row per vector
    and component: ``id_col``, ``component`` (from 1), ``n`` (different vectors),
    ``deviation`` (the vector's squared distance from the mean, times (n ``steps``)²; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the whitened vectors is from the
    identity at most).

    Rows whose vector is null or empty, holds nulls, NaN or infinities, or has another
    length than most vectors have no result. Null and repeated ids stay as they are;
    other columns are ignored. There are fewer components if the vectors vary in fewer
    dimensions, and no rows if they don't vary.
    """
    spark = rows.sparkSession
    kind = rows.schema[id_col].dataType.simpleString()
    schema = (
        f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    quantised = rows.select(vector_col).mapInArrow(_integer_vectors(steps), "x array<long>")
    fit = StepTables(spark, "whitening").put(quantised.distinct())
    usual = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    found = None
    if usual is not None:
        length = usual["length"]
        fit = fit.where(F.size("x") == length)
        found = principal_components(fit, length, components)
    if found is None or not len(found.variances):
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    center, scaled = found.center, found.directions / np.sqrt(found.variances)

    def covariance(x: np.ndarray) -> np.ndarray:
        coordinates = (x - center) @ scaled
        return (coordinates.T @ coordinates).ravel()

    k = len(found.variances)
    identity_error = float(np.abs(_summed(fit, length, covariance, "double").reshape(k, k) / found.n - np.eye(k)).max())
    explained = found.variances / found.total_variance

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for picked, x in _whole_steps(batch.column(1), steps):
                if x.shape[1] != length or not len(x):
                    continue
                row = np.repeat(np.arange(len(x)), k)
                columns = [
                    batch.column(0).take(pa.array(picked[row])),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), found.n)),
                    _deviations(x, found).take(pa.array(row)),
                    pa.array(((x - center) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(row), identity_error)),
                ]
                names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.select(F.col(id_col).alias("id"), vector_col).mapInArrow(score, schema).withColumnRenamed("id", id_col)
