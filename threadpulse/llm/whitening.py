"""Whitening embeddings along the principal components of their covariance.

Vectors are put on a grid of whole numbers first, so that their count and sums
are exact and the same on every run.  The covariance is summed up in the tasks
from centred vectors and split on the driver by spectral divide and conquer: the
polar factor of the covariance less a shift, computed by QDWH iterations, gives
the projector on the eigenvectors above the shift.  The two subspaces so found
are split in the same way until each holds one component.  Only the components
go to the tasks, a matrix of the vectors' length squared at most.

Vectors that are NULL or hold a NULL, an infinite or a not-a-number entry, or one
beyond 2^40, are left out.  Shorter vectors are filled with zeros to the length of
the longest.  A component without any spread has the whitened value 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
LARGEST = float(1 << 40)
EPS = np.finfo(float).eps
ROWS_AT_ONCE = 4096


@dataclass
class Whitening:
    """``n`` vectors with the per-dimension ``sums``; columns of ``components`` by falling ``eigenvalues``."""

    n: int
    sums: list[int]
    total: float
    eigenvalues: np.ndarray
    components: np.ndarray

    def project(self, k: int) -> np.ndarray:
        """The matrix that whitens centred vectors by the first ``k`` components."""
        values = self.eigenvalues[:k]
        spread = values > EPS * len(self.sums) * max(self.total, 0)
        return self.components[:, :k] * np.where(spread, 1 / np.sqrt(np.where(spread, values, 1)), 0)


def on_grid(vector: Column) -> Column:
    """Each entry as a whole number; NULL for vectors that can't be used."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("bigint") + SHIFT))


def _matrices(batches, dims: int):
    """The rows of each batch and their grid vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            column = part.column("grid")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            entries = column.flatten().to_numpy(zero_copy_only=False)
            if (lengths == dims).all():
                yield part, entries.reshape(-1, dims)
                continue
            rows = np.full((len(lengths), dims), SHIFT, np.int64)
            rows[np.arange(dims) < lengths[:, None]] = entries
            yield part, rows


def _centred(rows: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Each vector less the mean, rounded once: the difference from the mean's whole part is exact."""
    whole = np.array([s // n for s in sums], np.int64)
    return (rows - whole) - np.array([s % n / n for s in sums])


def _covariance(vectors: DataFrame, dims: int, centred) -> np.ndarray:
    """The covariance of ``centred(rows)``, whose mean is all but zero, over all vectors."""
    def products(batches):
        total = None
        for _, rows in _matrices(batches, dims):
            values = centred(rows)
            found = values.T @ values, values.sum(axis=0), len(values)
            total = found if total is None else tuple(a + b for a, b in zip(total, found))
        if total is not None:
            squares, sums, n = total
            every = np.vstack([squares, sums, np.full(len(sums), float(n))])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(every))), pa.array(list(every), pa.list_(pa.float64()))],
                                             names=["line", "entries"])

    lines = vectors.mapInArrow(products, "line bigint, entries array<double>")
    sums = lines.select("line", F.posexplode("entries")).groupBy("line", "pos").agg(F.sum("col").alias("entry")).toPandas()
    size = int(sums["pos"].max()) + 1
    every = np.zeros((size + 2, size))
    every[sums["line"], sums["pos"]] = sums["entry"]
    n, mean = every[-1, 0], every[-2] / every[-1, 0]
    return every[:-2] / n - np.outer(mean, mean)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley iterations."""
    x = a / np.linalg.norm(a)
    size = len(a)
    low = EPS / size
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        wa = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(low * (wa + wb * square) / (1 + wc * square), 1.0)
        if abs(1 - low) < 10 * EPS and moved < 1e-10 * np.sqrt(size):
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and their number."""
    size = len(a)
    diagonal = np.sort(np.diag(a))
    shifts = [np.median(diagonal), diagonal.mean(), *(diagonal[1:] + diagonal[:-1]) / 2]
    mix = np.random.default_rng(size).standard_normal((size, size))
    for shift in shifts:
        moved = a - shift * np.eye(size)
        if not moved.any():
            continue
        projector = (polar_factor(moved) + np.eye(size)) / 2
        above = int(round(np.trace(projector)))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-8:
            upper, _ = np.linalg.qr(projector @ mix[:, :above])
            upper, _ = np.linalg.qr(projector @ upper)
            lower = mix[:, above:] - upper @ (upper.T @ mix[:, above:])
            lower, _ = np.linalg.qr(lower)
            lower, _ = np.linalg.qr(lower - upper @ (upper.T @ lower))
            return np.hstack([upper, lower]), above
    return None


def eigenvectors(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors of a symmetric matrix."""
    a = (a + a.T) / 2
    scale = np.linalg.norm(a) if scale is None else scale
    off = np.linalg.norm(a - np.diag(np.diag(a)))
    split = None if len(a) == 1 or off <= EPS * scale else _split(a)
    if split is None:
        # A single component, or several with eigenvalues that are equal to double precision.
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, above = split
    turned = basis.T @ a @ basis
    values, vectors = zip(eigenvectors(turned[:above, :above], scale), eigenvectors(turned[above:, above:], scale))
    values = np.concatenate(values)
    vectors = np.hstack([basis[:, :above] @ vectors[0], basis[:, above:] @ vectors[1]])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on all rows of the column ``grid`` of :func:`on_grid` that aren't NULL; None without any entry."""
    usable = vectors.where("grid is not null").select("grid")
    sums = (usable.select(F.posexplode("grid")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect())
    if not sums:
        return None
    n = usable.count()
    totals = [int(r["total"]) + SHIFT * (n - r["n"]) for r in sums]
    covariance = _covariance(usable, len(totals), lambda rows: _centred(rows, n, totals))
    values, components = eigenvectors(covariance)
    return Whitening(n, totals, float(np.trace(covariance)), values, components)


def identity_error(vectors: DataFrame, model: Whitening, k: int) -> float:
    """How far the covariance of all whitened vectors is from the identity, at most."""
    project = model.project(k)
    found = _covariance(vectors.where("grid is not null").select("grid"), len(model.sums),
                        lambda rows: _centred(rows, model.n, model.sums) @ project)
    return float(np.abs(found - np.diag(project.any(axis=0).astype(float))).max())


def _deviation(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """The exact squared distance of each vector from the mean, times the square of ``n``."""
    reach = int(np.abs(rows).max(initial=0)) * n + max(map(abs, sums.tolist()), default=0)
    if reach < 1 << 62:
        apart = rows * n - sums.astype(np.int64)
        if int(np.abs(apart).max(initial=0)) ** 2 * len(sums) < 1 << 62:
            return (apart * apart).sum(axis=1).tolist()
    apart = rows.astype(object) * n - sums
    return (apart * apart).sum(axis=1).tolist()


def whiten(vectors: DataFrame, model: Whitening, k: int) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, the values on the first ``k`` components, of each usable vector.

    ``deviation`` is the exact sum of squares of ``n * x - sums``, NULL beyond 38 digits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((model.n, model.sums, model.project(k)))

    def run(batches):
        n, sums, project = shared.value
        exact = np.array(sums, object)
        for part, rows in _matrices(batches, len(sums)):
            values = _centred(rows, n, sums) @ project
            apart = [Decimal(x) if x < 10 ** 38 else None for x in _deviation(rows, n, exact)]
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(apart, pa.decimal128(38, 0)),
                                              pa.array(list(values), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    keyed = vectors.where("grid is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), "grid")
    return keyed.mapInArrow(run, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
