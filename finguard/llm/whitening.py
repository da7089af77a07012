"""Whitening of embedding vectors by spectral divide and conquer.

Vectors are turned into whole numbers, so counts and sums are exact. Two passes give the mean
and the centred covariance, which is one matrix of the vectors' width. Its eigenvectors come
from polar decompositions: the polar factor of the covariance less a shift is +1 on the
subspace of the eigenvalues above the shift and -1 below, so half of it plus the identity
projects onto that subspace. Each part is split again until it holds one component. The polar
factor is found by dynamically weighted Halley iterations (QDWH), which need only products and
QR or Cholesky factors. The few leading components are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
_EPS = np.finfo(float).eps
#: Vectors handled at once within a task; bounds the working memory.
_ROWS = 4096


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its sign, for non-zero eigenvalues."""
    x = a / np.linalg.norm(a)
    n, low = len(a), _EPS
    for _ in range(60):
        # Weights of the iteration that lifts all singular values above ``low`` fastest.
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * root), 0)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        if wc > 100:
            q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))[0]
            new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        else:
            inverse = np.linalg.inv(np.linalg.cholesky(np.eye(n) + wc * x.T @ x))
            new = wb / wc * x + (wa - wb / wc) * x @ inverse.T @ inverse
        low = min(low * (wa + wb * square) / (1 + wc * square), 1.0)
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        if moved < 1e-9 and 1 - low < 1e-9:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the invariant subspaces of the larger and of the smaller eigenvalues of ``a``."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    rng = np.random.default_rng(n)
    # The mean lies among the eigenvalues. Where it meets one of them the factor is no
    # reflection, and a shift beside it is taken.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37, 0.49, -0.49):
        sign = polar_factor(a - (mean + step * spread) * np.eye(n))
        upper = (sign + np.eye(n)) / 2
        k = round(np.trace(upper))
        if 0 < k < n and np.linalg.norm(upper @ upper - upper) < 1e-8:
            break
    else:
        # More eigenvalues lie on the shifts than there are: they are equal up to rounding.
        return np.eye(n)[:, :1], np.eye(n)[:, 1:]
    bases = []
    for projector, size in ((upper, k), (np.eye(n) - upper, n - k)):
        basis = rng.normal(size=(n, size))
        for _ in range(3):
            basis = np.linalg.qr(projector @ basis)[0]
        bases.append(basis)
    return bases[0], bases[1]


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Only parts that can hold one of the ``most`` largest are split. Directions without
    variance (up to rounding) are left out.
    """
    n = len(covariance)
    floor = n * _EPS * max(np.trace(covariance), 0)
    values, vectors, parts = [], [], [np.eye(n)] if n else []
    while parts and len(values) < most:
        basis = parts.pop()
        a = basis.T @ covariance @ basis
        a = (a + a.T) / 2
        off = np.linalg.norm(a - np.diag(np.diag(a)))
        if len(a) == 1 or off <= 4 * _EPS * np.linalg.norm(covariance):
            for i in np.argsort(-np.diag(a), kind="stable"):
                values.append(a[i, i])
                vectors.append(basis[:, i] / np.linalg.norm(basis[:, i]))
        else:
            upper, lower = _split(a)
            parts += [np.linalg.qr(basis @ lower)[0], np.linalg.qr(basis @ upper)[0]]
    kept = [i for i in range(min(most, len(values))) if values[i] > floor]
    return np.array([values[i] for i in kept]), np.array([vectors[i] for i in kept]).reshape(len(kept), n).T


@dataclass
class Whitening:
    """What every task needs: bounded by the vectors' width, whatever their number."""

    n: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors, one a row; missing trailing components count as 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        found = flat.reshape(-1, width)
    else:
        found = np.zeros((len(sizes), width))
        found[np.arange(width) < sizes[:, None]] = flat
    return np.floor(SCALE * found).astype(np.int64) + OFFSET


def _parts(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for begin in range(0, batch.num_rows, _ROWS):
            part = batch.slice(begin, _ROWS)
            yield part, _whole(pa.concat_arrays([part.column(column)]), width)


def usable(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col(column).isNotNull() & finite)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Mean, covariance and leading components of all ``vectors`` (one column).

    Each task adds up its rows; only one total a dimension, then one a pair of dimensions
    reach the driver.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size(vectors.columns[0])), F.lit(0))).first()
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), 0.0, np.zeros(0), np.zeros((width, 0)), 0.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for _, x in _parts(batches, 0, width):
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["i", "total"])

    sums = np.zeros(width, np.int64)
    for i, total in vectors.mapInArrow(add_up, "i long, total long").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = total
    mean = sums / n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for _, x in _parts(batches, 0, width):
            centred = x - mean
            products += centred.T @ centred
        rows = pa.ListArray.from_arrays(pa.array(np.arange(width + 1) * width, pa.int32()), pa.array(products.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), rows], names=["i", "products"])

    covariance = np.zeros((width, width))
    cells = vectors.mapInArrow(multiply, "i long, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    for i, j, total in cells.groupBy("i", "j").agg(F.sum("product")).collect():
        covariance[i, j] = total / n
    covariance = (covariance + covariance.T) / 2
    values, found = leading_components(covariance, components)
    scaled = found / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0))
    return Whitening(n, sums, float(np.trace(covariance)), values, found, error)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n * x - sums)^2 over the dimensions of each row, exact at any size."""
    kind = pa.decimal128(38, 0)
    largest = max(int(np.abs(x).max(initial=0)) * n, int(np.abs(sums).max(initial=0)))
    if largest < 2**62:
        apart = n * x - sums
        if int(np.abs(apart).max(initial=0)) ** 2 * max(x.shape[1], 1) < 2**63:
            return pa.array((apart * apart).sum(axis=1)).cast(kind)
    apart = n * x.astype(object) - sums.astype(object)
    return pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], kind)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and leading component, numbered from 1.

    ``whitened`` is the centred vector's place along the component in standard deviations,
    ``explained`` the component's share of all variance, ``deviation`` (decimal(38,0)) n^2 times
    the vector's squared distance from the mean, and ``identity_error`` how far the whitened
    rows' covariance is from the identity. Rows whose vector is null or holds a null or
    non-finite component are dropped; repeated rows and rows without an id count like others; a
    shorter vector's missing components count as 0. There are fewer components where the vectors
    vary in fewer directions, and no rows where they don't vary.
    """
    rows = usable(embeddings.select("vec_id", "embedding"))
    model = fit(rows.select("embedding"), components)
    k, width = len(model.values), len(model.sums)
    scaled = model.vectors / np.sqrt(model.values)
    mean = model.sums / max(model.n, 1)
    explained = model.values / model.variance if k else model.values
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _parts(batches, 1, width) if k else ():
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, model.n)), _deviations(x, model.n, model.sums).take(each),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, model.identity_error))], names=names)

    ids = embeddings.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {ids}, component int, n long, deviation decimal(38,0), whitened double, "
                                    "explained double, identity_error double")
