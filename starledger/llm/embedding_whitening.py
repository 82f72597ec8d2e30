"""Whitened principal components of embeddings.

The covariance of all vectors is decomposed without ever being built. Each task keeps the spectrum
(eigenvalues and eigenvectors) of the vectors it has read and changes it by centred rank-one updates:
an update moves the eigenvalues to the roots of a secular equation, and directions that it doesn't
touch are left as they are. Tasks' spectra are merged the same way, one weighted eigenvector after
the other, in a tree of small groups. Rounding errors of the many updates are then taken out by a
Rayleigh-Ritz step over all vectors.

Vectors hold whole numbers, so that their sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import frozen

COMPONENTS = 8
# Matrices that one task adds up, and vectors per dimension between two rounds of updates.
_FAN_IN, _ROWS_PER_DIMENSION = 16, 64
_HALVINGS = 64


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of a sum of outer products."""

    def __init__(self, size: int) -> None:
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself."""
        z = v @ self.vectors
        norm = np.sqrt(z @ z)
        least = 8 * np.finfo(float).eps * max(self.values[-1], norm * norm)
        moved: list[int] = []
        for i in np.flatnonzero(norm * np.abs(z) > least).tolist():
            if moved:
                # Of two directions with almost equal eigenvalues, one can be turned away from ``v``.
                j = moved[-1]
                r = np.hypot(z[i], z[j])
                c, s = z[i] / r, z[j] / r
                if (self.values[i] - self.values[j]) * abs(c * s) <= least:
                    self.vectors[:, [j, i]] = self.vectors[:, [j, i]] @ np.array([[c, s], [-s, c]])
                    self.values[[j, i]] = np.array([[c * c, s * s], [s * s, c * c]]) @ self.values[[j, i]]
                    z[j], z[i] = 0.0, r
                    moved.pop()
            moved.append(i)
        if moved:
            self.values[moved], turn = _secular(self.values[moved], z[moved])
            self.vectors[:, moved] = self.vectors[:, moved] @ turn
        order = np.argsort(self.values)
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def weighted(self) -> np.ndarray:
        """Rows whose outer products add up to the same matrix."""
        return np.sqrt(np.maximum(self.values, 0))[:, None] * self.vectors.T


def _secular(old: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(old) + z z', for ascending different ``old`` and no zero in ``z``.

    There is one eigenvalue behind each old one. It is found as its distance from the nearer old
    neighbour, by halving, since its distance from all of them decides how good the eigenvectors are.
    """
    n, squares = len(old), z * z
    room = np.append(np.diff(old), squares.sum())
    apart, upper = old[:, None] - old, room / 2
    right = 1 + squares @ (1 / (apart - upper)) < 0
    right[-1] = False  # nothing lies behind the last one
    upper[-1] = room[-1]
    nearest, side = np.arange(n) + right, np.where(right, -1.0, 1.0)
    apart = apart[:, nearest]
    lower = upper * 1e-40
    for _ in range(_HALVINGS):
        middle = np.where(upper > 4 * lower, np.sqrt(lower * upper), (lower + upper) / 2)
        over = side * (1 + squares @ (1 / (apart - side * middle))) > 0
        lower, upper = np.where(over, lower, middle), np.where(over, middle, upper)
    gaps = apart - side * upper
    # The vector for which these eigenvalues are exact gives eigenvectors at right angles.
    between = old[:, None] - old + np.eye(n)
    exact = np.sign(z) * np.exp((np.log(np.abs(gaps)).sum(axis=1) - np.log(np.abs(between)).sum(axis=1)) / 2)
    turn = exact[:, None] / gaps
    return old[nearest] + side * upper, turn / np.linalg.norm(turn, axis=0)


@dataclass(frozen=True)
class Whitening:
    """Means and principal components of ``n`` vectors.

    ``sums`` are the exact sums per dimension, ``components`` the unit eigenvectors of the covariance
    (rows) with their ``variances``, largest first, and ``total`` the variance of all dimensions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // max(self.n, 1)
        return (x - whole) - (self.sums - self.n * whole) / max(self.n, 1)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each vector the exact sum of (n x - sum)^2 over all dimensions."""
        whole = self.sums // max(self.n, 1)
        apart, rest = x - whole, self.sums - self.n * whole
        if len(x) and int(np.abs(apart).max()) * max(self.n, int(np.abs(apart).max())) * x.shape[1] >= 1 << 62:
            apart, rest = apart.astype(object), rest.astype(object)
        squares, mixed, fixed = (apart * apart).sum(axis=1), apart @ rest, sum(r * r for r in rest.tolist())
        return [self.n * self.n * a - 2 * self.n * b + fixed for a, b in zip(squares.tolist(), mixed.tolist(), strict=True)]


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("vector")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _matrices(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for m in matrices:
        yield pa.RecordBatch.from_arrays([pa.array([m.astype("<f8").tobytes()], pa.binary())], names=["matrix"])


def _merged(df: DataFrame, part: Callable[[Iterator[np.ndarray]], Iterator[np.ndarray]], size: int,
            merge: Callable[[Iterator[np.ndarray]], Iterator[np.ndarray]]) -> np.ndarray | None:
    """One matrix of ``size`` columns for each task's vectors, merged in a tree until one is left."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for m in batch.column("matrix"):
                yield np.frombuffer(m.as_py(), "<f8").reshape(-1, size)

    level = frozen(df.select("vector").mapInArrow(lambda b: _matrices(part(map(_rows, b))), "matrix binary"))
    while (n := level.count()) > 1:
        level = frozen(level.repartition(-(-n // _FAN_IN)).mapInArrow(lambda b: _matrices(merge(read(b))), "matrix binary"))
    found = level.first()
    return None if found is None else np.frombuffer(found["matrix"], "<f8").reshape(-1, size)


def _added(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    total = None
    for m in matrices:
        total = m if total is None else total + m
    if total is not None:
        yield total


def _sums(vectors: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """How many vectors there are, and their exact sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, np.int64)
        for x in map(_rows, batches):
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array(np.append(n, total))], names=["place", "total"])

    found = {r["place"]: r["total"] for r in vectors.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(size)], np.int64)


def same_size(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows whose ``vector`` holds no null and has the commonest length above 0 (of equals, the longer), and that length."""
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
    found = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = found["size"] if found else 0
    return whole.where(F.size("vector") == size), size


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Find the principal components of ``vector`` (array of long, below 2^31 in size) over all rows.

    Rows take part as in ``same_size``. Directions without variance are no components, so that there
    may be fewer than asked for, or none for an empty table or equal vectors.
    """
    rows, size = same_size(vectors)
    n, sums = _sums(rows, size)
    model = Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
    if not n:
        return model

    def updated(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Update a spectrum by blocks of rows; many rows first become as few as there are dimensions, with the same outer products."""
        spectrum, held, waiting = Spectrum(size), np.zeros((0, size)), 0
        for block in blocks:
            held, waiting = np.linalg.qr(np.vstack([held, block]), "r"), waiting + len(block)
            if waiting >= _ROWS_PER_DIMENSION * size:
                for row in held:
                    spectrum.add(row)
                held, waiting = np.zeros((0, size)), 0
        for row in held:
            spectrum.add(row)
        yield spectrum.weighted()

    def merged(spectra: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        spectrum = None
        for rows_of_one in spectra:
            spectrum = spectrum or Spectrum(size)
            for row in rows_of_one:
                spectrum.add(row)
        if spectrum:
            yield spectrum.weighted()

    weighted = _merged(rows, lambda blocks: updated(map(model.centred, blocks)), size, merged)
    norms = np.linalg.norm(weighted, axis=1)
    basis = np.linalg.qr((weighted / np.where(norms > 0, norms, 1)[:, None])[::-1].T)[0]

    def projected(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        inside = (model.centred(b) @ basis for b in blocks)
        yield from _added(i.T @ i for i in inside)

    variances, turn = np.linalg.eigh(_merged(rows, projected, size, _added) / n)
    top = np.argsort(-variances)[:components]
    top = top[variances[top] > size * np.finfo(float).eps * variances.max()]
    return Whitening(n, sums, (basis @ turn).T[top], variances[top], float(variances.sum()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add whitened (array of double, one value per component) and deviation to the rows of the model's size.

    ``deviation`` is the exact sum of (n x - sum)^2 over all dimensions, as a whole number.
    """
    rows = vectors.where((F.size("vector") == len(model.sums)) & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch)
            out = model.whitened(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel())),
                 pa.array(map(Decimal, model.deviations(x)), pa.decimal128(38, 0))], names=["row", "whitened", "deviation"])

    others = [c for c in vectors.columns if c not in ("vector", "whitened", "deviation")]
    carried = rows.select(F.struct(*others).alias("row"), "vector")
    kind = carried.schema["row"].dataType.simpleString()
    return carried.mapInArrow(apply, f"row {kind}, whitened array<double>, deviation decimal(38,0)").select("row.*", "whitened", "deviation")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened rows' covariance minus the identity, over all rows."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        whitened = (model.whitened(b) for b in blocks)
        yield from _added(np.vstack([w.T @ w, w.sum(axis=0)]) for w in whitened)

    found = _merged(same_size(vectors)[0], products, size, _added) / model.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max())
