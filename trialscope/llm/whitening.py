"""Whitening of embeddings by an incremental eigendecomposition.

Every partition keeps the spectrum of the vectors it has seen: their number, mean,
and the eigenvalues and eigenvectors of their scatter about the mean.  New vectors
enter as rank-one updates, each of which solves the secular equation for the new
eigenvalues.  A batch is first reduced by a QR decomposition to as many directions
as a vector has components, with the same scatter, so that the number of updates
doesn't grow with the batch.  The spectra of partitions are merged in the same way, a
bounded number at a time, until one is left.  A last pass over all vectors projects
them on the eigenvectors found and diagonalises what is left between them
(Rayleigh-Ritz), which takes away the rounding errors of the updates.

Nothing but one spectrum, the square of a vector's length in numbers, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.storage import written

#: Partial results merged by one task.
MERGED_AT_ONCE = 32
#: Differences below this share of the largest eigenvalue count as none.
TINY = 1e-15
#: A component with a smaller share of the largest variance has no direction of its own.
FLAT = 1e-12


def add_direction(values: np.ndarray, basis: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors (columns) of ``basis @ diag(values) @ basis.T + outer(step, step)``."""
    weight = step @ basis
    total = weight @ weight
    if not total > 0:
        return values, basis
    values, basis = values.copy(), basis.copy()
    # Deflation: within equal eigenvalues the eigenvectors are free, so turn them until one carries the whole step.
    for i in np.flatnonzero(np.diff(values) <= TINY * max(values[-1], total)):
        both = np.hypot(weight[i], weight[i + 1])
        if both > 0:
            c, s = weight[i + 1] / both, weight[i] / both
            basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            weight[i], weight[i + 1] = 0.0, both
    moving = np.abs(weight) > TINY * np.sqrt(total)
    d, w = values[moving], weight[moving]
    # Each root lies between its eigenvalue and the next.  It is kept as a distance from the nearer of the two.
    gap = np.r_[d[1:], d[-1] + w @ w] - d
    near = 1 + (w**2 / (d - (d + gap / 2)[:, None])).sum(axis=1) >= 0
    near[-1] = True
    origin = np.arange(len(d)) + ~near
    apart = d - d[origin][:, None]
    side = np.where(near, 1.0, -1.0)
    low, high = gap * 1e-40, gap / 2
    high[-1] = gap[-1]
    for _ in range(64):
        middle = np.sqrt(low * high)
        beyond = (1 + (w**2 / (apart - (side * middle)[:, None])).sum(axis=1) < 0) == near
        low, high = np.where(beyond, middle, low), np.where(beyond, high, middle)
    offset = side * np.sqrt(low * high)
    apart -= offset[:, None]
    # The step that has exactly these roots: eigenvectors computed from it are orthogonal.
    poles = d[:, None] - d + np.eye(len(d))
    exact = np.sqrt(np.abs(apart / poles).prod(axis=0)) * np.sign(w)
    turned = exact / apart
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    basis[:, moving] = basis[:, moving] @ turned.T
    values[moving] = d[origin] + offset
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of vectors; the scatter as rising eigenvalues and their eigenvectors (columns)."""

    count: float
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0.0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, count: float, mean: np.ndarray, steps: np.ndarray) -> None:
        """Take in ``count`` vectors with this mean, whose scatter about it is ``steps.T @ steps``."""
        both = self.count + count
        shift = mean - self.mean
        for step in (*steps, shift * np.sqrt(self.count * count / both)):
            self.values, self.basis = add_direction(self.values, self.basis, step)
        self.mean = self.mean + shift * (count / both)
        self.count = both

    def packed(self) -> np.ndarray:
        return np.r_[self.count, self.mean, self.values, self.basis.ravel()]

    @classmethod
    def unpacked(cls, held: np.ndarray, size: int) -> Spectrum:
        return cls(held[0], held[1 : size + 1], held[size + 1 : 2 * size + 1], held[2 * size + 1 :].reshape(size, size))


def _spectrum(batches: Iterator[np.ndarray], size: int) -> np.ndarray:
    found = Spectrum.empty(size)
    for rows in batches:
        mean = rows.mean(axis=0)
        found.add(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))
    return found.packed()


def _merged_spectra(parts: np.ndarray, size: int) -> np.ndarray:
    first, *others = (Spectrum.unpacked(p, size) for p in parts)
    for other in others:
        first.add(other.count, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.basis.T)
    return first.packed()


def _reduced(
    vectors: DataFrame, each: Callable[[Iterator[np.ndarray]], np.ndarray], merge: Callable[[np.ndarray], np.ndarray], label: str
) -> np.ndarray | None:
    """One array from all vectors: ``each`` makes one for a partition, ``merge`` one from several; None without vectors."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = (b for b in batches if len(b))
        head = next(filled, None)
        if head is not None:
            rows = (np.vstack(b["vector"]).astype(float) for b in (b for part in ((head,), filled) for b in part))
            yield pd.DataFrame({"state": [each(rows)]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("part")
        return pd.DataFrame({"part": [ordered["part"].iloc[0]], "state": [merge(np.vstack(ordered["state"]))]})

    states = vectors.mapInPandas(per_partition, "state array<double>").select(F.spark_partition_id().cast("long").alias("part"), "state")
    states = written(states, label)
    left = states.count()
    while left > 1:
        left = -(-left // MERGED_AT_ONCE)
        states = states.groupBy(F.pmod("part", F.lit(left)).alias("group")).applyInPandas(merged, "part long, state array<double>")
        states = written(states, label)
        left = states.count() if left > 1 else left
    row = states.first()
    return None if row is None else np.array(row.state)


def _moments(batches: Iterator[np.ndarray], mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Number of vectors, then the sums of their projections and of the products of these."""
    count, total, products = 0, 0.0, 0.0
    for rows in batches:
        seen = (rows - mean) @ directions
        count, total, products = count + len(rows), total + seen.sum(axis=0), products + seen.T @ seen
    return np.r_[count, total, np.ravel(products)]


def _covariance(vectors: DataFrame, mean: np.ndarray, directions: np.ndarray, label: str) -> np.ndarray:
    """Covariance of the vectors' projections, centred on ``mean`` before they are multiplied."""
    width = directions.shape[1]
    held = _reduced(vectors, lambda b: _moments(b, mean, directions), lambda parts: parts.sum(axis=0), label)
    offset = held[1 : width + 1] / held[0]
    return held[width + 1 :].reshape(width, width) / held[0] - np.outer(offset, offset)


@dataclass(frozen=True)
class Whitening:
    """Projection on the components with the largest variance, each scaled to variance 1.

    ``components`` are columns, by falling ``variances``; ``explained`` is each one's share of the whole variance.
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vector: Column) -> Column:
        """The whitened vector, one number for each component."""
        scaled = self.components / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def whitened(rows: pd.Series) -> pd.Series:
            return pd.Series(list((np.vstack(rows) - self.mean) @ scaled) if len(rows) else [], dtype=object)

        return whitened(vector)

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference between the covariance of the whitened ``vectors`` (vector) and the identity."""
        if not len(self.variances):
            return 0.0
        found = _covariance(vectors, self.mean, self.components / np.sqrt(self.variances), "whitened-covariance")
        return float(np.abs(found - np.eye(len(found))).max())


def usable(vector: Column) -> Column:
    """Vectors that take part: not null, and every entry finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def commonest_length(vectors: DataFrame) -> int:
    """Length of most rows' ``vector``, the smaller one of two equally common; 0 without rows."""
    found = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found["size"] if found else 0


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn a whitening from all rows of ``vectors`` (vector: equally long arrays of finite numbers).

    Repeated rows count as often as they occur.  Components without variance are left
    out, so equal vectors, a single one or none give a whitening without components.
    """
    size = commonest_length(vectors)
    rows = vectors.select(F.col("vector").cast("array<double>").alias("vector"))
    held = _reduced(rows, lambda b: _spectrum(b, size), lambda parts: _merged_spectra(parts, size), "spectra") if size else None
    if held is None:
        return Whitening(np.zeros(size), np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    found = Spectrum.unpacked(held, size)
    basis = np.linalg.qr(found.basis)[0]
    variances, turned = np.linalg.eigh(_covariance(rows, found.mean, basis, "projected-covariance"))
    whole = variances.sum()
    best = np.argsort(-variances, kind="stable")[:components]
    best = best[variances[best] > FLAT * max(variances.max(), 0)]
    return Whitening(found.mean, (basis @ turned)[:, best], variances[best], variances[best] / whole if len(best) else variances[best])
