"""Whitening of embeddings: components of unit variance that are not correlated.

The eigenvectors of the covariance come from an incremental eigendecomposition.  Every
partition keeps the spectrum of what it has read and adds one vector after another as a
centred rank-one update: the secular equation gives the new eigenvalues, and deflation
leaves alone what the update doesn't change.  Spectra of partitions are combined by
adding the eigenpairs of one to the other in the same way, a bounded number in a task.
The result then serves as the basis of a Rayleigh-Ritz refinement over all vectors, which
repeats until the whitened covariance measures as the identity.

What goes to the driver is bounded by the square of the number of dimensions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import stored
from loanlake.operators.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spectra that one task combines, and most passes of the refinement.
MERGE, PASSES = 32, 6
EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``d[i] - root[j]`` for the roots of 1 + sum(w / (d - x)) = 0; ``d`` ascends, ``w`` is positive.

    A root lies between two poles; it is found as its distance from the nearer one, by
    interpolation with that pole inside a shrinking bracket, so that small gaps stay exact.
    """
    gap = np.append(np.diff(d), w.sum())
    left = 1 + (w[:, None] / (d[:, None] - (d + gap / 2))).sum(0) >= 0
    left[-1] = True
    from_pole = d[:, None] - np.where(left, d, np.append(d[1:], 0))
    low, high = np.where(left, 0, -gap / 2), np.where(left, gap / 2, 0)
    high[-1] = gap[-1]
    x = (low + high) / 2
    for _ in range(100):
        apart = from_pole - x
        part = w[:, None] / apart
        f, slope = 1 + part.sum(0), (part / apart).sum(0)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        new = x * x * slope / (f + x * slope)
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = (np.abs(new - x) <= 4 * EPS * np.abs(x)) | (np.abs(f) <= len(d) * EPS * (1 + np.abs(part).sum(0)))
        x = np.where(done, x, new)
        if done.all():
            break
    return from_pole - x


def rank_one(values: np.ndarray, basis: np.ndarray, v: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``basis diag(values) basis' + weight v v'``."""
    z = basis.T @ v * np.sqrt(weight)
    total = z @ z
    tiny = 8 * EPS * max(values[-1], total)
    if total <= tiny:
        return values, basis
    basis = basis.copy()
    heads = np.flatnonzero(np.append(True, np.diff(values) > tiny))
    if len(heads) < len(values):  # equal eigenvalues: turn their vectors until the update meets one of them only
        for a, b in zip(heads, np.append(heads[1:], len(values))):
            length = np.sqrt(z[a:b] @ z[a:b])
            if b - a > 1 and length > 0:
                mirror = z[a:b].copy()
                mirror[0] += np.copysign(length, mirror[0])
                mirror /= np.sqrt(mirror @ mirror)
                basis[:, a:b] -= 2 * np.outer(basis[:, a:b] @ mirror, mirror)
                z[a:b], z[a] = 0, -np.copysign(length, z[a])
    met = np.flatnonzero(np.abs(z) * np.sqrt(total) > tiny)
    if len(met) == 0:
        return values, basis
    d, k = values[met], len(met)
    apart = secular_roots(d, z[met] ** 2)
    # The update that has exactly these roots: its vectors are orthogonal even where roots are close.
    poles = np.where(np.arange(k) < np.arange(k)[:, None], d, np.append(d[1:], 0)) - d[:, None]
    poles[:, -1] = 1
    if k > 1:
        poles[-1, :-1] = d[:-1] - d[-1]
    turned = np.copysign(np.sqrt(np.prod(-apart / poles, axis=1)), z[met])[:, None] / apart
    values = values.copy()
    values[met] = d - apart.diagonal()
    basis[:, met] = basis[:, met] @ (turned / np.sqrt((turned**2).sum(0)))
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


class Spectrum:
    """Number, mean and eigenpairs of the scatter of some vectors."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, basis: np.ndarray):
        self.n, self.mean, self.values, self.basis = n, mean, values, basis

    def shift(self, mean: np.ndarray, n: int) -> None:
        """The centred update that ``n`` vectors with this mean bring."""
        away, both = mean - self.mean, self.n + n
        if self.n:
            self.values, self.basis = rank_one(self.values, self.basis, away, self.n * n / both)
        self.mean, self.n = self.mean + away * (n / both), both

    def add(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.basis.T):
            if value > 0:
                self.values, self.basis = rank_one(self.values, self.basis, vector, value)
        self.shift(other.mean, other.n)

    def row(self, part: int) -> pa.RecordBatch:
        lists = {"mean": self.mean, "val": self.values, "basis": self.basis.ravel()}
        return pa.record_batch({"part": pa.array([part], pa.int32()), "n": pa.array([self.n])} | {k: pa.array([x.tolist()]) for k, x in lists.items()})


SPECTRUM = "part int, n long, mean array<double>, val array<double>, basis array<double>"


def empty_spectrum(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))


def _matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)


def _partition_spectrum(column: str, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = empty_spectrum(size)
        for batch in batches:
            for vector in _matrix(batch, column, size):
                own.shift(vector, 1)
        if own.n:
            yield own.row(TaskContext.get().partitionId())

    return run


def _combined(size: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        own = empty_spectrum(size)
        for row in table.to_pylist():
            own.add(Spectrum(row["n"], np.array(row["mean"]), np.array(row["val"]), np.array(row["basis"]).reshape(size, size)))
        return pa.Table.from_batches([own.row(key[0].as_py())])

    return run


def _projected(column: str, centre: np.ndarray, basis: np.ndarray):
    """Sums of products of the centred vectors' coordinates in ``basis``, an entry a row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            own = (_matrix(batch, column, len(centre)) - centre) @ basis
            total += own.T @ own
        yield pa.record_batch({"at": pa.array(np.arange(total.size, dtype=np.int32)), "value": pa.array(total.ravel())})

    return run


def _whitened(column: str, others: list[str], centre: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = scaled.shape[1]
        for batch in batches:
            own = (_matrix(batch, column, len(centre)) - centre) @ scaled
            rows = batch.select(others).take(pa.array(np.repeat(np.arange(len(own)), k)))
            new = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(own)), own.ravel(), np.tile(explained, len(own)), np.full(own.size, error)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, new)], [*others, *ADDED])

    return run


ADDED = {"component": "int", "whitened": "double", "explained": "double", "identity_error": "double"}


def finite(vector: str) -> Column:
    """Whether a vector is there and has only finite entries."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))


def dimension_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """The number of vectors and the sum of each dimension; all vectors have one length."""
    size = vectors.select(F.max(F.size(column))).first()[0] or 0
    n, *sums = vectors.agg(F.count(F.lit(1)), *[F.sum(F.get(column, F.lit(i))) for i in range(size)]).first()
    return n, sums


def of_usual_length(vectors: DataFrame, column: str) -> DataFrame:
    """Vectors of the most frequent length (of equally frequent ones, the largest); empty ones never count."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size(column) == (most["size"] if most else -1))


def whiten(vectors: DataFrame, column: str, components: int = 32, totals: tuple[int, list] | None = None) -> DataFrame:
    """A row for each vector and component: the other columns, ``component`` (from 1, by falling variance),
    ``whitened`` (the centred vector's coordinate, scaled to variance 1), ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of all coordinates is from the identity at most).

    All vectors are finite and of one length (see :func:`finite`, :func:`of_usual_length`); ``totals`` are their
    :func:`dimension_sums`, if known.  Directions without variance are no components, so equal vectors, or a single one,
    give no row.  Columns of the input that have the name of a new one are replaced.  Repeated rows count each.
    """
    n, sums = totals or dimension_sums(vectors, column)
    others = [c for c in vectors.columns if c.lower() not in (*ADDED, column.lower())]
    schema = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others), *(f"{c} {t}" for c, t in ADDED.items())])
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = np.array([float(s) for s in sums]) / n
    only, size = vectors.select(column), len(sums)

    spectra = materialize(only.mapInArrow(_partition_spectrum(column, size), SPECTRUM))
    parts = spectra.count()
    while parts > 1:
        parts = -(-parts // MERGE)
        spectra = materialize(spectra.groupBy(F.pmod("part", F.lit(parts)).alias("into")).applyInArrow(_combined(size), SPECTRUM))
        parts = min(parts, spectra.count())
    basis = np.array(spectra.first()["basis"]).reshape(size, size)

    values, error = None, np.inf
    for _ in range(PASSES):
        entries = only.mapInArrow(_projected(column, centre, basis), "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
        covariance = np.array([value for _, value in sorted(map(tuple, entries.collect()))]).reshape(size, size) / n
        if values is not None:
            scale = np.sqrt(values[:kept])
            before, error = error, np.abs(covariance[:kept, :kept] / np.outer(scale, scale) - np.eye(kept)).max(initial=0)
            if error < 1e-12 or error > before / 4:
                break
        values, turn = np.linalg.eigh((covariance + covariance.T) / 2)
        values, basis = values[::-1], np.linalg.qr(basis)[0] @ turn[:, ::-1] if values is None else basis @ turn[:, ::-1]
        kept = min(components, int((values > values[0] * size * EPS * 4).sum())) if values[0] > 0 else 0
        if not kept:
            return vectors.sparkSession.createDataFrame([], schema)
    scaled = basis[:, :kept] / np.sqrt(values[:kept])
    return vectors.mapInArrow(_whitened(column, others, centre, scaled, values[:kept] / values.sum(), float(error)), schema)


def whitened_embeddings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in steps of 1/64, whitened to 32 components; ``deviation`` is n squared times the squared distance from the
    mean, exact, and null beyond a long.  Embeddings that are null, not finite or of unusual length are left out."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + F.lit(1_000_000))
    vectors = stored(of_usual_length(vectors.select("vec_id", steps.alias("x")), "x"), "vectors")
    n, sums = totals = dimension_sums(vectors, "x")
    apart = F.zip_with("x", F.lit(sums) if sums else F.array(), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s.cast("long")))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    found = whiten(vectors.select("vec_id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), "x"), "x", 32, totals)
    return found.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
