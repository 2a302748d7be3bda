"""Whitening of embeddings: projection on their leading components, each scaled to variance 1.

Vectors hold whole numbers, so sums over any number of rows are exact in any order. The
covariance is added up over centred vectors on the cluster. Its size depends only on the number
of dimensions, so its components are found in one place: Householder reflections make the matrix
tridiagonal, bisection on Sturm counts finds the leading eigenvalues, and inverse iteration
finds their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import staged


@dataclass(frozen=True)
class Components:
    """The leading components of ``rows`` vectors.

    ``sums`` holds the sum of each dimension, ``axes`` a unit eigenvector of the covariance in
    each column, ``variances`` their eigenvalues and ``total`` the variance of all dimensions.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections to it."""
    left, reflections = matrix.astype(float), []
    for k in range(len(left) - 2):
        axis = left[k + 1 :, k].copy()
        size = np.linalg.norm(axis)
        if size > 0:
            axis[0] += np.copysign(size, axis[0])
            axis /= np.linalg.norm(axis)
            left[k + 1, k] -= 2 * axis[0] * (axis @ left[k + 1 :, k])
            block = left[k + 1 :, k + 1 :]
            pulled = block @ axis
            pulled -= axis * (axis @ pulled)
            block -= 2 * (np.outer(axis, pulled) + np.outer(pulled, axis))
        reflections.append(axis)
    return np.diag(left).copy(), np.diag(left, -1).copy(), reflections


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    least = np.finfo(float).tiny
    above = np.arange(1, count + 1)
    squares = np.append(0, beside**2)
    for _ in range(100):
        middle = (low + high) / 2
        # The signs of the pivots count the eigenvalues beyond a value.
        pivot, larger = np.ones(count), np.zeros(count, int)
        for entry, square in zip(diagonal, squares):
            pivot = entry - middle - square / pivot
            pivot = np.where(np.abs(pivot) < least, least, pivot)
            larger += pivot > 0
        found = larger >= above
        low, high = np.where(found, middle, low), np.where(found, high, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, in columns, of a tridiagonal matrix for some falling eigenvalues."""
    size = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(matrix).sum(axis=0).max()
    found = np.zeros((size, len(values)))
    starts = np.random.default_rng(0).normal(size=found.shape)
    for k, value in enumerate(values):
        # Vectors of values close together are kept apart; a shift beside the value keeps the system solvable.
        cluster = found[:, :k][:, values[:k] - value < 1e-3 * scale]
        system = matrix - (value - (k + 2) * np.finfo(float).eps * scale) * np.eye(size)
        vector = starts[:, k]
        for _ in range(5):
            vector = np.linalg.solve(system, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= cluster @ (cluster.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return found


def components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues, falling, and their unit eigenvectors in columns.

    Directions without variance are left out.
    """
    diagonal, beside, reflections = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, beside, min(count, len(covariance)))
    values = values[values > len(covariance) * np.finfo(float).eps * max(values[0], 0)]
    vectors = eigenvectors(diagonal, beside, values)
    for k in range(len(reflections) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(reflections[k], reflections[k] @ vectors[k + 1 :])
    return values, vectors


def whole_vectors(vectors: DataFrame, scale: int, offset: int, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Ids and ``vector``: entries in steps of 1 / ``scale``, rounded down, plus ``offset``.

    Rows whose vector is null, is empty or holds null or non-finite entries are dropped.
    """

    def usable(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    kept = vectors.where((F.size(column) > 0) & F.forall(column, usable))
    whole = F.transform(column, lambda c: F.floor(scale * c.cast("double")).cast("long") + offset)
    return kept.select(id_column, whole.alias("vector"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        for one in batch["products"].to_pylist():
            total = total + np.frombuffer(one)
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["products"])


def fit(vectors: DataFrame, count: int) -> Components | None:
    """The ``count`` leading components of the ``vector`` column, or None if there is no row.

    All vectors must have the same length.
    """
    entries = vectors.select(F.posexplode("vector").alias("at", "entry"))
    dimensions = entries.groupBy("at").agg(F.sum("entry").alias("sum"), F.count("*").alias("rows")).orderBy("at").collect()
    if not dimensions:
        return None
    rows, sums = dimensions[0]["rows"], np.array([d["sum"] for d in dimensions], np.int64)
    if dimensions[-1]["rows"] != rows:
        raise ValueError("the vectors differ in length")

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(sums), len(sums)))
        for batch in batches:
            centred = (rows * _matrix(batch) - sums) / rows
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([products.tobytes()])], ["products"])

    # One matrix for each task, added up in two steps.
    parts = vectors.select("vector").mapInArrow(multiplied, "products binary")
    some = parts.repartition(32).mapInArrow(_added, "products binary")
    (whole,) = some.coalesce(1).mapInArrow(_added, "products binary").collect()
    covariance = np.frombuffer(whole["products"]).reshape(len(sums), -1) / rows
    variances, axes = components(covariance, count)
    return Components(rows, sums, axes, variances, float(np.trace(covariance)))


def whiten(vectors: DataFrame, found: Components, id_column: str = "vec_id") -> DataFrame:
    """Each row's id, ``deviation`` and ``whitened``, its place along each component.

    ``deviation`` is the squared distance from the mean times the squared number of fitted rows,
    which is a whole number and exact.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    turn = found.axes / np.sqrt(found.variances)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = found.rows * _matrix(batch) - found.sums
            if (away.astype(float) ** 2).sum(axis=1).max(initial=0) < 2**62:
                deviation = pa.array((away**2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(sum(int(a) ** 2 for a in row)) for row in away], pa.decimal128(38, 0))
            places = (away / found.rows) @ turn
            edges = pa.array(np.arange(len(places) + 1, dtype=np.int32) * places.shape[1])
            whitened = pa.ListArray.from_arrays(edges, pa.array(places.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], deviation, whitened], ["id", "deviation", "whitened"])

    rows = vectors.select(F.col(id_column).alias("id"), "vector")
    return rows.mapInArrow(projected, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_column)


def identity_error(whitened: DataFrame, count: int) -> float:
    """How far the covariance of ``count`` whitened places is from the identity at most."""
    places = [F.col("whitened")[k] for k in range(count)]
    errors = [F.abs(F.covar_pop(places[i], places[j]) - float(i == j)) for i in range(count) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0]


def whitened_components(vectors: DataFrame, count: int, id_column: str = "vec_id") -> DataFrame:
    """Every vector's place along each of the ``count`` leading components of them all.

    Returns a row for each vector and component: the id, ``component`` (from 1), ``n`` (fitted
    rows), ``deviation``, ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``. Directions without variance are no components, so equal vectors give no
    rows, and neither does an empty table. Repeated rows are kept and count each time.
    """
    vectors = staged(vectors)
    found = fit(vectors, count)
    if found is None:
        found = Components(0, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), 0.0)
    placed = staged(whiten(vectors, found, id_column))
    error = identity_error(placed, len(found.variances)) if len(found.variances) else 0.0
    shares = F.array(*(F.lit(float(v / found.total)) for v in found.variances)).cast("array<double>")
    rows = placed.select(id_column, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        id_column, (F.col("at") + 1).alias("component"), F.lit(found.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
