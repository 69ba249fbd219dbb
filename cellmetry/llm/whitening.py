"""Whitening: vectors turned into uncorrelated coordinates of unit variance.

Vectors hold whole numbers, as quantised embeddings do, so their number and sums are exact. The
covariance is gathered by Spark; only this small matrix reaches the driver. There its spectrum
is sliced: the signs of the pivots in an LDL' factorisation of the matrix less a shift say how many
eigenvalues lie below the shift. Such counts isolate each of the leading eigenvalues, Rayleigh
quotient iteration finds it with its vector, and counts on both sides prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more make a vector unusable: their sums would not fit a long.
LARGEST = 1 << 40

EPSILON = float(np.finfo(float).eps)


def vectors_of(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, vectors) of the column's usable vectors with `size` entries."""
    length = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.flatnonzero((length == size) & (length > 0))
    entries = column.flatten()
    at = (np.cumsum(length) - length)[rows][:, None] + np.arange(size)
    found = entries.fill_null(LARGEST).to_numpy(zero_copy_only=False)[at]
    good = (np.abs(found) < LARGEST).all(1)
    return rows[good], found[good]


def sums(table: DataFrame) -> tuple[int, list[int]]:
    """Number of usable vectors and the sum of each entry, over vectors of the most common size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in set(batch.column(0).value_lengths().drop_null().to_pylist()) - {0}:
                _, x = vectors_of(batch.column(0), size)
                columns = [np.full(size, size), np.arange(size), np.full(size, len(x)), x.sum(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["size", "place", "n", "total"])

    parts = table.select("vector").mapInArrow(run, "size long, place long, n long, total long")
    places = parts.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    sizes = places.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals"))
    top = sizes.filter("n > 0").orderBy(F.desc("n"), "size").first()
    return (top["n"], [x["total"] for x in top["totals"]]) if top else (0, [])


def products(table: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of y y' over the usable vectors, where `change` turns a block of vectors into the rows y."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            y = change(vectors_of(batch.column(0), size)[1])
            total = total + y.T @ y
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = table.select("vector").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    values = cells.orderBy("cell").toPandas()["total"].to_numpy()
    return values.reshape(round(len(values) ** 0.5), -1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        if not np.any(mirror[1:]):
            continue
        mirror[0] += length
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= mirror * (mirror @ image)
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1, k] = -length
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def below(diagonal: np.ndarray, squares: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each shift: the negative pivots of the shifted matrix."""
    tiny = EPSILON * EPSILON * max(np.abs(diagonal).max(), squares.max(initial=0) ** 0.5, np.finfo(float).tiny / EPSILON**2)
    pivot = diagonal[0] - shifts
    count = (pivot < 0).astype(int)
    for a, b in zip(diagonal[1:], squares):
        pivot = a - shifts - b / np.where(np.abs(pivot) < tiny, tiny, pivot)
        count += pivot < 0
    return count


def iterate(matrix: np.ndarray, low: float, high: float, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector near the middle of low and high, at right angles to those found."""
    value, best = (low + high) / 2, np.inf
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    answer = value, vector
    for _ in range(50):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (value + slack) * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        rest = np.linalg.norm(matrix @ vector - quotient * vector)
        if rest < best:
            best, answer = rest, (quotient, vector)
        elif best < slack:
            break
        if low - slack <= quotient <= high + slack:
            value = quotient
    return answer


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues that aren't zero, in falling order, and their unit vectors as rows."""
    size = len(matrix)
    diagonal, squares = tridiagonal(matrix)
    reach = np.abs(matrix).sum(1).max(initial=0) * (1 + 8 * EPSILON)
    slack = 16 * size * EPSILON * reach
    if reach == 0:
        return np.zeros(0), np.zeros((0, size))
    rank = size - 1 - np.arange(min(most, size))  # eigenvalues below the wanted one
    low, high = np.full(len(rank), -slack), np.full(len(rank), reach + slack)

    def halve() -> None:
        middle = (low + high) / 2
        under = below(diagonal, squares, middle) > rank
        high[under], low[~under] = middle[under], middle[~under]

    while ((high - low > slack) & (below(diagonal, squares, high) - below(diagonal, squares, low) > 1)).any():
        halve()
    values, vectors = np.zeros(0), np.zeros((0, size))
    for k in range(len(rank)):
        while True:
            value, vector = iterate(matrix, low[k], high[k], vectors, slack)
            if low[k] - slack <= value <= high[k] + slack or high[k] - low[k] <= slack:
                break
            halve()  # it went to a neighbour
        if value <= slack:
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    rank = rank[: len(values)]
    if (below(diagonal, squares, values - 2 * slack) > rank).any() or (below(diagonal, squares, values + 2 * slack) <= rank).any():
        raise ArithmeticError("the counts don't confirm the eigenvalues' order")
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What `fit` has learned: how to turn a vector into whitened coordinates."""

    n: int
    sums: np.ndarray
    centre: np.ndarray  # the means as whole numbers
    variances: np.ndarray
    components: np.ndarray  # unit vectors as rows
    total: float  # variance over all directions

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of each vector."""
        # The small parts are subtracted apart, since a mean itself may be large.
        rest = (self.sums - self.n * self.centre) / self.n
        return (vectors - self.centre - rest) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over the entries of (n x - sum)^2 for each vector x; None where no long can hold it."""
        off = self.n * (vectors - self.centre) - (self.sums - self.n * self.centre)
        most = int(np.abs(off).max(initial=0)) ** 2 * off.shape[1]
        squares = ((off if most < 1 << 63 else off.astype(object)) ** 2).sum(1).tolist()
        return [x if x < 1 << 63 else None for x in squares]

    def apply(self, table: DataFrame) -> DataFrame:
        """vec_id, deviation (see `deviations`) and whitened, an array of coordinates, of each usable vector."""
        kind = table.schema["vec_id"].dataType.simpleString()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, x = vectors_of(batch.column(1), len(self.sums))
                whitened = self.coordinates(x)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(self.variances), pa.int32()), pa.array(whitened.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(self.deviations(x), pa.int64()), lists], ["vec_id", "deviation", "whitened"])

        return table.select("vec_id", "vector").mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")

    def identity_error(self, table: DataFrame) -> float:
        """Largest difference between the covariance of the whitened table and the identity matrix."""
        if not len(self.variances):
            return 0.0
        return float(np.abs(products(table, len(self.sums), self.coordinates) / self.n - np.eye(len(self.variances))).max())


def fit(table: DataFrame, most: int = 32) -> Whitening:
    """Learn a whitening with the `most` strongest components from every usable vector of the table.

    `vector` is an array of long. Vectors that are null, empty, of another size than most, or
    that hold a null or an entry of 2^40 or more, take no part. Repeated rows count each time.
    Directions without variance give no component, so a table of equal vectors, or an empty one, has none.
    Other columns than vec_id and vector aren't read.
    """
    table = table.withColumn("vector", F.col("vector").cast("array<long>"))
    n, total = sums(table)
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    centre = np.array([(2 * s + n) // (2 * n) for s in total])
    total = np.array(total)
    # Products of whole numbers this close to the mean add up exactly in any order.
    gathered = products(table, len(total), lambda x: (x - centre).astype(float))
    rest = (total - n * centre).astype(float)
    covariance = (gathered - np.outer(rest, rest) / n) / n
    variances, components = leading(covariance, most)
    return Whitening(n, total, centre, variances, components, float(np.trace(covariance)))
