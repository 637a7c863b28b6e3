"""Whitening of embeddings: main components of unit variance and no correlation.

Spark gathers the covariance; what remains is a matrix of the vectors' length.
Its leading eigenvectors are found by contour integration (Polizzi, "Density-
matrix-based algorithm for solving eigenvalue problems", 2009): a few solves
with complex shifts around an interval of eigenvalues project onto the space of
their vectors, in which a small dense problem gives the components. How many
eigenvalues the interval holds is counted apart from this by matrix inertia, so
none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import stored

SCALE, SHIFT, LARGEST = 64, 1_000_000, 2.0 ** 50
NODES = 16  # shifted solves for an interval
ROUNDS = 60  # subspace iterations before giving up
SPARE = 8  # directions searched for beyond those wanted
ROWS = 4_096  # vectors worked on at a time
#: Components with less than this part of all variance can't be told from rounding errors.
FLAT = 1e-12


def whole_numbers(vector: Column) -> Column:
    """The vector in whole 64ths, raised to be positive. Entries beyond 2^50
    of them count as that many, so that sums stay within a long."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * SCALE))) + SHIFT)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


@dataclass
class Whitening:
    """The components of ``n`` different vectors with sums ``sums``."""

    n: int
    sums: list[int]
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # a column for each
    trace: float
    identity_error: float = 0.0

    def transform(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.n for s in self.sums])) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n squared, exactly; None if it needs more than 63 bits."""
        reach = max(abs(self.n * int(edge) - s) for edge in (x.min(), x.max()) for s in self.sums) if x.size else 0
        if reach * reach * len(self.sums) < 1 << 63:
            away = self.n * x - np.array(self.sums)
            return (away * away).sum(axis=1).tolist()
        exact = [sum((self.n * c - s) ** 2 for c, s in zip(row, self.sums)) for row in x.tolist()]
        return [d if d < 1 << 63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The whitened ``components`` of every vector.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation``, ``whitened``, ``explained`` (the component's part of all
    variance) and ``identity_error`` (the largest difference between the
    covariance of ``whitened`` and the identity matrix). Entries are first made
    whole numbers (see ``whole_numbers``). Mean and covariance are those of the
    ``n`` different vectors, so copies don't count. ``deviation`` is the squared
    distance from the mean times n squared, NULL where a long can't hold it.

    Vectors that are NULL, empty, or hold NULL or non-finite entries are left
    out, and so are those of another length than most (of equally frequent
    lengths, the longest counts). There are fewer components if the vectors
    span fewer directions, and no rows if all vectors are equal. Repeated rows
    give repeated results. Other columns are not read. The driver and each task
    hold a few square matrices of the vectors' length, nothing that grows with
    their number.
    """
    rows = stored(vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("x")),
                  "whole-vectors")
    kind = rows.schema["id"].dataType.simpleString()
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    made = None
    if length is not None:
        rows = rows.where(F.size("x") == length["length"])
        made = fit(stored(rows.select("x").distinct(), "different-vectors"), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(made.values)
        explained = made.values / made.trace
        for batch, x in _matrices(batches):
            white = made.transform(x)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(white.size, made.n),
                "deviation": pa.array(made.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), count))),
                "whitened": white.ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(white.size, made.identity_error)})

    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if made is None or not len(made.values):
        out = rows.sparkSession.createDataFrame([], schema)
    else:
        out = rows.select("id", "x").mapInArrow(run, schema)
    return out.withColumnRenamed("id", id_col)


def fit(different: DataFrame, components: int) -> Whitening:
    """The leading components of the vectors ``x``, each of which counts once."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _matrices(batches):
            yield pa.RecordBatch.from_pydict({"at": np.arange(x.shape[1]), "s": x.sum(axis=0), "n": np.full(x.shape[1], len(x))})

    totals = different.select("x").mapInArrow(add, "at long, s long, n long").groupBy("at").agg(
        F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n")).orderBy("at").collect()
    made = Whitening(totals[0]["n"], [int(t["s"]) for t in totals], np.zeros(0), np.zeros((len(totals), 0)), 0.0)
    means = np.array([s / made.n for s in made.sums])
    cov = covariance(different, lambda x: x - means, made.n)
    made.trace = float(np.trace(cov))
    if made.trace > 0:
        made.values, made.vectors = leading_eigenpairs(cov, components)
        # Measured on the whitened vectors themselves, not derived from the components.
        unit = covariance(different, made.transform, made.n)
        made.identity_error = float(np.abs(unit - np.eye(len(unit))).max())
    return made


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            some = batch.slice(start, ROWS)
            yield some, some.column("x").flatten().to_numpy().reshape(some.num_rows, -1)


def covariance(rows: DataFrame, centred, n: int) -> np.ndarray:
    """The mean product of the entries of ``centred`` vectors, each task adding
    up its own before Spark adds up the tasks, one row of the matrix at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            y = centred(x)
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.repeat(np.arange(len(total)), len(total)),
                                              "across": np.tile(np.arange(len(total)), len(total)), "part": total.ravel()})

    parts = rows.select("x").mapInArrow(run, "at long, across long, part double")
    sums = parts.groupBy("at", "across").agg(F.sum("part").alias("total")).toPandas()
    size = int(sums["at"].max()) + 1
    cov = np.zeros((size, size))
    cov[sums["at"], sums["across"]] = sums["total"] / n
    return (cov + cov.T) / 2


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as there are positive
    pivots when the shifted matrix is eliminated (Sylvester's law of inertia)."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    smallest = np.finfo(float).eps * np.abs(matrix).max()
    while len(rest):
        at = np.abs(rest.diagonal()).argmax()
        rest[[0, at]] = rest[[at, 0]]
        rest[:, [0, at]] = rest[:, [at, 0]]
        pivot = rest[0, 0] if abs(rest[0, 0]) > smallest else smallest
        positive += pivot > 0
        column, rest = rest[1:, 0].copy(), rest[1:, 1:]
        rest -= np.outer(column, column / pivot)
    return positive


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as
    columns; fewer if the others are zero but for rounding."""
    found, held = np.zeros((len(matrix), 0)), float(np.trace(matrix))
    low, high = FLAT * held, 1.001 * held  # no eigenvalue of a covariance exceeds its trace
    for low, high, inside in _intervals(matrix, low, high, count_above(matrix, low), 0):
        found = np.hstack([found, _vectors_within(matrix, low, high, inside)])
        if found.shape[1] >= count:
            break
    basis, _ = np.linalg.qr(found)  # vectors of neighbouring intervals may be slightly askew
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ inner)[:, ::-1][:, :count]


def _intervals(matrix: np.ndarray, low: float, high: float, above_low: int, above_high: int) -> Iterator[tuple[float, float, int]]:
    """Cut an interval into ones that hold few eigenvalues of like size, the
    highest first, each with their number."""
    inside = above_low - above_high
    if inside and (high > 4 * low or inside > SPARE) and high > 1.001 * low:
        cut = (low * high) ** 0.5
        while (above := count_above(matrix, cut * (1 - 1e-9))) != count_above(matrix, cut * (1 + 1e-9)):
            cut *= 1.0001  # an eigenvalue on the border would belong to both sides or none
        yield from _intervals(matrix, cut, high, above, above_high)
        yield from _intervals(matrix, low, cut, above_low, above)
    elif inside:
        yield low, high, inside


def _vectors_within(matrix: np.ndarray, low: float, high: float, wanted: int) -> np.ndarray:
    """The vectors of the ``wanted`` eigenvalues between ``low`` and ``high``."""
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))  # the upper half circle; the lower one is its mirror image
    solvers = [weight * radius / 2 * turn * np.linalg.inv((middle + radius * turn) * np.eye(len(matrix)) - matrix)
               for weight, turn in zip(weights, turns)]
    basis = np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), 2 * wanted + SPARE)))
    for _ in range(ROUNDS):
        basis, _ = np.linalg.qr(sum((solver @ basis).real for solver in solvers))
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        # Values in the interval whose vectors don't fit are by-products of the spare directions.
        found = (values > low) & (values < high) & (errors < 1e-13 * np.trace(matrix))
        if found.sum() == wanted:
            return basis[:, found]
    raise ArithmeticError(f"found {found.sum()} of {wanted} components between {low} and {high}")
