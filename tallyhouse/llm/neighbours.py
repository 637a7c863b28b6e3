"""Approximate nearest neighbours by inner product.

Vectors are projected to a few dimensions with Gaussian ("stable") weights.
If a vector lies at distance d from a query, its squared projected distance
over d^2 follows a chi-square distribution. Candidates are therefore taken in
order of projected distance and verified on the original vectors, until the
next one would, with high probability, have to be farther than the nearest
found so far. The method is that of Sun et al., "SRS: Solving c-Approximate
Nearest Neighbor Queries in High Dimensional Euclidean Space with a Tiny
Index" (2014).

The largest inner product becomes the smallest distance by one more component
that gives all vectors the same length. A kd-tree over the projections, fitted
on a bounded sample, deals every vector to a cell; within a cell a task builds
its own kd-tree. Queries first search their own cell, and then, with the
distance found there, the other cells that the test doesn't rule out. A task
verifies one leaf for many queries by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import stored

#: Points in a leaf of a task's kd-tree.
LEAF = 64
#: Queries that a task searches together.
TOGETHER = 128


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       count: int = 20, dimensions: int = 8, confidence: float = 0.99, sample_rows: int = 20_000,
                       max_cells: int = 512, cell_rows: int = 8_000) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries`` its ``count``
    nearest rows of ``vectors``, all of them if there are fewer, nearest first
    and ties by the smaller id. ``score`` is the inner product in double
    precision.

    Both tables have ``id_col`` and ``vector_col``. A row is never its own
    neighbour: ids that equal the query's are left out. Vectors that are NULL,
    empty, zero, or hold a NULL or non-finite component take no part, nor do
    those with a NULL id or with another length than most. Repeated rows of
    ``vectors`` count as often as they occur; of queries with the same id, the
    smallest vector asks. ``confidence`` is the probability at which the
    search stops. ``sample_rows`` bounds the sample that the cells are fitted
    on; every vector is indexed. Other columns are not read.
    """
    base = stored(_usable(vectors, id_col, vector_col), "vectors")
    lengths = base.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    length = lengths[0]["n"] if lengths else 1
    base = base.where(F.size("vector") == length)
    asked = (_usable(queries, id_col, vector_col).where(F.size("vector") == length)
             .groupBy("id").agg(F.min("vector").alias("vector")))
    rows, longest = base.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    sample = base.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toPandas()["vector"]
    index = _Index.fit(np.array(sample.to_list(), float).reshape(-1, length), float(longest or 0),
                       dimensions, confidence, min(max_cells, -(-rows // cell_rows) or 1))

    def place(batches):
        for batch in batches:
            cells = index.cell(index.project(np.stack(batch["vector"]), stored_side=True)) if len(batch) else []
            yield batch.assign(cell=np.asarray(cells, np.int64))

    placed = stored(base.mapInPandas(place, f"{_fields(base)}, cell long"), "cells")
    # A cell that many equal or close vectors share is searched in parts.
    parts = {row["cell"]: -(-row["count"] // cell_rows) for row in placed.groupBy("cell").count().collect()}
    split = F.create_map(*[F.lit(x) for item in (parts or {0: 1}).items() for x in item])
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), split[F.col("cell")]))

    def to_own_cell(batches):
        for batch in batches:
            cells = index.cell(index.project(np.stack(batch["vector"]), stored_side=False), [*parts]) if len(batch) else []
            yield batch.assign(cell=np.asarray(cells, np.int64), part=0, bound=np.inf)

    def to_other_parts(batches):
        """Send each query to every other part that may hold a nearer vector."""
        for batch in batches:
            if not len(batch):
                continue
            away = index.cell_distances(index.project(np.stack(batch["vector"]), stored_side=False))
            which, cells = np.nonzero(~index.stops(away, batch["bound"].to_numpy()[:, None]))
            own = batch["cell"].to_numpy()
            pairs = [(i, cell, part) for i, cell in zip(which, cells, strict=True)
                     for part in range(int(cell == own[i]), parts.get(cell, 0))]
            at = np.array(pairs, np.int64).reshape(-1, 3)
            yield batch.iloc[at[:, 0]].assign(cell=at[:, 1], part=at[:, 2])

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return index.search(held, asking, count)

    def searched(sent: DataFrame) -> DataFrame:
        kind = base.schema["id"].dataType.simpleString()
        return placed.groupBy("cell", "part").cogroup(sent.groupBy("cell", "part")).applyInPandas(
            search, f"query_id {kind}, id {kind}, score double, bound double")

    sent = f"{_fields(base)}, cell long, part long, bound double"
    asked = stored(asked.mapInPandas(to_own_cell, sent), "queries")
    first = stored(searched(asked), "own-cell")
    bounds = first.groupBy(F.col("query_id").alias("of")).agg(F.max("bound").alias("found"))
    bounded = asked.join(bounds, F.col("id") == F.col("of"), "left").select(
        "id", "vector", "cell", "part", F.coalesce("found", "bound").alias("bound"))
    others = searched(bounded.mapInPandas(to_other_parts, sent))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (first.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def _fields(rows: DataFrame) -> str:
    return f"id {rows.schema['id'].dataType.simpleString()}, vector array<double>"


@dataclass
class _Index:
    """The projection and the cells, small enough to go with every task."""

    weights: np.ndarray
    longest: float
    confidence: float
    low: np.ndarray  # corners of each cell
    high: np.ndarray

    @classmethod
    def fit(cls, sample, longest, dimensions, confidence, cells) -> _Index:
        weights = np.random.default_rng(7).standard_normal((sample.shape[1] + 1, dimensions))
        index = cls(weights, longest, confidence, np.empty((0, dimensions)), np.empty((0, dimensions)))
        boxes = [(index.project(sample, stored_side=True), np.full(dimensions, -np.inf), np.full(dimensions, np.inf))]
        while len(boxes) < cells:
            points, low, high = boxes.pop(0)
            axis = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
            cut = np.median(points[:, axis]) if len(points) else np.inf
            left = points[:, axis] < cut
            if not left.any():  # no more different values: this cell stays whole
                boxes.append((points[:0], low, high))
                if all(not len(box[0]) for box in boxes):
                    break
                continue
            upper, lower = low.copy(), high.copy()
            upper[axis] = lower[axis] = cut
            boxes += [(points[left], low, lower), (points[~left], upper, high)]
        index.low, index.high = np.array([b[1] for b in boxes]), np.array([b[2] for b in boxes])
        return index

    def project(self, vectors: np.ndarray, stored_side: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest - (vectors ** 2).sum(1))) if stored_side else np.zeros(len(vectors))
        return np.column_stack([vectors, rest]) @ self.weights

    def cell_distances(self, points: np.ndarray) -> np.ndarray:
        return _box_distances(points, self.low, self.high)

    def cell(self, points: np.ndarray, among: list[int] | None = None) -> np.ndarray:
        """The cell that each point lies in, or the nearest of ``among``."""
        if among is None:
            inside = (self.low <= points[:, None]) & (points[:, None] < self.high)
            return inside.all(2).argmax(1)
        return np.array(among or [0])[self.cell_distances(points)[:, among or [0]].argmin(1)]

    def stops(self, projected: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether a vector at this squared projected distance is farther than
        the squared ``distance`` with the wanted confidence: the chi-square
        distribution's value for an even number of dimensions."""
        with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
            half = np.where(projected > 0, projected / distance, 0) / 2
            half = np.minimum(half, 500)
            term = tail = np.exp(-half)
            for k in range(1, self.weights.shape[1] // 2):
                term = term * half / k
                tail = tail + term
        return 1 - tail >= self.confidence

    def search(self, held: pd.DataFrame, asking: pd.DataFrame, count: int) -> pd.DataFrame:
        """Search one part of a cell for the queries sent there."""
        out = []
        if len(held) and len(asking):
            ids, vectors = held["id"].to_numpy(), np.stack(held["vector"])
            points = self.project(vectors, stored_side=True)
            leaves = _leaves(points)
            low = np.array([points[leaf].min(0) for leaf in leaves])
            high = np.array([points[leaf].max(0) for leaf in leaves])
            ends = np.cumsum([len(leaf) for leaf in leaves])
            places = [slice(end - len(leaf), end) for leaf, end in zip(leaves, ends, strict=True)]
            order = np.concatenate(leaves)  # so that each leaf is one stretch of rows
            ids, vectors = ids[order], vectors[order]
            for start in range(0, len(asking), TOGETHER):
                some = asking.iloc[start:start + TOGETHER]
                asked = np.stack(some["vector"])
                away = _box_distances(self.project(asked, stored_side=False), low, high)
                out += self._nearest(some["id"].to_numpy(), asked, some["bound"].to_numpy(), away, places, ids, vectors, count)
        columns = ["query_id", "id", "score", "bound"]
        return pd.DataFrame({c: np.concatenate(rows) for c, rows in zip(columns, zip(*out), strict=False)}, columns=columns)

    def _nearest(self, queries, asked, bound, away, places, ids, vectors, count):
        """Verify leaves in the order of each query's projected distance until the test holds."""
        order = np.argsort(away, axis=1, kind="stable")
        own = (asked ** 2).sum(1)
        products = np.full((len(asked), len(ids)), -np.inf)
        same = np.nonzero(queries[:, None] == ids)
        least = (self.longest + own - bound) / 2  # what a vector within the bound reaches
        seen, take = 0, 4
        while seen < len(places):
            leaves = order[:, seen:seen + take]
            going = ~self.stops(np.take_along_axis(away, leaves, 1), bound[:, None])
            if not going.any():
                break
            wanted = np.zeros(away.shape, bool)
            np.put_along_axis(wanted, leaves, going, 1)
            for leaf in np.flatnonzero(wanted.any(0)):
                who = np.flatnonzero(wanted[:, leaf])
                products[who, places[leaf]] = asked[who] @ vectors[places[leaf]].T
            products[same] = -np.inf
            if len(ids) >= count:
                open_ = np.flatnonzero(going.any(1))
                least[open_] = np.maximum(least[open_], np.partition(products[open_], -count, axis=1)[:, -count])
                bound = np.minimum(bound, np.maximum(0.0, self.longest + own - 2 * least))
            seen, take = seen + take, 4 * take
        # The last digits of a matrix product depend on its shape, so what may be among the nearest is computed anew.
        slack = 1e-9 * np.sqrt(self.longest * own)
        near = (products >= (least - slack)[:, None]) & (products > -np.inf)
        for i in np.flatnonzero(near.any(1)):
            some = np.flatnonzero(near[i])
            scores = (vectors[some] * asked[i]).sum(1)
            best = np.lexsort((ids[some], -scores))[:count]
            yield np.full(len(best), queries[i]), ids[some[best]], scores[best], np.full(len(best), bound[i])


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points in each leaf of a kd-tree."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        at = todo.pop()
        if len(at) <= LEAF:
            leaves.append(at)
            continue
        axis = np.ptp(points[at], axis=0).argmax()
        at = at[np.argpartition(points[at, axis], len(at) // 2)]
        todo += [at[:len(at) // 2], at[len(at) // 2:]]
    return leaves


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box, 0 inside."""
    out = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        out += np.maximum(0, np.maximum(low[:, axis] - x, x - high[:, axis])) ** 2
    return out
