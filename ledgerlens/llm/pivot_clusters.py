"""Cluster vectors around centroids, with distances to fixed pivots ruling out most comparisons.

Each vector's distances to a few pivots are measured once and stored with it.  A vector
and a centroid are at least as far apart as their distances to any pivot differ, so a
round measures only the centroids that this bound leaves in question.  Components are
whole numbers and so are squared distances and sums, which makes every result exact and
the same however the vectors are split.

Vectors take part if they have ``DIMENSIONS`` components, none of them null, NaN or
infinite; all others are left out.  Equal vectors share a centroid, also where a vector
or an ID is repeated.  With fewer vectors than centroids, each starts one.  An empty
table gives an empty result.  A component of half a million or more would outgrow 64-bit
distances and ends the job with an error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialise

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
PIVOTS = 8
# Components are multiples of one part in SCALE.
SCALE = 256
# Differences of components below this give squared distances within 64 bits.
_LARGEST = 1 << 27
# Vectors compared at a time, which bounds a task's memory.
_TOGETHER = 1024
# More than the rounding error of any distance, so that no near centroid is ruled out.
_SLACK = 1e-5


@dataclass(frozen=True)
class Clustering:
    """``vectors`` has vec_id, cluster and squared distance; ``centroids`` has cluster, centroid and inertia."""

    vectors: DataFrame
    centroids: DataFrame


def whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column are usable vectors, and their components as whole numbers."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), DIMENSIONS), False)
    rows = np.flatnonzero(usable.to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64())
    parts = np.floor(SCALE * values.to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS))  # null becomes NaN
    finite = np.isfinite(parts).all(axis=1)
    if (np.abs(parts[finite]) >= _LARGEST).any():
        raise ValueError(f"vectors with components of {_LARGEST // SCALE} or more have no 64-bit distances")
    return rows[finite], parts[finite].astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def nearest(vectors: np.ndarray, far: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equally near ones, and the squared distance.

    ``far`` has the distances of the vectors to the pivots.
    """
    reach = np.sqrt(squared_distances(centroids[:, None], pivots[None]))
    found = []
    for i in range(0, len(vectors), _TOGETHER):
        some = vectors[i : i + _TOGETHER]
        bound = np.abs(far[i : i + _TOGETHER, None] - reach[None]).max(axis=2) - _SLACK
        guess = squared_distances(some, centroids[bound.argmin(axis=1)])
        row, candidate = np.nonzero(bound <= np.sqrt(guess)[:, None])
        distance = squared_distances(some[row], centroids[candidate])
        first = np.searchsorted(row, np.arange(len(some)))
        least = np.minimum.reduceat(distance, first)
        ties = np.flatnonzero(distance == least[row])
        found.append((candidate[ties[np.searchsorted(row[ties], np.arange(len(some)))]], least))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each as far as possible from those before it."""
    chosen = [0]
    gap = squared_distances(points, points[0])
    while len(chosen) < min(n, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared_distances(points, points[chosen[-1]]))
    return points[chosen]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def cluster(vectors: DataFrame, seed: str, centroids: int = CENTROIDS, rounds: int = ROUNDS, pivots: int = PIVOTS) -> Clustering:
    """Cluster the column ``embedding`` of ``vectors`` in a fixed number of rounds.

    The vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256 are the first
    centroids.  A round gives every vector to its nearest centroid, then moves each
    centroid to the mean of its vectors, rounded down; one without vectors stays.
    """

    def convert(batches):
        for batch in batches:
            rows, parts = whole_numbers(batch.column("embedding"))
            ids = batch.column("vec_id").take(pa.array(rows))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * DIMENSIONS, parts.ravel())
            yield pa.record_batch([ids, lists], names=["vec_id", "parts"])

    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, parts array<long>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "parts").limit(centroids).collect()
    spark = vectors.sparkSession
    if not first:
        return Clustering(
            spark.createDataFrame([], "vec_id long, cluster int, distance long"),
            spark.createDataFrame([], "cluster int, centroid array<long>, inertia long"),
        )
    centres = np.array([r["parts"] for r in first], dtype=np.int64)
    fixed = spread_out(centres, pivots)

    def measure(batches):
        for batch in batches:
            parts = _matrix(batch.column("parts"), DIMENSIONS)
            far = np.sqrt(squared_distances(parts[:, None], fixed[None]))
            lists = pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * len(fixed), far.ravel())
            yield pa.record_batch([*batch.columns, lists], names=["vec_id", "parts", "far"])

    table = materialise(usable.mapInArrow(measure, "vec_id long, parts array<long>, far array<double>"))

    def assign(batch, centres):
        parts = _matrix(batch.column("parts"), DIMENSIONS)
        return parts, *nearest(parts, _matrix(batch.column("far"), len(fixed)), centres, fixed)

    def add_up(centres):
        def task(batches):
            counts, sums = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
            for batch in batches:
                parts, own, _ = assign(batch, centres)
                counts += np.bincount(own, minlength=len(centres))
                order = np.argsort(own, kind="stable")
                held, start = np.unique(own[order], return_index=True)
                if len(held):
                    sums[held] += np.add.reduceat(parts[order], start)
            held = np.flatnonzero(counts)
            columns = [pa.array(held), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["cluster", "n", "sums"])

        return task

    for _ in range(rounds):
        # One row per task and centroid; added up by Spark, one row per centroid comes to the driver.
        totals = table.mapInArrow(add_up(centres), "cluster long, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)]).alias("sums")
        )
        centres = centres.copy()
        for row in totals.collect():
            centres[row["cluster"]] = np.array(row["sums"]) // row["n"]

    def label(batches):
        for batch in batches:
            _, own, distance = assign(batch, centres)
            yield pa.record_batch([batch.column("vec_id"), own.astype(np.int32), distance], names=["vec_id", "cluster", "distance"])

    found = materialise(table.mapInArrow(label, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, centre, inertia.get(i, 0)) for i, centre in enumerate(centres.tolist())]
    return Clustering(found, spark.createDataFrame(rows, "cluster int, centroid array<long>, inertia long"))
