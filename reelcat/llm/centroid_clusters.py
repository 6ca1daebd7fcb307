"""Centroid clustering that looks again only at vectors whose nearest centroid may have changed.

When a vector is assigned, the gap between its nearest and its second nearest
centroid tells how far centroids may move before it can change clusters.  Each
cluster adds up how far it and the others have moved, its drift, and keeps its
vectors in a heap ordered by gap plus the drift at that time.  After a round, only
the vectors at the head of the heap that the drift has passed are popped and
compared with all centroids again; the others keep their place without being read.

A heap is held as stored runs, one for each round and sorted by cluster and by the
drift at which a vector expires.  A run is never rewritten: what was popped before
lies under the drift of the round before.  Sums of clusters are corrected by the
vectors that moved.  Vectors are integers, so distances, sums and ties are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.texts import passing_step, write_step
from reelcat.llm.vectors import exact, matrix
from reelcat.session import ship_package

RUN = "vec_id bigint, vector array<bigint>, before int, cluster int, expires double"
# Widens gaps and drifts against rounding in the last digits.
SLACK = 1e-12
HELD = 4_096


def nearest_two(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equal ones), and how much nearer it is than any other."""
    points, centres = exact(points, centres)
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
    nearest = squares.argmin(axis=1)
    each = np.arange(len(points))
    first = squares[each, nearest]
    squares[each, nearest] = np.inf
    gap = np.sqrt(squares.min(axis=1)) * (1 - SLACK) - np.sqrt(first) * (1 + SLACK)
    return nearest, gap.astype(np.float64)


def assign(vectors: DataFrame, centres: np.ndarray, drift: np.ndarray) -> DataFrame:
    """A run: vectors with their nearest centroid and the drift of its cluster at which that expires."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, HELD):
                part = batch.slice(start, HELD)
                nearest, gap = nearest_two(matrix(part.column(1)), centres)
                yield pa.record_batch([*part.columns, pa.array(nearest.astype(np.int32)), pa.array(drift[nearest] + gap)], ["vec_id", "vector", "before", "cluster", "expires"])

    found = vectors.select("vec_id", "vector", "before").mapInArrow(run, RUN)
    return found.sortWithinPartitions("cluster", "expires")


def expired(after: np.ndarray | None, until: np.ndarray) -> Column:
    """Whether a vector expired while the drift of its cluster rose from ``after`` (None: from the start) to ``until``.

    Ranges of sorted columns, so that only the part of a run that holds them is read.
    """
    ranges = []
    for cluster, drift in enumerate(until.tolist()):
        within = (F.col("cluster") == cluster) & (F.col("expires") < drift)
        ranges.append(within if after is None else within & (F.col("expires") >= float(after[cluster])))
    return reduce(Column.__or__, ranges)


def sums(moved: DataFrame, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """What vectors that changed clusters add to the sums and counts of all clusters."""
    total, count = np.zeros((size, width), object), np.zeros(size, np.int64)
    for cluster, sign in (("cluster", 1), ("before", -1)):
        values = moved.where(F.col(cluster).isNotNull()).select(F.col(cluster).alias("cluster"), F.posexplode("vector").alias("at", "x"))
        for row in values.groupBy("cluster", "at").agg(F.sum("x").alias("total"), F.count("x").alias("n")).collect():
            total[row.cluster, row["at"]] += sign * row.total
            count[row.cluster] += sign * row.n * (row["at"] == 0)
    return total, count


def starts(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose seeded ids have the smallest SHA-256 hashes, in that order."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").select("vec_id").distinct().orderBy(name).limit(clusters)
    chosen = vectors.join(F.broadcast(first), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(name)
    return np.array([row.vector for row in chosen.collect()], np.int64)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: str = "1") -> DataFrame:
    """Cluster integer vectors of one length around ``clusters`` centroids (all, if fewer).

    ``vectors`` has vec_id and ``vector`` (array of integers whose squared distances fit
    a bigint).  Centroids start as the vectors whose ``seed:vec_id`` hashes lowest.  Each
    round assigns every vector to the nearest centroid, ties to the smaller number, and
    moves each centroid to the mean of its vectors, rounded down; one without vectors
    stays.  A last assignment follows.

    Columns: vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid.
    Repeated rows are each clustered, but start one centroid; an empty table gives no rows.
    """
    with ExitStack() as steps:
        store = lambda frame, name: steps.enter_context(passing_step(frame, name))
        placed, centres = _settle(vectors, clusters, rounds, seed, store)
    distances = {row.cluster: row.total for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    shares = [(i, distances[i], sum(distances.values()), centres[i]) for i in distances]
    table = vectors.sparkSession.createDataFrame(shares, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _settle(vectors: DataFrame, clusters: int, rounds: int, seed: str, store: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) after all rounds, and the centroids; ``store`` keeps a step's result until the end."""
    nowhere = F.lit(None).cast("int").alias("before")
    stored = store(vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"), nowhere), "cluster_vectors")
    centres = starts(stored, clusters, seed)
    if not len(centres):
        return stored.select("vec_id", F.col("before").alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0), []
    drift, passed = np.zeros(len(centres)), None
    runs = [store(assign(stored, centres, drift), "cluster_run")]
    total, count = sums(runs[0], *centres.shape)
    for _ in range(rounds):
        means = [[int(s) // int(n) for s in row] if n else old for row, n, old in zip(total, count, centres.tolist(), strict=True)]
        moved = np.sqrt(((np.array(means) - centres).astype(np.float64) ** 2).sum(axis=1))
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(moved))])
        centres, passed, drift = np.array(means, np.int64), drift, (drift + moved + others) * (1 + SLACK)
        # The newest run was not popped before; the others were, up to the drift of the round before.
        popped = [run.where(expired(None if run is runs[-1] else passed, drift)) for run in runs]
        due = reduce(DataFrame.union, popped).select("vec_id", "vector", F.col("cluster").alias("before"))
        runs.append(store(assign(due, centres, drift), "cluster_run"))
        more, change = sums(runs[-1].where("cluster != before"), *centres.shape)
        total, count = total + more, count + change
    # A vector stands in the run that it was not popped from.
    places = reduce(DataFrame.union, [*[run.where(~expired(None, drift)) for run in runs[:-1]], runs[-1]])
    centroids = vectors.sparkSession.createDataFrame(list(enumerate(centres.tolist())), "cluster int, centroid array<bigint>")
    square = F.aggregate(F.zip_with("vector", "centroid", lambda x, y: (x - y) * (x - y)), F.lit(0).cast("bigint"), lambda s, x: s + x)
    placed = places.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", square.alias("distance"))
    return write_step(placed, "clustered"), centres.tolist()
