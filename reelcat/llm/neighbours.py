"""Nearest neighbours by collision-counting hashing.

Every vector is projected onto many random directions, and each direction keeps its
projections as one sorted array.  A query opens a window around its own projection in
every array and counts how often each vector falls inside.  The vectors with most
collisions are verified on their original values, which bounds how far the neighbours can
be.  Then all windows are widened to that distance (virtual rehashing: no array is built
again).  How often a vector at that distance must collide follows from the normal
distribution of projections, and every vector above this threshold is verified.

Largest inner product becomes smallest distance by one more coordinate, which
brings all vectors to the same length.  Vectors and queries are compared block by
block, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcat.llm.vectors import compare_blocks, finite, matrix

DIRECTIONS = 192
# Windows reach this far to either side, in units of the common length of all vectors.
REACHES = (0.15, 0.3, 0.5, 0.7, 0.9, 1.1, 1.3, 1.5)
# The window that candidates are first sought in, and how many are verified for each neighbour wanted.
FIRST, FEW = 4, 4
# Neighbours that collide less often than expected by this many standard deviations are missed.
RARE = 1.2
# Vectors verified at once.
CHUNK = 2_048


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null, infinite or NaN, and not all zero."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def inner_products(vectors: np.ndarray, places: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The inner products of ``query`` with the vectors at ``places``."""
    chunks = [places[i : i + CHUNK] for i in range(0, len(places), CHUNK)]
    return np.concatenate([np.einsum("ij,j->i", vectors[chunk], query) for chunk in chunks] or [np.empty(0)])


def collide(vectors: np.ndarray, queries: np.ndarray, longest: float, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and inner products of the vectors verified, its ``k`` nearest among them."""
    n, size = vectors.shape
    directions = np.random.default_rng(7).standard_normal((size + 1, DIRECTIONS)).astype(np.float32)
    scaled = vectors / longest
    extra = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    points = (np.column_stack([scaled, extra]).astype(np.float32) @ directions).T
    order = np.argsort(points, axis=1)
    arrays = np.take_along_axis(points, order, axis=1)
    # Where each vector stands in each sorted array; a window of an array is a range of these places.
    places = np.empty(order.shape, np.uint16)
    np.put_along_axis(places, order, np.arange(n, dtype=np.uint16)[None, :], axis=1)
    lengths = np.linalg.norm(queries, axis=1)
    centres = (queries / lengths[:, None]).astype(np.float32) @ directions[:-1]
    bounds = np.array([[(np.searchsorted(a, c - r), np.searchsorted(a, c + r, "right")) for r in REACHES] for a, c in zip(arrays, centres.T, strict=True)], np.uint16)

    def collisions(q: int, reach: int) -> np.ndarray:
        low, high = bounds[:, reach, :, q].T[:, :, None]
        # Places under the window wrap round to large numbers, so one comparison tells both ends.
        return np.add.reduce(places - low < high - low, axis=0, dtype=np.uint8)

    for q, query in enumerate(queries):
        counts = collisions(q, FIRST)
        hits = np.flatnonzero(counts >= np.partition(counts, -min(n, FEW * k))[-min(n, FEW * k)])
        scores = inner_products(vectors, hits, query)
        if len(hits) < n:
            # Both have length 1 in the space of the projections, so the inner product gives the distance.
            distance = np.sqrt(max(0.0, 2 - 2 * np.partition(scores, -k)[-k] / (lengths[q] * longest)))
            reach = min(np.searchsorted(REACHES, distance), len(REACHES) - 1)
            chance = erf(REACHES[reach] / max(distance, 1e-6) / sqrt(2))
            threshold = DIRECTIONS * chance - RARE * sqrt(DIRECTIONS * chance * (1 - chance))
            more = np.setdiff1d(np.flatnonzero(collisions(q, reach) >= threshold), hits, assume_unique=True)
            hits, scores = np.append(hits, more), np.append(scores, inner_products(vectors, more, query))
        yield hits, scores


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products found for each query.

    Both frames have vec_id and embedding; a query never finds its own vec_id.
    Equal scores go to the smaller vec_id; with fewer candidates than ``k`` all are
    returned.  Vectors that are null, zero or hold a null or non-finite component
    take no part; rows that repeat a vec_id count once.  A query meets only vectors
    with as many components as it has.
    """
    clean = [
        f.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector"))).where("vec_id is not null")
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
        for f in (vectors, queries)
    ]
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = clean[0].agg(F.max(length)).first()[0] or 1.0

    def nearest(asking: pa.Table, data: pa.Table) -> pa.Table:
        data, found = data.sort_by("vec_id"), []
        ids = data["vec_id"].to_numpy()
        for query, (hits, scores) in zip(asking["vec_id"].to_pylist(), collide(matrix(data["vector"]), matrix(asking["vector"]), longest, k + 1), strict=True):
            other = ids[hits] != query
            hits, scores = hits[other], scores[other]
            best = np.lexsort((ids[hits], -scores))[:k]
            found.append((np.full(len(best), query), ids[hits][best], scores[best]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    found = compare_blocks(*clean, nearest, "query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
