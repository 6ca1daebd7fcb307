"""Vectors as table columns: which of them count, and comparing two tables of them block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from reelcat.session import ship_package

# Vectors, and queries, that one task holds at once.
VECTORS, QUERIES = 8_192, 4_096


def finite(vector: Column) -> Column:
    """Whether a vector is there and no component is null, infinite or NaN."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled_floor(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down to an integer."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(whole), len(values) // max(len(whole), 1))


def exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """Matrices of integers as floats of a kind wide enough for exact sums of their products."""
    largest = max((float(np.abs(m).max()) for m in matrices if m.size), default=0.0)
    width = max(m.shape[-1] for m in matrices)
    return [m.astype(np.float64 if 4 * width * largest**2 < 2**53 else np.longdouble) for m in matrices]


def compare_blocks(vectors: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` (queries, vectors) for every block of queries and every block of vectors of the same length.

    Both frames have a column ``vector`` and a unique ``vec_id``, by which they are
    dealt into blocks of about ``QUERIES`` and ``VECTORS`` rows; each pair of blocks is
    one task, so no task grows with the tables.
    """
    ship_package(vectors.sparkSession)
    # Both may come from one table; with columns of its own each side can be told apart.
    queries = queries.toDF(*queries.columns)
    rounds, blocks = 1 + queries.count() // QUERIES, 1 + vectors.count() // VECTORS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    key = ["width", "block", "round"]
    sides = [
        queries.select(F.size("vector").alias("width"), every(blocks).alias("block"), dealt(rounds).alias("round"), "*"),
        vectors.select(F.size("vector").alias("width"), dealt(blocks).alias("block"), every(rounds).alias("round"), "*"),
    ]
    empty = to_arrow_schema(_parse_datatype_string(schema)).empty_table()

    def both(asking: pa.Table, data: pa.Table) -> pa.Table:
        return compare(asking, data).cast(empty.schema) if len(asking) and len(data) else empty

    return sides[0].groupBy(*key).cogroup(sides[1].groupBy(*key)).applyInArrow(both, schema)
