"""Consecutive 1-based numbering of rows in a total order, without funnelling
the table through one task.

``orderBy`` range-partitions and sorts; ``monotonically_increasing_id`` then
encodes (partition, index in partition).  Per-partition row counts (one row
per partition, so the table of offsets is bounded by the partition count)
give each partition its starting offset.  The sorted table is written to the
checkpoint folder first so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.session import work_root

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "ordinal", limit: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (which must be a total order).

    With ``limit`` only the first ``limit`` rows are kept; that is a top-k and
    needs no global numbering pass.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    work_root(df.sparkSession)
    sorted_ = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted_.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        sorted_.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint"))
        .drop("_mid", "_part", "_off")
    )
