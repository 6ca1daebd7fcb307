"""Typed scans of the stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of part files).  Schemas are declared, never inferred, so a column
that drifted in type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelcat.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` has no rows (a limit-1 probe, not a full count)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, with a sub-folder for each value of ``by``,
    and return the written table.

    Reading the snapshot back cuts the lineage, so later jobs start from the
    written files and an executor loss never recomputes the upstream plan.
    """
    if partitions:
        df = df.repartition(partitions)
    if by:
        # Rows of one value are written together, however many tasks that takes.
        df = df.hint("rebalance", by)
    df.write.mode("errorifexists").parquet(path, partitionBy=by)
    _WRITTEN.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Snapshots that this process wrote and has not removed.
_WRITTEN: set[str] = set()


def own_folder(path: str) -> str:
    """Note a new folder that a stream of this process writes to, so that it can be removed like a snapshot."""
    _WRITTEN.add(path)
    return path


@contextmanager
def recorded() -> Iterator[list[str]]:
    """A list that has, after the ``with`` block, the snapshots and folders that were written in it and still exist."""
    before, found = set(_WRITTEN), []
    yield found
    found += sorted(_WRITTEN - before)


def remove_snapshot(spark: SparkSession, path: str) -> None:
    """Remove a snapshot that ``write_snapshot`` wrote in this process; any other path is left alone."""
    if path in _WRITTEN:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _WRITTEN.remove(path)
