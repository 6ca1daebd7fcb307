"""Row-wise Python over a text column, run by Spark in bounded Arrow slices."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from reelcat.session import new_table_path, ship_package
from reelcat.sources.tables import write_snapshot

SLICE_ROWS = 512


def texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and text columns alone, a null text as an empty one."""
    return documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def map_slices(frame: DataFrame, function: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """``function`` turns slices of at most ``SLICE_ROWS`` rows into rows of ``schema``."""
    ship_package(frame.sparkSession)
    arrow = to_arrow_schema(_parse_datatype_string(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = list(function(batch.slice(start, SLICE_ROWS)))
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return frame.mapInArrow(run, schema)


def map_texts(frame: DataFrame, function: Callable[[str], tuple], added: str) -> DataFrame:
    """A two-column (key, text) frame with ``function`` of each text in columns ``added`` in its place."""
    key = frame.schema.fields[0]

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        for k, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            yield (k, *function(text))

    return map_slices(frame, rows, f"`{key.name}` {key.dataType.simpleString()}, {added}")


def keep_rows(frame: DataFrame, column: str, wanted: Callable[[str], bool]) -> DataFrame:
    """The rows whose text in ``column`` (null: empty) is wanted, with every column as it was."""
    ship_package(frame.sparkSession)
    schema: StructType = frame.schema
    at = schema.fieldNames().index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                kept = part.filter(pa.array([wanted(t or "") for t in part.column(at).to_pylist()], pa.bool_()))
                if kept.num_rows:
                    yield kept

    return frame.mapInArrow(run, schema)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver's JVM has collected what refers to them, which a
    large heap puts off for long; asking for that between the steps of a long job
    keeps disks to about one step's files.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def write_step(frame: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared folder and read it from there."""
    stored = write_snapshot(frame, new_table_path(frame.sparkSession, name))
    free_shuffles(stored.sparkSession)
    return stored


@contextmanager
def passing_step(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``write_step``, but the files go when the ``with`` block that reads them ends."""
    spark, path = frame.sparkSession, new_table_path(frame.sparkSession, name)
    try:
        yield write_snapshot(frame, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        free_shuffles(spark)
