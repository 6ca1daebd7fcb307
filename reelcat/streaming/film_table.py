"""Streaming upsert of film items into the keyed film table.

The table is a row of segments under ``<table>/segments``, each a Parquet folder with
the latest item of every film in a range of micro-batches.  A batch writes one segment
with its own films and nothing else.  Once the segments after an older one have grown as
large as that one, they are merged with it, so a row is rewritten only when the table
around it has doubled, and the number of segments grows with the logarithm of the table.

The keyed table is all current segments reduced to the row with the greatest ``seq`` per
film.  That alone decides the winner, never capture time, so late items are never dropped
and no watermark is needed.  Spark replays an unfinished batch under the same id with the
same items: a batch whose segment is complete isn't written again, and folders that a stop
left incomplete are ignored, so stops and restarts neither lose nor repeat items.

Segments that a merge replaced stay for readers that opened them before, and are removed by
the stream that wrote them after a while.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelcat import schemas
from reelcat.operators import storage
from reelcat.operators.clean import latest_per_key
from reelcat.sources.tables import remove_snapshot, write_snapshot
from reelcat.streaming.source import crawl_item_stream

FILM_TABLE = T.StructType([schemas.CRAWL_ITEMS[c] for c in schemas.ITEM_FILM_COLUMNS])
# How long replaced segments stay for readers that have opened them, in seconds.
KEEP_REPLACED = 3600.0


class Segment(NamedTuple):
    """The films of the batches ``first`` to ``last``."""

    first: int
    last: int
    path: str
    size: int


def stored_segments(spark: SparkSession, table: str) -> list[Segment]:
    """Every complete segment of a table, replaced ones included."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/segments")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in files.listStatus(root) if files.exists(root) else []:
        folder = status.getPath()
        if files.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            first, last, _ = folder.getName().split("-")
            found.append(Segment(int(first), int(last), f"{table.rstrip('/')}/segments/{folder.getName()}", files.getContentSummary(folder).getLength()))
    return found


def current_segments(spark: SparkSession, table: str) -> list[Segment]:
    """The segments that make up the table, oldest first: of those with the same last batch
    the widest, since a merge covers what it replaced."""
    current: list[Segment] = []
    for segment in sorted(stored_segments(spark, table), key=lambda s: (-s.last, s.first)):
        if not current or segment.last < current[-1].first:
            current.append(segment)
    return current[::-1]


def _read(spark: SparkSession, segments: list[Segment]) -> DataFrame:
    if not segments:
        return spark.createDataFrame([], FILM_TABLE)
    films = spark.read.schema(FILM_TABLE).parquet(*[s.path for s in segments])
    return films if len(segments) == 1 else latest_per_key(films, "movie_id", "seq")


def read_films(spark: SparkSession, table: str) -> DataFrame:
    """The keyed film table as of the last complete batch."""
    return _read(spark, current_segments(spark, table))


def _write(films: DataFrame, table: str, first: int, last: int) -> None:
    # A folder of its own for every attempt, so nothing is ever overwritten.
    write_snapshot(films, f"{table.rstrip('/')}/segments/{first:012d}-{last:012d}-{uuid.uuid4().hex}")


def segments_to_merge(sizes: list[int]) -> int:
    """How many of the newest segments to merge: each older one that is no larger than all after it together."""
    count, total = 1, sizes[-1]
    while count < len(sizes) and sizes[-1 - count] <= total:
        total += sizes[-1 - count]
        count += 1
    return count


def merge_batch(table: str, keep_replaced: float = KEEP_REPLACED) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that adds one micro-batch to ``table``."""
    replaced: list[tuple[float, str]] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = current_segments(spark, table)
        if not current or current[-1].last < batch_id:
            if storage.film_items(batch).isEmpty():
                return
            _write(storage.route_films(batch), table, batch_id, batch_id)
            current = current_segments(spark, table)
        newest = current[-segments_to_merge([s.size for s in current]):]
        if len(newest) > 1:
            _write(_read(spark, newest), table, newest[0].first, newest[-1].last)
            replaced.extend((time.monotonic(), s.path) for s in newest)
        while replaced and replaced[0][0] <= time.monotonic() - keep_replaced:
            # Segments of an earlier run of the stream are left alone.
            remove_snapshot(spark, replaced.pop(0)[1])

    return merge


def start_film_upsert(
    spark: SparkSession,
    items_path: str,
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    keep_replaced: float = KEEP_REPLACED,
) -> StreamingQuery:
    """Start the upsert of the crawl items under ``items_path`` into ``table``.

    ``checkpoint`` holds the stream's progress and belongs with the table.
    Without ``processing_time`` the query processes what has arrived and
    stops; with it, the query keeps running at that interval.  Segments that a
    merge replaced are removed after ``keep_replaced`` seconds, with the next batch."""
    items = crawl_item_stream(spark, items_path, max_files_per_trigger)
    writer = items.writeStream.foreachBatch(merge_batch(table, keep_replaced)).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()
