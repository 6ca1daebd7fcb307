"""Streaming build of the comment table from the crawl item stream.

Every comment item with a film id and every comment nested in a film item
becomes one row keyed by ``(seq, position)``.  The transformation is a
stateless projection and ``explode``, so it runs as a plain append into
Spark's Parquet file sink, whose own log makes each micro-batch land exactly
once: a batch replayed after a stop is recognised and not written again.
Readers of the sink folder see only committed batches.  Late items are
ordinary rows here; nothing is dropped by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelcat import schemas
from reelcat.operators import storage
from reelcat.streaming.source import crawl_item_stream

COMMENT_TABLE = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("position", T.IntegerType()),
    schemas.CRAWL_ITEMS["movie_id"], schemas.CRAWL_ITEMS["user_name"], schemas.CRAWL_ITEMS["rating_text"],
    T.StructField("rating_stars", T.IntegerType()), schemas.CRAWL_ITEMS["comment_time"],
    schemas.CRAWL_ITEMS["content"],
])


def start_comment_store(
    spark: SparkSession,
    items_path: str,
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the comments of the items under ``items_path`` to ``table``.

    Without ``processing_time`` the query processes what has arrived and
    stops; with it, the query keeps running at that interval."""
    rows = storage.route_comments(crawl_item_stream(spark, items_path, max_files_per_trigger))
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", table).option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_comments(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of the comment table."""
    return spark.read.schema(COMMENT_TABLE).parquet(table)
