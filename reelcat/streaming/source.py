"""The crawl item stream: new Parquet files of tagged items under a path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcat.schemas import CRAWL_ITEMS


def stream_path(path: str) -> str:
    """``path`` as a pattern that matches itself.

    A file stream source needs a folder or a glob pattern; the one-character
    class turns a single file (or a folder) into a pattern without changing
    what it names."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def crawl_item_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tagged crawl items as a stream, with the declared item schema.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds the
    size of each micro-batch."""
    reader = spark.readStream.schema(CRAWL_ITEMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
