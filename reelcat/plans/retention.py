"""Maintenance of the stored tables: each keeps its current version, and what nobody needs goes.

Only what was written in the same run is ever removed; files of earlier runs, of other
jobs and of readers are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelcat.plans import jobs, refresh
from reelcat.sources.tables import read_table, recorded, remove_snapshot


def _refreshed_films(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "crawl_items")
    return refresh.weekly_refreshes(items)[0] or jobs.storage.route_films(items.limit(0))


# Stored tables: how each is built, and the folder that its versions are in.
TABLES: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]] = {
    "films": (jobs.clean_movies, "clean_movies"),
    "comments": (jobs.clean_comments, "clean_comments"),
    "streamed_films": (jobs.stream_film_upsert, "stream_films"),
    "streamed_comments": (jobs.stream_comment_store, "stream_comments"),
    "refreshed_films": (_refreshed_films, "refreshed_films"),
}


def remove_unneeded(spark: SparkSession, written: list[str], current: DataFrame) -> list[str]:
    """Remove what was written but holds no file of the current table; returns what stays.

    A stream's folder holds its table and its progress, so both stay together, while
    segments in it that a merge replaced go."""
    files = [name.split(":", 1)[-1].lstrip("/") for name in current.inputFiles()]
    needed = [path for path in written if any(name.startswith(path.split(":", 1)[-1].lstrip("/") + "/") for name in files)]
    for path in set(written) - set(needed):
        remove_snapshot(spark, path)
    return needed


def store_retention(spark: SparkSession, root: str) -> DataFrame:
    """Build every stored table anew and remove its older versions; one row per table
    with the rows and the versions that can still be read."""
    found = []
    for name, (build, folder) in TABLES.items():
        with recorded() as older:
            build(spark, root)
        with recorded() as newer:
            current = build(spark, root)
        # A table without any file, such as a stream that no film item reached, keeps the folders of its last build.
        left = remove_unneeded(spark, older + newer if current.inputFiles() else older, current) or newer
        versions = [path for path in left if path.rsplit("/", 2)[-2] == folder]
        # A refresh without any item writes no version; the table is then an empty one.
        found.append((name, current.count(), max(len(versions), 1)))
    return spark.createDataFrame(found, "stored_table string, rows bigint, versions bigint")
