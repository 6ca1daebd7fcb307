"""The weekly refresh of the keyed film table.

A refresh runs every Sunday at 03:00 UTC and takes the film items captured since
the one before.  It writes the films it added or updated to a change log, and then
the whole table as a new version; the version it replaces is removed once the new
one is complete.  A refresh whose items are all stored already writes nothing, so
repeating one leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.operators.storage import film_items, route_films, upsert_movies
from reelcat.session import new_table_path
from reelcat.sources.tables import remove_snapshot, write_snapshot

WEEK = 7 * 24 * 3600 * 1_000_000
# Sunday, 4 January 1970, 03:00 UTC, in microseconds, and its date in days.
FIRST_RUN, FIRST_DAY = (3 * 24 + 3) * 3600 * 1_000_000, 3
LOGGED = ["rank", "score", "votes"]


def run_day(captured_at: Column | str) -> Column:
    """The date of the first run at or after a capture; no session time zone is involved."""
    weeks = F.ceil((F.unix_micros(captured_at) - FIRST_RUN) / WEEK)
    return F.date_from_unix_date((weeks * 7 + FIRST_DAY).cast("int"))


def film_changes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The films of a batch (one row each) that are new or have a greater ``seq`` than the stored row."""
    if stored is None:
        stored = batch.limit(0)
    old = stored.select(F.col("movie_id").alias("_id"), F.col("seq").alias("_seq"), *[F.col(c).alias(f"previous_{c}") for c in LOGGED])
    joined = batch.join(old, F.col("movie_id") == F.col("_id"), "left").where("_seq is null or seq > _seq")
    pairs = [name for c in LOGGED for name in (c, f"previous_{c}")]
    change = F.when(F.col("_seq").isNull(), "new").otherwise("updated")
    return joined.select("movie_id", change.alias("change"), "seq", *pairs)


def refresh(stored: DataFrame | None, items: DataFrame, table: str, log: str) -> tuple[DataFrame | None, DataFrame]:
    """Bring the film table up to date with ``items``: the table's new version, written to
    ``table``, and the changes, written to ``log``.  Without changes the table stays as it is."""
    batch = route_films(items)
    changes = write_snapshot(film_changes(stored, batch), log)
    if changes.isEmpty():
        return stored, changes
    films = batch if stored is None else upsert_movies(stored, batch)
    return write_snapshot(films, table), changes


def weekly_refreshes(items: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Run every refresh that the items call for, in order: the film table after the
    last one (None without film items), and the changes of all, each with its ``run_day``."""
    spark = items.sparkSession
    layout = new_table_path(spark, "refresh_items")
    # Laid out by run, so that each run reads its own items and nothing else.
    dated = write_snapshot(film_items(items).withColumn("run_day", run_day("captured_at")), layout, by="run_day")
    days = [r.run_day for r in dated.select("run_day").distinct().orderBy("run_day").collect()]
    films, version = None, None
    log = film_changes(None, route_films(items.limit(0))).select(F.lit(None).cast("date").alias("run_day"), "*")
    for day in days:
        path = new_table_path(spark, "refreshed_films")
        after, changes = refresh(films, dated.where(F.col("run_day") == F.lit(day)).drop("run_day"), path, new_table_path(spark, "film_changes"))
        log = log.union(changes.select(F.lit(day).alias("run_day"), "*"))
        if after is not films:
            if version:
                remove_snapshot(spark, version)
            films, version = after, path
    remove_snapshot(spark, layout)
    return films, log
