"""Keyed film table and comment table maintenance, and crawl item routing.

Tables are Parquet snapshots: a merge reads the current snapshot and the
batch and writes a new snapshot, so readers of the old one are never
disturbed and a failed merge publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.operators.clean import latest_per_key
from reelcat.operators.comments import stars_from_text

FILM_ITEM, COMMENT_ITEM = "movie", "comment"


def upsert_movies(existing: DataFrame, batch: DataFrame, key: str = "movie_id", order: str = "seq") -> DataFrame:
    """Insert or replace by ``key``: the row with the greatest ``order`` wins
    whole, NULLs included.  Identical repeats collapse."""
    return latest_per_key(existing.unionByName(batch, allowMissingColumns=True), key, order)


def replace_comments(existing: DataFrame, batch: DataFrame, key: str = "movie_id") -> DataFrame:
    """Every batch row, plus the stored rows of films absent from the batch.

    The batch's film keys are few compared with the stored comments, and
    adaptive execution broadcasts them when they are small."""
    keys = batch.select(key).distinct()
    kept = existing.join(keys, existing[key].eqNullSafe(keys[key]), "left_anti")
    return kept.unionByName(batch)


def evolve_schema(older: DataFrame, target: T.StructType) -> DataFrame:
    """An older table brought to ``target``: missing columns are NULL."""
    have = set(older.columns)
    return older.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ])


def union_snapshots(older: DataFrame, newer: DataFrame, target: T.StructType) -> DataFrame:
    """Rows of an older and a newer table under the ``target`` column set."""
    return evolve_schema(older, target).unionByName(evolve_schema(newer, target))


def film_items(items: DataFrame) -> DataFrame:
    """Film items (tag exactly 'movie') with an id and a rank."""
    return items.where(
        (F.col("item_type") == FILM_ITEM) & (F.col("movie_id") != "") & F.col("rank").isNotNull()
    )


def route_films(items: DataFrame) -> DataFrame:
    """The keyed film table of the crawl: per movie_id the latest film item."""
    films = film_items(items).select(*schemas.ITEM_FILM_COLUMNS)
    return latest_per_key(films, "movie_id", "seq")


def route_items(items: DataFrame) -> DataFrame:
    """Comment items (tag exactly 'comment') as typed rows, NULL text as ''."""
    texts = ["movie_id", "user_name", "rating_text", "comment_time", "content"]
    return items.where(F.col("item_type") == COMMENT_ITEM).select(
        "seq", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in texts]
    )


def unnest_comments(items: DataFrame) -> DataFrame:
    """One row per comment nested in a film item, values as text."""
    films = items.where(F.col("item_type") == FILM_ITEM)
    return films.select("seq", "movie_id", F.posexplode("comments").alias("pos", "c")).select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("position"),
        "movie_id",
        F.col("c.user").alias("user_name"),
        F.col("c.rating").cast("string").alias("rating_text"),
        F.col("c.time").alias("comment_time"),
        F.col("c.content").alias("content"),
    )


STREAM_COMMENT_COLUMNS = ["seq", "position", "movie_id", "user_name", "rating_text", "rating_stars",
                          "comment_time", "content"]


def route_comments(items: DataFrame) -> DataFrame:
    """The comment side of the crawl: comment items with a film id (position
    0) and every comment nested in a film item (positions from 1).

    Each item becomes an array of comment structs that one ``explode`` turns
    into rows, so the items are read once and the job is the same narrow
    projection in batch and in streaming."""
    own = F.array(F.struct(
        F.lit(0).alias("position"),
        F.col("user_name"),
        F.col("rating_text"),
        stars_from_text(F.col("rating_text")).alias("rating_stars"),
        F.col("comment_time"),
        F.col("content"),
    ))
    nested = F.transform("comments", lambda c, i: F.struct(
        (i + 1).cast("int").alias("position"),
        c["user"].alias("user_name"),
        c["rating"].cast("string").alias("rating_text"),
        c["rating"].alias("rating_stars"),
        c["time"].alias("comment_time"),
        c["content"].alias("content"),
    ))
    rows = (
        F.when((F.col("item_type") == COMMENT_ITEM) & (F.col("movie_id") != ""), own)
        .when(F.col("item_type") == FILM_ITEM, nested)
    )
    exploded = items.select("seq", "movie_id", F.explode(rows).alias("c"))
    return exploded.select(
        "seq", F.col("c.position").cast("int").alias("position"), "movie_id",
        *[F.col(f"c.{name}").alias(name) for name in STREAM_COMMENT_COLUMNS[3:]],
    )
