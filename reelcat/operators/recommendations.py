"""Films liked by the same users, and films that a user would rate highly.

How many users like both of two films is counted exactly, whatever the number of
films a user likes.  Films are dealt into stripes.  A stripe gets the lists of all users
who like one of its films, counts them against all films, a range of films after the
other, and passes on only the nearest of each of its films: pairs of films, of which there
are far more than likes, never leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.ordering import number_rows
from reelcat.session import new_table_path, ship_package
from reelcat.sources.tables import write_snapshot

LIKED_STARS = (4, 5)
# Ratings without effect that are added when the strength of effects is measured.
DOUBT = 50
# Films of a stripe or a range at most, and stripes at least, so that few films are spread over tasks too.
# A user's list goes to each stripe with one of their films, so more stripes than needed cost shuffling.
BLOCK, STRIPES = 65_536, 32
# Cells of a table of counts, and likes that are added up at once.
CELLS = 1 << 20


def film_ratings(comments: DataFrame, films: DataFrame) -> DataFrame:
    """(id, user_name, movie_id, stars): each user's latest rated comment on a film.
    Comments on unknown films don't count."""
    rated = comments.where("rating_stars > 0 and user_name is not null").join(films.select("movie_id"), "movie_id", "left_semi")
    return rated.groupBy("user_name", "movie_id").agg(F.max("id").alias("id"), F.max_by("rating_stars", "id").alias("stars")).select("id", "user_name", "movie_id", "stars")


def film_likes(comments: DataFrame, films: DataFrame) -> DataFrame:
    """(user_name, movie_id) of every film that a user rates 4 or 5 stars."""
    return film_ratings(comments, films).where(F.col("stars").isin(*LIKED_STARS)).select("user_name", "movie_id")


def _nearest(table: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` rows of each film of a stripe, by similarity, then shared users, then number."""
    table = table[np.lexsort((table["near"], -table["shared"], -table["similarity"], table["film"]))]
    begins = np.searchsorted(table["film"], table["film"])
    return table[np.arange(len(table)) - begins < k]


def _counted(own: pa.ListArray, others: pa.ListArray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For two columns with a row for each user, how many users have a film of the left and one of the right
    list: tables of some films of the left by ``width`` of the right, each with its first film."""
    sizes, starts = others.value_lengths().to_numpy().astype(np.int64), others.offsets.to_numpy().astype(np.int64)
    films, liked = own.flatten().to_numpy(), others.values.to_numpy()
    users = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
    order = np.argsort(films, kind="stable")
    films, users = films[order], users[order]
    height = min(max(CELLS // width, 1), int(films[-1]) + 1)
    for first in range(0, int(films[-1]) + 1, height):
        begin, end = np.searchsorted(films, [first, first + height])
        counts = np.zeros(height * width, np.int64)
        upto = np.cumsum(sizes[users[begin:end]])
        while begin < end:
            some = begin + max(int(np.searchsorted(upto, CELLS, "right")), 1)
            long = sizes[users[begin:some]]
            ends = np.cumsum(long)
            at = np.arange(ends[-1]) + np.repeat(starts[users[begin:some]] - (ends - long), long)
            counts += np.bincount(np.repeat((films[begin:some] - first) * width, long) + liked[at], minlength=len(counts))
            upto, begin = upto[some - begin :] - ends[-1], some
        yield first, counts


NEAREST = np.dtype([("film", np.int64), ("near", np.int64), ("shared", np.int64), ("similarity", np.float64)])


def nearest_films(likes: DataFrame, steps: list[tuple[int, int]], films: int, k: int, least: int, block: int = BLOCK) -> DataFrame:
    """(film, position, near, shared, similarity): the ``k`` nearest of each film, from (user_name, number).

    ``films`` films are numbered from 0 by how many users like them; ``steps`` has each
    such count with the first film that has it, in order."""
    ship_package(likes.sparkSession)
    stripes, width = max(-(-films // block), min(films, STRIPES), 1), min(block, max(films, 1))
    counts, firsts = (np.array(side, np.int64) for side in (zip(*steps, strict=True) if steps else ((), ())))
    number = F.col("number")
    own = likes.groupBy("user_name", (number % stripes).cast("int").alias("stripe")).agg(F.collect_list(F.floor(number / stripes).cast("int")).alias("own"))
    others = likes.groupBy("user_name", F.floor(number / width).cast("int").alias("range")).agg(F.collect_list((number % width).cast("int")).alias("others"))

    def liked_by(number: np.ndarray) -> np.ndarray:
        return counts[np.searchsorted(firsts, number, "right") - 1]

    def add(best: np.ndarray, stripe: int, begin: int, parts: list[pa.RecordBatch]) -> np.ndarray:
        """``best`` with what a range of films, which begins at ``begin``, has for a stripe."""
        lists = [pa.concat_arrays([part.column(i) for part in parts]) for i in (2, 3)]
        # The similarity that a film's k-th nearest has so far: what lies below can't be among the nearest.
        floor = np.zeros(-(-films // stripes))
        full = np.flatnonzero(np.bincount(best["film"] // stripes, minlength=len(floor)) == k)
        floor[full] = np.inf
        np.minimum.at(floor, best["film"] // stripes, best["similarity"])
        found = [best]
        for first, table in _counted(*lists, width):
            at = np.flatnonzero(table >= least)
            place, near, shared = first + at // width, begin + at % width, table[at]
            film = place * stripes + stripe
            similarity = shared / (liked_by(film) + liked_by(near) - shared)
            kept = (film != near) & (similarity >= floor[place])
            rows = np.empty(np.count_nonzero(kept), NEAREST)
            for name, values in zip(NEAREST.names, (film, near, shared, similarity), strict=True):
                rows[name] = values[kept]
            found.append(_nearest(rows, k))
        return _nearest(np.concatenate(found), k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, best = None, [], np.empty(0, NEAREST)

        def passed_on() -> pa.RecordBatch:
            position = np.arange(len(best)) - np.searchsorted(best["film"], best["film"]) + 1
            columns = [best["film"], position.astype(np.int32), best["near"], best["shared"], best["similarity"]]
            return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], ["film", "position", "near", "shared", "similarity"])

        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            begins = [0, *(np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(begins, begins[1:], strict=False):
                if begin == end:
                    continue
                new = int(keys[0][begin]), int(keys[1][begin])
                if key not in (None, new):
                    best, parts = add(best, key[0], key[1] * width, parts), []
                    if key[0] != new[0]:
                        yield passed_on()
                        best = best[:0]
                key = new
                parts.append(batch.slice(begin, end - begin))
        if key:
            best = add(best, key[0], key[1] * width, parts)
            yield passed_on()

    dealt = own.join(others, "user_name").select("stripe", "range", "own", "others").repartitionById(stripes, "stripe").sortWithinPartitions("stripe", "range")
    return dealt.mapInArrow(run, "film bigint, position int, near bigint, shared bigint, similarity double")


def similar_films(likes: DataFrame, films: DataFrame, k: int = 10, least: int = 2, block: int = BLOCK) -> DataFrame:
    """The ``k`` films most like each film: shared users divided by the users who like either.

    Pairs that fewer than ``least`` users like are left out.  Films come by similarity,
    then by shared users, then by id.  A task counts for ``block`` films at most."""
    spark = likes.sparkSession
    # Films of equal similarity and shared users have equally many likes, so their numbers are in the order of their ids.
    liked = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes")).where(F.col("likes") >= least)
    numbered = number_rows(liked, [F.col("likes"), F.col("movie_id")], "number").withColumn("number", F.col("number") - 1)
    numbered = write_snapshot(numbered, new_table_path(spark, "liked_films"))
    steps = [tuple(r) for r in numbered.groupBy("likes").agg(F.min("number").alias("first")).orderBy("first").collect()]
    placed = write_snapshot(likes.join(numbered, "movie_id").select("user_name", "number"), new_table_path(spark, "numbered_likes"))
    best = nearest_films(placed, steps, numbered.count(), k, least, block)
    titles = films.select(F.col("movie_id").alias("similar_id"), F.col("title_cn").alias("title"))
    named = best.join(numbered.select(F.col("number").alias("film"), "movie_id"), "film").join(numbered.select(F.col("number").alias("near"), F.col("movie_id").alias("similar_id")), "near")
    return named.join(titles, "similar_id", "left").select("movie_id", "position", "similar_id", "title", "shared", "similarity")


def film_kinds(films: DataFrame) -> DataFrame:
    """(movie_id, kind): the first genre of every film, '' where it has none."""
    return films.select("movie_id", F.coalesce(F.get("genres", F.lit(0)), F.lit("")).alias("kind"))


def _split_off(rated: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """How far the ``rest`` of each group lies above 0, and ``rated`` with that taken from its rest.

    Small groups are drawn towards 0 as if they had more ratings without effect.  How many
    follows from the ratings: the less two ratings of one group have in common, the more.
    Where they have nothing in common, no group has an effect."""
    groups = rated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("rest").alias("total"), F.sum(F.col("rest") * F.col("rest")).alias("squares"))
    groups = write_snapshot(groups, new_table_path(rated.sparkSession, f"rating_{name}"))
    common = F.sum((F.col("total") * F.col("total") - F.col("squares")) / F.col("n")) / (F.sum(F.col("n") - 1) + DOUBT)
    common, spread = groups.agg(common, F.sum("squares") / F.sum("n")).first()
    effect = F.col("total") / (F.col("n") + max(spread - common, 0.0) / common) if common and common > 0 else F.lit(0.0)
    effects = groups.select(*keys, effect.alias(name))
    return effects, rated.join(effects, keys).withColumn("rest", F.col("rest") - F.col(name)).drop(name)


def tastes(ratings: DataFrame, kinds: DataFrame) -> tuple[float, DataFrame, DataFrame, DataFrame] | None:
    """The mean of all ratings, how far each film (movie_id, film_effect) lies above it, how far
    each user (user_name, user_effect) lies above the films they rate, and how far each of a user's
    kinds of film (user_name, kind, taste) lies above that.  None if there are no ratings."""
    mean = ratings.agg(F.avg("stars")).first()[0]
    if mean is None:
        return None
    rated = ratings.join(kinds, "movie_id").select("user_name", "movie_id", "kind", (F.col("stars") - F.lit(mean)).alias("rest"))
    films, rated = _split_off(rated, ["movie_id"], "film_effect")
    users, rated = _split_off(rated, ["user_name"], "user_effect")
    return mean, films, users, _split_off(rated, ["user_name", "kind"], "taste")[0]


def _expected(mean: float) -> Column:
    """The stars that follow from all effects; unknown films, users and tastes have none."""
    return F.lit(mean) + sum((F.coalesce(c, F.lit(0.0)) for c in ("film_effect", "user_effect", "taste")), F.lit(0.0))


def _in_range(stars: Column) -> Column:
    return F.greatest(F.least(stars, F.lit(5.0)), F.lit(1.0))


def predict(known: DataFrame, asked: DataFrame, kinds: DataFrame) -> DataFrame:
    """The stars that the users of ``asked`` would give, learned from ``known``; no rows if that is empty."""
    learned = tastes(known, kinds)
    if learned is None:
        return asked.limit(0).select("id", "user_name", "movie_id", "stars", F.lit(0.0).alias("predicted"))
    mean, films, users, taste = learned
    found = asked.join(kinds, "movie_id", "left").join(films, "movie_id", "left").join(users, "user_name", "left").join(taste, ["user_name", "kind"], "left")
    return found.select("id", "user_name", "movie_id", "stars", _in_range(_expected(mean)).alias("predicted"))


def recommend(ratings: DataFrame, kinds: DataFrame, k: int = 10) -> DataFrame:
    """(user_name, position, movie_id, predicted): the ``k`` films predicted highest that a user has not rated.

    Films of one kind have the same order for everyone, so they are ranked once.  Of a kind
    that a user rated n films of, the first k + n are looked at.  All other kinds are equal to
    the user, and only the first k films of a kind, its leaders, can matter there; with r kinds
    rated, k others are among the first k * (r + 1) leaders of all kinds."""
    learned = tastes(ratings, kinds)
    if learned is None:
        return ratings.limit(0).select("user_name", F.lit(0).alias("position"), "movie_id", F.lit(0.0).alias("predicted"))
    mean, film_effects, users, taste = learned
    effects = kinds.join(film_effects, "movie_id", "left").select("movie_id", "kind", F.coalesce("film_effect", F.lit(0.0)).alias("film_effect"))
    order = [F.desc("film_effect"), F.col("movie_id")]
    placed = number_rows(effects, [F.col("kind"), *order], "place")
    firsts = placed.groupBy("kind").agg(F.min("place").alias("first"))
    ranked = placed.join(firsts, "kind").withColumn("place", F.col("place") - F.col("first") + 1).drop("first")
    ranked = write_snapshot(ranked, new_table_path(ratings.sparkSession, "ranked_films"))
    leaders = number_rows(ranked.where(F.col("place") <= k).drop("place"), order, "lead")

    rated = ratings.join(kinds, "movie_id").groupBy("user_name", "kind").agg(F.count(F.lit(1)).alias("n"))
    upto = lambda n: F.explode(F.sequence(F.lit(1).cast("bigint"), n))
    known = rated.select("user_name", "kind", upto(F.col("n") + k).alias("place")).join(ranked, ["kind", "place"])
    reach = rated.groupBy("user_name").agg(((F.count(F.lit(1)) + 1) * k).alias("reach"))
    new = reach.select("user_name", upto(F.col("reach")).alias("lead")).join(leaders, "lead").join(rated, ["user_name", "kind"], "left_anti")

    columns = ["user_name", "movie_id", "kind", "film_effect"]
    offered = known.select(columns).union(new.select(columns)).join(ratings, ["user_name", "movie_id"], "left_anti")
    stars = offered.join(users, "user_name").join(taste, ["user_name", "kind"], "left").withColumn("expected", _expected(mean))
    best = Window.partitionBy("user_name").orderBy(F.desc("expected"), "movie_id")
    found = stars.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return found.select("user_name", "position", "movie_id", _in_range(F.col("expected")).alias("predicted"))
