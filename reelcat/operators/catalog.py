"""The catalogue table with display texts, and the two catalogue searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions.credits import lead_director
from reelcat.functions.ordering import number_rows
from reelcat.operators.clean import decade_label

# Shown for a missing title, rank, score and any other value.
UNTITLED, NO_VALUE, NO_SCORE, UNKNOWN = "（无片名）", "—", "无评分", "不详"


def display_columns(films: DataFrame) -> DataFrame:
    """The catalogue's display texts of every film, in no order."""
    return films.select(
        "movie_id",
        F.coalesce(F.col("rank").cast("string"), F.lit(NO_VALUE)).alias("rank_text"),
        F.coalesce("title_cn", F.lit(UNTITLED)).alias("title"),
        F.coalesce("title_foreign", F.lit("")).alias("foreign_title"),
        F.coalesce(F.col("year").cast("string"), F.lit(UNKNOWN)).alias("year_text"),
        F.coalesce(F.array_join("genres", ","), F.lit(UNKNOWN)).alias("genres_text"),
        "score",
        F.coalesce(F.format_number("score", 1), F.lit(NO_SCORE)).alias("score_text"),
        F.coalesce(F.format_number("votes", 0), F.lit(UNKNOWN)).alias("votes_text"),
        lead_director("people_info").alias("director"),
        (F.col("year").isNotNull() & (F.col("year") != 0) & F.col("genres").isNotNull()).alias("complete"),
        "rank",
    )


def catalog_listing(films: DataFrame) -> DataFrame:
    """All films by rank (NULLs last, then movie_id) with display texts.

    The ordinal is a distributed numbering, not a single-task window."""
    numbered = number_rows(display_columns(films), [F.col("rank").asc_nulls_last(), F.col("movie_id").asc()])
    return numbered.select(
        F.col("ordinal").cast("int").alias("ordinal"), "movie_id", "rank_text", "title", "foreign_title", "year_text", "genres_text", "score",
        "score_text", "votes_text", "director", "complete",
    )


def faceted_search(films: DataFrame, q: str | None = None, genre: str | None = None,
                   min_score: float | None = None, decade: str | None = None) -> DataFrame:
    """Films passing every given filter: text in either title or any genre, one of
    the genres, a minimum score (NULL as 0) and a decade.

    Letter case and white space around the filters make no difference."""
    q, genre, decade = [(text or "").strip() for text in (q, genre, decade)]
    cond = F.lit(True)
    if q:
        needle = F.lit(q.lower())
        in_titles = F.lower(F.coalesce("title_cn", F.lit(""))).contains(needle) | F.lower(
            F.coalesce("title_foreign", F.lit(""))
        ).contains(needle)
        in_genres = F.exists(F.coalesce("genres", F.array()), lambda g: F.lower(g).contains(needle))
        cond = cond & (in_titles | in_genres)
    if genre:
        cond = cond & F.exists(F.coalesce("genres", F.array()), lambda g: F.lower(g) == genre.lower())
    if min_score is not None:
        cond = cond & (F.coalesce("score", F.lit(0.0)) >= min_score)
    if decade:
        labelled = F.when(F.col("year").isNotNull() & (F.col("year") != 0), decade_label("year"))
        cond = cond & F.coalesce(labelled == decade, F.lit(False))
    return films.where(cond).select("movie_id", "title_cn", "score", "year")


DISPLAY_CELLS = ["rank_text", "title", "foreign_title", "year_text", "genres_text", "score_text", "votes_text", "director"]


def table_search(listing: DataFrame, q: str = "", min_score: float = 0.0) -> DataFrame:
    """Catalogue rows whose displayed cells contain ``q`` (any case) and whose
    score (NULL as 0) reaches ``min_score``."""
    cells = F.lower(F.concat_ws(" ", *[F.col(c) for c in DISPLAY_CELLS]))
    cond = (F.coalesce("score", F.lit(0.0)) >= min_score)
    if q:
        cond = cond & cells.contains(q.lower())
    return listing.where(cond).select("movie_id", "title", "score_text")


def film_pages(films: DataFrame, comments: DataFrame, posters: DataFrame, keywords: DataFrame, similar: DataFrame) -> DataFrame:
    """One document per film: its facts, poster, number of comments by stars, keywords and similar films.

    Every side is reduced to one row per film before it is joined; lists are in order of
    ``position``, and empty where a film has none."""
    stars = F.array(*[F.count_if(F.coalesce(F.col("rating_stars") == n, F.lit(False))) for n in range(6)])
    counts = comments.where("movie_id is not null").groupBy("movie_id").agg(F.count(F.lit(1)).alias("comments"), stars.alias("stars"))

    def listed(table: DataFrame, column: str, name: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct("position", column)))
        return table.groupBy("movie_id").agg(F.transform(ordered, lambda x: x[column]).alias(name))

    pages = films.join(posters.withColumnRenamed("path", "poster"), "movie_id", "left").join(counts, "movie_id", "left") \
        .join(listed(keywords, "term", "keywords"), "movie_id", "left").join(listed(similar, "similar_id", "similar"), "movie_id", "left")
    nothing = F.array().cast("array<string>")
    return pages.select(
        "movie_id", F.col("title_cn").alias("title"), "rank", "score", "votes", "year", "genres", "summary", "poster",
        F.coalesce("comments", F.lit(0).cast("bigint")).alias("comments"), F.coalesce("stars", F.array_repeat(F.lit(0).cast("bigint"), 6)).alias("stars"),
        F.coalesce("keywords", nothing).alias("keywords"), F.coalesce("similar", nothing).alias("similar"),
    )
