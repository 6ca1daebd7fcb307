"""Comment-level operators: ratings, the first comments per film, titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.text import strip_ws

# Rating words by star count, 5 down to 1: highly recommended, recommended,
# okay, poor, very poor; 0 stars is "not rated".
RATING_WORDS = {5: "力荐", 4: "推荐", 3: "还行", 2: "较差", 1: "很差", 0: "未评分"}


def stars_from_text(text):
    """Stars of a rating text: a digit 0-5 or one of the six rating words
    (the "not rated" word is 0); anything else is NULL."""
    t = strip_ws(text)
    stars = F.when(t.rlike("^[0-5]$"), t.cast("int"))
    for n, word in RATING_WORDS.items():
        stars = stars.when(t == word, F.lit(n))
    return stars


def star_label(stars):
    """The rating word of a star count (0 is the not-rated word)."""
    label = F.when(stars == 5, RATING_WORDS[5])
    for n in (4, 3, 2, 1, 0):
        label = label.when(stars == n, RATING_WORDS[n])
    return label


def star_ratings(comments: DataFrame) -> DataFrame:
    """Star count and word label read from each stored rating text."""
    stars = F.coalesce(stars_from_text(F.col("rating_text")), F.lit(0))
    return comments.select("id", stars.alias("stars")).select("id", "stars", star_label(F.col("stars")).alias("label"))


def first_comments(comments: DataFrame, k: int = 12) -> DataFrame:
    """The first ``k`` comments of each film by id.

    The ``row_number() <= k`` filter lets Spark insert a per-group limit
    before the shuffle, so a film holding a large share of all comments
    sends at most ``k`` rows per task to the final sort."""
    w = Window.partitionBy("movie_id").orderBy("id")
    ranked = comments.select("movie_id", "id", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("movie_id", F.col("rank").cast("int").alias("rank"), "id")


def comments_with_titles(comments: DataFrame, films: DataFrame) -> DataFrame:
    """Each comment with its film's title, else its movie_id.

    Films are keyed by movie_id, so the join never multiplies comments;
    adaptive execution broadcasts the film side or splits a hot film."""
    titles = films.select("movie_id", F.col("title_cn").alias("_title"))
    return comments.join(titles, "movie_id", "left").select(
        "id", "movie_id", F.coalesce("_title", "movie_id").alias("title")
    )
