"""Leaderboards, the composite score and score-by-popularity quadrants.

Table-wide statistics (min, max, mean, median) are one-row aggregates used
as scalar subqueries, so no window ever sees the whole table in one task.
Each board is a top-k: Spark keeps the k best rows per task and merges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.credits import lead_director

BOARD_COLUMNS = ["position", "movie_id", "title_cn", "score", "votes", "composite_score"]
SCORE_WEIGHT, VOTES_WEIGHT = 0.65, 0.35

# Quadrant labels: acclaimed (high score, many votes), niche (high score only),
# controversial (many votes only), marginal (neither).
ACCLAIMED, NICHE, CONTROVERSIAL, MARGINAL = "大众神作", "小众高分", "热门争议", "边缘样本"

# The mean is rounded so a score equal to it does not flip with summation order.
MEAN_DIGITS = 9


def valid_metrics(films: DataFrame) -> DataFrame:
    """Films with non-NULL votes >= 0 and score in [0, 10]; NULL title as ''."""
    return films.where(
        F.col("votes").isNotNull() & (F.col("votes") >= 0) & F.col("score").isNotNull() & F.col("score").between(0, 10)
    ).select("movie_id", F.coalesce("title_cn", F.lit("")).alias("title_cn"), "score", "votes")


def metric_stats(valid: DataFrame) -> Column:
    """The table-wide extremes and mean of the boards as one struct-valued
    scalar subquery: one aggregate pass, which Spark computes once however
    many expressions of a plan refer to it."""
    log_votes = F.log1p(F.col("votes").cast("double"))
    return valid.select(F.struct(
        F.min("score").alias("score_lo"), F.max("score").alias("score_hi"),
        F.min(log_votes).alias("log_votes_lo"), F.max(log_votes).alias("log_votes_hi"),
        F.round(F.avg("score"), MEAN_DIGITS).alias("mean_score"),
        F.max("votes").alias("max_votes"),
    )).scalar()


MEDIAN_BITS = 21


def median_votes(valid: DataFrame) -> Column:
    """The exact median of ``votes`` (the mean of the two middle values) as a
    scalar subquery.

    Votes are counted by their highest 21 bits, then inside the bucket that
    holds the middle by the next 21, then by the rest.  No step ever holds more
    than two million counts, however many films there are."""
    chosen = valid.agg(F.count(F.lit(1)).alias("n")).select(
        F.posexplode(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))).alias("middle", "left"),
        F.lit(0).cast("bigint").alias("prefix"),
    )
    for shift in (2 * MEDIAN_BITS, MEDIAN_BITS, 0):
        prefixes = valid.select(
            F.shiftright("votes", shift).alias("bucket"), F.shiftright(F.shiftright("votes", shift), MEDIAN_BITS).alias("prefix")
        )
        counts = prefixes.join(F.broadcast(chosen), "prefix").groupBy("middle", "left", "bucket").agg(F.count(F.lit(1)).alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("middle").orderBy("bucket"))
        chosen = counts.withColumn("up_to", up_to).where(
            (F.col("left") < F.col("up_to")) & (F.col("left") >= F.col("up_to") - F.col("n"))
        ).select("middle", (F.col("left") - F.col("up_to") + F.col("n")).alias("left"), F.col("bucket").alias("prefix"))
    return chosen.select(F.avg(F.col("prefix").cast("double"))).scalar()


def _minmax_norm(value: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(1.0)).otherwise((value - lo) / (hi - lo))


def composite_score(valid: DataFrame) -> DataFrame:
    """0.65 * minmax(score) + 0.35 * minmax(ln(1 + votes)); a constant column
    normalises to 1.0."""
    stats = metric_stats(valid)
    log_votes = F.log1p(F.col("votes").cast("double"))
    score = _minmax_norm(F.col("score"), stats["score_lo"], stats["score_hi"])
    votes = _minmax_norm(log_votes, stats["log_votes_lo"], stats["log_votes_hi"])
    return valid.withColumn("composite_score", SCORE_WEIGHT * score + VOTES_WEIGHT * votes)


def quadrant_thresholds(valid: DataFrame) -> tuple[Column, Column, Column]:
    """Scalar mean score (rounded), median votes and max votes."""
    stats = metric_stats(valid)
    return stats["mean_score"], median_votes(valid), stats["max_votes"]


def quadrants(valid: DataFrame) -> DataFrame:
    """Quadrant label and point weight of each plausible film."""
    mean, median, top = quadrant_thresholds(valid)
    high = F.col("score") >= mean
    popular = F.col("votes") >= median
    label = (
        F.when(high & popular, ACCLAIMED).when(high, NICHE).when(popular, CONTROVERSIAL).otherwise(MARGINAL)
    )
    weight = 12 + 42 * F.sqrt(F.col("votes") / F.greatest(top, F.lit(1)).cast("double"))
    return valid.select("movie_id", label.alias("quadrant"), weight.alias("weight"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``name`` column."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _board(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return top_k(df, order + [F.col("movie_id").asc()], k).select(*BOARD_COLUMNS)


def board_high_score(composite: DataFrame, k: int = 10) -> DataFrame:
    """Top films by score, then votes."""
    return _board(composite, [F.col("score").desc(), F.col("votes").desc()], k)


def board_popular(composite: DataFrame, k: int = 10) -> DataFrame:
    """Top films by votes."""
    return _board(composite, [F.col("votes").desc()], k)


def board_composite(composite: DataFrame, k: int = 10) -> DataFrame:
    """Top films by composite score."""
    return _board(composite, [F.col("composite_score").desc()], k)


def board_niche(composite: DataFrame, valid: DataFrame, k: int = 10) -> DataFrame:
    """Well-scored films with below-median votes: score desc, votes asc."""
    mean, median, _ = quadrant_thresholds(valid)
    rows = composite.where((F.col("score") >= mean) & (F.col("votes") < median))
    return _board(rows, [F.col("score").desc(), F.col("votes").asc()], k)


def board_controversial(composite: DataFrame, valid: DataFrame, k: int = 10) -> DataFrame:
    """Much-voted films with below-mean score: votes desc, score asc."""
    mean, median, _ = quadrant_thresholds(valid)
    rows = composite.where((F.col("score") < mean) & (F.col("votes") >= median))
    return _board(rows, [F.col("votes").desc(), F.col("score").asc()], k)


def dashboard_boards(films: DataFrame, k: int = 10) -> DataFrame:
    """The five boards as one table tagged by ``board``."""
    valid = valid_metrics(films)
    comp = composite_score(valid)
    boards = [
        ("high", board_high_score(comp, k)),
        ("heat", board_popular(comp, k)),
        ("composite", board_composite(comp, k)),
        ("niche", board_niche(comp, valid, k)),
        ("controversial", board_controversial(comp, valid, k)),
    ]
    out = None
    for name, board in boards:
        tagged = board.select(F.lit(name).alias("board"), *BOARD_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def top_rated(films: DataFrame, k: int = 10) -> DataFrame:
    """The best-scored films of the whole table, invalid scores included."""
    order = [F.col("score").desc_nulls_last(), F.col("votes").desc_nulls_last(), F.col("movie_id").asc()]
    return top_k(films, order, k).select("position", "movie_id", "title_cn", "score", "votes")


def lead_directors(films: DataFrame) -> DataFrame:
    """The director key of every film, read from its credit line."""
    return films.select("movie_id", lead_director("people_info").alias("director"))


def director_distribution(films: DataFrame, k: int = 10) -> DataFrame:
    """The director keys with the most films, with 1-based positions."""
    counts = lead_directors(films).groupBy("director").agg(F.count(F.lit(1)).alias("films"))
    return top_k(counts, [F.col("films").desc(), F.col("director").asc()], k).select("position", "director", "films")
