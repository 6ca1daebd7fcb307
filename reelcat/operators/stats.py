"""Distributions, histograms, density, trends and correlation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions.ordering import number_rows
from reelcat.operators.clean import decade_label, explode_genres, in_heatmap_range
from reelcat.operators.rankings import top_k

HISTOGRAM_BINS = 15
DENSITY_POINTS = 200


def headline_kpis(films: DataFrame, comments: DataFrame) -> DataFrame:
    """Film and comment counts, mean score and mean votes (all non-NULL values)."""
    film_side = films.agg(
        F.count(F.lit(1)).alias("films"), F.avg("score").alias("mean_score"), F.avg("votes").alias("mean_votes")
    )
    n_comments = comments.select(F.count(F.lit(1))).scalar()
    return film_side.select("films", n_comments.alias("comments"), "mean_score", "mean_votes")


def genre_counts(films: DataFrame) -> DataFrame:
    """Rows per genre over every film's genre list (repeats count)."""
    return explode_genres(films).groupBy("genre").agg(F.count(F.lit(1)).alias("films"))


def genre_distribution(films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent genres; a genre repeated in a film counts twice."""
    order = [F.col("films").desc(), F.col("genre").asc()]
    return top_k(genre_counts(films), order, k).select("position", "genre", "films")


def genre_share(films: DataFrame, k: int = 8) -> DataFrame:
    """The top ``k`` genres, each as a share of those ``k``."""
    top = genre_distribution(films, k)
    total = top.select(F.sum("films")).scalar()
    return top.select("position", "genre", "films", (F.col("films") / total).alias("share"))


def score_histogram(films: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from the smallest to the largest score; the last bin is
    closed and equal bounds widen by 0.5 each way.  No scores, no rows."""
    scores = films.where(F.col("score").isNotNull()).select("score")
    bounds = scores.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    edges = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = edges["lo"], edges["hi"]
    width = (hi - lo) / bins
    # The quotient gives the bin up to rounding; one step against the bin's
    # own edges (lo + (b-1)w and lo + bw) makes a score on an edge land in the
    # bin whose lower edge it equals, as the edges are defined.
    guess = F.least(F.greatest(F.floor((F.col("score") - lo) / width) + 1, F.lit(1)), F.lit(bins))
    b = (
        F.when((guess > 1) & (F.col("score") < lo + (guess - 1) * width), guess - 1)
        .when((guess < bins) & (F.col("score") >= lo + guess * width), guess + 1)
        .otherwise(guess)
        .cast("int")
    )
    counts = scores.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("films"))
    # At most `bins` rows remain: gather them into one map and lay out every
    # bin from it, zeros included (no scores, no rows).
    found = counts.agg(F.map_from_entries(F.collect_list(F.struct("bin", "films"))).alias("m"))
    return (
        found.where(F.size("m") > 0)
        .select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "m")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("lower"),
            (lo + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("m")[F.col("bin")], F.lit(0)).cast("bigint").alias("films"),
        )
    )


def score_density(films: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of scores on ``points`` evenly spaced points,
    scaled to histogram counts.  Bandwidth is Scott's rule, s * n^(-1/5).

    Scores are first counted per distinct value, so the per-point sums run
    over distinct scores, and each task adds its partial sums per point
    before the shuffle."""
    scores = films.where(F.col("score").isNotNull()).select("score")
    stats = scores.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("score").alias("s"),
        F.min("score").alias("lo"), F.max("score").alias("hi"),
    )
    summary = stats.select(F.struct("n", "s", "lo", "hi")).scalar()
    n, s, lo, hi = (summary[c] for c in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    distinct = scores.groupBy("score").agg(F.count(F.lit(1)).alias("c"))
    step = (hi - lo) / F.lit(points - 1)
    per_point = distinct.select("c", "score", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    g = lo + F.col("k") * step
    kernel = F.col("c") * F.exp(-F.pow(g - F.col("score"), 2) / (2 * h * h))
    sums = per_point.groupBy("k").agg(F.sum(kernel).alias("ksum"))
    density = F.col("ksum") / (n * h * F.lit(math.sqrt(2 * math.pi)))
    return (
        sums.where((n >= 2) & (s > 0))
        .select(F.col("k").cast("int").alias("k"), g.alias("point"), (density * n * (hi - lo) / bins).alias("value"))
    )


def daily_comment_trend(comments: DataFrame) -> DataFrame:
    """Comments per calendar day; days without comments are absent."""
    return (
        comments.where(F.col("comment_time").isNotNull())
        .groupBy(F.to_date("comment_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("comments"))
        .orderBy("day")
    )


def genre_decade_matrix(films: DataFrame) -> DataFrame:
    """Film counts for every (genre, decade) of the kept rows, zero-filled.

    Kept rows have 1880 <= year <= 2100, so there are at most 23 decades; that
    bound makes the decade list a small array expanded per genre."""
    kept = films.where(in_heatmap_range("year") & F.col("movie_id").isNotNull()).select(
        F.explode("genres").alias("genre"), decade_label("year").alias("decade")
    )
    counts = kept.groupBy("genre", "decade").agg(F.count(F.lit(1)).alias("films"))
    decades = counts.select(F.sort_array(F.collect_set("decade"))).scalar()
    grid = counts.select("genre").distinct().select("genre", F.explode(decades).alias("decade"))
    return grid.join(counts, ["genre", "decade"], "left").select(
        "genre", "decade", F.coalesce("films", F.lit(0)).cast("bigint").alias("films")
    )


def score_vote_correlation(valid: DataFrame) -> DataFrame:
    """Pearson r of score and votes; NULL with fewer than two rows or a
    constant column (where ``corr`` would divide by zero)."""
    agg = valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("score", F.col("votes").cast("double")).alias("cov"),
        F.stddev_samp("score").alias("ss"),
        F.stddev_samp(F.col("votes").cast("double")).alias("sv"),
        (F.min("score") < F.max("score")).alias("vs"),
        (F.min("votes") < F.max("votes")).alias("vv"),
    )
    usable = (F.col("n") >= 2) & F.col("vs") & F.col("vv")
    r = F.when(usable, F.try_divide(F.col("cov"), F.col("ss") * F.col("sv")))
    return agg.select(F.col("n").cast("bigint").alias("n"), r.alias("r"))


def facet_values(films: DataFrame) -> DataFrame:
    """Distinct genres and in-range decades, numbered in code point order."""
    from reelcat.operators.clean import decade_bucket

    genres = explode_genres(films).select(F.lit("genre").alias("facet"), F.col("genre").alias("value")).distinct()
    decades = (
        decade_bucket(films).where("in_range").select(F.lit("decade").alias("facet"), F.col("decade").alias("value"))
        .distinct()
    )
    numbered = [number_rows(values, [F.col("value").asc()]) for values in (genres, decades)]
    return numbered[0].unionByName(numbered[1]).select("facet", F.col("ordinal").cast("int").alias("ordinal"), "value")
