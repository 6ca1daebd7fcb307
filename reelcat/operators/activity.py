"""When people comment: surges on single films, and whether users come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS_BACK = 28
LOW_STARS = (1, 2)


def comment_surges(comments: DataFrame, days: int = WEEKS_BACK, least: int = 3) -> DataFrame:
    """Comments per film and day, against the ``days`` calendar days before.

    ``usual`` and ``spread`` are the mean and the standard deviation of the daily numbers,
    where days without comments count as 0.  A day is a surge if it has ``least`` comments and
    more than three spreads above the usual.  That is compared in whole numbers, so rounding
    never makes one of a day that is exactly on the limit.  Days are counted before the
    window, so a film's rows in it are at most the days it has existed."""
    daily = comments.where("movie_id is not null and comment_time is not null").groupBy("movie_id", F.to_date("comment_time").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("rating_stars").isin(*LOW_STARS)).alias("low")
    )
    past = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    n = F.col("comments").cast("decimal(18,0)")
    sums = daily.withColumn("total", F.coalesce(F.sum(n).over(past), F.lit(0)).cast("decimal(18,0)")) \
        .withColumn("squares", F.coalesce(F.sum((n * n).cast("decimal(25,0)")).over(past), F.lit(0)).cast("decimal(27,0)"))
    # Both sides times ``days``: above = comments - usual, varied = the square of the spread.
    above, varied = n * days - F.col("total"), F.col("squares") * days - F.col("total") * F.col("total")
    surge = (F.col("comments") >= least) & (above > 0) & (above * above > varied * 9)
    return sums.select(
        "movie_id", "day", "comments", "low", (F.col("total").cast("double") / days).alias("usual"),
        (F.sqrt(varied.cast("double")) / days).alias("spread"), surge.alias("surge"),
    )


def reviewer_cohorts(comments: DataFrame) -> DataFrame:
    """Users by the month of their first comment, and how many of them commented in each month since.

    A user is reduced to the months they were active in, however many comments they wrote."""
    month = F.trunc(F.to_date("comment_time"), "month")
    active = comments.where("user_name is not null and comment_time is not null").groupBy("user_name").agg(F.collect_set(month).alias("active"))
    months = active.select(F.array_min("active").alias("cohort"), F.explode("active").alias("month"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = months.groupBy("cohort", since.alias("months")).agg(F.count(F.lit(1)).alias("active"))
    # Everyone is active in the month of their first comment.
    users = counts.where("months = 0").select("cohort", F.col("active").alias("users"))
    return counts.join(users, "cohort").select("cohort", "months", "active", "users", (F.col("active") / F.col("users")).alias("share"))
