"""Field coverage profile, its verdict, and stored rows that break the store's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.functions.numbers import parse_comment_time
from reelcat.functions.text import is_blank
from reelcat.operators.clean import COMMENT_KEY, dedup_comments, in_heatmap_range

COVERAGE_FIELDS = ["movie_id", "rank", "title_cn", "score", "votes", "detail_url", "year", "genres", "poster_path"]
DETAIL_FIELDS = ["year", "genres", "poster_path"]
OK_AT, WARN_AT = 0.9, 0.65
OVERALL_LOW_BELOW = 0.65
DETAIL_LOW_BELOW, DETAIL_PARTIAL_BELOW = 0.6, 0.85


def _filled(df: DataFrame, name: str):
    types = {f.name: f.dataType for f in df.schema.fields}
    if name not in types:
        return F.lit(False)
    if isinstance(types[name], T.StringType):
        return ~is_blank(name)
    return F.col(name).isNotNull()


def field_coverage(films: DataFrame, fields: list[str] = COVERAGE_FIELDS) -> DataFrame:
    """Filled and missing rate of each field with an ok/warn/bad status.

    One aggregate pass counts every field; an absent column or an empty
    table scores 0.  Always one row per field."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(_filled(films, f)).alias(f) for f in fields]
    counts = films.agg(*aggs)
    rates = counts.select(*[
        F.coalesce(F.try_divide(F.col(f).cast("double"), F.col("_n").cast("double")), F.lit(0.0)).alias(f)
        for f in fields
    ])
    long = rates.unpivot([], fields, "field", "filled")
    status = F.when(F.col("filled") >= OK_AT, "ok").when(F.col("filled") >= WARN_AT, "warn").otherwise("bad")
    return long.select("field", "filled", (1 - F.col("filled")).alias("missing"), status.alias("status"))


def coverage_verdict(coverage: DataFrame) -> DataFrame:
    """Mean filled rate of all fields and of the detail fields, with verdicts."""
    is_detail = F.col("field").isin(DETAIL_FIELDS)
    agg = coverage.agg(
        F.avg("filled").alias("overall"),
        F.avg(F.when(is_detail, F.col("filled"))).alias("detail"),
    )
    level = (
        F.when(F.col("detail") < DETAIL_LOW_BELOW, "low")
        .when(F.col("detail") < DETAIL_PARTIAL_BELOW, "partial")
        .otherwise("full")
    )
    return agg.select(
        "overall", (F.col("overall") < OVERALL_LOW_BELOW).alias("overall_low"), "detail", level.alias("detail_level")
    )


def _with_broken_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """The rows that break any of the rules, with the names of those in ``broken``."""
    names = F.array_compact(F.array(*[F.when(breaks, F.lit(name)) for name, breaks in rules.items()]))
    return df.withColumn("broken", names).where(F.size("broken") > 0)


def broken_films(film_records: DataFrame) -> DataFrame:
    """Stored film rows, each once, without an id or with an impossible score, votes or year."""
    return _with_broken_rules(film_records, {
        "no_id": F.col("movie_id") == "",
        "score": F.isnan("score") | ~F.col("score").between(0, 10),
        "votes": F.col("votes") < 0,
        "year": ~in_heatmap_range("year"),
    }).dropDuplicates(["seq"])


def broken_comments(film_comments: DataFrame, film_records: DataFrame) -> DataFrame:
    """Stored comments of unknown films, repeated ones, and those whose time can't be read."""
    films = film_records.where(F.col("movie_id") != "").select(F.col("movie_id").alias("_film")).distinct()
    first = dedup_comments(film_comments.select("id", *COMMENT_KEY)).select(F.col("id").alias("_first"))
    joined = film_comments.join(first, F.col("id") == F.col("_first"), "left").join(
        films, F.col("movie_id") == F.col("_film"), "left"
    )
    return _with_broken_rules(joined, {
        "orphan": F.col("_film").isNull(),
        "repeat": F.col("_first").isNull(),
        "time": ~is_blank("comment_time") & parse_comment_time("comment_time").isNull(),
    }).drop("_first", "_film")


def broken_rules(films: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per rule that a row of ``broken_films`` or ``broken_comments`` breaks."""
    def rows(df: DataFrame, source: str, row_id: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(row_id).alias("row_id"), F.explode("broken").alias("rule"), "movie_id")

    return rows(films, "film", "seq").union(rows(comments, "comment", "id"))
