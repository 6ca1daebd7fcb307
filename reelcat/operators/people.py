"""Filmographies of the people that films name, and who worked with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.operators.clean import in_heatmap_range
from reelcat.operators.graphs import smallest_reachable, steps_from
from reelcat.session import new_table_path
from reelcat.sources.tables import write_snapshot

ROLES = {"directed": "directors", "written": "writers", "acted": "actors"}


def _names() -> Column:
    """Everyone that a film names, once each."""
    nobody = F.array().cast("array<string>")
    return F.array_distinct(F.concat(*[F.coalesce(F.col(c), nobody) for c in ROLES.values()]))


def person_profiles(films: DataFrame) -> DataFrame:
    """Films per role, active years and mean score of every director, writer and actor.

    Each film yields one row per distinct name, whatever the person's roles, so
    one map-side combined aggregate by name does the rest."""
    named = films.select("year", "score", *ROLES.values(), F.explode(_names()).alias("person"))
    year = F.when(in_heatmap_range("year"), F.col("year"))
    return named.groupBy("person").agg(
        F.count(F.lit(1)).alias("films"),
        *[F.count_if(F.array_contains(c, F.col("person"))).alias(role) for role, c in ROLES.items()],
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.avg(F.when(F.col("score").between(0, 10), F.col("score"))).alias("mean_score"),
    )


def collaboration_circles(films: DataFrame) -> DataFrame:
    """The circle of everyone that films name: all who can be reached through shared films.

    A circle's hub is its person with most films (ties: the smallest name), and ``steps``
    are the fewest links from there.  A film links all its people, so only one link from
    each to the first of them is needed to find the circles."""
    named = films.select("movie_id", _names().alias("names")).where(F.size("names") > 0)
    named = write_snapshot(named, new_table_path(films.sparkSession, "film_people"))
    people = named.select(F.col("movie_id").alias("circle"), F.explode("names").alias("node"))
    links = named.select(F.array_min("names").alias("a"), F.explode("names").alias("b"))
    counted = people.groupBy("node").agg(F.count(F.lit(1)).alias("films"))
    rooted = counted.join(smallest_reachable(links), "node", "left").select("node", "films", F.coalesce("root", "node").alias("root"))
    hub = F.min(F.struct((-F.col("films")).alias("films"), "node"))["node"]
    hubs = rooted.groupBy("root").agg(hub.alias("hub"), F.count(F.lit(1)).alias("people")).select("hub", "people").checkpoint()
    steps = steps_from(hubs.select(F.col("hub").alias("node")), people)
    return steps.join(hubs, F.col("start") == F.col("hub")).select(F.col("node").alias("person"), "hub", "people", "steps")
