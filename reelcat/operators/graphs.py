"""Connected groups of a graph that is too large for one machine, and distances in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.session import work_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots themselves.

    ``root`` is the smallest node that links reach.  Each pass first ties the
    larger neighbours of every node to its smallest one, then the smaller ones;
    paths shorten to stars in a number of passes that grows with the logarithm of
    their length.  Passes are checkpointed, so a lost executor costs one pass.
    """
    work_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(nearest, both.a == nearest.node).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        tied = larger.join(nearest, larger.a == nearest.node)
        links = (
            tied.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(tied.select("a", F.col("low").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def steps_from(starts: DataFrame, members: DataFrame) -> DataFrame:
    """(node, start, steps): the fewest links from its start to every node that can be reached.

    ``members`` (node, circle) links all nodes of a circle with one another without
    spelling out the pairs.  ``starts`` (node) has one node of each connected group.  Each
    round goes one step further; what it finds can only be linked to the round before and
    to that before it, so nothing else is compared.
    """
    work_root(starts.sparkSession)
    now = starts.select("node", F.col("node").alias("start"), F.lit(0).alias("steps")).checkpoint()
    before, found = now.limit(0), now
    while not now.isEmpty():
        circles = members.join(now, "node").groupBy("circle").agg(F.min("start").alias("start"))
        near = members.join(circles, "circle").groupBy("node").agg(F.min("start").alias("start"))
        new = near.join(now.union(before).select("node"), "node", "left_anti")
        before, now = now, new.select("node", "start", (F.lit(now.first().steps) + 1).alias("steps")).checkpoint()
        found = found.union(now)
    return found
