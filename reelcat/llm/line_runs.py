"""Delete runs of lines that stand earlier in the corpus, found by winnowing.

A run is a number of consecutive lines, or fewer that hold many words.  Lines are
hashed, and of every run the line with the smallest hash is its fingerprint.  Equal runs
select the same line, so a run that stands twice is certain to share a fingerprint.  Only
fingerprints are looked up, about half of all lines, each with the few lines around it.
Where one stands in several places the match is extended both ways, to every run that
the fingerprint was selected for, and a run that also starts earlier in the corpus is deleted.

Everything is column expressions, joins and grouped minima: a line that stands in
a third of all documents is combined inside each task before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.texts import write_step

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"


def count_words(line: Column) -> Column:
    """Words divided by blanks; in scripts written without them, whose characters take three bytes, every character counts."""
    unspaced = F.octet_length(line) > 2 * F.length(line)
    return F.when(unspaced, F.regexp_count(line, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+"))).otherwise(F.size(F.split(line, " ")))


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def row_key(frame: DataFrame) -> Column:
    """One number for a document row; rows that repeat both doc_id and text share it."""
    return F.xxhash64(frame.doc_id, frame.text)


def selected(run: int, words: int) -> Column:
    """The fingerprints of the array ``lines``, each with the lines around it that its runs can reach.

    A line is one if its hash is the smallest in a run of ``run`` lines, or of fewer
    lines that hold ``words`` words together.
    """

    def around(line: Column, i: Column) -> Column:
        smallest = F.lit(False)
        for width in range(1, run + 1):
            for before in range(width):
                others = [F.get("lines", i + step) for step in range(-before, width - before) if step]
                long = F.lit(width == run) | (sum((x.words for x in others), line.words) >= words)
                smallest |= F.coalesce(reduce(Column.__and__, [line["hash"] <= x["hash"] for x in others], long), F.lit(False))
        first = F.greatest(i - (run - 1), F.lit(0))
        reach = F.slice("lines", first + 1, i - first + run)
        return F.when(smallest, F.struct(line["hash"].alias("hash"), line["at"].alias("at"), (i - first).alias("place"), reach.alias("reach")))

    return F.filter(F.transform("lines", around), lambda x: x.isNotNull())


def extended(run: int, words: int) -> Column:
    """All runs in ``reach`` that hold the line at ``place`` and select it, since its hash is the smallest."""
    found = []
    for width in range(1, run + 1):
        starts = F.filter(F.sequence(F.col("place") - (width - 1), F.col("place")), lambda s: (s >= 0) & (s + width <= F.size("reach")))
        runs = F.transform(starts, lambda s: F.slice("reach", s + 1, width))
        long = lambda lines: F.lit(width == run) | (F.aggregate(lines, F.lit(0), lambda total, x: total + x.words) >= words)
        found.append(F.filter(runs, lambda lines: long(lines) & F.forall(lines, lambda x: x["hash"] >= F.col("hash"))))
    return F.concat(*found)


def later_runs(documents: DataFrame, run: int, words: int) -> DataFrame:
    """(row, deleted): the line numbers from 0 that lie in a run which begins earlier elsewhere.

    Earlier means in a document with a smaller doc_id, or before it in the same
    one.  Lines of white space alone are neither compared nor deleted.
    """
    full = F.filter(
        F.transform(lines(documents.text), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
        lambda x: x.line.rlike(r"\S"),
    )
    hashed = documents.select(
        "doc_id", row_key(documents).alias("row"),
        F.transform(full, lambda x: F.struct(F.xxhash64(x.line).alias("hash"), x["at"].alias("at"), count_words(x.line).alias("words"))).alias("lines"),
    )
    fingerprints = write_step(hashed.select("doc_id", "row", F.explode(selected(run, words)).alias("line")).select("doc_id", "row", "line.*"), "line_fingerprints")
    place = F.struct("row", "at")
    shared = fingerprints.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high").select("hash")
    runs = (
        fingerprints.join(shared, "hash")
        .select("doc_id", "row", F.explode(extended(run, words)).alias("lines"))
        .select(
            F.xxhash64(F.transform("lines", lambda x: x["hash"])).alias("name"),
            F.struct("doc_id", "row", F.element_at("lines", 1)["at"].alias("start")).alias("place"),
            F.transform("lines", lambda x: x["at"]).alias("ats"),
        )
    )
    runs = write_step(runs, "matched_runs")
    first = runs.groupBy("name").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    return (
        runs.join(first, "name")
        .where("place > first")
        .groupBy("place.row")
        .agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("deleted"))
    )


def drop_repeated_runs(documents: DataFrame, run: int = 3, count: str | None = None, words: int = 50) -> DataFrame:
    """The documents with every run of lines deleted that stands earlier in the corpus.

    A run has ``run`` lines or more, or fewer that hold ``words`` words or more.
    All rows and columns stay, with the remaining lines as ``text``; ``count`` names
    an added column with the number of lines deleted.  A null text stays null, and
    a text of repeated runs alone becomes empty.  Rows that repeat both doc_id and
    text count as one document.
    """
    deleted = later_runs(documents.select("doc_id", "text"), run, words).select(F.col("row").alias("_row"), F.col("deleted").alias("_deleted"))
    joined = documents.withColumn("_row", row_key(documents)).join(deleted, "_row", "left")
    joined = joined.withColumn("_lines", F.when(F.col("_deleted").isNotNull(), lines(F.col("text"))))
    kept = F.array_except(F.transform("_lines", lambda _, i: i), "_deleted")
    text = F.coalesce(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"), "text")
    columns = [text.alias("text") if c == "text" else F.col(c) for c in documents.columns]
    if count:
        columns.append(F.coalesce(F.size("_deleted"), F.lit(0)).alias(count))
    return joined.select(*columns)
