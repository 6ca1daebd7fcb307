"""Threshold sketches of documents: what they keep, and how near their estimates come."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelcat.llm import scaled_sketch


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_containment_between_unequal_texts(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5_000)]
    book = " ".join(rng.choice(words) for _ in range(40_000))
    part = " ".join(book.split()[1_000:1_800])
    half = " ".join(book.split()[5_000:5_400] + [rng.choice(words) for _ in range(400)])
    rows = [("part", part, book), ("half", half, book), ("other", " ".join(rng.choice(words) for _ in range(900)), book)]
    frame = spark.createDataFrame(rows, "name string, a string, b string")
    near = scaled_sketch.sketches(frame, ["a", "b"]).select("name", scaled_sketch.containment("a", "b").alias("c"), scaled_sketch.likeness("a", "b").alias("l"))
    found = {row.name: (row.c, row.l) for row in near.collect()}
    for name, a, b in rows:
        a, b = shingles(a), shingles(b)
        assert abs(found[name][0] - len(a & b) / len(a)) < 0.12
        assert abs(found[name][1] - len(a & b) / len(a | b)) < 0.02


def test_odd_texts_have_defined_sketches(spark):
    texts = [None, "", " \n ", "one", "One ", "two words", "漢字かな交じり文の長い段落です", "a b c d e", "x " * 50_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in scaled_sketch.sketches(frame.union(frame)).collect()}
    assert found[0] == found[1] == found[2] == []
    assert found[3] == found[4] and len(found[3]) == len(found[5]) == len(found[7]) == len(found[8]) == 1
    same = frame.limit(1).select(F.lit(None).cast("string").alias("text"))
    assert scaled_sketch.sketches(same).select(scaled_sketch.likeness("text", "text")).first()[0] == 1
    assert scaled_sketch.sketches(frame.limit(0)).collect() == []


def test_sketches_of_a_group_merge_into_that_of_the_whole(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(rng.choice([1, 3, 80, 700]))) for _ in range(40)]
    sketched = scaled_sketch.sketches(spark.createDataFrame([(t,) for t in texts], "text string"))
    together = sketched.agg(scaled_sketch.merged("text")).first()[0]
    below = {h for t in texts for h in scaled_sketch.shingle_hashes(t).tolist() if h < scaled_sketch.THRESHOLD}
    assert together == sorted(below)
