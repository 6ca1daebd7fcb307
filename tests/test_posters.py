"""Which cached posters films show and which are still to fetch.  All file names are made up for the tests."""

from __future__ import annotations

import random

from reelcat.operators import assets


def test_titles_find_the_first_name_that_contains_them(spark, monkeypatch):
    monkeypatch.setattr(assets, "TITLES", 10)
    monkeypatch.setattr(assets, "FILES", 40)
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("ab漢𠀀 ") for _ in range(n))
    titles = sorted({text(rng.randint(1, 5)) for _ in range(60)})
    names = [text(rng.randint(1, 30)) + ".jpg" for _ in range(150)]
    files = spark.createDataFrame([(f"posters/{n}", n) for n in names], "path string, name string")
    found = assets.first_with_title(files, spark.createDataFrame([(t,) for t in titles], "title_cn string")).collect()
    expected = {t: min((f"posters/{n}" for n in names if t in n), default=None) for t in titles}
    assert dict(map(tuple, found)) == {t: p for t, p in expected.items() if p}


def test_no_titles_or_no_files_match_nothing(spark):
    files = spark.createDataFrame([("posters/a.jpg", "a.jpg")], "path string, name string")
    titles = spark.createDataFrame([("a",)], "title_cn string")
    assert assets.first_with_title(files, titles.limit(0)).collect() == []
    assert assets.first_with_title(files.limit(0), titles).collect() == []


def test_pending_posters_resume_partial_downloads(spark):
    films = spark.createDataFrame(
        [("1", 1, "A b/c", "http://img.example/x.png"), ("2", 2, "Done", "http://img.example/y.JPG"), ("3", 0, "Empty", "http://img.example/z.gif?"),
         ("4", None, None, "http://img.example/w.webp"), ("5", 5, "No url", " "), ("6", 6, "Null", None)],
        "movie_id string, rank int, title_cn string, poster_url string",
    )
    listing = spark.createDataFrame(
        [("posters/001_A_b_c.png.part", 70), ("posters/002_Done.jpg", 5), ("posters/Empty.jpg", 0), ("posters/Empty.jpg.part", 0)],
        "path string, length bigint",
    )
    found = {(r.movie_id, r.target, r.offset) for r in assets.pending_posters(films, listing).collect()}
    assert found == {("1", "posters/001_A_b_c.png", 70), ("3", "posters/Empty.jpg", 0), ("4", "posters/.webp", 0)}
