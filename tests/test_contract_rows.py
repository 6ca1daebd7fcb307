"""Literal rows for results that are easy to get slightly wrong.

All pages and rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.operators import assets, clean, stats
from reelcat.plans import jobs, whole_jobs
from reelcat.sources.tables import read_table

HOST = "https://films.example"


def captured(spark, rows):
    """Captured pages from (page_id, kind, movie_id, url, html)."""
    day = dt.datetime(2024, 6, 1)
    full = [{"page_id": i, "url": url, "kind": kind, "movie_id": m, "status": 200, "fetched_at": day, "html": html} for i, kind, m, url, html in rows]
    return spark.createDataFrame(full, schemas.TABLES["captured_pages"])


def list_page(*ids):
    item = '<li><div class="pic"><em>{0}</em></div><div class="hd"><a href="' + HOST + '/subject/{0}/"><span class="title">片{0}</span></a></div><div class="bd"><p>x</p></div></li>'
    return '<ol class="grid_view">' + "".join(item.format(i) if i else "<li>advert</li>" for i in ids) + "</ol>"


def comment_page(*texts):
    return "".join(f'<div class="comment-item"><span class="comment-info"><a>u</a></span><span class="short">{t}</span></div>' for t in texts)


def test_ingest_keeps_every_comment_page_of_a_film(spark, tmp_path):
    first, second = (f"{HOST}/subject/1/comments?start={n}" for n in (0, 20))
    rows = [
        (10**13, "list", None, HOST + "/top250", list_page(1)), (10**13 + 1, "comments", "1", first, comment_page("old")),
        (10**13 + 2, "comments", "1", second, comment_page("b", "c")), (10**13 + 3, "comments", "1", first, comment_page("a")),
    ]
    captured(spark, rows).write.parquet(f"{tmp_path}/captured_pages.parquet")
    spark.createDataFrame([], schemas.TABLES["robots_rules"]).write.parquet(f"{tmp_path}/robots_rules.parquet")
    out = f"{tmp_path}/out"
    assert [r.movie_id for r in whole_jobs.ingest_captured_pages(spark, str(tmp_path), out=out).collect()] == ["1"]
    stored = read_table(spark, out, "film_comments").orderBy("id").collect()
    assert [(r.id, r.content) for r in stored] == [(1, "b"), (2, "c"), (3, "a")]
    assert spark.read.parquet(f"{out}/failed_pages").count() == 0
    assert [r.movie_id for r in jobs.limit_movies(spark, str(tmp_path), n=1).collect()] == ["1"]


def test_scan_refuses_a_column_of_another_type(spark, small_root, tmp_path):
    for name in ("film_records", "film_comments"):
        table = read_table(spark, small_root, name)
        if name == "film_comments":
            table = table.withColumn("rating_stars", table.rating_stars.cast("string"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="(?i)rating_stars|parquet"):
        jobs.scan_tables(spark, str(tmp_path)).collect()


def test_exported_times_keep_their_clock_reading_in_any_zone(spark, tmp_path):
    row = {"id": 1, "movie_id": "1", "user_name": "u", "comment_time": "2023-03-12 02:30:00", "content": "c", "rating_stars": 1}
    spark.createDataFrame([row], schemas.TABLES["film_comments"]).write.parquet(f"{tmp_path}/film_comments.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert jobs.export_json(spark, str(tmp_path)).first().comment_time == "2023-03-12T02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_out_of_range_scores_stay(spark):
    rows = [{"movie_id": str(i), "score": s, "seq": i, "imdb_rating": s} for i, s in enumerate([float("inf"), float("nan"), 11.0])]
    cleaned = {r.movie_id: r for r in clean.clean_movies(spark.createDataFrame(rows, schemas.TABLES["film_records"])).collect()}
    assert [cleaned[i].score for i in "012"] == [float("inf"), None, 11.0]
    assert str(cleaned["1"].imdb_rating) == "nan"


def test_posters_and_facets(spark):
    films = spark.createDataFrame(
        [("1", 3, "海", "posters/x.jpg", ["b", "a"], 1994), ("2", 7, "海", None, ["a"], 1700), ("3", None, "山", "", None, None), ("4", 9, "河", None, [], 2001)],
        "movie_id string, rank int, title_cn string, poster_path string, genres array<string>, year int",
    )
    names = ["posters/x.jpg", "posters/007_别的.jpg", "posters/b山水.jpg", "posters/a山.jpg", "posters/河.jpg.part"]
    listing = spark.createDataFrame([(n, 5) for n in names], "path string, length bigint")
    assert {r.movie_id: r.path for r in assets.resolve_posters(films, listing).collect()} == {"1": names[0], "2": names[1], "3": names[3], "4": None}
    found = stats.facet_values(films).orderBy("facet", "ordinal").collect()
    assert [tuple(r) for r in found] == [("decade", 1, "1990s"), ("decade", 2, "2000s"), ("genre", 1, "a"), ("genre", 2, "b")]
