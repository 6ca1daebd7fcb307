"""Small tables with the rows that jobs must make of them, written out.

All films, comments and crawl items are made up for the tests."""

from __future__ import annotations

import datetime as dt

from reelcat import schemas
from reelcat.operators import clean, rankings, stats, storage


def table(spark, name, rows):
    """A stored table from dicts; absent columns are NULL."""
    return spark.createDataFrame(rows, schemas.TABLES[name])


def rated(spark, rows):
    return rankings.valid_metrics(spark.createDataFrame(rows, "movie_id string, title_cn string, score double, votes bigint"))


def test_boards_split_at_the_mean_score_and_the_median_votes(spark):
    # Mean score 6, median votes 30: films exactly on a limit count as well-scored and as popular.
    valid = rated(spark, [
        ("a", "A", 8.0, 10), ("b", "B", 8.0, 20), ("c", "C", 6.0, 20), ("d", None, 6.0, 30), ("e", "E", 5.0, 30),
        ("f", "F", 5.0, 40), ("g", "G", 4.0, 40), ("h", "H", 5.0, 29), ("i", "I", 7.0, 50),
        ("x", "no votes", 9.0, None), ("y", "impossible score", 10.1, 5), ("z", "impossible votes", 9.0, -1),
    ])
    composite = rankings.composite_score(valid)
    ids = lambda board: [(r.position, r.movie_id) for r in board.orderBy("position").collect()]
    assert ids(rankings.board_niche(composite, valid)) == [(1, "a"), (2, "b"), (3, "c")]
    assert ids(rankings.board_controversial(composite, valid)) == [(1, "g"), (2, "f"), (3, "e")]
    assert ids(rankings.board_popular(composite, k=4)) == [(1, "i"), (2, "f"), (3, "g"), (4, "d")]
    assert ids(rankings.board_niche(composite, valid, k=1)) == [(1, "a")]


def test_backfill_never_overwrites(spark):
    line = "导演: 甲 / 乙   主演: 丙 / 丁 1994 / 法国 / 喜剧 爱情"
    films = table(spark, "film_records", [
        {"seq": 1, "people_info": line}, {"seq": 2, "people_info": line, "year": 0, "country": "德国", "genres": "剧情", "directors": "戊", "actors": "己"},
        {"seq": 3, "people_info": line, "country": " ", "genres": "", "directors": "　"}, {"seq": 4, "people_info": " "}, {"seq": 5, "year": 2000},
    ])
    columns = ["year", "country", "genres", "directors", "actors"]
    found = {r.seq: tuple(r)[1:] for r in clean.backfill_from_credits(films, missing="blank").select("seq", *columns).collect()}
    parsed = (1994, "法国", "喜剧,爱情", "甲,乙", "丙,丁")
    assert found == {1: parsed, 2: (0, "德国", "剧情", "戊", "己"), 3: parsed, 4: (None,) * 5, 5: (2000, *(None,) * 4)}


def test_numbers_and_blanks(spark):
    texts = spark.createDataFrame([(" 7.9", "1", "x", ""), ("NaN", "-3.9", "2101", " "), (None, "inf", "1e3", "a")], "score string, rank string, year string, note string")
    assert [tuple(r) for r in clean.coerce_numbers(texts).collect()] == [(7.9, 1, None, ""), (None, -3, 2101, " "), (None, None, 1000, "a")]
    assert [r.note for r in clean.blanks_to_null(texts).collect()] == [None, " ", "a"]
    runtimes = spark.createDataFrame([("117分钟(剪辑版) / 97分钟",), ("约90分钟",), ("未知",), (None,)], "runtime string")
    assert [r[0] for r in runtimes.select(clean.runtime_minutes("runtime")).collect()] == [117, 90, None, None]


def test_conformed_tables_have_all_columns_and_keep_others(spark):
    films = spark.createDataFrame([("7", "12", "19x4", 5), ("8", "many", "1994", 6)], "movie_id string, votes string, year string, seq bigint")
    found = clean.conform_columns(films, clean.ANALYSIS_FILM_COLUMNS)
    assert found.columns == [*clean.ANALYSIS_FILM_COLUMNS.names, "seq"]
    assert [(r.movie_id, r.votes, r.year, r.score, r.seq) for r in found.collect()] == [("7", 12, None, None, 5), ("8", None, 1994, None, 6)]


def test_genres_and_decades(spark):
    films = spark.createDataFrame([("1", ["b", "a", "b"], 1994), ("2", [], 0), ("3", None, 1879), ("4", ["A"], None)], "movie_id string, genres array<string>, year int")
    assert sorted(map(tuple, clean.explode_genres(films).collect())) == [("1", 1, "b"), ("1", 2, "a"), ("1", 3, "b"), ("4", 1, "A")]
    assert sorted(map(tuple, clean.decade_bucket(films).collect())) == [("1", 1994, "1990s", True), ("3", 1879, "1870s", False)]


def test_items_go_to_the_table_of_their_tag(spark):
    comment = lambda user, rating: {"user": user, "rating": rating, "time": None, "content": "c"}
    items = table(spark, "crawl_items", [
        {"seq": 1, "item_type": "comment", "movie_id": "7", "user_name": "u"}, {"seq": 2, "item_type": "Comment", "movie_id": "7"},
        {"seq": 3, "item_type": "movie", "movie_id": "7", "genres": ["a", "b"], "directors": [], "comments": [comment("x", 4), comment(None, None)]},
        {"seq": 4, "item_type": "movie", "movie_id": "8", "comments": []}, {"seq": 5, "item_type": "", "movie_id": "9"},
    ])
    assert [tuple(r) for r in storage.route_items(items).collect()] == [(1, "7", "u", "", "", "")]
    nested = sorted(map(tuple, storage.unnest_comments(items).collect()))
    assert nested == [(3, 1, "7", "x", "4", None, "c"), (3, 2, "7", None, None, None, "c")]
    flat = clean.flatten_lists(items.where("item_type = 'movie'"))
    assert "comments" not in flat.columns
    assert [(r.seq, r.genres, r.directors) for r in flat.orderBy("seq").collect()] == [(3, "a,b", ""), (4, None, None)]


def test_comments_are_counted_by_their_own_calendar_day(spark):
    times = [dt.datetime(2024, 2, 29, 23, 59), dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1), None]
    comments = spark.createDataFrame([(t,) for t in times], "comment_time timestamp_ntz")
    assert [tuple(r) for r in stats.daily_comment_trend(comments).collect()] == [(dt.date(2024, 2, 29), 2), (dt.date(2024, 3, 1), 1)]
