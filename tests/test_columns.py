"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F
from reelcat.functions.numbers import parse_comment_time
from reelcat.functions.text import normalize_text
from reelcat.operators.assets import poster_filename
from reelcat.operators.comments import stars_from_text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


# Names, titles and credit lines below are made up.


def test_normalize_text_collapses_unicode_space_and_trims_slashes(spark):
    assert one(spark, normalize_text, "　 / 好看   电影\n/ ") == "好看 电影"


def test_comment_times_parse_row_by_row(spark):
    assert str(one(spark, parse_comment_time, "2021-03-04 05:06:07")) == "2021-03-04 05:06:07"
    assert str(one(spark, parse_comment_time, " 2021-03-04 ")) == "2021-03-04 00:00:00"
    assert one(spark, parse_comment_time, "3天前") is None
    assert one(spark, parse_comment_time, "2023-02-30") is None


def test_rating_words_and_digits(spark):
    assert one(spark, stars_from_text, "力荐") == 5
    assert one(spark, stars_from_text, "很差") == 1
    assert one(spark, stars_from_text, "未评分") == 0
    assert one(spark, stars_from_text, "3") == 3
    assert one(spark, stars_from_text, "7") is None
    assert one(spark, stars_from_text, None) is None


def test_poster_filename_is_safe_and_rank_prefixed(spark):
    df = spark.createDataFrame(
        [(7, 'A/B: "C"?', "http://img.example/p1.PNG"), (None, "无名", "http://img.example/p2.gif"),
         (0, "x" * 100, "")],
        "rank int, title string, url string",
    )
    names = [r[0] for r in df.select(poster_filename(F.col("rank"), F.col("title"), F.col("url"))).collect()]
    assert names[0] == "007_A_B_C_.png"
    assert names[1] == "无名.jpg"
    assert names[2] == "x" * 80 + ".jpg"
