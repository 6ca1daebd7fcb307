"""Comment surges and reviewer cohorts on literal rows."""

from __future__ import annotations

import datetime as dt

from reelcat.operators import activity

DAY = dt.datetime(2024, 3, 1, 23, 59)


def comments(spark, rows):
    return spark.createDataFrame(rows, "movie_id string, user_name string, comment_time timestamp_ntz, rating_stars int")


def test_a_day_exactly_on_the_limit_is_no_surge(spark):
    # One day of 28 with 27 comments: mean 27/28, spread 27 * sqrt(27) / 28, limit about 16; and a film without a past.
    rows = [("a", "u", DAY - dt.timedelta(28), 5)] * 27 + [("a", "u", DAY, 1)] * 15 + [("b", "u", DAY, 2)] * 3 + [("c", "u", DAY, 5)] * 2
    rows += [("d", "u", DAY - dt.timedelta(n), 3) for n in range(1, 29)] + [("d", "u", DAY, 3)] + [(None, "u", DAY, 1), ("a", "u", None, 1)]
    rows += [("e", "u", DAY - dt.timedelta(n), 3) for n in range(1, 29) for _ in range(1 + 2 * (n % 2))] + [("e", "u", DAY, 0)] * 5
    found = {(r.movie_id, r.day): r for r in activity.comment_surges(comments(spark, rows)).collect()}
    today = {k[0]: v for k, v in found.items() if k[1] == DAY.date()}
    assert {k: (v.comments, v.low, v.surge) for k, v in today.items()} == {"a": (15, 15, False), "b": (3, 3, True), "c": (2, 0, False), "d": (1, 0, False), "e": (5, 0, False)}
    # Numbers 1 and 3 in turn: mean 2, spread 1, so 5 is exactly on the limit.
    assert (today["e"].usual, today["e"].spread, today["b"].usual) == (2.0, 1.0, 0.0)


def test_cohorts_count_each_user_once_a_month(spark):
    at = lambda month, day: dt.datetime(2023 + (month - 1) // 12, (month - 1) % 12 + 1, day)
    rows = [("f", u, at(m, d), 0) for u, m, d in [("a", 11, 30), ("a", 11, 1), ("a", 14, 2), ("b", 11, 5), ("A", 14, 2), ("A", 14, 9)]] + [("f", None, at(1, 1), 0), ("f", "a", None, 0)]
    found = {tuple(r) for r in activity.reviewer_cohorts(comments(spark, rows)).collect()}
    assert found == {(dt.date(2023, 11, 1), 0, 2, 2, 1.0), (dt.date(2023, 11, 1), 3, 1, 2, 0.5), (dt.date(2024, 2, 1), 0, 1, 1, 1.0)}
