"""Weekly refreshes of the film table.  All items here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from reelcat.plans import refresh
from reelcat.schemas import CRAWL_ITEMS
from reelcat.session import new_table_path

SUNDAY = dt.datetime(2024, 6, 9, 3, tzinfo=dt.UTC)


def items(spark, *rows):
    """Film items from (seq, hours after the run, movie_id, votes)."""
    blank = dict.fromkeys(CRAWL_ITEMS.names)
    made = [
        blank | {"seq": s, "captured_at": SUNDAY + dt.timedelta(hours=h), "item_type": "movie", "movie_id": m, "rank": 1, "votes": v}
        for s, h, m, v in rows
    ]
    return spark.createDataFrame(made, CRAWL_ITEMS)


def test_each_run_logs_what_it_stored_and_one_version_stays(spark):
    folder = os.path.dirname(new_table_path(spark, "refreshed_films"))
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    films, log = refresh.weekly_refreshes(items(spark, (1, 0, "a", 5), (5, 1, "a", None), (3, 2, "b", 1), (2, 400, "b", 9)))
    first, second = SUNDAY.date(), SUNDAY.date() + dt.timedelta(days=7)
    got = sorted((r.run_day, r.movie_id, r.change, r.seq, r.votes, r.previous_votes) for r in log.collect())
    assert got == [(first, "a", "new", 1, 5, None), (second, "a", "updated", 5, None, 5), (second, "b", "new", 3, 1, None)]
    assert {r.movie_id: r.seq for r in films.collect()} == {"a": 5, "b": 3}
    assert len(set(os.listdir(folder)) - before) == 1


def test_a_repeated_run_leaves_the_table_as_it_is(spark):
    batch = items(spark, (1, 0, "a", 5), (2, 0, "b", 6))
    films, _ = refresh.refresh(None, batch, new_table_path(spark, "films"), new_table_path(spark, "log"))
    unused = new_table_path(spark, "films")
    again, changes = refresh.refresh(films, batch, unused, new_table_path(spark, "log"))
    assert again is films and changes.isEmpty() and not os.path.exists(unused)


def test_no_items_no_table(spark):
    films, log = refresh.weekly_refreshes(items(spark).limit(0))
    assert films is None and log.isEmpty()
