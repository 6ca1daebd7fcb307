"""Stored tables keep one version each, and nothing else is touched."""

from __future__ import annotations

import os

from reelcat.plans import jobs, retention
from reelcat.sources.tables import read_table
from reelcat.session import work_root


def test_every_stored_table_keeps_its_current_version(spark, small_root):
    other = jobs.clean_comments(spark, small_root)
    folders = lambda name: set(os.listdir(f"{work_root(spark)}/reelcat/{name}")) if os.path.isdir(f"{work_root(spark)}/reelcat/{name}") else set()
    before = {name: folders(name) for _, name in retention.TABLES.values()}
    found = {r.stored_table: (r.rows, r.versions) for r in retention.store_retention(spark, small_root).collect()}
    assert all(len(folders(name) - old) == 1 and old <= folders(name) for name, old in before.items())
    items = read_table(spark, small_root, "crawl_items")
    streamed = jobs.storage.route_films(items).count()
    assert found == {
        "films": (jobs.clean_movies(spark, small_root).count(), 1), "comments": (other.count(), 1), "streamed_films": (streamed, 1),
        "streamed_comments": (jobs.storage.route_comments(items).count(), 1), "refreshed_films": (streamed, 1),
    }
