"""Physical plan properties that keep the jobs fast on large inputs."""

from __future__ import annotations

import re

import pytest

from reelcat.plans import jobs

from oracle_check import data_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
ANALYTICS = ["clean_comments", "dedup_movies", "backfill_metadata", "composite_score", "dashboard_boards",
             "genre_decade_matrix", "score_histogram", "score_density", "field_coverage", "catalog_listing",
             "sentiment_scores", "term_frequencies", "resolve_posters", "robots_filter", "follow_up_urls"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_outside_page_parsing(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_page_parsing_runs_in_arrow_batches(spark):
    assert "MapInArrow" in plan_of(jobs.extract_list_items(spark, data_dir("sf0.001")))


def test_film_scans_read_only_the_needed_columns(spark):
    plan = plan_of(jobs.valid_metrics(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("summary" not in s and "people_info" not in s for s in schemas)


def test_first_comments_limits_each_film_before_the_shuffle(spark):
    plan = plan_of(jobs.first_comments(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_crawl_rules_are_broadcast(spark):
    plan = plan_of(jobs.robots_filter(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
