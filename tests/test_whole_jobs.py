"""The whole jobs compose: captured pages are ingested into stored tables
that the cleaning and analysis jobs read like any stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.plans import jobs, whole_jobs
from reelcat.sources.tables import read_table

from oracle_check import data_dir, normalise


def test_ingest_writes_stored_shapes_that_cleaning_reads(spark, tmp_path):
    out = str(tmp_path / "ingested")
    films = whole_jobs.ingest_captured_pages(spark, data_dir("sf0.001"), out=out)
    assert films.columns == schemas.FILM_RECORDS.names
    assert films.groupBy("movie_id").count().where("count > 1").count() == 0
    comments = read_table(spark, out, "film_comments")
    assert comments.count() > 0
    assert comments.groupBy("id").count().where("count > 1").count() == 0

    cleaned = jobs.clean_movies(spark, out)
    assert cleaned.count() == films.where(F.col("movie_id") != "").count()
    board = jobs.board_composite(spark, out).collect()
    assert [r["position"] for r in board] == list(range(1, len(board) + 1))


def test_every_ingested_film_comes_from_an_allowed_ok_list_page(spark, tmp_path):
    root = data_dir("sf0.001")
    films = whole_jobs.ingest_captured_pages(spark, root, out=str(tmp_path / "ingested"))
    allowed = jobs.robots_filter(spark, root).where("allowed").select("url")
    ok_lists = jobs.page_triage(spark, root).where("label = 'ok'").select("page_id")
    pages = read_table(spark, root, "captured_pages").where("kind = 'list'")
    usable = pages.join(allowed, "url", "left_semi").join(ok_lists, "page_id", "left_semi")
    expected = jobs.extract_list_items(spark, root).join(usable.select("page_id"), "page_id", "left_semi")
    assert sorted(r[0] for r in films.select("movie_id").collect()) == sorted(
        r[0] for r in expected.select("movie_id").distinct().collect()
    )


def test_analysis_writes_the_same_tables_as_the_single_jobs(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "analysis")
    summary = whole_jobs.analyze_catalog(spark, root, out=out).collect()
    assert len(summary) == 1
    for name in ["dashboard_boards", "genre_distribution", "field_coverage", "score_histogram", "term_frequencies",
                 "sentiment_distribution", "catalog_listing", "genre_decade_matrix"]:
        written = spark.read.parquet(f"{out}/{name}")
        single = getattr(jobs, name)(spark, root)
        assert written.columns == single.columns, name
        assert normalise([tuple(r) for r in written.collect()]) == normalise([tuple(r) for r in single.collect()]), name


def test_an_empty_film_table_is_an_error_and_empty_comments_are_not(spark, tmp_path):
    import pytest

    root = str(tmp_path / "empty")
    spark.createDataFrame([], schemas.FILM_RECORDS).write.parquet(f"{root}/film_records.parquet")
    spark.createDataFrame([], schemas.FILM_COMMENTS).write.parquet(f"{root}/film_comments.parquet")
    with pytest.raises(ValueError):
        jobs.scan_tables(spark, root)
    with pytest.raises(ValueError):
        jobs.clean_movies(spark, root)
    assert jobs.clean_comments(spark, root).count() == 0
    assert jobs.genre_distribution(spark, root).count() == 0
    assert jobs.score_histogram(spark, root).count() == 0
    coverage = jobs.field_coverage(spark, root).collect()
    assert len(coverage) == 9 and all(r["filled"] == 0.0 and r["status"] == "bad" for r in coverage)
    labelled = read_table(spark, data_dir("sf0.001"), "sentiment_train")
    labelled.write.parquet(f"{root}/sentiment_train.parquet")
    rates = {r["label"]: (r["comments"], r["rate"]) for r in jobs.sentiment_distribution(spark, root).collect()}
    assert rates == {"positive": (0, 0.0), "neutral": (0, 0.0), "negative": (0, 0.0)}
