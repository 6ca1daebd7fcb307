"""The two whole jobs: ingest (captured pages to keyed tables) and analysis
(cleaned tables to every dashboard result table).

Both persist their intermediate tables (cleaned films and comments, scored
comments, extracted records) as snapshots in the shared work folder, so
each result is computed from written files rather than by re-running the
upstream plan once per result, and a lost executor never recomputes from
the raw inputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.functions.ordering import number_rows
from reelcat.operators import (
    catalog, clean, extract, frontier, quality, rankings, sentiment, stats, storage,
)
from reelcat.session import new_table_path
from reelcat.sources.tables import read_table, table_path, write_snapshot

SMALL_SAMPLE_BELOW, COMPLETE_FROM = 25, 250
RESULT_WRITERS = 4


def analysis_summary(films: DataFrame, comments: DataFrame, scores: DataFrame) -> DataFrame:
    """One row of counts, correlation, coverage, positive rate and leaders."""
    valid = rankings.valid_metrics(films)
    r = stats.score_vote_correlation(valid).select("r").scalar()
    coverage = quality.coverage_verdict(quality.field_coverage(films)).select("overall").scalar()
    positive = sentiment.sentiment_distribution(scores).where(F.col("label") == "positive").select("rate").scalar()
    top_title = rankings.top_rated(films, 1).select("title_cn").scalar()
    top_genre = stats.genre_distribution(films, 1).select("genre").scalar()
    kpis = stats.headline_kpis(films, comments)
    sample = (
        F.when(F.col("films") < SMALL_SAMPLE_BELOW, "small")
        .when(F.col("films") >= COMPLETE_FROM, "complete")
        .otherwise("partial")
    )
    return kpis.select(
        "films", "comments", "mean_score", "mean_votes", r.alias("correlation"), coverage.alias("coverage"),
        positive.alias("positive_rate"), top_title.alias("top_title"), top_genre.alias("top_genre"),
        sample.alias("sample"),
    )


def persist_inputs(spark: SparkSession, root: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the cleaned films, cleaned comments and comment sentiment scores
    under ``run`` and return them read back from the written files.

    Every dashboard table then starts from these files: cleaning and scoring
    run once, and a lost executor recomputes from them, not from the raw
    tables.  An empty cleaned film table is an error."""
    films = write_snapshot(clean.clean_movies(read_table(spark, root, "film_records")), f"{run}/clean_movies")
    if films.isEmpty():
        raise ValueError("no film row remains after cleaning")
    comments = write_snapshot(clean.clean_comments(read_table(spark, root, "film_comments")), f"{run}/clean_comments")
    weights, prior = sentiment.fit_token_weights(read_table(spark, root, "sentiment_train"))
    weights = write_snapshot(weights, f"{run}/token_weights")
    small = sentiment.small_enough_to_broadcast(weights)
    scores = write_snapshot(
        sentiment.score_comments(comments, weights, prior, broadcast=small, carry=("movie_id",)), f"{run}/scores"
    )
    return films, comments, scores


def summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The one-row summary computed from persisted cleaned and scored tables."""
    films, comments, scores = persist_inputs(spark, root, new_table_path(spark, "summary"))
    return analysis_summary(films, comments, scores)


def analyze_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, persist, and write every dashboard table; returns the summary.

    Result tables land in ``out`` (a new folder under the work folder by
    default), one sub-folder per table named after its job."""
    run = out or new_table_path(spark, "analysis")
    films, comments, scores = persist_inputs(spark, root, run)

    valid = rankings.valid_metrics(films)
    comp = rankings.composite_score(valid)
    coverage = quality.field_coverage(films)
    results = {
        "headline_kpis": stats.headline_kpis(films, comments),
        "top_rated": rankings.top_rated(films),
        "dashboard_boards": rankings.dashboard_boards(films),
        "quadrants": rankings.quadrants(valid),
        "composite_score": comp,
        "director_distribution": rankings.director_distribution(films),
        "genre_distribution": stats.genre_distribution(films),
        "genre_share": stats.genre_share(films),
        "score_histogram": stats.score_histogram(films),
        "score_density": stats.score_density(films),
        "daily_comment_trend": stats.daily_comment_trend(comments),
        "genre_decade_matrix": stats.genre_decade_matrix(films),
        "score_vote_correlation": stats.score_vote_correlation(valid),
        "facet_values": stats.facet_values(films),
        "field_coverage": coverage,
        "coverage_verdict": quality.coverage_verdict(coverage),
        "catalog_listing": catalog.catalog_listing(films),
        "sentiment_distribution": sentiment.sentiment_distribution(scores),
        "sentiment_by_movie": sentiment.sentiment_by_movie(scores, films),
        "term_frequencies": sentiment.term_frequencies(comments, read_table(spark, root, "stop_words")),
    }
    # The result tables are independent (most are a few rows, some one row
    # per film): their jobs are submitted together so the cluster runs them
    # side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=RESULT_WRITERS) as pool:
        writes = [pool.submit(df.write.mode("errorifexists").parquet, f"{run}/{name}") for name, df in results.items()]
        for write in writes:
            write.result()
    return write_snapshot(analysis_summary(films, comments, scores), f"{run}/analysis_summary")


def ingest_captured_pages(spark: SparkSession, root: str, agent: str = "filmbot", out: str | None = None) -> DataFrame:
    """Captured pages to the keyed film table and the comment table.

    Only ok captures whose URL the crawl rules allow are used.  A film's row
    comes from its latest list item, overlaid with its latest detail page;
    its comments are those of the latest capture of each of its comment URLs.
    Pages that fail to parse are written with their error as ``failed_pages``.  Both tables are
    written in the stored shapes (lists joined by commas, ``seq`` and ``id``
    in page-then-item arrival order) as ``film_records.parquet`` and
    ``film_comments.parquet`` under ``out`` (a new folder under the work
    folder by default), so the cleaning and analysis jobs take ``out`` as
    their table folder.  Returns the film table."""
    pages = read_table(spark, root, "captured_pages")
    verdicts = frontier.with_robots_verdict(pages, read_table(spark, root, "robots_rules"), agent)
    usable = verdicts.where("allowed").drop("host", "allowed")
    run = out or new_table_path(spark, "ingest")
    # One pass over the page bodies; each kind is finished from the written records.
    parsed = write_snapshot(extract.parse_usable_pages(usable), f"{run}/parsed_pages")
    items, details, found = extract.split_parsed_pages(parsed)

    write_snapshot(extract.failed_pages(parsed), f"{run}/failed_pages")

    arrival = [F.col("page_id").asc(), F.col("position").asc()]
    enriched = extract.enrich_with_details(
        items, details,
        carry_items=("title_foreign", "score", "votes", "people_info", "quote", "detail_url"),
        carry_details=("imdb_url",),
    ).withColumn("runtime", F.col("runtime").cast("string"))
    latest = clean.latest_per_key(number_rows(enriched, arrival, "seq"), "movie_id", "seq")
    films = storage.evolve_schema(clean.flatten_lists(latest), schemas.FILM_RECORDS)
    film_table = write_snapshot(films, table_path(run, "film_records"))

    usable_comments = frontier.usable_pages(usable, "comments")
    latest_page = usable_comments.groupBy("url").agg(F.max("page_id").alias("page_id")).select("page_id")
    comments = number_rows(found.join(latest_page, "page_id", "left_semi"), arrival, "id").select(*schemas.FILM_COMMENTS.names)
    write_snapshot(comments, table_path(run, "film_comments"))
    return film_table
