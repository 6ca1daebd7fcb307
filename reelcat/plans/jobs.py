"""One job per result table.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
stored tables as ``<name>.parquet``, reads only the tables it needs with
their declared schemas, and returns a lazy DataFrame.  Jobs that must
persist a table write a new snapshot under the session's shared work
folder (``spark.checkpoint.dir``) and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.functions.credits import with_credit_parts, split_people as split_people_expr, director_text
from reelcat.functions.numbers import parse_comment_time
from reelcat.functions.text import normalize_text as normalize_expr
from reelcat import schemas
from reelcat.operators import (
    activity, assets, catalog, clean, comments as comment_ops, extract, frontier, people, quality, rankings, recommendations, sentiment, stats, storage,
)
from reelcat.plans import refresh, whole_jobs
from reelcat.streaming import comment_table, film_table
from reelcat.sources import files
from reelcat.session import new_table_path
from reelcat.sources.tables import own_folder, read_table, require_rows, table_path, write_snapshot


# Cleaned film columns that groups of jobs read; the cleaning reads and
# shuffles only the stored columns behind them.
METRIC_COLUMNS = ["title_cn", "score", "votes"]
CATALOG_COLUMNS = ["rank", "title_cn", "title_foreign", "year", "genres", "score", "votes", "people_info"]
SEARCH_COLUMNS = ["title_cn", "title_foreign", "genres", "score", "year"]
POSTER_COLUMNS = ["rank", "title_cn", "poster_url", "poster_path"]


def _films(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The cleaned film table, limited to ``columns`` when given."""
    return clean.clean_movies(read_table(spark, root, "film_records"), columns)


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_comments(read_table(spark, root, "film_comments"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return rankings.valid_metrics(_films(spark, root, METRIC_COLUMNS))


# --- cleaning ---------------------------------------------------------------

def clean_movies(spark: SparkSession, root: str) -> DataFrame:
    """Write the current cleaned film table; fail when no film row remains."""
    path = new_table_path(spark, "clean_movies")
    written = write_snapshot(_films(spark, root), path)
    if written.isEmpty():
        raise ValueError("no film row remains after cleaning")
    return written


def clean_comments(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned comment table (an empty table is allowed)."""
    return write_snapshot(_comments(spark, root), new_table_path(spark, "clean_comments"))


def dedup_movies(spark: SparkSession, root: str) -> DataFrame:
    """The first stored row (smallest seq) of every film id, '' included."""
    films = read_table(spark, root, "film_records")
    return clean.first_per_key(films, "movie_id", "seq").select("movie_id", "seq", "votes", "score", "title_cn")


def dedup_comments(spark: SparkSession, root: str) -> DataFrame:
    """Stored comments without repeats: one row, the smallest id, per film, user, time text and content."""
    return clean.dedup_comments(read_table(spark, root, "film_comments")).select("id", "movie_id", "rating_stars")


def blanks_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Stored film rows with every exactly-empty text turned into NULL."""
    films = clean.blanks_to_null(read_table(spark, root, "film_records"))
    return films.select("movie_id", "title_cn", "people_info", "genres", "runtime", "summary", "directors",
                        "poster_url", "seq")


def coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Rank, score, votes, year and IMDb rating of every stored row as numbers; junk and NaN NULL."""
    films = clean.coerce_numbers(read_table(spark, root, "film_records"))
    return films.select("seq", "rank", "score", "votes", "year", "imdb_rating")


def runtime_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct runtime text with its first run of digits as minutes."""
    films = read_table(spark, root, "film_records")
    texts = films.where(F.col("runtime").isNotNull()).select("runtime").distinct()
    return texts.select("runtime", clean.runtime_minutes("runtime").alias("minutes"))


def parse_comment_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct comment time text with the timestamp it parses to on its own."""
    texts = read_table(spark, root, "film_comments").where(F.col("comment_time").isNotNull())
    texts = texts.select("comment_time").distinct()
    return texts.select("comment_time", parse_comment_time("comment_time").alias("parsed"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Comment texts with white space collapsed and spaces and slashes trimmed."""
    return read_table(spark, root, "film_comments").select("id", normalize_expr("content").alias("content"))


def parse_credit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct credit line split into year, country, genres, directors and actors."""
    lines = read_table(spark, root, "film_records").where(F.col("people_info").isNotNull())
    lines = lines.select("people_info").distinct()
    return with_credit_parts(lines, "people_info", "p").select(
        "people_info", "p.year", "p.country", "p.genres", "p.directors", "p.actors"
    )


def split_people(spark: SparkSession, root: str) -> DataFrame:
    """The director names of each distinct credit line as a clean list of at most eight."""
    lines = read_table(spark, root, "film_records").where(F.col("people_info").isNotNull())
    lines = lines.select("people_info").distinct()
    return lines.select("people_info", split_people_expr(director_text("people_info")).alias("names"))


def backfill_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Per stored row, fill missing year, country, genres, directors and
    actors (NULL or blank) from the credit line without overwriting."""
    films = read_table(spark, root, "film_records").select("seq", "people_info", *clean.BACKFILL_COLUMNS)
    one_per_seq = clean.first_per_key(films, "seq", "seq")
    filled = clean.backfill_from_credits(one_per_seq, missing="blank")
    return filled.select("seq", "year", "country", "genres", "directors", "actors")


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned film and genre, in list order."""
    return clean.explode_genres(_films(spark, root, ["genres"]))


def decade_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The decade label of every cleaned film with a year, and whether heatmaps take it."""
    return clean.decade_bucket(_films(spark, root, ["year"]))


def lead_director(spark: SparkSession, root: str) -> DataFrame:
    """The director key of every cleaned film, read from its credit line."""
    return rankings.lead_directors(_films(spark, root, ["people_info"]))


def star_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Star count and rating word of every stored comment, read from its rating text."""
    return comment_ops.star_ratings(read_table(spark, root, "film_comments"))


def first_comments(spark: SparkSession, root: str) -> DataFrame:
    """The first twelve stored comments of every film, by id."""
    return comment_ops.first_comments(read_table(spark, root, "film_comments"))


def comments_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned comment with its film's title, or the film id when there is none."""
    return comment_ops.comments_with_titles(_comments(spark, root), _films(spark, root, ["title_cn"]))


# --- rankings ---------------------------------------------------------------

def valid_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned films with a plausible score (0 to 10) and vote count (0 or more)."""
    return _valid(spark, root)


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    """Every plausible film with its composite of normalised score and normalised log votes."""
    return rankings.composite_score(_valid(spark, root))


def quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Every plausible film placed in a score-by-popularity quadrant, with a point weight."""
    return rankings.quadrants(_valid(spark, root))


def board_high_score(spark: SparkSession, root: str) -> DataFrame:
    """The ten plausible films with the best score, then votes."""
    return rankings.board_high_score(rankings.composite_score(_valid(spark, root)))


def board_popular(spark: SparkSession, root: str) -> DataFrame:
    """The ten plausible films with the most votes."""
    return rankings.board_popular(rankings.composite_score(_valid(spark, root)))


def board_composite(spark: SparkSession, root: str) -> DataFrame:
    """The flagship board: films that best combine rating and popularity."""
    return rankings.board_composite(rankings.composite_score(_valid(spark, root)))


def board_niche(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scored plausible films with below-median votes."""
    valid = _valid(spark, root)
    return rankings.board_niche(rankings.composite_score(valid), valid)


def board_controversial(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-voted plausible films with below-mean score."""
    valid = _valid(spark, root)
    return rankings.board_controversial(rankings.composite_score(valid), valid)


def dashboard_boards(spark: SparkSession, root: str) -> DataFrame:
    """The five leaderboards as one table tagged by board."""
    return rankings.dashboard_boards(_films(spark, root, METRIC_COLUMNS))


def top_rated(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scored films of the whole cleaned table, implausible scores included."""
    return rankings.top_rated(_films(spark, root, METRIC_COLUMNS))


def director_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The ten director keys with the most films."""
    return rankings.director_distribution(_films(spark, root, ["people_info"]))


# --- statistics -------------------------------------------------------------

def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Film and comment counts with mean score and mean votes."""
    return stats.headline_kpis(_films(spark, root, ["score", "votes"]), _comments(spark, root))


def genre_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent genres."""
    return stats.genre_distribution(_films(spark, root, ["genres"]))


def genre_share(spark: SparkSession, root: str) -> DataFrame:
    """Each of the eight most frequent genres as a share of those eight."""
    return stats.genre_share(_films(spark, root, ["genres"]))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen equal-width score bins between the smallest and largest score."""
    return stats.score_histogram(_films(spark, root, ["score"]))


def score_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of scores on 200 points, scaled to histogram counts."""
    return stats.score_density(_films(spark, root, ["score"]))


def daily_comment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments per calendar day."""
    return stats.daily_comment_trend(_comments(spark, root))


def genre_decade_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Film counts for every genre and decade present, zeros included."""
    return stats.genre_decade_matrix(_films(spark, root, ["genres", "year"]))


def score_vote_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of score and votes over plausible films."""
    return stats.score_vote_correlation(_valid(spark, root))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct genres and decades offered as search filters."""
    return stats.facet_values(_films(spark, root, ["genres", "year"]))


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Filmography of every director, writer and actor."""
    return people.person_profiles(_films(spark, root, ["directors", "writers", "actors", "year", "score"]))


def collaboration_circles(spark: SparkSession, root: str) -> DataFrame:
    """Who worked with whom: everyone's circle of film people, its hub, and the steps from there."""
    return people.collaboration_circles(_films(spark, root, ["directors", "writers", "actors"]))


def comment_surges(spark: SparkSession, root: str) -> DataFrame:
    """Comments per film and day, and whether they are far more than usual, as in rating campaigns."""
    return activity.comment_surges(_comments(spark, root))


def reviewer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Whether commenters come back: activity by month since each user's first comment."""
    return activity.reviewer_cohorts(_comments(spark, root))


# --- quality, catalogue and search ------------------------------------------

def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Filled and missing rates of nine key film fields, each with a status."""
    return quality.field_coverage(_films(spark, root, quality.COVERAGE_FIELDS))


def coverage_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Overall field coverage and a verdict on the detail fields."""
    return quality.coverage_verdict(quality.field_coverage(_films(spark, root, quality.COVERAGE_FIELDS)))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored rows that break the store's rules to quarantine tables,
    and return each with the rule it breaks."""
    records = read_table(spark, root, "film_records")
    films = write_snapshot(quality.broken_films(records), new_table_path(spark, "quarantined_films"))
    comments = quality.broken_comments(read_table(spark, root, "film_comments"), records)
    return quality.broken_rules(films, write_snapshot(comments, new_table_path(spark, "quarantined_comments")))


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue in rank order with display texts."""
    return catalog.catalog_listing(_films(spark, root, CATALOG_COLUMNS))


# Example filters of the catalogue search: titles or genres containing l,
# the music genre, a score of at least 8.0, films of the 1940s.
SEARCH_Q, SEARCH_GENRE, SEARCH_MIN_SCORE, SEARCH_DECADE = "l", "音乐", 8.0, "1940s"


def faceted_search(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue search with the example text, genre, minimum score and decade filters."""
    films = _films(spark, root, SEARCH_COLUMNS)
    return catalog.faceted_search(films, SEARCH_Q, SEARCH_GENRE, SEARCH_MIN_SCORE, SEARCH_DECADE)


TABLE_Q, TABLE_MIN_SCORE = "li", 8.5


def table_search(spark: SparkSession, root: str) -> DataFrame:
    """Free-text search over the displayed catalogue cells with a minimum score."""
    display = catalog.display_columns(_films(spark, root, CATALOG_COLUMNS))
    return catalog.table_search(display, TABLE_Q, TABLE_MIN_SCORE)


# --- stored tables, exports and crawl items ---------------------------------

EXPORT_FILM_COLUMNS = ["movie_id", "rank", "title_cn", "score", "votes", "year", "runtime", "genres", "directors",
                       "writers", "actors", "country", "poster_path"]
EXPORT_FILM_SCHEMA = T.StructType([schemas.CLEAN_MOVIES[c] for c in EXPORT_FILM_COLUMNS[:7]] + [
    T.StructField(c, T.StringType(), True) for c in ("genres", "directors", "writers", "actors")
] + [schemas.CLEAN_MOVIES["country"], schemas.CLEAN_MOVIES["poster_path"]])


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both stored tables read with their declared schemas;
    an empty film table is an error."""
    films = require_rows(read_table(spark, root, "film_records"), "film_records")
    comments = _count_whole(read_table(spark, root, "film_comments"), "comments")
    return _count_whole(films, "films").select("films", comments.scalar().alias("comments"))


def _count_whole(table: DataFrame, name: str) -> DataFrame:
    """One row with the row count.  The hash reads every column, so a column
    whose stored type differs from the declared one fails the scan."""
    counted = table.agg(F.count(F.lit(1)).alias(name), F.bit_xor(F.xxhash64(*table.columns)).alias("_hash"))
    return counted.where(F.col("_hash").isNotNull() | (F.col(name) == 0)).select(name)


def _export_frame(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned films in export shape, written once: the empty check and
    the CSV writer then read files instead of each re-running the cleaning."""
    frame = clean.flatten_lists(_films(spark, root, EXPORT_FILM_COLUMNS)).select(*EXPORT_FILM_COLUMNS)
    return write_snapshot(frame, new_table_path(spark, "export_frame"))


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the cleaned film table as CSV and return the exported rows."""
    path = new_table_path(spark, "export_csv")
    files.export_csv(_export_frame(spark, root), path)
    return files.read_csv(spark, path, EXPORT_FILM_SCHEMA)


def scan_cleaned_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read an exported cleaned film CSV back into typed rows."""
    path = new_table_path(spark, "export_csv")
    files.export_csv(_export_frame(spark, root), path)
    return files.read_csv(spark, path, EXPORT_FILM_SCHEMA)


EXPORT_COMMENT_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("id", T.LongType()), ("movie_id", T.StringType()), ("user_name", T.StringType()),
        ("rating_text", T.StringType()), ("comment_time", T.StringType()), ("content", T.StringType()),
        ("rating_stars", T.IntegerType()),
    ]
])


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Export cleaned comments as JSON Lines with ISO times and explicit nulls."""
    out = _comments(spark, root).withColumn("comment_time", F.translate(F.substring(F.col("comment_time").cast("string"), 1, 19), " ", "T"))
    path = new_table_path(spark, "export_json")
    files.export_json(out, path)
    return files.read_json(spark, path, EXPORT_COMMENT_SCHEMA)


def route_items(spark: SparkSession, root: str) -> DataFrame:
    """Comment items of the crawl as typed rows (NULL text as ''); other tags dropped."""
    return storage.route_items(read_table(spark, root, "crawl_items"))


def unnest_comments(spark: SparkSession, root: str) -> DataFrame:
    """One row per comment nested in a film item of the crawl."""
    return storage.unnest_comments(read_table(spark, root, "crawl_items"))


def flatten_lists(spark: SparkSession, root: str) -> DataFrame:
    """Film items of the crawl with their lists joined by commas and comments dropped."""
    items = read_table(spark, root, "crawl_items").where(F.col("item_type") == storage.FILM_ITEM)
    return clean.flatten_lists(items, ["genres", "directors", "actors"]).select(
        "seq", "movie_id", "title_cn", "genres", "directors", "actors"
    )


def route_crawl_items(spark: SparkSession, root: str) -> DataFrame:
    """Split crawl items into the keyed film table and the comment table;
    both are written unless empty.  Returns the film table."""
    items = read_table(spark, root, "crawl_items")
    films = storage.route_films(items)
    comments = storage.route_comments(items)
    written = None
    # The routed films exist exactly when film items do; probing the narrow
    # filter avoids running the latest-row aggregate twice.
    if not storage.film_items(items).isEmpty():
        written = write_snapshot(films, new_table_path(spark, "crawl_films"))
    if not comments.isEmpty():
        write_snapshot(comments, new_table_path(spark, "crawl_comments"))
    return written if written is not None else films


def upsert_movies_into(spark: SparkSession, existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of film rows into the keyed film table as a new snapshot."""
    merged = storage.upsert_movies(existing, batch)
    return write_snapshot(merged, new_table_path(spark, "film_table"))


def replace_comments_in(spark: SparkSession, existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace, per film of the batch, the stored comments; new snapshot."""
    return write_snapshot(storage.replace_comments(existing, batch), new_table_path(spark, "comment_table"))


# --- captured pages -----------------------------------------------------------


ROBOTS_AGENT = "filmbot"
TRIAL_LIMIT = 25


def page_triage(spark: SparkSession, root: str) -> DataFrame:
    """Label every capture and write the per-host label counts."""
    labelled = frontier.page_triage(read_table(spark, root, "captured_pages"))
    # Written once without the page bodies, then counted from there.
    labelled = write_snapshot(labelled, new_table_path(spark, "page_triage"))
    write_snapshot(frontier.triage_counts(labelled), new_table_path(spark, "triage_counts"))
    return labelled


def robots_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each captured URL is allowed for the crawler's agent by its host's rules."""
    pages = read_table(spark, root, "captured_pages")
    return frontier.robots_filter(pages, read_table(spark, root, "robots_rules"), ROBOTS_AGENT)


def crawl_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Every known URL still to fetch, with the attempts made so far."""
    films, pages, rules = (read_table(spark, root, t) for t in ("film_records", "captured_pages", "robots_rules"))
    return frontier.crawl_worklist(films, pages, rules, ROBOTS_AGENT)


def follow_up_urls(spark: SparkSession, root: str) -> DataFrame:
    """Detail and comment page URLs to capture next, on-site and without repeats."""
    return frontier.follow_up_urls(read_table(spark, root, "film_records"))


def extract_list_items(spark: SparkSession, root: str) -> DataFrame:
    """One film row per item of every usable captured list page."""
    return extract.extract_list_items(read_table(spark, root, "captured_pages"))


def extract_details(spark: SparkSession, root: str) -> DataFrame:
    """One detail row per usable captured film detail page."""
    return extract.extract_details(read_table(spark, root, "captured_pages"))


def extract_comments(spark: SparkSession, root: str) -> DataFrame:
    """One comment row per comment item of every usable captured comment page."""
    return extract.extract_comments(read_table(spark, root, "captured_pages"))


def extract_labelled_fields(spark: SparkSession, root: str) -> DataFrame:
    """The labelled text and link fields of the info block of usable detail pages."""
    return extract.extract_labelled_fields(read_table(spark, root, "captured_pages"))


def extract_ids_and_counts(spark: SparkSession, root: str) -> DataFrame:
    """Film ids, IMDb ids, first vote counts and years found in every capture."""
    return extract.extract_ids_and_counts(read_table(spark, root, "captured_pages"))


def enrich_with_details(spark: SparkSession, root: str) -> DataFrame:
    """List items overlaid with what their latest usable detail page supplied."""
    pages = read_table(spark, root, "captured_pages")
    # List and detail pages are parsed in one pass and written once, so the
    # page bodies are read once for both sides of the overlay.
    parsed = extract.parse_usable_pages(pages, ["list", "detail"])
    parsed = write_snapshot(parsed, new_table_path(spark, "parsed_pages"))
    items, details, _ = extract.split_parsed_pages(parsed)
    enriched = extract.enrich_with_details(items, details)
    return enriched.select("page_id", "position", "movie_id", "rank", "title_cn", "year", "genres", "directors",
                           "runtime", "imdb_id", "poster_url")


def extraction_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many rows every captured page gave, and which pages gave nothing or
    failed; the failed ones are written with their error."""
    pages = read_table(spark, root, "captured_pages")
    parsed = write_snapshot(extract.parse_usable_pages(pages), new_table_path(spark, "parsed_pages"))
    write_snapshot(extract.failed_pages(parsed), new_table_path(spark, "failed_pages"))
    return extract.extraction_audit(pages, parsed)


def limit_movies(spark: SparkSession, root: str, n: int = TRIAL_LIMIT) -> DataFrame:
    """The first ``n`` list items in page order (``n = 0`` keeps all).

    Pages are parsed in page order, in growing slices, until they give enough items."""
    from reelcat.functions.ordering import number_rows

    pages = read_table(spark, root, "captured_pages").where(F.col("kind") == "list")
    total, slice_pages = pages.count() if n else 0, 1 + n // 10
    items = None
    while n and slice_pages < total:
        last = pages.select("page_id").orderBy("page_id").limit(slice_pages).agg(F.max("page_id")).first()[0]
        items = extract.extract_list_items(pages.where(F.col("page_id") <= last))
        if items.limit(n).count() == n:
            break
        items, slice_pages = None, 4 * slice_pages
    items = extract.extract_list_items(pages) if items is None else items
    order = [F.col("page_id").asc(), F.col("position").asc()]
    numbered = number_rows(items, order, "ordinal", limit=n or None)
    return numbered.select(F.col("ordinal").cast("int").alias("ordinal"), "page_id", "position", "movie_id")


def similar_films(spark: SparkSession, root: str) -> DataFrame:
    """For each film the ten films most liked by the same users."""
    films = write_snapshot(_films(spark, root, ["title_cn"]), new_table_path(spark, "film_titles"))
    likes = recommendations.film_likes(_comments(spark, root), films)
    return recommendations.similar_films(write_snapshot(likes, new_table_path(spark, "film_likes")), films)


# --- posters --------------------------------------------------------------------



def poster_filenames(spark: SparkSession, root: str) -> DataFrame:
    """The poster cache file name of every cleaned film."""
    return assets.poster_filenames(_films(spark, root, POSTER_COLUMNS))


def pending_posters(spark: SparkSession, root: str) -> DataFrame:
    """Posters still to download, with the byte offset to resume from."""
    return assets.pending_posters(_films(spark, root, POSTER_COLUMNS), read_table(spark, root, "poster_files"))


def resolve_posters(spark: SparkSession, root: str) -> DataFrame:
    """The cached poster file every cleaned film shows, if any."""
    return assets.resolve_posters(_films(spark, root, POSTER_COLUMNS), read_table(spark, root, "poster_files"))


# --- text analytics -----------------------------------------------------------



def _scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the cleaned comments, each with its film id."""
    return sentiment.sentiment_scores(
        _comments(spark, root), read_table(spark, root, "sentiment_train"), new_table_path(spark, "token_weights"),
        carry=("movie_id",),
    )


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each cleaned comment is positive."""
    return _scores(spark, root).select("id", "score")


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comments counted as positive, neutral and negative, with rates."""
    return sentiment.sentiment_distribution(_scores(spark, root))


def sentiment_by_movie(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen films whose comments score most positive on average."""
    board = write_snapshot(sentiment.most_positive(_scores(spark, root)), new_table_path(spark, "most_positive"))
    # Only the stored rows of the board's few films are reduced to their latest.
    records = read_table(spark, root, "film_records").join(F.broadcast(board.select("movie_id")), "movie_id", "left_semi")
    return sentiment.with_titles(board, clean.clean_movies(records, ["title_cn"]))


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The 180 most frequent comment terms, stop words left out."""
    return sentiment.term_frequencies(_comments(spark, root), read_table(spark, root, "stop_words"))


def film_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten terms that set each film's comments apart from other films'."""
    comments = _comments(spark, root).where(F.col("movie_id").isNotNull())
    terms = sentiment.count_terms(comments, read_table(spark, root, "stop_words"), "movie_id")
    return sentiment.film_keywords(write_snapshot(terms, new_table_path(spark, "film_terms")))


def sentiment_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """How the sentiment model judges labelled texts that it was not fitted on."""
    return sentiment.cross_validate(read_table(spark, root, "sentiment_train"))


def rating_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict held-out star ratings from all others; then learn from all ratings and
    write the ten films recommended to every user."""
    kinds = write_snapshot(recommendations.film_kinds(_films(spark, root, ["genres"])), new_table_path(spark, "film_kinds"))
    ratings = write_snapshot(recommendations.film_ratings(_comments(spark, root), kinds), new_table_path(spark, "film_ratings"))
    write_snapshot(recommendations.recommend(ratings, kinds), new_table_path(spark, "recommended_films"))
    held_out = F.col("id") % 5 == 0
    return recommendations.predict(ratings.where(~held_out), ratings.where(held_out), kinds)


PAGE_COLUMNS = ["title_cn", "rank", "score", "votes", "year", "genres", "summary", "poster_url", "poster_path"]


def film_pages(spark: SparkSession, root: str) -> DataFrame:
    """Publish one JSON document per film with all that its page shows; returns the documents."""
    films = write_snapshot(_films(spark, root, PAGE_COLUMNS), new_table_path(spark, "page_films"))
    comments = write_snapshot(_comments(spark, root).drop("comment_time"), new_table_path(spark, "page_comments"))
    terms = sentiment.count_terms(comments.where("movie_id is not null"), read_table(spark, root, "stop_words"), "movie_id")
    likes = write_snapshot(recommendations.film_likes(comments, films), new_table_path(spark, "film_likes"))
    pages = catalog.film_pages(
        films, comments, assets.resolve_posters(films, read_table(spark, root, "poster_files")),
        sentiment.film_keywords(write_snapshot(terms, new_table_path(spark, "film_terms"))), recommendations.similar_films(likes, films),
    )
    path = new_table_path(spark, "film_pages")
    files.export_json(pages, path)
    return files.read_json(spark, path, pages.schema)


# --- whole jobs -----------------------------------------------------------------



def analysis_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row dashboard summary over persisted cleaned and scored tables."""
    return whole_jobs.summary_job(spark, root)


def analyze_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write every dashboard table from persisted cleaned tables; returns the summary row."""
    return whole_jobs.analyze_catalog(spark, root)


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keep the film table current by weekly refreshes; returns what each of them changed."""
    return refresh.weekly_refreshes(read_table(spark, root, "crawl_items"))[1]


def ingest_captured_pages(spark: SparkSession, root: str) -> DataFrame:
    """Turn captured pages into the stored film and comment tables; returns the films."""
    return whole_jobs.ingest_captured_pages(spark, root, ROBOTS_AGENT)


# --- streaming ------------------------------------------------------------------



def stream_film_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the crawl items into a new keyed film table and return the
    table once every item that has arrived is merged."""
    run = own_folder(new_table_path(spark, "stream_films"))
    query = film_table.start_film_upsert(spark, table_path(root, "crawl_items"), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return film_table.read_films(spark, f"{run}/table")


def stream_comment_store(spark: SparkSession, root: str) -> DataFrame:
    """Stream the crawl items into a new comment table and return its rows
    once every item that has arrived is appended."""
    run = own_folder(new_table_path(spark, "stream_comments"))
    query = comment_table.start_comment_store(
        spark, table_path(root, "crawl_items"), f"{run}/table", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return comment_table.read_comments(spark, f"{run}/table")


def list_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """List page URLs per page index of every captured list, marked captured
    when an ok capture exists; the rest are the list pages to fetch."""
    return frontier.list_page_coverage(read_table(spark, root, "captured_pages"))


def triage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages per host and triage label: where fetching fails, is
    challenged, or must be retried."""
    return frontier.triage_counts(frontier.page_triage(read_table(spark, root, "captured_pages")))
