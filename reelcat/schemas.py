"""Declared schemas of the stored and cleaned tables.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
STR_LIST = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILM_RECORDS = _struct(
    ("movie_id", S), ("rank", I), ("title_cn", S), ("title_foreign", S), ("score", D), ("votes", L),
    ("people_info", S), ("quote", S), ("detail_url", S), ("year", I), ("runtime", S), ("genres", S),
    ("imdb_url", S), ("imdb_id", S), ("imdb_rating", D), ("summary", S), ("directors", S),
    ("writers", S), ("actors", S), ("country", S), ("language", S), ("poster_url", S),
    ("poster_path", S), ("seq", L),
)

# The eight text columns that older film tables lack.
LATE_FILM_COLUMNS = ["imdb_url", "directors", "writers", "actors", "country", "language", "poster_url", "poster_path"]

CLEAN_MOVIES = _struct(
    ("movie_id", S), ("rank", I), ("title_cn", S), ("title_foreign", S), ("score", D), ("votes", L),
    ("people_info", S), ("quote", S), ("detail_url", S), ("year", I), ("runtime", I), ("genres", STR_LIST),
    ("imdb_url", S), ("imdb_id", S), ("imdb_rating", D), ("summary", S), ("directors", STR_LIST),
    ("writers", STR_LIST), ("actors", STR_LIST), ("country", S), ("language", S), ("poster_url", S),
    ("poster_path", S), ("seq", L),
)

FILM_COMMENTS = _struct(
    ("id", L), ("movie_id", S), ("user_name", S), ("rating_text", S), ("comment_time", S),
    ("content", S), ("rating_stars", I),
)

CLEAN_COMMENTS = _struct(
    ("id", L), ("movie_id", S), ("user_name", S), ("rating_text", S), ("comment_time", T.TimestampNTZType()),
    ("content", S), ("rating_stars", I),
)

CAPTURED_PAGES = _struct(
    ("page_id", L), ("url", S), ("kind", S), ("movie_id", S), ("status", I),
    ("fetched_at", T.TimestampType()), ("html", S),
)

NESTED_COMMENT = _struct(("user", S), ("rating", I), ("time", S), ("content", S))

CRAWL_ITEMS = _struct(
    ("seq", L), ("captured_at", T.TimestampType()), ("item_type", S), ("movie_id", S), ("rank", I),
    ("title_cn", S), ("title_foreign", S), ("score", D), ("votes", L), ("people_info", S),
    ("detail_url", S), ("year", I), ("runtime", S), ("genres", STR_LIST), ("directors", STR_LIST),
    ("actors", STR_LIST), ("poster_url", S), ("comments", T.ArrayType(NESTED_COMMENT)),
    ("user_name", S), ("rating_text", S), ("comment_time", S), ("content", S),
)

POSTER_FILES = _struct(("path", S), ("length", L))
ROBOTS_RULES = _struct(("host", S), ("agent", S), ("rule_no", I), ("path_prefix", S), ("allow", B))
STOP_WORDS = _struct(("token", S))
SENTIMENT_TRAIN = _struct(("sample_id", L), ("text", S), ("positive", I))

TABLES = {
    "film_records": FILM_RECORDS,
    "film_comments": FILM_COMMENTS,
    "captured_pages": CAPTURED_PAGES,
    "crawl_items": CRAWL_ITEMS,
    "poster_files": POSTER_FILES,
    "robots_rules": ROBOTS_RULES,
    "stop_words": STOP_WORDS,
    "sentiment_train": SENTIMENT_TRAIN,
}

# Film columns carried by film items of the crawl stream, in table order.
ITEM_FILM_COLUMNS = [
    "movie_id", "rank", "title_cn", "title_foreign", "score", "votes", "people_info", "detail_url",
    "year", "runtime", "genres", "directors", "actors", "poster_url", "seq",
]


def text_columns(schema: T.StructType) -> list[str]:
    """Names of the string columns of a schema."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
