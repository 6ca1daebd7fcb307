"""Cleaning of the stored film and comment tables.

Order matters and follows the cleaning job: latest row per film, blanks to
NULL, typed numbers, lists, then the credit-line backfill.  Deduplication
uses ``max_by``/``min_by`` aggregates rather than a window: the aggregate
combines map-side, so a film or comment group that holds a large share of
all rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.functions.credits import with_credit_parts
from reelcat.functions.numbers import finite_double, first_digit_run, parse_comment_time, truncated_int
from reelcat.functions.text import blank_to_null, is_blank, join_list, split_clean

# Genre lists are split on commas (ASCII and full-width), '/', '、' and white space.
GENRE_DELIMITERS = r"[,，/、\p{IsWhite_Space}\x1c-\x1f]+"
PEOPLE_DELIMITER = ","
FILM_LIST_COLUMNS = ["genres", "directors", "writers", "actors"]
BACKFILL_COLUMNS = ["year", "country", "genres", "directors", "actors"]
COMMENT_KEY = ["movie_id", "user_name", "comment_time", "content"]


def _keep_extreme(df: DataFrame, key: list[str], order: str, latest: bool, hashed: bool = False) -> DataFrame:
    """One whole row per key: the one with the greatest (or smallest) ``order``.

    The row travels as a struct, so the aggregate is sort-based.  With
    ``hashed`` a 64-bit hash of the key leads the grouping: the groups are
    the same (the hash is a function of the key), but the sort orders on an
    8-byte prefix and compares long key texts only when hashes tie."""
    pick = F.max_by if latest else F.min_by
    cols = df.columns
    row = pick(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row")
    grouping = ([F.xxhash64(*key).alias("_key_hash")] if hashed else []) + [F.col(c) for c in key]
    return df.groupBy(*grouping).agg(row).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_per_key(df: DataFrame, key: str = "movie_id", order: str = "seq") -> DataFrame:
    """Per key the row with the greatest ``order``; it replaces every column."""
    return _keep_extreme(df, [key], order, latest=True)


def first_per_key(df: DataFrame, key: str = "movie_id", order: str = "seq") -> DataFrame:
    """Per key the row with the smallest ``order`` (the first arrival)."""
    return _keep_extreme(df, [key], order, latest=False)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Exactly '' becomes NULL in every string column; other columns unchanged."""
    return df.select(*[
        blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def coerce_numbers(df: DataFrame) -> DataFrame:
    """rank, score, votes, year and imdb_rating as numbers.

    NaN, infinities and non-numeric text become NULL; integers truncate toward
    zero; out-of-range values stay.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = {
        "rank": lambda c, t: truncated_int(c, t, "int"),
        "score": lambda c, t: finite_double(c, t),
        "votes": lambda c, t: truncated_int(c, t, "bigint"),
        "year": lambda c, t: truncated_int(c, t, "int"),
        "imdb_rating": lambda c, t: finite_double(c, t),
    }
    return df.select(*[
        targets[c](c, types[c]).alias(c) if c in targets else F.col(c) for c in df.columns
    ])


def runtime_minutes(c: Column | str) -> Column:
    """The first run of ASCII digits of a runtime text as minutes."""
    return first_digit_run(c)


def split_film_lists(df: DataFrame) -> DataFrame:
    """genres, directors, writers and actors from joined text to lists."""
    out = df
    if "genres" in df.columns:
        out = out.withColumn("genres", split_clean("genres", GENRE_DELIMITERS))
    for c in ("directors", "writers", "actors"):
        if c in df.columns:
            out = out.withColumn(c, split_clean(c, PEOPLE_DELIMITER))
    return out


def backfill_from_credits(df: DataFrame, missing: str = "null") -> DataFrame:
    """Fill year, country, genres, directors and actors from the credit line.

    ``missing='null'`` fills only NULL values; ``missing='blank'`` also fills
    text that is blank after trimming (and empty lists).  A year of 0 counts
    as present.  Present values are never replaced.
    """
    parsed = with_credit_parts(df, "people_info", "_credit")
    types = dict(df.dtypes)
    filled = {}
    for c in [c for c in BACKFILL_COLUMNS if c in types]:
        current, dtype = F.col(c), types[c]
        if missing == "blank" and dtype == "string":
            absent = is_blank(current)
        elif missing == "blank" and dtype.startswith("array"):
            absent = current.isNull() | (F.size(current) == 0)
        else:
            absent = current.isNull()
        fill = F.col(f"_credit.{c}")
        if dtype == "string" and c in FILM_LIST_COLUMNS:
            fill = join_list(fill)
        filled[c] = F.when(absent, fill).otherwise(current).alias(c)
    return parsed.select(*[filled.get(c, F.col(c)) for c in df.columns])


def clean_movies(film_records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current cleaned film table: one row per non-empty movie_id.

    ``columns`` limits the result to those cleaned columns (``movie_id`` and
    ``seq`` always come along).  Only the stored columns they need are read
    and shuffled: the latest-row aggregate carries whole rows, so pruning
    has to happen before it.  The winning row does not depend on the
    columns, only on ``seq``."""
    wanted = set(schemas.CLEAN_MOVIES.names if columns is None else columns) | {"movie_id", "seq"}
    needed = set(wanted)
    if needed & set(BACKFILL_COLUMNS):
        needed.add("people_info")
    films = film_records.select(*[c for c in film_records.columns if c in needed]).where(F.col("movie_id") != "")
    films = latest_per_key(films, "movie_id", "seq")
    films = blanks_to_null(films)
    typed = {
        "score": F.when(~F.isnan("score"), F.col("score")),
        "runtime": runtime_minutes("runtime"),
        "genres": split_clean("genres", GENRE_DELIMITERS),
        **{c: split_clean(c, PEOPLE_DELIMITER) for c in ("directors", "writers", "actors")},
    }
    films = films.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in films.columns])
    if set(films.columns) & set(BACKFILL_COLUMNS):
        films = backfill_from_credits(films, missing="null")
    return films.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CLEAN_MOVIES.fields if f.name in wanted
    ])


def dedup_comments(film_comments: DataFrame) -> DataFrame:
    """Blanks to NULL, then one row per (film, user, time text, content) with
    NULL equal to NULL: the one with the smallest id.  Ratings are ignored."""
    comments = blanks_to_null(film_comments)
    return _keep_extreme(comments, COMMENT_KEY, "id", latest=False, hashed=True)


def clean_comments(film_comments: DataFrame) -> DataFrame:
    """Deduplicated comments with ``comment_time`` parsed row by row."""
    comments = dedup_comments(film_comments)
    comments = comments.withColumn("comment_time", parse_comment_time("comment_time"))
    return comments.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CLEAN_COMMENTS.fields])


def conform_columns(df: DataFrame, expected: T.StructType) -> DataFrame:
    """The ``expected`` columns in their types, absent ones as NULL and text
    cast to the type (invalid text NULL); other columns follow unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in expected.fields:
        if f.name not in types:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif types[f.name] == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(finite_double(f.name, types[f.name]).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            cols.append(truncated_int(f.name, types[f.name], f.dataType.simpleString()).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in expected.fields}]
    return df.select(*cols, *extra)


ANALYSIS_FILM_COLUMNS = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("movie_id", T.StringType()), ("rank", T.IntegerType()), ("title_cn", T.StringType()),
        ("title_foreign", T.StringType()), ("score", T.DoubleType()), ("votes", T.LongType()),
        ("year", T.IntegerType()), ("genres", T.StringType()), ("poster_path", T.StringType()),
    ]
])


def explode_genres(films: DataFrame) -> DataFrame:
    """One row per film and genre with a 1-based ordinal; repeats kept."""
    return films.select("movie_id", F.posexplode("genres").alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "genre"
    )


def decade_label(year: Column | str) -> Column:
    """'1990s' for a year in 1990-1999: the decade start followed by 's'."""
    y = F.col(year) if isinstance(year, str) else year
    return F.concat((F.floor(y / 10) * 10).cast("bigint").cast("string"), F.lit("s"))


def in_heatmap_range(year: Column | str, lo: int = 1880, hi: int = 2100) -> Column:
    """Whether a year lies in the range that heatmaps and decade filters take."""
    y = F.col(year) if isinstance(year, str) else year
    return y.between(lo, hi)


def decade_bucket(films: DataFrame) -> DataFrame:
    """Decade label of each film with a non-zero year, and whether heatmaps accept it."""
    return films.where(F.col("year").isNotNull() & (F.col("year") != 0)).select(
        "movie_id", "year", decade_label("year").alias("decade"), in_heatmap_range("year").alias("in_range")
    )


def flatten_lists(df: DataFrame, columns: list[str] | None = None, drop: tuple[str, ...] = ("comments",)) -> DataFrame:
    """Join list columns with ',' for export and drop nested comments."""
    columns = columns or [c for c in FILM_LIST_COLUMNS if c in df.columns]
    out = df
    for c in columns:
        out = out.withColumn(c, join_list(c))
    return out.drop(*[c for c in drop if c in df.columns])
