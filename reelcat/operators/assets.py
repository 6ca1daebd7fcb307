"""Poster cache bookkeeping: file names, files still to fetch, and which
cached file each film shows.  The cache is given as a listing table
``(path, length)``; nothing here touches the network or the file system."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import WS, is_blank, normalize_text
from reelcat.session import ship_package

POSTER_DIR = "posters/"
PART_SUFFIX = ".part"
IMAGE_SUFFIXES = ["jpg", "jpeg", "png", "webp"]
DEFAULT_SUFFIX = "jpg"
SLUG_LENGTH = 80
# Titles and file names that one task matches.
TITLES, FILES = 100_000, 200_000
# Runs of white space and of characters that are unsafe in file names.
UNSAFE_RUN = "(?:" + WS + r"|[\\/:*?\"<>|])+"


def rank_prefix(rank: Column) -> Column:
    """'NNN_' (zero-padded to three digits); '' for a NULL or 0 rank."""
    return F.when(rank.isNotNull() & (rank != 0), F.format_string("%03d_", rank)).otherwise(F.lit(""))


def poster_filename(rank: Column, title: Column, url: Column) -> Column:
    """Rank prefix + slug of the title (first 80 characters) + image suffix."""
    slug = F.regexp_replace(normalize_text(F.coalesce(title, F.lit(""))), UNSAFE_RUN, "_")
    ext = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"\.([^.]*)$", 1))
    ext = F.when(ext.isin(IMAGE_SUFFIXES), ext).otherwise(F.lit(DEFAULT_SUFFIX))
    return F.concat(rank_prefix(rank), F.substring(slug, 1, SLUG_LENGTH), F.lit("."), ext)


def poster_filenames(films: DataFrame) -> DataFrame:
    """The poster cache file name of every film."""
    return films.select("movie_id", poster_filename(F.col("rank"), F.col("title_cn"), F.col("poster_url")).alias("name"))


def pending_posters(films: DataFrame, listing: DataFrame) -> DataFrame:
    """Films with a poster URL whose cache file is missing or empty, with the
    size of a partial download to resume from (else 0)."""
    wanted = films.where(~is_blank("poster_url")).select(
        "movie_id", "poster_url",
        F.concat(F.lit(POSTER_DIR), poster_filename(F.col("rank"), F.col("title_cn"), F.col("poster_url"))).alias("target"),
    )
    done = listing.where(F.col("length") > 0).select(F.col("path").alias("target"))
    partial = listing.where(F.col("path").endswith(PART_SUFFIX)).select(
        F.expr(f"substring(path, 1, length(path) - {len(PART_SUFFIX)})").alias("target"), F.col("length").alias("offset")
    )
    pending = wanted.join(done, "target", "left_anti")
    return pending.join(partial, "target", "left").select(
        "movie_id", "target", "poster_url", F.coalesce("offset", F.lit(0)).cast("bigint").alias("offset")
    )


def _cached_files(listing: DataFrame) -> DataFrame:
    """Non-empty, complete files directly in the poster folder."""
    return listing.where(
        (F.col("length") > 0) & ~F.col("path").endswith(PART_SUFFIX) & F.col("path").startswith(POSTER_DIR)
    ).select("path", F.substring("path", len(POSTER_DIR) + 1, 1 << 30).alias("name"))


def first_with_title(files: DataFrame, titles: DataFrame) -> DataFrame:
    """(title_cn, path): the smallest path among the files whose name contains a title.

    An automaton over many titles finds all that a name contains in one pass over it.
    Titles and files are dealt into blocks of bounded size, and each pair of blocks is a task."""
    ship_package(files.sparkSession)
    sides = [1 + titles.count() // TITLES, 1 + files.count() // FILES]
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    wanted = titles.select("title_cn", dealt("title_cn", sides[0]).alias("block"), every(sides[1]).alias("part"))
    named = files.select("path", "name", every(sides[0]).alias("block"), dealt("path", sides[1]).alias("part"))

    def match(titles: pa.Table, files: pa.Table) -> pa.Table:
        automaton, first = ahocorasick.Automaton(), {}
        for title in titles["title_cn"].to_pylist():
            automaton.add_word(title, title)
        automaton.make_automaton()
        for path, name in zip(files["path"].to_pylist(), files["name"].to_pylist(), strict=True) if len(titles) else ():
            for _, title in automaton.iter(name):
                first[title] = min(path, first.get(title, path))
        return pa.table([pa.array(first.keys(), pa.string()), pa.array(first.values(), pa.string())], ["title_cn", "path"])

    found = wanted.groupBy("block", "part").cogroup(named.groupBy("block", "part")).applyInArrow(match, "title_cn string, path string")
    return found.groupBy("title_cn").agg(F.min("path").alias("path"))


def resolve_posters(films: DataFrame, listing: DataFrame) -> DataFrame:
    """The cached file each film shows, if any.

    A stored path counts if that file exists.  Otherwise the first file (by
    path) named with the film's rank prefix, else the first whose name
    contains the title.  The file side is reduced to its smallest path per
    prefix or title before each join, so a rank or a title shared by many films
    never multiplies rows."""
    files = _cached_files(listing)
    stored = films.where(~is_blank("poster_path")).select("movie_id", "poster_path")
    by_stored = stored.join(files.select(F.col("path").alias("poster_path"), F.col("path")), "poster_path", "left") \
        .select("movie_id", "path")

    rest = films.where(is_blank("poster_path")).select("movie_id", "rank", "title_cn")
    prefixed = files.where(F.col("name").rlike("^[0-9]+_")).select(
        "path", F.regexp_extract("name", "^([0-9]+_)", 1).alias("prefix")
    )
    with_prefix = rest.where(F.col("rank").isNotNull() & (F.col("rank") != 0)).select(
        "movie_id", rank_prefix(F.col("rank")).alias("prefix")
    )
    first_prefixed = prefixed.groupBy("prefix").agg(F.min("path").alias("path"))
    by_prefix = with_prefix.join(first_prefixed, "prefix").select("movie_id", "path")

    leftovers = rest.join(by_prefix, "movie_id", "left_anti").where("title_cn != ''").select("movie_id", "title_cn")
    by_title = leftovers.join(first_with_title(files, leftovers.select("title_cn").distinct()), "title_cn").select("movie_id", "path")

    found = by_stored.unionByName(by_prefix).unionByName(by_title)
    return films.select("movie_id").join(found, "movie_id", "left").select("movie_id", "path")
