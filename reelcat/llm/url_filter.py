"""Allow and block lists for URLs of any number, checked through a Bloom filter.

A listed entry is a host and the beginning of a path.  It covers its host, all
subdomains and every path that begins so.  Each URL therefore stands for a few
keys: every parent domain with every path beginning as long as one on the list.
A blocked Bloom filter of the list, of bounded size, is sent to every task and
lets through the keys that may be listed; an exact join with the list removes
the false ones.  Only those few rows are ever joined, however long the list is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter has at most this many blocks of four 64-bit words: 10 MB as broadcast rows.
MAX_BLOCKS = 1 << 18
LANES = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks)).cast("int")


def _bits(host: Column, path: Column) -> list[Column]:
    """One bit in each lane of a key's block."""
    name = F.xxhash64(path, host, F.lit("bits"))
    one, places = F.lit(1).cast("bigint"), [F.shiftrightunsigned(name, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(LANES)]
    return [F.call_function("shiftleft", one, place) for place in places]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The blocks that listed (host, path) entries set, one row each."""
    block = _block(F.col("host"), F.col("path"), blocks).alias("block")
    keys = listed.select(block, *[b.alias(f"bits{i}") for i, b in enumerate(_bits(F.col("host"), F.col("path")))])
    return keys.groupBy("block").agg(*[F.bit_or(f"bits{i}").alias(f"bits{i}") for i in range(LANES)])


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page's url.

    ``listed`` has host, path and verdict; of all entries that fit a url the
    longest decides, then the one with the longer host.  A url on no list gets
    ``default`` and a null rule, as does a null url or one without ``://``, whose
    host and path are empty.  Repeated pages are judged alike.
    """
    listed = listed.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    lengths = [row[0] for row in listed.select(F.length("path")).distinct().collect()]
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    blocks = min(MAX_BLOCKS, max(1, listed.count() // 8))

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])
    keys = (
        judged.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(parents).alias("of_host"), begins.alias("begins"))
        .select("host", "path", "of_host", F.explode(F.array_compact("begins")).alias("of_path"))
    )
    bits = _bits(F.col("of_host"), F.col("of_path"))
    set_bits = bloom_filter(listed, blocks)
    hit = keys.withColumn("block", _block(F.col("of_host"), F.col("of_path"), blocks)).join(F.broadcast(set_bits), "block")
    for i, bit in enumerate(bits):
        hit = hit.where(F.col(f"bits{i}").bitwiseAND(bit) != 0)
    exact = listed.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "verdict")
    rule = F.concat("of_host", "of_path")
    decided = (
        hit.select("host", "path", "of_host", "of_path")
        .join(exact, ["of_host", "of_path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("long"), F.length("of_host").alias("near"), rule.alias("rule"), "verdict")).alias("best"))
    )
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
