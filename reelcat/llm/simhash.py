"""Near-duplicate groups by SimHash fingerprints, found through bit counts of segments.

A 64-bit fingerprint is cut into segments and mapped to the number of ones in
each.  The Manhattan distance of two such points is never more than the number of
bits in which the fingerprints differ, so near fingerprints lie near on this grid.
Two points within distance 2 have a point between them within 1 of both: every
fingerprint is put into the cells within 1 of its own, and near ones share a cell.

The grid is used twice.  With 3-bit segments it discards, over all fingerprints,
those that have nothing near.  With 1-bit segments the distance *is* the number
of differing bits, so sharing a cell verifies a link exactly.  All members of such
a cell are within 2 bits of each other, so each is linked to the smallest one: the
work grows with the number of fingerprints, not with the pairs of a group.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcat.operators.graphs import smallest_reachable
from reelcat.llm.texts import map_texts, texts

SEGMENT = 3
SEGMENTS = -(-64 // SEGMENT)


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles: each bit is that of over half the shingles' XXH64."""
    words = text.encode().lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    stops = ends[-n:].tolist()
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], 42) for a, b in zip(starts, stops, strict=True)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (bigint) of every document; a null or wordless text has fingerprint zero."""
    return map_texts(texts(documents), lambda text: (fingerprint(text, shingle),), "fingerprint bigint")


def coarse_cells(value: Column) -> Column:
    """Cells of the 3-bit segment grid within distance 1 of a fingerprint, each as one number."""
    ones = (1 << SEGMENT) - 1
    counts = [F.bit_count(F.shiftrightunsigned(value, SEGMENT * i).bitwiseAND(F.lit(ones))).cast("bigint") for i in range(SEGMENTS)]
    # One digit a segment: counts run from 0 to SEGMENT, and one step further either side.
    digits = [(SEGMENT + 3) ** i for i in range(SEGMENTS)]
    own = sum(((count + 1) * F.lit(digit) for count, digit in zip(counts, digits, strict=True)), F.lit(0).cast("bigint"))
    steps = [0, *digits, *(-digit for digit in digits)]
    return F.transform(F.array(*[F.lit(s).cast("bigint") for s in steps]), lambda step: own + step)


def exact_cells(value: Column) -> Column:
    """Cells of the 1-bit segment grid within distance 1 of a fingerprint: itself with one bit changed, or none."""
    changes = [0, *(1 << i for i in range(63)), -(1 << 63)]
    return F.transform(F.array(*[F.lit(c).cast("bigint") for c in changes]), lambda change: value.bitwiseXOR(change))


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) whose connected groups are those of all fingerprint pairs that differ in at most 2 bits."""
    shared = Window.partitionBy("cell")
    near = (
        distinct.select("fingerprint", F.explode(coarse_cells(F.col("fingerprint"))).alias("cell"))
        .withColumn("others", F.count(F.lit(1)).over(shared))
        .where("others > 1")
        .select("fingerprint")
        .distinct()
    )
    return (
        near.select("fingerprint", F.explode(exact_cells(F.col("fingerprint"))).alias("cell"))
        .select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(shared).alias("b"))
        .where("a != b")
        .distinct()
    )


def near_groups(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most 2 bits are linked, and
    component_id is the smallest doc_id that links reach.  Texts that are null,
    empty or only white space have fingerprint zero and are linked like any other.
    Rows that repeat a doc_id are kept; an empty table gives no rows.
    """
    hashed = fingerprints(documents, shingle).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = smallest_reachable(near_links(distinct.select("fingerprint")))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays, unchanged.

    Rows without a doc_id stay, since nothing tells them apart.
    """
    groups = near_groups(documents.where("doc_id is not null"), shingle)
    later = groups.where("doc_id != component_id").select("doc_id")
    return documents.join(later, "doc_id", "left_anti").select(*documents.columns)
