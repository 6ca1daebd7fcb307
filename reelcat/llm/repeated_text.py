"""Remove text that stands earlier in the corpus, byte by byte, with suffix arrays.

A string of ``length`` bytes is removed wherever it also begins earlier.  One
suffix array over a whole corpus would need every byte on every machine, so the
corpus is first dealt out by content.  Of the short strings inside any string of
``length`` bytes the one with the smallest hash is its anchor; equal strings have
equal anchors, wherever they stand.  Text whose anchors stand only once can't repeat
and stays where it is.  The rest is cut into passages of one anchor each, equal
passages are stored once, and all passages of an anchor meet in one task.  There
the difference-cover algorithm sorts their suffixes, and neighbours that agree in
``length`` bytes are repeats.

A passage that thousands of documents share is combined inside each task before it
is shuffled.  An anchor with very many different passages is dealt out further, one
row for each string of ``length`` bytes, so no task has to hold all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcat.llm.suffix_array import suffix_array
from reelcat.llm.texts import SLICE_ROWS, map_slices, passing_step, write_step
from reelcat.session import ship_package

ANCHOR = 40
CROWDED = 5_000
SORTED_BYTES = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = np.uint64(30)
COUNTS = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and number of starts of each run of strings of ``length`` bytes with one anchor."""
    names = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    if len(names) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    width = 1
    while width < ANCHOR:
        step = min(width, ANCHOR - width)
        names = names[:-step] * MIX + names[step:]
        names ^= names >> np.uint64(29)
        width += step
    names *= MIX
    # Hash above, place below: the least of a window is its smallest hash, the leftmost of equal ones.
    window, least, reach = length - ANCHOR + 1, (names >> PLACE_BITS << PLACE_BITS) | np.arange(len(names), dtype=np.uint64), 1
    while 2 * reach <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < window:
        least = np.minimum(least[: reach - window], least[window - reach :])
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return names[place[starts]].view(np.int64), starts, np.diff(starts, append=len(place))


def repeats(passages: list[bytes], order: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(passage, start, count) of runs of strings of ``length`` bytes that also begin in a passage earlier in ``order``.

    Passages are of ``length`` bytes at least, and no two are equal.
    """
    sizes = np.array([len(p) for p in passages])
    ends = np.cumsum(sizes + 1)
    text = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int64) + 1
    text[ends - 1] = 257 + np.arange(len(passages))
    places = suffix_array(text)
    owner = np.repeat(np.arange(len(passages)), sizes + 1)
    whole = np.arange(len(text)) + length < np.repeat(ends, sizes + 1)
    places = places[whole[places]]
    # Neighbours are compared eight bytes at a time; those that differ drop out early.
    eights = np.lib.stride_tricks.sliding_window_view(np.append(text, [0] * 8).astype(np.uint8), 8)[: len(text)]
    eights = np.ascontiguousarray(eights).view(np.uint64).ravel()
    same = np.arange(1, len(places))
    for step in [*range(0, length - 8, 8), length - 8]:
        same = same[eights[places[same] + step] == eights[places[same - 1] + step]]
    new = np.ones(len(places), bool)
    new[same] = False
    group = np.cumsum(new) - 1
    rank = np.empty(len(passages), np.int64)
    rank[order] = np.arange(len(passages))
    age = rank[owner[places]] * len(text) + places
    first = np.minimum.reduceat(age, np.flatnonzero(new)) if len(places) else age
    later = np.sort(places[age > first[group]])
    breaks = np.flatnonzero(np.diff(later, prepend=-2) != 1)
    begins = later[breaks]
    return list(zip(owner[begins].tolist(), (begins - (ends - sizes - 1)[owner[begins]]).tolist(), np.diff(breaks, append=len(later)).tolist(), strict=True))


def anchored_passages(documents: DataFrame, length: int) -> DataFrame:
    """One row for each run of strings with one anchor: the anchor, a name of the whole passage, and its place."""
    ship_package(documents.sparkSession)
    kinds = {"anchor": pa.int64(), "name": pa.int64(), "doc_id": pa.int64(), "row": pa.int64(), "start": pa.int32(), "count": pa.int32()}
    schema, name = pa.schema(kinds), xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                parts = []
                for doc_id, row, text in zip(*batch.slice(begin, SLICE_ROWS).columns, strict=True):
                    data = text.as_py().encode()
                    anchor, start, count = anchors(data, length)
                    ends = (start + count + (length - 1)).tolist()
                    names = np.array([name(data[a:b]) for a, b in zip(start.tolist(), ends, strict=True)], np.uint64).view(np.int64)
                    own = np.full(len(start), doc_id.as_py()), np.full(len(start), row.as_py())
                    parts.append((anchor, names, *own, start.astype(np.int32), count.astype(np.int32)))
                yield pa.record_batch([np.concatenate(column) for column in zip(*parts, strict=True)], schema=schema)

    return documents.select("doc_id", "row", "text").mapInArrow(run, "anchor bigint, name bigint, doc_id bigint, row bigint, start int, count int")


def repeated_places(documents: DataFrame, length: int) -> DataFrame:
    """(row, start, count): runs of strings of ``length`` bytes that also begin earlier, by ``row`` of (row, doc_id, text)."""
    with passing_step(anchored_passages(documents, length), "anchored_passages") as every:
        shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
        placed = write_step(every.join(write_step(shared, "shared_anchors"), "anchor"), "shared_passages")
    placed = placed.withColumn("place", F.struct("doc_id", "row", "start"))
    first = placed.groupBy("anchor", "name").agg(F.min("place").alias("first"), F.min_by("count", "place").alias("count"))
    copies = placed.join(first.select("anchor", "name", "first"), ["anchor", "name"]).where("place > first").select("row", "start", "count")
    variants = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    wanted = first.join(variants, "anchor").select("first.*", "anchor", "count", (F.col("variants") > CROWDED).alias("crowded"))
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "count", "crowded")).alias("cuts"))

    def passages(part: pa.RecordBatch) -> Iterator[tuple]:
        for row, doc_id, text, cuts in zip(*part.columns, strict=True):
            data, row, doc_id = text.as_py().encode(), row.as_py(), doc_id.as_py()
            for cut in cuts.as_py():
                start, count = cut["start"], cut["count"]
                yield cut["anchor"], cut["crowded"], doc_id, row, start, count, data[start : start + count + length - 1]

    # A repeated row gives its passages once: a second set would count as later repeats of the first.
    different = map_slices(
        documents.dropDuplicates(["row"]).join(wanted, "row").select("row", "doc_id", "text", "cuts"),
        passages,
        "anchor bigint, crowded boolean, doc_id bigint, row bigint, start int, count int, passage binary",
    )
    different = write_step(different, "different_passages")
    few = sort_suffixes(different.where("not crowded").select("anchor", "doc_id", "row", "start", "passage"), length)
    return write_step(copies.union(few).union(split_passages(different.where("crowded"), length)), "repeated_places")


def split_passages(passages: DataFrame, length: int) -> DataFrame:
    """Repeats between passages, as (row, start, count), by one row for each string of ``length`` bytes."""
    strings = passages.select("doc_id", "row", "start", "passage", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("at")).select(
        F.md5(F.expr(f"substring(passage, at + 1, {length})")).alias("name"),
        F.struct("doc_id", "row", (F.col("start") + F.col("at")).alias("start")).alias("place"),
    )
    first = strings.groupBy("name").agg(F.min("place").alias("first"))
    return strings.join(first, "name").where("place > first").select("place.row", "place.start", F.lit(1).alias("count"))


def sort_suffixes(passages: DataFrame, length: int) -> DataFrame:
    """Repeats between different passages of the same anchor, as (row, start, count)."""
    ship_package(passages.sparkSession)
    schema = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("count", pa.int32())])

    def compare(group: pa.Table) -> pa.RecordBatch:
        anchor = group["anchor"].to_numpy()
        lone = np.diff(anchor, prepend=anchor[0] - 1) != 0
        lone &= np.append(lone[1:], True)
        group = group.filter(pa.array(~lone))
        if not len(group):
            return pa.record_batch([[], [], []], schema=schema)
        doc_id, row, start = (group[c].to_numpy() for c in ("doc_id", "row", "start"))
        found = repeats(group["passage"].to_pylist(), np.lexsort((start, row, doc_id)), length)
        which, offset, count = np.array(found, np.int64).reshape(-1, 3).T
        return pa.record_batch([row[which], (start[which] + offset).astype(np.int32), count.astype(np.int32)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > SORTED_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                anchor = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield compare(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held and sum(map(len, held)):
            yield compare(pa.Table.from_batches(held).combine_chunks())

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "row bigint, start int, count int")


def cut_repeats(documents: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Every document with what is left of its text.

    Columns: ``document`` (the row as it was), n_bytes, n_removed, n_spans and
    ``kept``, the remaining UTF-8 bytes.  Earlier means in a document with a smaller
    doc_id, or before it in the same one; strings are judged on the texts as given.
    A cut can fall inside a character; with ``whole_characters`` its remaining bytes
    are dropped from ``kept``.  A null text counts as empty; rows that repeat both
    doc_id and text count as one document.
    """
    ship_package(documents.sparkSession)
    text = F.coalesce(documents.text, F.lit(""))
    keyed = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), text.alias("text"), F.xxhash64(documents.doc_id, text).alias("row"))
    single = keyed.select("row", F.coalesce("document.doc_id", F.lit(-(1 << 63))).alias("doc_id"), "text")
    spans = repeated_places(single, length).groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    schema = StructType([keyed.schema["document"], *StructType.fromDDL(COUNTS).fields])

    def cut(data: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
        covered = np.zeros(len(data) + 1, np.int64)
        for span in spans:
            covered[span["start"]] += 1
            covered[span["start"] + span["count"] + length - 1] -= 1
        removed = np.cumsum(covered)[:-1] > 0
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
        runs = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) > 0))
        return len(data), len(data) - len(kept), runs, kept.decode(errors="ignore").encode() if whole_characters else kept

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        for document, text, spans in zip(*part.columns, strict=True):
            data = text.as_py().encode()
            yield document.as_py(), *(cut(data, spans.as_py()) if spans.is_valid else (len(data), 0, 0, data))

    joined = keyed.join(spans, "row", "left").select("document", "text", "spans")
    return map_slices(joined, rows, schema)
