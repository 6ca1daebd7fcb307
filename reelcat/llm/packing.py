"""Pack tokenised documents into training sequences of a fixed length.

Every document becomes its token ids followed by an end id.  Documents longer
than a window are first cut into full windows, which need no company; the rest
of each document is placed by best-fit decreasing: longest first, each into the
open window whose remaining capacity is the tightest that still holds it.

Each task packs the documents of its own partition, a bounded number at a time,
so nothing is shuffled and a lost task is simply packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from reelcat.llm.texts import texts
from reelcat.llm.vocabularies import byte_level_encoding
from reelcat.session import ship_package

ROUND_TOKENS = 16_000_000
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that counts them."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window that holds ``length``, with its capacity."""
        node = length + self.leaves
        while not self.counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(lengths: list[int], size: int) -> tuple[list[tuple[int, int]], int]:
    """(window, offset) of each length, placed longest first, and the number of windows used."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, used = OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, capacity = windows.take(lengths[i]) or (used, size)
        used += window == used
        places[i] = window, size - capacity
        windows.put(window, capacity - lengths[i])
    return places, used


def pack(documents: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids,
    its length and CRC-32 (of little-endian unsigned 32-bit ids), the document's
    token count, and its sequence and offset there.  ``with_ids`` adds the piece's
    ids themselves as ``token_ids``.

    A null or empty text is a document of the end id alone; rows that repeat an
    id are packed as separate documents; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    schema = PIECE + ", token_ids array<int>" * with_ids
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def packed(pieces: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        places, used = best_fit([p[2] for p in pieces], size)
        rows = [(*p[:5], first + w, o, *p[5:]) for p, (w, o) in zip(pieces, places, strict=True)]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow), first + used

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = byte_level_encoding(vocabulary)
        sequence = TaskContext.get().partitionId() << 36
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    pieces.append((doc_id.as_py(), start, len(part), zlib.crc32(part.tobytes()), len(ids), *[part] * with_ids))
                held += len(ids)
                if held >= ROUND_TOKENS:
                    done, sequence = packed(pieces, sequence)
                    yield done
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces, sequence)[0]

    return texts(documents).mapInArrow(run, schema)
