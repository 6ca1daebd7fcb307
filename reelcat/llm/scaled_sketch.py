"""Document fingerprints that grow with the text: every shingle hash below a threshold.

A fixed number of hashes per document says little about a short text inside a long
one.  Here all documents keep the same fixed share of their shingles, so a quoted
paragraph has the same hashes alone and inside a book.  The share of one fingerprint
found in another estimates how much of the text is, whatever the lengths, and the
fingerprint of several documents together is the union of theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from reelcat.llm.texts import map_slices

WORDS = 5
# One shingle in so many is kept.
SCALE = 8
THRESHOLD = (1 << 32) // SCALE
MIX = np.uint64(0x9E3779B97F4A7C15)
# Scripts written without spaces: every character is a word.
UNSPACED = re.compile("([฀-໿က-႟ក-៿぀-ヿ㐀-鿿])")


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of 32 bits of all shingles of five words, repeats included; of fewer words, one of them all."""
    words = UNSPACED.sub(r" \1 ", text.lower()).split()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = max(1, len(words) - WORDS + 1) if words else 0
    names = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        names = (names ^ (names >> np.uint64(29))) * MIX + hashes[i : i + n]
    names = (names ^ (names >> np.uint64(32))) * MIX
    return names >> np.uint64(32)


def sketch(text: str) -> np.ndarray:
    """The hashes of a text below the threshold or, without any, the smallest one, in ascending order."""
    every = np.unique(shingle_hashes(text))
    low = every[every < THRESHOLD]
    return low if len(low) else every[:1]


def sketches(documents: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """The documents with each of the named text columns replaced by its sketch, an array of hashes.

    A null text counts as empty, and an empty text or one of white space alone has an
    empty sketch.  Rows are taken one by one, so repeated rows stay and have equal sketches.
    """
    schema = StructType([StructField(f.name, ArrayType(LongType())) if f.name in columns else f for f in documents.schema])
    made = [name in columns for name in documents.columns]

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        for row in zip(*[c.to_pylist() for c in part.columns], strict=True):
            yield tuple(sketch(value or "").astype(np.int64) if wanted else value for value, wanted in zip(row, made, strict=True))

    return map_slices(documents, rows, schema)


def shared(a: Column | str, b: Column | str) -> Column:
    """How many hashes two sketches have in common."""
    return F.size(F.array_intersect(a, b))


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimated share of one text's shingles that another has, by their sketches; 1 for an empty text."""
    size = F.size(part)
    return F.when(size == 0, 1.0).otherwise(shared(part, whole) / size)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the shingles of either text that both have, by their sketches; 1 for two empty texts."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(shared(a, b) / either)


def merged(sketch: Column | str) -> Column:
    """Aggregate: the sketch of all texts of a group together, such as those of one source."""
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_set(sketch))))
    low = F.filter(every, lambda h: h < THRESHOLD)
    return F.when(F.size(low) == 0, F.slice(every, 1, 1)).otherwise(low)


def spelled(sketch: Column | str) -> Column:
    """A sketch as one text, eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")
