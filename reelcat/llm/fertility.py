"""Quality rules on how a public vocabulary breaks a text into tokens.

A vocabulary trained on ordinary text spends few tokens on ordinary text.
Encoded data, keyboard noise and broken encodings take more tokens per character
or fall back to single bytes; texts that repeat a few words have little entropy.
What is ordinary differs by language and length, so it is measured: a text is held
against the quartiles of all texts of its language, script and length.  Wide bands
for each script hold for every text, also where there are too few to measure.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.texts import map_texts, texts, write_step

SYMBOLS = "#*$%&|<>"
WINDOW = 8
COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
)
# First code point of the Unicode blocks that tell scripts apart.
BLOCKS = [
    (0x0000, None), (0x0041, "latin"), (0x005B, None), (0x0061, "latin"), (0x007B, None), (0x00C0, "latin"),
    (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0780, "other"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, None), (0x2C00, "other"), (0x3000, None), (0x3040, "kana"), (0x3100, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPTS = sorted({script for _, script in BLOCKS if script})
# For every code point, 1 + the place of its script in SCRIPTS, or 0.
SCRIPT_OF = np.zeros(0x110000, np.uint8)
for _start, _script in BLOCKS:
    SCRIPT_OF[_start:] = 1 + SCRIPTS.index(_script) if _script else 0
REMEMBERED = 400_000


class Band(NamedTuple):
    """What an ordinary text keeps to; a text outside any of the limits is rejected."""

    chars_per_token: tuple[float, float]
    byte_share: float
    # Bits a token, as a share of the most that a text of so many tokens can have, and at most this many bits.
    entropy_share: float
    entropy_bits: float


BANDS = {
    "latin": Band((1.2, 12.0), 0.1, 0.5, 4.5),
    "greek": Band((0.8, 8.0), 0.2, 0.4, 3.5),
    "cyrillic": Band((0.9, 10.0), 0.1, 0.5, 4.0),
    "han": Band((0.3, 4.0), 0.7, 0.5, 4.5),
    "kana": Band((0.3, 4.0), 0.6, 0.5, 4.5),
    "": Band((0.2, 12.0), 1.0, 0.3, 3.0),
}
# A text is ordinary up to so many quartile distances from the median of its group: characters a token to both sides, entropy below.
FAR = {"chars_per_token": 4.0, "token_entropy": 2.5}
# Quartile distances count as so much at least, so that near copies of one text do not make all others unusual.
NARROWEST = {"chars_per_token": 0.02, "token_entropy": 0.05}
# Different texts that a group needs for quartiles of its own.
MEASURABLE = 30


class Pieces(dict):
    """The token ids of each word under a SentencePiece model; keeps those of common words."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def ids(self, words: list[bytes]) -> np.ndarray:
        """The ids of a text's words, one after another."""
        new = [word for word in set(words) if word not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(set(words))
        self.update(zip(new, self.model.encode([word.decode() for word in new], num_threads=1), strict=True))
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int64)


pieces = lru_cache(maxsize=2)(Pieces)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that the text holds more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    names, width = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64), 1
    while width < WINDOW:
        names = (names[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (names[width:] >> np.uint64(7)) + names[width:]
        width *= 2
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    found = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    found[:n] += again
    found[WINDOW:] -= again
    return int(np.count_nonzero(np.cumsum(found)))


def measure(text: str, vocabulary: str) -> tuple:
    """The measures of one text, in the order of ``COLUMNS``."""
    words = text.encode().split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    letters = np.bincount(SCRIPT_OF[np.frombuffer(text.encode("utf-32-le"), np.uint32)], minlength=len(SCRIPTS) + 1)[1:]
    known = pieces(vocabulary)
    ids = known.ids(words)
    n, characters = max(len(ids), 1), len(text) - spaces
    share = np.unique(ids, return_counts=True)[1] / n
    return (
        len(words), characters, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
        SCRIPTS[letters.argmax()] if letters.any() else "", len(ids), characters / n,
        float(np.count_nonzero(known.is_byte[ids])) / n, float(-(share * np.log2(share)).sum()),
    )


def quartiles(measured: DataFrame) -> DataFrame:
    """The quartiles of each group (lang, script, length) of enough texts; texts with equal measures count once."""
    group = ["lang", "script", "length"]
    different = measured.select(*group, "n_tokens", *FAR).distinct()
    found = [F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"{c}_quartiles") for c in FAR]
    return different.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *found).where(F.col("n") >= MEASURABLE).drop("n")


def distance(column: str) -> Column:
    """How many quartile distances a measure lies above the median of its group; null without quartiles."""
    low, median, high = (F.get(f"{column}_quartiles", F.lit(i)) for i in range(3))
    return (F.col(column) - median) / F.greatest(high - low, F.lit(NARROWEST[column]))


def judge(documents: DataFrame, vocabulary: str, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """The measures of every document and whether it is kept.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated
    windows.  ``kept``: not so, inside the bands of the text's main script (scripts
    without bands of their own take those under ``""``), and not far from the other
    texts of its language (column ``lang``, if there is one), script and length.  A
    null or empty text has no words and fails; repeated rows are judged alike.
    """
    language = F.coalesce(documents.lang, F.lit("")) if "lang" in documents.columns else F.lit("")
    keyed = documents.select(F.struct("doc_id", language.alias("lang")).alias("document"), "text")
    measured = map_texts(texts(keyed, "document"), lambda text: measure(text, os.fspath(vocabulary)), COLUMNS)
    measured = write_step(measured.select("document.*", *measured.columns[1:]), "token_measures")
    names = [c for c in measured.columns if c != "lang"]
    inside = F.lit(False)
    for script, band in bands.items():
        fits = (
            F.col("chars_per_token").between(*band.chars_per_token)
            & (F.col("byte_share") <= band.byte_share)
            & (F.col("token_entropy") >= F.least(F.lit(band.entropy_bits), band.entropy_share * F.log2(F.greatest("n_tokens", F.lit(1)))))
        )
        mine = F.col("script") == script if script else ~F.col("script").isin([s for s in bands if s])
        inside = inside | (mine & fits)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumns({"base_failed": failed, "length": F.floor(F.log2(F.greatest("word_chars", F.lit(1))))})
    compared = measured.join(F.broadcast(quartiles(measured.where("not base_failed"))), ["lang", "script", "length"], "left")
    far = (F.abs(distance("chars_per_token")) > FAR["chars_per_token"]) | (distance("token_entropy") < -FAR["token_entropy"])
    judged = compared.withColumn("kept", ~F.col("base_failed") & inside & ~F.coalesce(far, F.lit(False)))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in names if c not in first])
