"""Exact byte-pair encoding by one pass over the prefixes of each word.

Merging pairs in rank order is not the only way to the ids of a word.  Every
prefix of it has one encoding, so one *last token*.  A token that ends at a
prefix is that last token exactly when the merges would never join it with the
last token of what comes before.  So one pass over a word stores the last token
of every prefix: an automaton over all tokens lists those that end there, a test
of the pair finds the right one, and following the stored tokens back from the
end gives the ids.  The time is linear in the word, however long it is.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame

from reelcat.llm.texts import map_slices, texts
from reelcat.llm.vocabularies import byte_characters, read_vocabulary

REMEMBERED = 400_000
NEVER = 1 << 40


def _common(kind: str) -> str:
    """Characters below U+0370 whose Unicode category begins with ``kind``, for use in a pattern."""
    return "".join(c for c in map(chr, range(0x370)) if unicodedata.category(c).startswith(kind))


# How vocabularies with word ends split a text: contractions, letter runs, single digits, symbol runs.
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_common('L')}]+|[{_common('N')}]|[^\s{_common('L')}{_common('N')}]+")
# Case and class of other characters depend on the Unicode version; the tokenizers library splits texts that hold any.
RARE = re.compile(r"[^\x00-\x1B\x20-\u036F\u2010-\u2027\u20AC]")


class PrefixEncoder(dict):
    """The ids of each word for one vocabulary of tokens, merges and a word-end mark; keeps those of common words."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], word_end: str) -> None:
        import ahocorasick

        def symbols(token: str) -> str:
            """A token with its word end folded into its last character, so that lengths agree with the text."""
            if word_end and token.endswith(word_end):
                token = token[: -len(word_end)]
                return token[:-1] + self.last(token[-1])
            return token

        ids = {symbols(token): i for token, i in vocabulary.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        # The tokens at the left and right edge of each token, with the rank of the merge that uses each up.
        self.left = {i: [(i, NEVER)] for i in ids.values()}
        self.right = {i: [(i, NEVER)] for i in ids.values()}
        matches = {i: token for token, i in ids.items() if len(token) == 1}
        for rank, (a, b) in enumerate(merges):
            first, second = symbols(a), symbols(b)
            token, one, two = ids[first + second], ids[first], ids[second]
            self.merge_rank[one, two] = rank
            self.left[token] = [(token, NEVER), (one, rank), *self.left[one][1:]]
            self.right[token] = [(token, NEVER), (two, rank), *self.right[two][1:]]
            if one in matches and two in matches and not self._joined(one, two, rank):
                matches[token] = first + second
        self.automaton = ahocorasick.Automaton()
        for i, token in matches.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.bytes = byte_characters()
        self.folds = bool(word_end)

    @staticmethod
    def last(character: str) -> str:
        return chr(ord(character) + 0x1000)

    def _joined(self, one: int, two: int, until: int = NEVER) -> bool:
        """Whether merges before rank ``until`` join a part of ``one`` with a part of ``two``.

        They do if both parts still stand alone when the pair's turn comes; of
        equal pairs the leftmost is merged first.
        """
        ranks = self.merge_rank
        for a, a_used in self.right[one]:
            for b, b_used in self.left[two]:
                if (a, b) in ranks and ranks[a, b] < a_used and ranks[a, b] <= b_used and ranks[a, b] < until:
                    return True
        return False

    def _apart(self, one: int, two: int) -> bool:
        found = self.pairs.get((one, two))
        if found is None:
            if len(self.pairs) >= 2 * REMEMBERED:
                self.pairs.clear()
            found = self.pairs[one, two] = not self._joined(one, two)
        return found

    def __missing__(self, word: str) -> list[int]:
        text = word if word.isascii() and word.isprintable() else "".join(map(self.bytes.__getitem__, word.encode()))
        if self.folds:
            text = text[:-1] + self.last(text[-1])
        last: list[tuple[int, int] | None] = [None] * len(text)
        for end, match in self.automaton.iter(text):
            if last[end] is None:
                token, length = match
                before = last[end - length] if end >= length else None
                if end < length or (before and self._apart(before[0], token)):
                    last[end] = match
        ids, end = [], len(text) - 1
        while end >= 0:
            token, length = last[end]
            ids.append(token)
            end -= length
        ids.reverse()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class WordVocabulary:
    """A lower-casing vocabulary file with word ends: text to ids and back."""

    def __init__(self, path: str) -> None:
        content = read_vocabulary(path)
        model = content["model"]
        self.encoder = PrefixEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {a["content"]: a["id"] for a in content["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (model["vocab"] | self.special).items()}
        library = tokenizers.Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer[0]

    def encode(self, text: str) -> list[int]:
        if self.split and self.split.search(text):
            parts = self.split.split(text)
            return [i for p in parts for i in ([self.special[p]] if p in self.special else self.encode(p))]
        words = WORDS.findall(plain := unicodedata.normalize("NFC", text).lower())
        if RARE.search(plain):
            words = [w for w, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return list(chain.from_iterable(map(self.encoder.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def word_vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and token_ids of every document, special tokens in a text included.

    A null or empty text has no ids; repeated rows are encoded alike.
    """

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        known = word_vocabulary(vocabulary)
        for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
            yield doc_id, known.encode(text.as_py())

    return map_slices(texts(documents), rows, "doc_id bigint, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, token_ids and the text they stand for: the vocabulary's tokens joined by spaces."""

    def rows(part: pa.RecordBatch) -> Iterator[tuple]:
        known = word_vocabulary(vocabulary)
        for doc_id, ids in zip(part.column(0).to_pylist(), part.column(1), strict=True):
            ids = ids.values.to_numpy() if ids.is_valid else []
            yield doc_id, ids, known.decode(ids)

    return map_slices(encoded.select("doc_id", "token_ids"), rows, "doc_id bigint, token_ids array<int>, text string")
