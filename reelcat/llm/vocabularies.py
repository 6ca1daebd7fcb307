"""Public tokenizer vocabularies, read once per Python process from files the caller names."""

from __future__ import annotations

import json
import os
from functools import lru_cache

# How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others take the
    characters from code point 256 on, in byte order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@lru_cache(maxsize=4)
def byte_level_encoding(path: str):
    """An encoder for a byte-level BPE vocabulary file whose ids follow the merge order."""
    import tiktoken

    content = read_vocabulary(path)
    byte_of = {c: b for b, c in byte_characters().items()}
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=WORDS,
        mergeable_ranks={bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
                         if not any(token == a["content"] for a in content["added_tokens"])},
        special_tokens={a["content"]: a["id"] for a in content["added_tokens"]},
    )
