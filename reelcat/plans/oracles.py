"""SQL statements of what many jobs return, for checking them in DuckDB.

Each ``<job>.sql`` beside this module reads the stored tables as views named
after them.  ``{name}`` inside a statement stands for the statement
``name.sql`` as a subquery (for instance ``{clean_movies}``), expanded here,
so a statement can be written in terms of the results it is defined by.
"""

from __future__ import annotations

import re
from importlib import resources

PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _statements() -> dict[str, str]:
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8")
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    }


def _expand(name: str, texts: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"statement {name} refers to itself through {seen}")

    def inline(match: re.Match) -> str:
        ref = match.group(1)
        return f"({_expand(ref, texts, seen + (name,))})" if ref in texts else match.group(0)

    return PLACEHOLDER.sub(inline, texts[name])


def oracle_queries() -> dict[str, str]:
    """Every statement by job name, with its references to other statements inlined."""
    texts = _statements()
    return {name: _expand(name, texts) for name in sorted(texts)}
