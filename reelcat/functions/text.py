"""Text normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.split`` sees it: Java's White_Space
# property (tab to carriage return, space, U+0085, NBSP U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, ideographic space U+3000)
# plus the four information separators U+001C-U+001F.
WS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def col(c: Column | str) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: Column | str) -> Column:
    """Every run of white space becomes one ASCII space."""
    return F.regexp_replace(col(c), WS + "+", " ")


def normalize_text(c: Column | str) -> Column:
    """Collapse white space runs, then strip spaces and '/' from both ends."""
    return F.btrim(collapse_ws(c), F.lit(" /"))


def strip_ws(c: Column | str) -> Column:
    """Remove white space (NBSP and U+3000 included) from both ends."""
    return F.regexp_replace(col(c), f"^{WS}+|{WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """NULL, or nothing but white space."""
    return col(c).isNull() | (strip_ws(c) == "")


def blank_to_null(c: Column | str) -> Column:
    """Exactly '' becomes NULL; white space alone stays."""
    return F.nullif(col(c), F.lit(""))


def unescape_html(c: Column | str) -> Column:
    """Decode HTML character references (``&nbsp;``, ``&amp;``, ``&#20013;``)."""
    return F.when(col(c).contains("&"), F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"),
        F.replace(col(c), F.lit("&apos;"), F.lit("'")),
    )).otherwise(col(c))


def split_clean(c: Column | str, delimiters: str) -> Column:
    """Split on a regex, trim each part, drop blank parts; NULL for no parts."""
    parts = F.filter(F.transform(F.split(col(c), delimiters), strip_ws), lambda p: p != "")
    return F.when(F.size(parts) > 0, parts)


def join_list(c: Column | str, sep: str = ",") -> Column:
    """Join a list column; NULL stays NULL."""
    return F.array_join(col(c), sep)
