"""Tokenisation of comment text for term counts and sentiment weights.

A text is lower-cased and cut into maximal runs of Unicode letters.  A run
made only of Han characters yields its consecutive character pairs (one
character yields itself), since Chinese has no spaces between words; any
other run is one token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcat.functions.text import col

LETTER_RUN = r"\p{L}+"
HAN_RUN = r"^\p{IsHan}+$"


def tokens(c: Column | str) -> Column:
    """The token list of a text column; NULL text gives []."""
    runs = F.regexp_extract_all(F.lower(F.coalesce(col(c), F.lit(""))), F.lit(LETTER_RUN), 0)

    def expand(run: Column) -> Column:
        n = F.char_length(run)
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.substring(run, i, 2))
        return F.when(run.rlike(HAN_RUN) & (n > 1), pairs).otherwise(F.array(run))

    return F.flatten(F.transform(runs, expand))
