"""Numeric coercion and comment time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.functions.text import col, strip_ws

# A decimal number as text: sign, digits with an optional fraction, exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_double(c: Column | str, source: T.DataType | None = None) -> Column:
    """A double, with NaN, infinities and non-numeric text as NULL.

    Text must look like a number (Java would otherwise accept '1d' or 'NaN').
    """
    c = col(c)
    if source is None or isinstance(source, T.StringType):
        text = strip_ws(c.cast("string"))
        value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    else:
        value = c.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def truncated_int(c: Column | str, source: T.DataType | None = None, dtype: str = "int") -> Column:
    """An integer truncated toward zero; junk, NaN and overflow give NULL."""
    if source is not None and isinstance(source, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return col(c).try_cast(dtype)
    return finite_double(c, source).try_cast(dtype)


def first_digit_run(c: Column | str) -> Column:
    """The first run of ASCII digits as int, else NULL."""
    return F.nullif(F.regexp_extract(col(c), "([0-9]+)", 1), F.lit("")).try_cast("int")


# Accepted comment time shapes: a date, optionally followed by a space or 'T'
# and hours:minutes, optional seconds and an optional fraction of seconds.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse_comment_time(c: Column | str) -> Column:
    """Parse one time text on its own; anything but the accepted shapes is NULL.

    Impossible calendar values (2023-02-30, month 13, hour 25) are NULL too.
    """
    text = strip_ws(c)
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))

