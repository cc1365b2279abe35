"""Column expressions that turn raw export text into typed values.

All conversions are strict and total: text that does not have the expected
layout becomes NULL instead of raising, and nothing depends on the session
time zone.  Each conversion is guarded by a regular expression because
Spark's own casts are lenient (they trim spaces and accept partial dates
such as ``'01310'`` as the year 1310).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.  The end is
# \z, since $ also matches before a final line end.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Exactly 'yyyy-MM-dd HH:mm:ss'.
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: Column | str) -> Column:
    """True when the text is NULL or blank."""
    c = _col(c)
    return c.isNull() | (c == "")


def blank_to_null(c: Column | str) -> Column:
    """Blank text becomes NULL; other text is kept byte for byte."""
    c = _col(c)
    return F.when(c != "", c)


def text_to_int(c: Column | str) -> Column:
    """Plain decimal text rounded half away from zero to an int, else NULL.

    ``'2888.0'`` gives 2888, ``'01310'`` gives 1310, ``'1,5'`` gives NULL;
    values outside the int range give NULL.
    """
    c = _col(c)
    rounded = F.when(c.rlike(PLAIN_NUMBER), c).try_cast("decimal(38,0)")
    return rounded.try_cast("int")


def text_to_decimal(c: Column | str, precision: int, scale: int = 2) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c).try_cast(f"decimal({precision},{scale})")


def text_to_timestamp(c: Column | str) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' read as a wall-clock TIMESTAMP_NTZ.

    Impossible dates (``2018-02-30``), other layouts and extra characters
    give NULL.  TIMESTAMP_NTZ carries no zone, so nothing shifts.
    """
    c = _col(c)
    return F.when(c.rlike(WALL_CLOCK), c).try_cast("timestamp_ntz")


def text_to_timestamp19(c: Column | str) -> Column:
    """As ``text_to_timestamp`` on the first 19 characters only.

    Review exports carry milliseconds or a trailing carriage return that the
    source system ignored.
    """
    return text_to_timestamp(F.substring(_col(c), 1, 19))


def text_to_date(c: Column | str) -> Column:
    """The calendar date of a wall-clock timestamp text."""
    return F.to_date(text_to_timestamp(c))


def converts(kind: str, c: Column | str) -> Column:
    """The typed value of ``c`` under the conversion ``kind``, such as 'int' or 'decimal(10,2)'."""
    if kind == "int":
        return text_to_int(c)
    if kind.startswith("decimal"):
        precision, scale = map(int, re.findall("[0-9]+", kind))
        return text_to_decimal(c, precision, scale)
    if kind == "timestamp":
        return text_to_timestamp(c)
    if kind == "timestamp19":
        return text_to_timestamp19(c)
    raise ValueError(f"unknown conversion {kind!r}")
