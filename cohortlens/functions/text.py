"""Text expressions shared by the profile operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from both ends of a value: the Unicode White_Space
# characters plus the information separators U+001C..U+001F, in code point
# order (the set Python's str.strip() removes).
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Unicode white space only, used to split labels into tokens.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL.

    ``trim`` with an explicit character set runs without a regular
    expression, about three times faster than an anchored regex replace.
    """
    return F.trim(_col(c), F.lit(STRIP_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or white space only."""
    col = _col(c)
    return col.isNull() | (strip(col) == F.lit(""))


def plain_name(c: Column | str) -> Column:
    """A name in lower case, each run of white space one space, none outside; NULL if nothing remains."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(_col(c)), WHITE_SPACE_CLASS + "+", " ")), F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
