"""Text helpers for titles, codes and lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: spaces, tabs, newlines, no-break spaces.  By default ``trim`` only removes ASCII spaces.
_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode_space(col: Column | str) -> Column:
    """The text without Unicode white space at both ends; null stays null."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(_SPACE))


def is_placeholder(stripped: Column) -> Column:
    """True for a missing value: null, empty, or ``nan`` in any case."""
    return stripped.isNull() | (stripped == "") | (F.lower(stripped) == "nan")


def title_key(title: Column | str) -> Column:
    """Lookup key of a title: stripped text, or null for a placeholder."""
    stripped = strip_unicode_space(title)
    return F.when(is_placeholder(stripped), F.lit(None).cast("string")).otherwise(stripped)


def null_if_unknown(col: Column, tokens: tuple[str, ...]) -> Column:
    """Null when the text is empty or equals one of ``tokens`` in any case."""
    return F.when(col.isNull() | (col == "") | F.lower(col).isin(*tokens),
                  F.lit(None).cast("string")).otherwise(col)
