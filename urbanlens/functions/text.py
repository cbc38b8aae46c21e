"""String helpers shared by every job.

Raw request fields carry padding, doubled inner spaces and, in short rows,
SQL nulls.  The rules treat a null field as blank and strip the ASCII
white-space set (space, tab, newline, carriage return, vertical tab and form
feed) from both ends; Spark's ``trim`` only removes spaces, so ``btrim`` is
given the full set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters removed from both ends of a value.
WHITESPACE = " \t\n\r\x0b\x0c"
# The same set as a regular-expression character class.
WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: str | Column) -> Column:
    """The value, with a SQL null read as the empty string."""
    return F.coalesce(col_of(c), F.lit(""))


def strip(c: str | Column) -> Column:
    """Remove surrounding white space; null becomes blank."""
    return F.btrim(blank_if_null(c), F.lit(WHITESPACE))


def strip_upper(c: str | Column) -> Column:
    return F.upper(strip(c))


def collapse_whitespace(c: str | Column) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(col_of(c), WHITESPACE_CLASS + "+", " ")
