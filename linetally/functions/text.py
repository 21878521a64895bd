"""Column expressions for line-oriented text.

Delimited log lines follow a few small, exact rules: which characters count as
white space when trimming, how trailing empty fields are treated when
splitting, and when a field is a valid integer.  Every rule here is a built-in
Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set stripped by Java's String.trim() and
# treated as "not visible" by the blank-line rule.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optional sign followed by ASCII digits and nothing else (\A and \z, unlike
# ^ and $, do not accept a trailing line break).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Separators of whitespace tokenizing: space, tab, LF, CR and form feed.  A
# vertical tab, no-break space or ideographic space stays inside a word.
WHITESPACE_RUN = r"[ \t\n\r\f]+"


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_control(col: str | Column) -> Column:
    """Strip leading and trailing characters U+0000 to U+0020."""
    return F.btrim(as_column(col), F.lit(CONTROL_AND_SPACE))


def is_blank(col: str | Column) -> Column:
    """True for NULL and for strings made only of characters U+0000 to U+0020."""
    c = as_column(col)
    return c.isNull() | (F.length(trim_control(c)) == 0)


def checked_long(col: str | Column) -> Column:
    """Parse a signed 64-bit integer; NULL when the text is not exactly one.

    A plain cast would accept padding such as ' 5 ' and decimals; here the
    text must be an optional sign and ASCII digits, and out-of-range values
    give NULL.
    """
    c = as_column(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def checked_int(col: str | Column) -> Column:
    """Parse a signed 32-bit integer with the rules of :func:`checked_long`."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def split_fields(col: str | Column, sep: str) -> Column:
    """Split on a single-character separator after dropping trailing separators.

    This gives the field list of Java's ``String.split`` with a literal
    separator: inner and leading empty fields stay, trailing ones go.
    """
    c = as_column(col)
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.split(F.rtrim(c, F.lit(sep)), pattern)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split array; NULL when the line has fewer fields."""
    return F.get(parts, index)


def upper_tokens(col: str | Column) -> Column:
    """Array of the non-empty, trimmed, upper-cased pieces of a line split on U+0020.

    Upper-casing uses full Unicode case mapping, so 'ß' becomes 'SS'.  Tabs,
    form feeds and punctuation inside a piece are kept.
    """
    pieces = F.transform(F.split(as_column(col), " "), lambda t: F.upper(trim_control(t)))
    return F.filter(pieces, lambda t: F.length(t) > 0)


def whitespace_tokens(col: str | Column) -> Column:
    """Array of the maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.filter(F.split(as_column(col), WHITESPACE_RUN), lambda t: F.length(t) > 0)


def first_space_field(col: str | Column) -> Column:
    """Text before the first U+0020, or the whole string when it has none."""
    return F.substring_index(as_column(col), " ", 1)


def path_segment(col: str | Column, index: int) -> Column:
    """Zero-based '/'-separated segment of a path; NULL when missing."""
    return F.get(F.split(as_column(col), "/"), index)
