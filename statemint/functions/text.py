"""Text normalization for names and dates.

Spark's ``trim`` removes only spaces and Java's ``\\s`` misses the no-break
space, so white space is spelled out as one explicit character class: the
characters Python's ``str.isspace`` accepts, which include tab, newline,
no-break space and the separators U+001C to U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a Java regex character class body.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
_WS = f"[{WHITESPACE_CLASS}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A character-set trim, not a regular expression, so it stays cheap when
    the optimizer copies it into pushed-down filters."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def collapse_ws(c) -> Column:
    """Replace every run of Unicode white space with one space."""
    return F.regexp_replace(_col(c), f"{_WS}+", " ")


def name_key(c) -> Column:
    """Dedup name key: null gives '', white space runs collapse to one
    space, the ends are trimmed and the text is upper-cased with full
    Unicode case mapping ('ß' becomes 'SS')."""
    return F.upper(F.trim(collapse_ws(F.coalesce(_col(c), F.lit("")))))


def match_key(c) -> Column:
    """Looser match-back key: trimmed and upper-cased, inner spacing kept."""
    return F.upper(strip_ws(F.coalesce(_col(c), F.lit(""))))


def lookup_key(c) -> Column:
    """Case-insensitive lookup key: lower-cased, nothing trimmed."""
    return F.lower(_col(c))
