"""Date cells and ISO date checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statemint.functions.text import WHITESPACE_CLASS, _col, strip_ws

# English month abbreviations, January to December, matched in any case.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

_WS = f"[{WHITESPACE_CLASS}]+"
_ONE_SPACE_DMY = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_iso_date(c) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd."""
    c = _col(c)
    return F.coalesce(
        c.rlike(_ISO_SHAPE)
        & (F.substring(c, 1, 4) != "0000")
        & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def parse_statement_date(cell, kind=None) -> Column:
    """ISO text for a statement date cell.

    '' gives ''.  A cell of kind 'date' is already ``yyyy-MM-dd HH:mm:ss``
    and keeps its first 10 characters.  Text of the form day, English month
    abbreviation, 4-digit year that forms a real date becomes yyyy-MM-dd;
    anything else passes through as the original, untrimmed cell.
    """
    cell = F.coalesce(_col(cell), F.lit(""))
    # One space between the parts; Spark's date parser then reads the
    # English month abbreviation in any case and rejects impossible dates.
    t = F.regexp_replace(strip_ws(cell), _WS, " ")
    parsed = F.date_format(F.try_to_date(t, "d MMM yyyy"), "yyyy-MM-dd")
    shaped = t.rlike(_ONE_SPACE_DMY) & (F.substring(t, -4, 4) != "0000")
    out = F.when(shaped & parsed.isNotNull(), parsed).otherwise(cell)
    if kind is not None:
        out = F.when(F.coalesce(_col(kind), F.lit("text")) == "date",
                     F.substring(cell, 1, 10)).otherwise(out)
    return F.when(cell == "", F.lit("")).otherwise(out)
