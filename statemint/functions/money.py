"""Money parsing.  Amounts are DECIMAL(18,2), cents are BIGINT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statemint.functions.text import _col, strip_ws

MONEY = "decimal(18,2)"
# Wide enough for every BIGINT cent value with 18 fractional digits to spare.
_WIDE = "decimal(38,18)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def try_cast(c, data_type: str) -> Column:
    """Cast that gives null instead of failing (ANSI mode is on)."""
    return _col(c).try_cast(data_type)


def amount_cell(cell, kind=None) -> Column:
    """Statement amount cell to money, null where it holds no amount.

    A 'number' cell is its decimal value rounded half up to two places.
    Text assumes two implied decimals: every ',' and '.' is removed, then
    every 'Rp', then the surrounding white space; an optional sign followed
    by ASCII digits is divided by 100.  Anything else, '' and values beyond
    DECIMAL(18,2) give null.
    """
    cell = F.coalesce(_col(cell), F.lit(""))
    number = try_cast(F.round(try_cast(strip_ws(cell), _WIDE), 2), MONEY)
    digits = strip_ws(F.replace(F.translate(cell, ",.", ""), F.lit("Rp"), F.lit("")))
    text = F.when(
        digits.rlike(r"^[+-]?[0-9]+$"),
        try_cast(F.try_divide(try_cast(digits, "decimal(38,0)"), F.lit(100)), MONEY),
    )
    return text if kind is None else F.when(
        F.coalesce(_col(kind), F.lit("text")) == "number", number).otherwise(text)


def parse_amount_cell(cell, kind=None) -> Column:
    """As ``amount_cell``, with 0 where the cell holds no amount."""
    cell = F.coalesce(_col(cell), F.lit(""))
    return F.when(cell == "", _zero()).otherwise(F.coalesce(amount_cell(cell, kind), _zero()))


def decimal_text(c) -> Column:
    """Text with every ',' removed and white space trimmed, read as a decimal
    number in plain or exponent notation; null when it does not read."""
    return try_cast(strip_ws(F.replace(_col(c), F.lit(","), F.lit(""))), _WIDE)


def round_money(c) -> Column:
    """Round half to even to two decimals; null beyond DECIMAL(18,2)."""
    return try_cast(F.bround(_col(c), 2), MONEY)


def to_cents(c, absolute: bool = True) -> Column:
    """Amount times 100 rounded half to even, as BIGINT; null on overflow."""
    c = _col(c)
    if absolute:
        c = F.abs(c)
    return try_cast(F.bround(c * F.lit(100), 0), "bigint")


def ledger_cents(signed, unsigned) -> Column:
    """Key cents of a ledger row: |signed| unless null or 0, else |amount|."""
    return F.abs(F.coalesce(F.nullif(_col(signed), F.lit(0)), _col(unsigned), F.lit(0)))
