"""Ordered keyword rules that give a transaction its category.

A rule is a category and a list of keywords.  The first rule with a keyword
found anywhere in the name key wins; no hit gives null.  Keywords are plain
substrings by default, so no regular expression is evaluated per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from statemint.functions.text import _col


@dataclass(frozen=True)
class Rule:
    category: str
    keywords: tuple[str, ...]
    regex: bool = False   # True: keywords are Java regular expressions

    def hit(self, key: Column) -> Column:
        parts = [key.rlike(k) if self.regex else F.contains(key, F.lit(k)) for k in self.keywords]
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out


# Default rule list in priority order: category and its upper-case keywords.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("Fees", ("BIAYA TRANSAKSI BANK", "BIAYA ADMINISTRASI", "BIAYA TRANSFER")),
    Rule("Insurance", ("BPJS KESEHATAN",)),
    Rule("Salary", ("SALARY", "GAJI")),
    Rule("Taxes", ("SAMSAT",)),
    Rule("Gifts & Donations", ("MESJID", "QURBAN", "ZAKAT", "MASJID")),
    Rule("Travel", ("TRAVELOKA",)),
    Rule("Cash Out", ("SEABANK", "SAQU INDONESIA")),
    Rule("Loan Payments", ("BANK RAKYAT INDONESIA",)),
    Rule("Shopping", ("SHOPEE", "TOKOPEDIA")),
    Rule("Shopping", ("SHOES AND CARE", "RING SHOES CARE")),
    Rule("Food & Drink", ("MARUGAME",)),
)


def rule_categories(rules=DEFAULT_RULES) -> list[str]:
    """Distinct categories of a rule list, in rule order."""
    seen: list[str] = []
    for r in rules:
        if r.category not in seen:
            seen.append(r.category)
    return seen


def rule_position(key, rules=DEFAULT_RULES) -> Column:
    """1-based position of the first rule that hits the key, else null."""
    key = _col(key)
    out = None
    for i, r in reversed(list(enumerate(rules, start=1))):
        out = F.when(r.hit(key), F.lit(i)) if out is None else F.when(r.hit(key), F.lit(i)).otherwise(out)
    return out


def classify(key, rules=DEFAULT_RULES) -> Column:
    """Category of the first rule that hits the key; '' and no hit give null."""
    key = _col(key)
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        out = F.when(r.hit(key), F.lit(r.category)).otherwise(out)
    return out
