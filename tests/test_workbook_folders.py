"""Folders of spreadsheets, with values written by hand."""

import pytest

from statemint.operators.statements import conform_sheets
from statemint.sources.store import Commit

LABELS = ["No", "Date", "Remarks", "Incoming Transactions (IDR)", "Outgoing Transactions (IDR)", "Balance (IDR)"]


def test_conform_columns_takes_leftmost_label(spark):
    # made-up grid: two labels stand for the amount, and one is a target's own name
    grid = spark.createDataFrame([
        ("/b", 1, ["Value", "amount", "When", None, "When"], None), ("/b", 2, ["5", "6", "2025-01-02 00:00:00", "x", "no"],
                                                                ["text", "number", "date", "text", "text"]),
        ("/b", 3, [None, "7"], None), ("/b", 4, ["", None], None), ("/c", 2, ["9"], None), ("/c", 1, [None], None)],
        "path string, row_no int, cells array<string>, kinds array<string>")
    rows = conform_sheets(grid, {"Value": "amount", "When": "date"}, target=("date", "amount", "notes")).collect()
    assert sorted(map(tuple, rows)) == [("/b", 2, "2025-01-02", "5", ""), ("/b", 3, "", "", ""), ("/c", 2, "", "", "")]
