"""Column expressions on small inline inputs, including odd values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from statemint.functions.dates import is_iso_date, parse_statement_date
from statemint.functions.files import output_name
from statemint.functions.money import decimal_text, parse_amount_cell, to_cents
from statemint.functions.rules import classify
from statemint.functions.text import match_key, name_key


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amount_text_cells(spark):
    values = [None, "", "invalid", "1,000,000.00", "Rp1,000,000.00", "500,000.00", "1,000", "1,000.5",
              "1.000,00", "(500.00)", "inf", "nan", "1_000", " Rp 12.50 ", "-1,250.00", "9" * 40]
    got = one(spark, lambda c: parse_amount_cell(c), values)
    assert got == [Decimal(x) for x in ["0", "0", "0", "1000000", "1000000", "500000", "10", "100.05", "1000",
                                        "0", "0", "0", "0", "12.50", "-1250", "0"]]


def test_amount_number_cells(spark):
    df = spark.createDataFrame([("100", "number"), ("100.5", "number"), ("1000", "number"),
                                ("0.125", "number"), ("1.5E3", "number"), ("1000", None)], "c string, k string")
    got = [r[0] for r in df.select(parse_amount_cell("c", "k")).collect()]
    assert got == [Decimal("100"), Decimal("100.5"), Decimal("1000"), Decimal("0.13"), Decimal("1500"),
                   Decimal("10")]


def test_statement_dates(spark):
    values = ["02 Apr 2025", "15 Jan 2024", "31 Dec 2023", None, "", "invalid date", "2 apr 2025",
              "02 Mei 2025", "31 Feb 2025", "April 2 2025", " 05 JUN 2024 ", "29 Feb 2024", "29 Feb 2023"]
    got = one(spark, lambda c: parse_statement_date(c), values)
    assert got == ["2025-04-02", "2024-01-15", "2023-12-31", "", "", "invalid date", "2025-04-02",
                   "02 Mei 2025", "31 Feb 2025", "April 2 2025", "2024-06-05", "2024-02-29", "29 Feb 2023"]


def test_date_cells_keep_day(spark):
    df = spark.createDataFrame([("2025-04-02 00:00:00", "date")], "c string, k string")
    assert df.select(parse_statement_date("c", "k")).first()[0] == "2025-04-02"


def test_iso_check(spark):
    got = one(spark, lambda c: is_iso_date(c), ["2025-01-31", "2025-02-30", "2025-1-3", "0000-01-01", None, ""])
    assert got == [True, False, False, False, False, False]


def test_name_keys(spark):
    values = ["  Shopee   Pay ", None, "straße", "a\tb\nc d\u001fe", "ｆｕｌｌ", "café"]
    assert one(spark, lambda c: name_key(c), values) == ["SHOPEE PAY", "", "STRASSE", "A B C D E", "ＦＵＬＬ", "CAFÉ"]
    assert one(spark, lambda c: match_key(c), [" shopee  pay "]) == ["SHOPEE  PAY"]


def test_name_key_is_idempotent(spark):
    values = ["  x  y ", "Ä b", "ß ẞ"]
    once = one(spark, lambda c: name_key(c), values)
    assert one(spark, lambda c: name_key(c), once) == once


def test_cents_half_even(spark):
    got = one(spark, lambda c: to_cents(decimal_text(c)), ["150000.0", "-25000.55", "0.0", "0.125", "0.135",
                                                          "1,500,000.00", "1e3", "nan", "", None, "9e30"])
    assert got == [15000000, 2500055, 0, 12, 14, 150000000, 100000, None, None, None, None]


def test_output_names(spark):
    values = ["statement.xlsx", "/path/to/file.xlsx", "multi.part.name.xlsx", "x (2).xlsx", ".xlsx", "noext",
              "/a/..b.c"]
    assert one(spark, lambda c: output_name(c), values) == [
        "statement_converted.csv", "file_converted.csv", "multi.part.name_converted.csv",
        "x (2)_converted.csv", ".xlsx_converted.csv", "noext_converted.csv", "..b_converted.csv"]


@pytest.mark.parametrize("name,category", [
    ("Pembayaran BPJS Kesehatan Keluarga", "Insurance"), ("TRF GAJI BULANAN", "Salary"),
    ("Biaya  transfer SEABANK", "Fees"), ("PENGAJIAN MASJID", "Salary"), ("Ring Shoes Care", "Shopping"),
    ("Zakat Fitrah", "Gifts & Donations"), ("Indomaret", None), ("", None), ("ＳＨＯＰＥＥ", None),
    ("marugame bandung", "Food & Drink"), ("bank rakyat indonesia", "Loan Payments"),
])
def test_rules(spark, name, category):
    assert one(spark, lambda c: classify(name_key(c)), [name]) == [category]
