"""Corrections of the ledger and of conversions, with values written by hand."""

import os
from datetime import datetime

import pytest

from statemint.operators import matching
from statemint.plans import corrections, imports
from tests.compare import diff, duckdb_rows
from tests.small_tables import SCHEMAS, statement, write_tables

DAY = datetime(2025, 6, 1)
CASES = {
    "match_transfers": corrections.TRANSFERS_SQL,
    "recurring_payments": corrections.RECURRING_SQL,
    "revert_imports": corrections.REVERTED_SQL,
    "remove_double_bookings": corrections.DOUBLE_BOOKINGS_SQL,
    "categorize_from_history": corrections.FROM_HISTORY_SQL,
    "probable_duplicates": corrections.PROBABLE_SQL,
    "sync_ledger_export": corrections.EXPORT_CHANGES_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_same_as_duckdb(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    found = getattr(corrections, name)(spark, folder)
    columns, wanted = duckdb_rows(folder, CASES[name])
    assert diff([tuple(r) for r in found.collect()], found.columns, wanted, columns) == ([], [])


def booked(i, account, date, cents, name="x", category=None, at=DAY):
    """A made-up ledger row."""
    return (i, account, date, name, cents, abs(cents), category, "IDR", at)


def test_transfers(spark):
    rows = [booked("a", "A", "2025-01-30", -500), booked("b", "B", " 2025-02-02", 500),    # three days, over a month's end
            booked("c", "A", "2025-03-01", -600), booked("d", "B", "2025-03-05", 600),     # four days
            booked("e", "A", "2025-03-01", -700), booked("f", "A", "2025-03-01", 700),     # one account
            booked("g", "A", "2025-03-01", -800), booked("h", "B", "2025-03-01", 800), booked("i", "C", "2025-03-02", 800),
            booked("j", "A", "2025-03-01", -900), booked("k", "A", "2025-03-01", 900), booked("l", "B", "2025-03-01", 900)]
    found = matching.match_transfers(spark.createDataFrame(rows, SCHEMAS["ledger_transactions"])).collect()
    assert sorted((r.out_id, r.in_id, r.in_date, r.cents) for r in found) == [("a", "b", "2025-02-02", 500), ("j", "l", "2025-03-01", 900)]


def test_common_amount_is_not_compared_pair_by_pair(spark):
    ids = spark.range(200_000).selectExpr(
        "cast(id as string) id", "concat('A', id % 2) account_id", "'2025-01-01' date", "'x' name",
        "if(id % 2 = 0, -100, 100) signed_amount_cents", "'IDR' currency")
    assert matching.match_transfers(ids).count() == 0


def test_transfers_shuffle_each_row_about_once(spark):
    """Made-up ledger; two rows of each amount, on all days of three years."""
    ids = spark.range(40_000).selectExpr(
        "cast(id as string) id", "concat('A', id % 2) account_id", "cast(date_add(date'2023-01-01', cast(id div 2 % 1000 as int)) as string) date",
        "'x' name", "if(id % 2 = 0, -1, 1) * (id div 2 + 1) signed_amount_cents", "'IDR' currency")
    kept = []

    def keep(df):
        kept.append(df.localCheckpoint())
        return kept[-1]

    assert matching.match_transfers(ids, materialize=keep).count() == 20_000
    assert sum(df.count() for df in kept) <= 40_000


def test_probable_duplicates_by_days(spark):
    new = spark.createDataFrame([("/s", 2, "A", 500, "2025-01-31", "Shop"), ("/s", 4, "A", 500, "31/01/2025", "Shop")],
                                "path string, row_no int, account_id string, cents long, date string, name string")
    held = spark.createDataFrame([(i, "A", 500, d, i) for i, d in [
        ("same", "2025-01-31"), ("three", "2025-02-03 "), ("four", "2025-02-04"), ("before", "2025-01-28")]]
        + [("other", "B", 500, "2025-01-31", "")], "id string, account_id string, cents long, date string, name string")
    found = matching.probable_duplicates(new, held).collect()
    assert sorted((r.row_no, r.id, r.days_apart) for r in found) == [(2, "before", 3), (2, "same", 0), (2, "three", 3)]


def test_unmatched_rows_in_reach(spark):
    """Made-up rows; only those with a counterpart are kept for the join."""
    keyed = spark.createDataFrame(
        [("/s", 2, "A", 500, "2025-01-31", "Shop"), ("/s", 4, "A", 500, "2025-01-29", "Cafe"), ("/s", 6, "A", 700, "2025-01-31", "Shop"),
         ("/s", 8, "A", 900, "2025-02-28", "Shop"), ("/s", 10, "A", 900, "31/01/2025", "Shop")],
        "path string, row_no int, account_id string, cents long, date string, name string")
    ledger = [booked("hand", "A", "2025-02-03", -500), booked("held", "A", "2025-01-29", 500, " cafe"), booked("far", "A", "2025-02-04", 700),
              booked("early", "A", " 2025-02-28", 900, "Rent"), booked("other", "B", "2025-01-31", 500)]
    kept = []
    new, unbacked = matching.unmatched_in_reach(keyed, spark.createDataFrame(ledger, SCHEMAS["ledger_transactions"]),
                                                materialize=lambda df: kept.append(df) or df)
    assert [(r.row_no, r.date) for r in new.collect()] == [(2, "2025-01-31")]
    assert [(r.id, r.date) for r in unbacked.collect()] == [("hand", "2025-02-03")]
    assert kept[-1].count() == 2


def test_reverted_import_leaves_older_entry(spark, tmp_path, store):
    ledger = [booked("old", "A", "2025-01-01", -500, "Lunch", at=datetime(2025, 1, 1)), booked("new", "A", "2025-01-01", -500, "lunch"),
              booked("other", "A", "2025-01-02", -500, "lunch")]
    rows = [("i1", "A", "/s", 2, "2025-01-01", "-5.00", "LUNCH ", True, DAY), ("i1", "A", "/s", 4, "2025-01-03", "-5", "gone", True, DAY),
            ("i2", "A", "/s", 2, "2025-01-02", "-5.00", "lunch", False, DAY)]
    folder = write_tables(spark, tmp_path, ledger_transactions=ledger, import_rows=rows)
    assert [r.id for r in corrections.revert_imports(spark, folder, ["i1", "i2", "unknown"], store).collect()] == ["new"]
    left = store.ledger(spark.read.parquet(f"{folder}/ledger_transactions.parquet"))
    assert sorted(r.id for r in left.collect()) == ["old", "other"]
    report = spark.read.parquet(store.path("tables", "reverted_imports", "*")).collect()
    assert [(r.import_id, r.without_ledger_row) for r in report] == [("i1", 1)]
    assert corrections.revert_imports(spark, folder, store=store).count() == 0


def test_history_votes(spark, tmp_path, store):
    ledger = [booked("1", "A", "2025-01-01", -1, "Kios Mawar", "food"), booked("2", "B", "2025-01-01", -1, "kios  mawar", "fun"),
              booked("3", "A", "2025-01-01", -1, "KIOS MAWAR"), booked("4", "A", "2025-01-01", -1, "kios mawar", "unknown"),
              booked("5", "A", "2025-01-01", -1, "nobody knows", "")]
    folder = write_tables(spark, tmp_path, ledger_transactions=ledger,
                          ledger_categories=[("food", "Food", 2), ("fun", "Fun", 1), (None, "None", 0)])
    found = corrections.categorize_from_history(spark, folder, store).collect()
    assert [tuple(r) for r in found] == [("3", "KIOS MAWAR", "fun", 1, 2)]
    now = {r.id: r.category_id for r in store.ledger(spark.read.parquet(f"{folder}/ledger_transactions.parquet")).collect()}
    assert now == {"1": "food", "2": "fun", "3": "fun", "4": "unknown", "5": ""}


def test_reverted_rows_can_be_imported_again(spark, tmp_path, store):
    folder = write_tables(spark, tmp_path, statement_files=[("/s/a.xlsx", 1, DAY, "a", False)], ledger_accounts=[("A", "A", 0, "IDR")],
                          statement_rows=statement("/s/a.xlsx", ("01 Jan 2025", "lunch", "1,00")))
    for _ in range(2):
        assert imports.import_statements(spark, folder, store).count() == 1
        assert corrections.revert_imports(spark, folder, store=store).count() == 1
