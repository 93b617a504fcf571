"""Folders of real bank spreadsheets to canonical transactions.

Each bank is a folder and a function from decoded sheet grids to canonical rows.
The paths to convert are picked from names and manifest first; only their content
is decoded, once, and each output is read from that copy.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date
from statemint.functions.files import output_name
from statemint.functions.money import MONEY, decimal_text, try_cast
from statemint.functions.text import strip_ws
from statemint.operators import accounts as acc
from statemint.operators import categorize as cz
from statemint.operators import files as fl
from statemint.operators import statements as st
from statemint.plans.common import open_tables
from statemint.plans.convert import CONVERTED_COLUMNS, log_counts, record_conversion
from statemint.plans.imports import (PUBLISHED_COLUMNS, SOURCE_COLUMNS, csv_rows, find_new_rows, import_report,
                                     publish_new_rows, report_unresolved, supplied_by_csv)
from statemint.sources.protected import unlocked_workbooks
from statemint.sources.store import Commit, Store
from statemint.sources.tables import Tables
from statemint.sources.workbooks import decode_workbooks

log = logging.getLogger(__name__)

DEFAULT_PASSWORD = "Contoh-2026"
# Ledger accounts that the folders belong to.
DEFAULT_ACCOUNTS = {"/data/workbooks/layout_a/": "Tabungan Utama", "/data/workbooks/layout_b/": "Payroll 003",
                    "/data/protected/layout_a/": "Tabungan Utama"}

# Labels of the second bank's sheets and the columns they fill.
SECOND_BANK_LABELS = {"Tanggal": "date", "Mutasi": "amount", "Keterangan": "name", "Mata Uang": "currency",
                      "Cabang": "notes"}


def second_bank_rows(grid: DataFrame) -> DataFrame:
    """The second bank's transform: day-first dates become ISO dates where they
    exist, and amounts marked ``DB`` under ``Jenis`` are money out."""
    rows = st.conform_sheets(grid, SECOND_BANK_LABELS, keep={"direction": "Jenis"}).where("date <> ''")
    day_first = F.regexp_replace("date", "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    amount = F.coalesce(try_cast(F.round(decimal_text("amount"), 2), MONEY), F.lit(0).cast(MONEY))
    out = F.upper(strip_ws("direction")) == "DB"
    return (rows.withColumn("date", F.when(is_iso_date(day_first), day_first).otherwise(F.col("date")))
            .withColumn("amount", F.when(out, -amount).otherwise(amount).cast(MONEY))
            .withColumn("account", F.lit("Bank B")).drop("direction"))


@dataclass(frozen=True)
class Bank:
    """Where a bank's spreadsheets lie, and how their grids become canonical rows."""

    folder: str
    rows: Callable[[DataFrame], DataFrame]
    table: str = "statement_workbooks"
    password: str | None = field(default=None, repr=False)


FIRST_BANK = Bank("/data/workbooks/layout_a/", st.canonical_transactions)
SECOND_BANK = Bank("/data/workbooks/layout_b/", second_bank_rows)


def protected_bank(password: str) -> Bank:
    """The first bank's spreadsheets that need a password."""
    return Bank("/data/protected/layout_a/", st.canonical_transactions, "protected_workbooks", password)


def folder_workbooks(workbooks: DataFrame, folder: str) -> DataFrame:
    """``path, length, modification_time`` of a folder's spreadsheets that can be converted by name and size."""
    below = workbooks.where(F.col("path").startswith(folder))
    return fl.scan_statement_files(below.select("path", "modification_time", F.octet_length("content").alias("length")))


def bank_workbooks(t: Tables, banks: Sequence[Bank]) -> DataFrame:
    """``folder_workbooks`` of several banks, with the bank's ``folder``."""
    found = [folder_workbooks(getattr(t, bank.table), bank.folder).withColumn("folder", F.lit(bank.folder)) for bank in banks]
    return reduce(DataFrame.unionByName, found)


def decoded(workbooks: DataFrame, paths: DataFrame, store: Store, run_id: str,
            password: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Grid rows of the given paths, and ``path, error`` of those that can't be read."""
    files = workbooks.join(paths.select("path"), "path", "left_semi")
    if password is not None:
        files = unlocked_workbooks(files, password)
    found = store.stage(run_id, "decoded", decode_workbooks(files))
    return (found.where("row_no is not null").drop("error"),
            found.where("error is not null").select("path", "error"))


def convert_folders(t: Tables, banks: Sequence[Bank], commit: Commit, supplied: DataFrame | None = None) -> DataFrame:
    """Convert the workbooks in the folders of ``banks`` that no earlier run converted.

    Of several with one output name, the smallest path is converted.  Writes
    their CSV files, manifest rows and converted rows with ``commit``; workbooks
    that can't be read are listed in ``unreadable_workbooks`` and stay pending.
    Returns the canonical rows; with ``supplied(path)``, those of every other
    workbook, also where a workbook of the same name gets the CSV.
    """
    store, run_id = commit.store, commit.run_id
    listed = store.stage(run_id, "listed", bank_workbooks(t, banks))
    status = store.stage(run_id, "status", fl.conversion_status(listed, store.manifest(t.conversion_manifest), listed))
    todo = status.where(F.col("status") == "converted").select("path", "output_name")
    wanted = todo if supplied is None else status.select("path", "output_name").join(supplied, "path", "left_anti")
    rows, errors = [], []
    for bank in banks:
        paths = wanted.where(F.col("path").startswith(bank.folder))
        grid, unread = decoded(getattr(t, bank.table), paths, store, run_id, bank.password)
        rows.append(bank.rows(grid).join(wanted, "path").select(*CONVERTED_COLUMNS))
        errors.append(unread)
    unreadable = store.write_table("unreadable_workbooks", reduce(DataFrame.unionByName, errors))
    converted = todo.join(unreadable, "path", "left_anti")
    found = store.stage(run_id, "rows", reduce(DataFrame.unionByName, rows))
    record_conversion(commit, found if supplied is None else found.join(converted, "path", "left_semi"), converted)
    log_counts(status.join(unreadable, "path", "left").withColumn(
        "status", F.when(F.col("error").isNotNull(), "failed").otherwise(F.col("status"))))
    return found


def _convert(spark: SparkSession, folder: str, store: Store | None, bank: Bank) -> DataFrame:
    store = store or Store.fresh(spark, "convert-workbooks")
    with store.commit() as commit:
        rows = convert_folders(open_tables(spark, folder), [bank], commit)
    return rows


def convert_workbooks(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Convert the first bank's spreadsheets that no earlier run converted."""
    return _convert(spark, folder, store, FIRST_BANK)


def convert_second_bank(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Convert the second bank's spreadsheets that no earlier run converted."""
    return _convert(spark, folder, store, SECOND_BANK)


def convert_protected_workbooks(spark: SparkSession, folder: str, store: Store | None = None,
                                password: str = DEFAULT_PASSWORD) -> DataFrame:
    """Convert the password-protected spreadsheets that no earlier run converted.

    Files are decrypted in memory.  One that the password does not open is listed
    as unreadable and stays pending.
    """
    return _convert(spark, folder, store, protected_bank(password))


def import_workbooks(spark: SparkSession, folder: str, store: Store | None = None, password: str = DEFAULT_PASSWORD,
                     account_names: dict[str, str] | None = None) -> DataFrame:
    """Publish every transaction of all banks' spreadsheets that the ledger lacks, with its rule category.

    ``account_names`` gives the ledger account of each folder.  A workbook that was
    converted before supplies its converted rows, any other is read now.  Folders
    without a ledger account are reported and supply nothing.  Conversions, batches
    and ledger rows become visible together, at the end.  Returns the published rows.
    """
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "import-workbooks")
    banks = [FIRST_BANK, SECOND_BANK, protected_bank(password)]
    names = DEFAULT_ACCOUNTS | (account_names or {})
    with store.commit() as commit:
        folders = spark.createDataFrame([(bank.folder, names[bank.folder]) for bank in banks], "path string, account_name string")
        accounts = acc.resolve_accounts(folders, t.ledger_accounts)
        report_unresolved(store, accounts, t.ledger_accounts)
        listed = store.stage(commit.run_id, "workbooks", bank_workbooks(t, banks))
        resolved = listed.select("path", "folder").join(accounts.withColumnRenamed("path", "folder"), "folder")
        supplied = supplied_by_csv(store, listed.select("path", output_name("path").alias("output_name")),
                                   t.conversion_manifest)
        old = supplied.join(csv_rows(store, t.converted_rows), "output_name").select(*SOURCE_COLUMNS)
        read = convert_folders(t, banks, commit, supplied.select("path"))
        sources = old.unionByName(read.withColumnRenamed("row_no", "source_row").select(*SOURCE_COLUMNS))
        ledger = store.ledger(t.ledger_transactions)
        new = store.stage(commit.run_id, "new_rows", find_new_rows(sources, resolved, ledger, store, commit.run_id))
        batches, published = publish_new_rows(commit, new, ledger, categories=t.ledger_categories)
    import_report(store, batches)
    missing = cz.category_list_issues(t.ledger_categories).where("issue = 'rule_category_missing'")
    for row in store.write_table("missing_categories", missing.select("name")).collect():
        log.warning("category %r is missing from the category list", row.name)
    return published.withColumnRenamed("row_no", "source_row").select(*PUBLISHED_COLUMNS, "category_id")


def conform_columns(spark: SparkSession, folder: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """The second bank's sheets in the target columns, as the text of their cells."""
    t = open_tables(spark, folder)
    listed = folder_workbooks(t.statement_workbooks, SECOND_BANK.folder)
    grid, _ = decoded(t.statement_workbooks, listed, Store.fresh(spark, "conform"), "grid")
    return st.conform_sheets(grid, mapping or SECOND_BANK_LABELS)
