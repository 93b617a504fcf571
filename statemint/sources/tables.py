"""Reading the table folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are
plain ``spark.read.parquet`` so projections and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_FILES = "statement_files"
STATEMENT_ROWS = "statement_rows"
CONVERSION_MANIFEST = "conversion_manifest"
CONVERTED_ROWS = "converted_rows"
LEDGER_TRANSACTIONS = "ledger_transactions"
LEDGER_ACCOUNTS = "ledger_accounts"
LEDGER_CATEGORIES = "ledger_categories"
LEDGER_PAGES = "ledger_pages"
IMPORT_ROWS = "import_rows"

LEDGER_COLUMNS = ("id", "account_id", "date", "name", "signed_amount_cents",
                  "amount_cents", "category_id", "currency", "created_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
