"""A folder of small tables, made up by each test; tables that aren't given are empty."""

SCHEMAS = {
    "statement_files": "path string, length long, modification_time timestamp_ntz, account_name string, "
                       "password_protected boolean",
    "statement_rows": "path string, row_no int, cells array<string>, kinds array<string>",
    "conversion_manifest": "output_name string, path string, n_rows long, converted_at timestamp_ntz",
    "converted_rows": "output_name string, line_no int, date string, amount string, name string, currency string, "
                      "category string, tags string, account string, notes string",
    "ledger_accounts": "id string, name string, pos int, currency string",
    "ledger_categories": "id string, name string, pos int",
    "ledger_transactions": "id string, account_id string, date string, name string, signed_amount_cents long, "
                           "amount_cents long, category_id string, currency string, created_at timestamp_ntz",
    "import_rows": "import_id string, account_id string, path string, row_no int, date string, amount string, "
                   "name string, published boolean, staged_at timestamp_ntz",
}
LABELS = ["No", "Date", "Remarks", "Incoming Transactions (IDR)", "Outgoing Transactions (IDR)", "Balance (IDR)"]


def write_tables(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def statement(path, *records):
    """Sheet rows of a statement with ``(date, name, money out)`` records."""
    rows = [(path, 1, LABELS, None)]
    return rows + [(path, 2 + 2 * i, [str(i), day, name, "", out, ""], None) for i, (day, name, out) in enumerate(records)]
