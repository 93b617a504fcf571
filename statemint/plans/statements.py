"""Jobs over the upload listing and the decoded statement sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemint.operators import accounts as acc
from statemint.operators import files as fl
from statemint.operators import statements as st
from statemint.plans.common import listed_statements, open_tables
from statemint.plans.sql_text import (BOUND_CTE, CANONICAL_CTE, HEADERS_CTE, LISTED_CTE,
                                      OUTPUT_NAME)


def scan_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Statement spreadsheets a conversion run picks up."""
    return fl.scan_statement_files(open_tables(spark, folder).statement_files)


def output_names(spark: SparkSession, folder: str) -> DataFrame:
    """Converted CSV name of every listed file."""
    return fl.output_names(open_tables(spark, folder).statement_files)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed statements no earlier run converted, by output name."""
    t = open_tables(spark, folder)
    return fl.pending_files(listed_statements(t), t.conversion_manifest)


def conversion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Converted, skipped and failed counts of a conversion run over the
    listing, and the outputs it writes."""
    t = open_tables(spark, folder)
    status = fl.conversion_status(listed_statements(t), t.conversion_manifest,
                                  t.statement_rows.select("path").distinct())
    return fl.conversion_summary(status)


def stale_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows whose statement is gone or changed since."""
    t = open_tables(spark, folder)
    return fl.stale_conversions(t.conversion_manifest, t.statement_files)


def statement_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Statements whose sheet repeats a smaller path's sheet."""
    t = open_tables(spark, folder)
    return fl.statement_copies(listed_statements(t), t.statement_rows)


def find_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Header row of every decoded statement sheet."""
    return st.find_header_rows(open_tables(spark, folder).statement_rows)


def bind_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of each sheet read by header label."""
    return st.bind_header_columns(open_tables(spark, folder).statement_rows)


def select_record_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First row of each two-row statement record."""
    return st.statement_records(open_tables(spark, folder).statement_rows)


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming and outgoing amounts of every record as money."""
    return st.parse_amounts(st.statement_records(open_tables(spark, folder).statement_rows))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """ISO date text of every record where the cell parses."""
    return st.parse_dates(st.statement_records(open_tables(spark, folder).statement_rows))


def canonical_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every statement record in the eight-column schema with lineage."""
    return st.canonical_transactions(open_tables(spark, folder).statement_rows)


def balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Statement records whose running balance does not follow from the
    previous balance and the record's amount."""
    return st.balance_breaks(open_tables(spark, folder).statement_rows)


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger accounts in service order."""
    return acc.read_accounts(open_tables(spark, folder).ledger_accounts)


def resolve_accounts(spark: SparkSession, folder: str, override: str | None = None) -> DataFrame:
    """Ledger account of every listed statement; ``resolved`` is false for
    those that no account matches."""
    t = open_tables(spark, folder)
    return acc.resolve_accounts(listed_statements(t), t.ledger_accounts, override)


def account_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose names differ only in case."""
    t = open_tables(spark, folder)
    return acc.account_name_collisions(t.ledger_accounts, listed_statements(t))


# -- What these jobs return, stated in DuckDB SQL (compared in tests) ---------

SCANNED_FILES_SQL = "WITH " + LISTED_CTE + " SELECT path, length, modification_time FROM listed"

OUTPUT_NAMES_SQL = f"SELECT path, {OUTPUT_NAME} AS output_name FROM statement_files"

PENDING_FILES_SQL = "WITH " + LISTED_CTE + f""" SELECT path, {OUTPUT_NAME} AS output_name FROM listed
WHERE {OUTPUT_NAME} NOT IN (SELECT output_name FROM conversion_manifest)"""

STALE_CONVERSIONS_SQL = """
SELECT m.output_name, m.path, m.converted_at, f.modification_time,
       CASE WHEN f.path IS NULL THEN 'gone' ELSE 'modified' END AS reason
FROM conversion_manifest m LEFT JOIN statement_files f ON f.path = m.path
WHERE f.path IS NULL OR f.modification_time > m.converted_at"""

HEADER_ROWS_SQL = "WITH " + HEADERS_CTE + " SELECT path, header_row, header_cells, found FROM hdr"

BOUND_COLUMNS_SQL = "WITH " + BOUND_CTE + """ SELECT path, row_no, no_cell, date_cell, name_cell, credit_cell,
debit_cell, balance_cell, date_kind, credit_kind, debit_kind FROM bound"""

RECORD_ROWS_SQL = "WITH " + BOUND_CTE + """ SELECT path, row_no, no_cell, date_cell, name_cell, credit_cell,
debit_cell, balance_cell, date_kind, credit_kind, debit_kind FROM bound
WHERE (row_no - header_row - 1) % 2 = 0 AND date_cell <> ''"""

CANONICAL_SQL = "WITH " + CANONICAL_CTE + """ SELECT path, row_no, date, amount, name, currency, category, tags,
account, notes FROM canon"""

PARSED_DATES_SQL = "WITH " + CANONICAL_CTE + " SELECT path, row_no, date FROM canon"

PARSED_AMOUNTS_SQL = "WITH " + CANONICAL_CTE + " SELECT path, row_no, credit, debit FROM canon"

RESOLVED_ACCOUNTS_SQL = "WITH " + LISTED_CTE + """ SELECT path, account_name, account_id,
account_id IS NOT NULL AS resolved FROM res"""

ACCOUNTS_SQL = "SELECT id, name, pos FROM ledger_accounts"

ACCOUNT_COLLISIONS_SQL = "WITH " + LISTED_CTE + """,
grp AS (SELECT id, name, pos, lower(name) AS lookup_key,
               count(*) OVER (PARTITION BY lower(name)) AS n, min(pos) OVER (PARTITION BY lower(name)) AS mp
        FROM ledger_accounts WHERE name IS NOT NULL),
typed AS (SELECT lower(account_name) AS k, count(*) AS c FROM listed WHERE account_name IS NOT NULL GROUP BY 1)
SELECT id, name, pos, lookup_key, pos = mp AS winner, coalesce(c, 0)::BIGINT AS statements
FROM grp LEFT JOIN typed ON typed.k = grp.lookup_key WHERE n >= 2"""


def unresolved_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Listed statements whose account name resolves to no ledger account,
    with a suggested account."""
    t = open_tables(spark, folder)
    return acc.unresolved_statements(listed_statements(t), t.ledger_accounts)

STATEMENT_COPIES_SQL = "WITH " + LISTED_CTE + """,
g AS (SELECT DISTINCT path, row_no, cells, kinds FROM statement_rows WHERE path IN (SELECT path FROM listed)),
f AS (SELECT path, count(*) AS n, list(struct_pack(r := row_no, c := cells, k := kinds) ORDER BY row_no) AS sheet
      FROM g GROUP BY path),
o AS (SELECT path, n, min(path) OVER (PARTITION BY sheet) AS original_path FROM f)
SELECT path, original_path, n AS n_rows FROM o WHERE path <> original_path"""

CONVERSION_SUMMARY_SQL = "WITH " + LISTED_CTE + f""",
named AS (SELECT path, {OUTPUT_NAME} AS output_name FROM listed),
st AS (SELECT path, output_name,
         CASE WHEN output_name IN (SELECT output_name FROM conversion_manifest) THEN 'skipped'
              WHEN path <> min(path) OVER (PARTITION BY output_name) THEN 'skipped'
              WHEN path NOT IN (SELECT path FROM statement_rows) THEN 'failed'
              ELSE 'converted' END AS status
       FROM named WHERE output_name NOT IN (SELECT output_name FROM conversion_manifest)
       UNION ALL
       SELECT path, output_name, 'skipped' FROM named
       WHERE output_name IN (SELECT output_name FROM conversion_manifest)),
s AS (SELECT unnest(['converted', 'skipped', 'failed']) AS status)
SELECT s.status, count(st.path) AS files,
       CASE WHEN s.status = 'converted'
            THEN coalesce(list_sort(list(st.output_name) FILTER (WHERE st.path IS NOT NULL)), [])
            ELSE []::VARCHAR[] END AS outputs
FROM s LEFT JOIN st ON st.status = s.status GROUP BY s.status"""
