"""Jobs that compare statement transactions with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemint.operators import reconcile as rc
from statemint.operators.statements import balance_changes
from statemint.plans.common import (canonical, checkpointed, date_ranges, open_tables, reconciled, resolved_accounts,
                                    statement_keyed)
from statemint.sources.pages import read_ledger_transactions
from statemint.plans.sql_text import CANONICAL_CTE, KEYED_CTE, amount_or_null, bind, classify, iso_date, ledger_cents, name_key, strip


def filter_importable(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows with a date and a non-zero amount."""
    return rc.filter_importable(canonical(open_tables(spark, folder)))


def ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dedup keys the ledger holds."""
    return rc.ledger_keys(open_tables(spark, folder).ledger_transactions)


def statement_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last statement date per ledger account."""
    return date_ranges(open_tables(spark, folder))


def filter_ledger_window(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows inside the statements' accounts and date ranges."""
    t = open_tables(spark, folder)
    return rc.filter_ledger_window(t.ledger_transactions, date_ranges(t))


def new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows whose key the ledger lacks."""
    t = open_tables(spark, folder)
    return rc.new_transactions(statement_keyed(t), rc.ledger_key_rows(t.ledger_transactions))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows whose key the ledger already holds."""
    t = open_tables(spark, folder)
    return rc.duplicate_transactions(statement_keyed(t), rc.ledger_key_rows(t.ledger_transactions))


def dedup_across_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept when overlapping statements import in path order."""
    return rc.dedup_across_statements(statement_keyed(open_tables(spark, folder)), materialize=checkpointed)


def reconcile_statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation status of every listed statement record."""
    return reconciled(open_tables(spark, folder))


def dedup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, new and duplicate rows per ledger account."""
    return rc.dedup_summary(reconciled(open_tables(spark, folder)))


def preview_import(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of an import: first new and duplicate rows per account."""
    return rc.preview_import(reconciled(open_tables(spark, folder)))


def ledger_without_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows in the statement period that no statement row backs."""
    t = open_tables(spark, folder)
    return rc.ledger_without_statement(t.ledger_transactions, date_ranges(t), statement_keyed(t))


def statement_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per statement, rows an earlier statement of the account holds."""
    return rc.statement_overlap(statement_keyed(open_tables(spark, folder)), materialize=checkpointed)


def new_transactions_against_export(spark: SparkSession, folder: str) -> DataFrame:
    """New statement rows judged against the paged ledger export."""
    t = open_tables(spark, folder)
    return rc.new_transactions_against_export(statement_keyed(t), read_ledger_transactions(t.ledger_pages))


def category_net_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and net cents per account and rule category."""
    return rc.category_net_by_month(statement_keyed(open_tables(spark, folder)))


def missing_statement_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose statement was never uploaded, per account."""
    t = open_tables(spark, folder)
    return rc.missing_statement_months(statement_keyed(t), t.ledger_transactions)


def missing_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows missing from the ledger, counted per category."""
    t = open_tables(spark, folder)
    return rc.missing_by_category(rc.new_transactions(statement_keyed(t), rc.ledger_key_rows(t.ledger_transactions)))


def reconcile_balances(spark: SparkSession, folder: str) -> DataFrame:
    """How the balance of each statement changed, against the ledger in the same period."""
    t = open_tables(spark, folder)
    accounts = resolved_accounts(t).where("resolved").select("path", "account_id")
    changes = checkpointed(balance_changes(t.statement_rows).join(accounts, "path"))
    return rc.reconcile_balances(changes, t.ledger_transactions)


# -- What these jobs return, stated in DuckDB SQL (compared in tests) ---------

KEYED_COLUMNS_SQL = "path, row_no, account_id, date, amount, name, cents, name_key"

IMPORTABLE_SQL = "WITH " + CANONICAL_CTE + f""" SELECT path, row_no, {strip('date')} AS date, amount, name
FROM canon WHERE {strip('date')} <> '' AND amount <> 0"""

LEDGER_KEYS_SQL = "WITH " + KEYED_CTE + " SELECT account_id, date, cents, name_key FROM lk"

NEW_ROWS_SQL = "WITH " + KEYED_CTE + f""" SELECT {KEYED_COLUMNS_SQL} FROM keyed
ANTI JOIN lk USING (account_id, date, cents, name_key)"""

DUPLICATE_ROWS_SQL = "WITH " + KEYED_CTE + f""" SELECT {KEYED_COLUMNS_SQL} FROM keyed
SEMI JOIN lk USING (account_id, date, cents, name_key)"""

FIRST_PATH_ROWS_SQL = "WITH " + KEYED_CTE + f""" SELECT {KEYED_COLUMNS_SQL} FROM (
  SELECT *, min(path) OVER (PARTITION BY account_id, date, cents, name_key) AS fp FROM keyed) WHERE path = fp"""

_STATUS_CTE = KEYED_CTE + f""",
allrows AS (SELECT c.path, c.row_no, r.account_id, {strip('c.date')} AS date, c.amount, c.name,
                   CAST(abs(c.amount) * 100 AS BIGINT) AS cents, {name_key('c.name')} AS name_key
            FROM canon c JOIN res r ON r.path = c.path),
firsts AS (SELECT account_id, date, cents, name_key, min(path) AS fp FROM keyed GROUP BY ALL),
st AS (SELECT a.*, CASE WHEN a.account_id IS NULL THEN 'unresolved_account'
                       WHEN a.date = '' OR a.amount = 0 THEN 'not_importable'
                       WHEN l.account_id IS NOT NULL OR f.fp < a.path THEN 'duplicate' ELSE 'new' END AS status
       FROM allrows a
       LEFT JOIN lk l ON l.account_id = a.account_id AND l.date = a.date AND l.cents = a.cents
                     AND l.name_key = a.name_key
       LEFT JOIN firsts f ON f.account_id = a.account_id AND f.date = a.date AND f.cents = a.cents
                     AND f.name_key = a.name_key)"""

STATUSES_SQL = "WITH " + _STATUS_CTE + f" SELECT {KEYED_COLUMNS_SQL}, status FROM st"

DEDUP_SUMMARY_SQL = "WITH " + _STATUS_CTE + """ SELECT account_id, count_if(amount <> 0) AS parsed,
count_if(status = 'new') AS new, count_if(status = 'duplicate') AS duplicate FROM st
WHERE account_id IS NOT NULL GROUP BY account_id"""

PREVIEW_SQL = "WITH " + _STATUS_CTE + """,
ranked AS (SELECT account_id, status AS section, date, amount, name,
                  row_number() OVER (PARTITION BY account_id, status ORDER BY path, row_no) AS rank,
                  greatest(count_if(status = 'new') OVER (PARTITION BY account_id) - 10, 0) AS more_new
           FROM st WHERE status IN ('new', 'duplicate'))
SELECT account_id, section, CAST(rank AS INTEGER) AS rank, date,
       format('{:,}', CAST(round_even(amount, 0) AS BIGINT)) AS amount_text, name, CAST(more_new AS BIGINT) AS more_new
FROM ranked WHERE (section = 'new' AND rank <= 10) OR (section = 'duplicate' AND rank <= 5)"""

DATE_RANGE_SQL = "WITH " + KEYED_CTE + f""" SELECT r.account_id,
  min(CASE WHEN {strip('c.date')} <> '' THEN {strip('c.date')} END) AS start_date,
  max(CASE WHEN {strip('c.date')} <> '' THEN {strip('c.date')} END) AS end_date
FROM canon c JOIN res r ON r.path = c.path WHERE r.account_id IS NOT NULL AND c.amount <> 0 GROUP BY r.account_id"""

_RANGES_CTE = f""",
ranges AS (SELECT r.account_id,
  min(CASE WHEN {strip('c.date')} <> '' THEN {strip('c.date')} END) AS start_date,
  max(CASE WHEN {strip('c.date')} <> '' THEN {strip('c.date')} END) AS end_date
  FROM canon c JOIN res r ON r.path = c.path WHERE r.account_id IS NOT NULL AND c.amount <> 0
  GROUP BY r.account_id),
win AS (SELECT t.* FROM ledger_transactions t JOIN ranges b ON b.account_id = t.account_id
        WHERE b.start_date IS NULL OR t.date BETWEEN b.start_date AND b.end_date)"""

LEDGER_WINDOW_SQL = "WITH " + KEYED_CTE + _RANGES_CTE + " SELECT * FROM win"

LEDGER_WITHOUT_STATEMENT_SQL = "WITH " + KEYED_CTE + _RANGES_CTE + f"""
SELECT id, account_id, date, signed_amount_cents, name, {ledger_cents()} AS cents, {name_key('name')} AS name_key
FROM win WHERE coalesce({strip('date')}, '') <> '' AND {ledger_cents()} <> 0
  AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.account_id = win.account_id
                  AND k.date = coalesce({strip('win.date')}, '') AND k.cents = {ledger_cents('win.signed_amount_cents', 'win.amount_cents')}
                  AND k.name_key = {name_key('win.name')})"""

OVERLAP_SQL = "WITH " + KEYED_CTE + """,
f AS (SELECT *, min(path) OVER (PARTITION BY account_id, date, cents, name_key) AS fp FROM keyed)
SELECT path, account_id, count(*) AS rows, count_if(fp < path) AS shadowed,
       min(CASE WHEN fp < path THEN fp END) AS first_other FROM f GROUP BY path, account_id"""

MISSING_BY_CATEGORY_SQL = "WITH " + KEYED_CTE + f""",
n AS (SELECT * FROM keyed ANTI JOIN lk USING (account_id, date, cents, name_key))
SELECT {classify('name_key')} AS category, count(*) AS new_rows, CAST(sum(amount * 100) AS BIGINT) AS net_cents
FROM n GROUP BY 1"""

CATEGORY_NET_BY_MONTH_SQL = "WITH " + KEYED_CTE + f""" SELECT account_id, substr(date, 1, 7) AS month,
{classify('name_key')} AS category, count(*) AS n, CAST(sum(amount * 100) AS BIGINT) AS net_cents
FROM keyed WHERE {iso_date('date')} GROUP BY ALL"""

MISSING_MONTHS_SQL = "WITH " + KEYED_CTE + f""",
covered AS (SELECT DISTINCT account_id, substr(date, 1, 7) AS month FROM keyed WHERE {iso_date('date')}),
spans AS (SELECT account_id, CAST(min(month) || '-01' AS DATE) AS low, CAST(max(month) || '-01' AS DATE) AS high
          FROM covered GROUP BY account_id),
months AS (SELECT account_id, strftime(unnest(generate_series(low, high, INTERVAL 1 MONTH)), '%Y-%m') AS month FROM spans),
booked AS (SELECT account_id, substr(day, 1, 7) AS month, count(*) AS n
           FROM (SELECT account_id, {strip('date')} AS day FROM ledger_transactions) WHERE {iso_date('day')} GROUP BY ALL)
SELECT account_id, month, coalesce(n, 0) AS ledger_rows
FROM (SELECT * FROM months ANTI JOIN covered USING (account_id, month)) LEFT JOIN booked USING (account_id, month)"""

BALANCES_SQL = "WITH " + KEYED_CTE + f""",
cells AS (SELECT c.path, c.row_no, c.date, c.amount, {bind('Balance (IDR)', 'g.cells', '')} AS cell,
                 {bind('Balance (IDR)', 'g.kinds', 'text')} AS kind
          FROM canon c JOIN hdr h ON h.path = c.path
          JOIN (SELECT DISTINCT path, row_no, cells, kinds FROM statement_rows) g ON g.path = c.path AND g.row_no = c.row_no),
ends AS (SELECT path, min(date) FILTER (WHERE {iso_date('date')}) AS first_date,
                max(date) FILTER (WHERE {iso_date('date')}) AS last_date, min(row_no) AS low, max(row_no) AS high
         FROM cells GROUP BY path),
bank AS (SELECT DISTINCT e.path, r.account_id, first_date, last_date,
                CAST(({amount_or_null('b.cell', 'b.kind')} - {amount_or_null('a.cell', 'a.kind')} + a.amount) * 100 AS BIGINT)
                  AS bank_cents
         FROM ends e JOIN res r ON r.path = e.path JOIN cells a ON a.path = e.path AND a.row_no = low
         JOIN cells b ON b.path = e.path AND b.row_no = high
         WHERE first_date IS NOT NULL AND r.account_id IS NOT NULL),
booked AS (SELECT account_id, {strip('date')} AS day, signed_amount_cents AS cents FROM ledger_transactions
           WHERE currency = 'IDR' AND {iso_date(strip('date'))}),
sums AS (SELECT b.path, CAST(coalesce(sum(cents), 0) AS BIGINT) AS ledger_cents
         FROM bank b LEFT JOIN booked l ON l.account_id = b.account_id AND day BETWEEN first_date AND last_date GROUP BY b.path)
SELECT path, account_id, first_date, last_date, bank_cents, ledger_cents, bank_cents - ledger_cents AS difference_cents
FROM bank JOIN sums USING (path)"""
