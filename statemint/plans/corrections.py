"""Jobs that correct what earlier runs left: outdated conversions, wrong imports,
double bookings, missing categories, and differences from the ledger's export.

Each writes its changes to a ``Store`` as one commit and returns them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.operators import categorize as cz
from statemint.operators import corrections as co
from statemint.operators import files as fl
from statemint.operators import matching as mt
from statemint.operators import statements as st
from statemint.plans.common import checkpointed, listed_statements, open_tables, statement_keyed
from statemint.plans.convert import CONVERTED_COLUMNS, record_conversion
from statemint.plans.ledger import EXPORT_COMPLETENESS_SQL, EXPORT_ITEMS_SQL
from statemint.plans.reconcile import LEDGER_WITHOUT_STATEMENT_SQL, NEW_ROWS_SQL
from statemint.plans.sql_text import KEYED_CTE, classify, iso_date, ledger_cents, name_key, strip
from statemint.sources.pages import ledger_export_completeness, read_ledger_transactions
from statemint.sources.store import Store, now_literal

log = logging.getLogger(__name__)


def reconvert_modified_statements(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Convert statements again that were saved after their conversion.

    The new CSV, rows and manifest row of an output take the place of the old
    ones all at once.  A statement that can't be read any more keeps its earlier
    conversion and is listed in ``unreadable_files``.
    """
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "reconvert")
    with store.commit() as commit:
        listed = listed_statements(t)
        stale = fl.stale_conversions(store.manifest(t.conversion_manifest), t.statement_files).where("reason = 'modified'")
        modified = store.stage(commit.run_id, "modified", stale.select("output_name", "path").join(
            listed.select("path"), "path", "left_semi"))
        readable = modified.join(t.statement_rows.select("path"), "path", "left_semi")
        store.write_table("unreadable_files", fl.unreadable_files(
            listed.join(modified, "path", "left_semi"), t.statement_rows))
        canon = st.canonical_transactions(t.statement_rows.join(readable.select("path"), "path", "left_semi"))
        rows = store.stage(commit.run_id, "rows", canon.join(readable, "path").select(*CONVERTED_COLUMNS))
        record_conversion(commit, rows, readable)
    return rows.select("output_name", *[c for c in CONVERTED_COLUMNS if c != "output_name"])


def revert_imports(spark: SparkSession, folder: str, import_ids: list[str] | None = None,
                   store: Store | None = None) -> DataFrame:
    """Take published imports back (all without ``import_ids``); returns the removed ledger rows.

    The imports then count as not published.  How many rows of each had no ledger
    row left is written to ``reverted_imports``.
    """
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "revert")
    with store.commit() as commit:
        rows = store.import_rows(t.import_rows).where("published")
        if import_ids is not None:
            rows = rows.where(F.col("import_id").isin(import_ids))
        ledger = store.ledger(t.ledger_transactions)
        removed, without = co.imported_rows(co.import_keys(rows), ledger, checkpointed)
        removed = store.stage(commit.run_id, "removed", removed)
        store.write_table("reverted_imports", without)
        commit.replace_ledger(ledger.join(removed.select("id"), "id", "left_anti").select(*ledger.columns))
        commit.mark_batches(rows, published=False)
    return removed


def remove_double_bookings(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Remove ledger rows booked more often than any statement shows them."""
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "double-bookings")
    with store.commit() as commit:
        ledger = store.ledger(t.ledger_transactions)
        removed = store.stage(commit.run_id, "removed", co.double_bookings(ledger, statement_keyed(t), checkpointed))
        commit.replace_ledger(ledger.join(removed.select("id"), "id", "left_anti").select(*ledger.columns))
    return removed


def categorize_from_history(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Give rows that no rule covers the category their payee had most often."""
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "history")
    with store.commit() as commit:
        ledger = store.ledger(t.ledger_transactions)
        filled = store.stage(commit.run_id, "filled", cz.categorize_from_history(
            ledger, t.ledger_categories, materialize=checkpointed))
        new = filled.select("id", F.col("category_id").alias("_new"))
        commit.replace_ledger(ledger.join(new, "id", "left").withColumn(
            "category_id", F.coalesce("_new", "category_id")).select(*ledger.columns))
    return filled


def sync_ledger_export(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Bring the ledger in line with its paged export; returns the changes.

    Updated rows keep currency and creation time; new ones take the currency of
    their account and the time of this run.
    """
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "sync")
    with store.commit() as commit:
        ledger = store.ledger(t.ledger_transactions)
        items = read_ledger_transactions(t.ledger_pages).join(t.ledger_pages.select("request_id", "fetched_at"), "request_id")
        complete = ledger_export_completeness(t.ledger_pages).where("complete").select("account_id")
        changes = store.stage(commit.run_id, "changes", co.export_changes(ledger, items, complete, checkpointed))
        old = ledger.select("id", "currency", "created_at")
        accounts = t.ledger_accounts.select(F.col("id").alias("account_id"), F.col("currency").alias("_currency"))
        written = (changes.where("change <> 'delete'").join(old, "id", "left").join(accounts, "account_id", "left")
                   .withColumn("currency", F.when(F.col("change") == "insert", F.col("_currency")).otherwise(F.col("currency")))
                   .withColumn("created_at", F.coalesce("created_at", now_literal())))
        commit.replace_ledger(ledger.join(changes.select("id"), "id", "left_anti").select(*ledger.columns)
                              .unionByName(written.select(*ledger.columns)))
    return changes


def match_transfers(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Transfers between the ledger's own accounts."""
    return mt.match_transfers(open_tables(spark, folder).ledger_transactions, days, checkpointed)


def recurring_payments(spark: SparkSession, folder: str, months: int = 3) -> DataFrame:
    """Payees that were paid month after month."""
    return mt.recurring_payments(open_tables(spark, folder).ledger_transactions, months)


def probable_duplicates(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """New statement rows that the ledger probably holds under another name or date."""
    t = open_tables(spark, folder)
    new, unbacked = mt.unmatched_in_reach(checkpointed(statement_keyed(t)), t.ledger_transactions, days, checkpointed)
    return mt.probable_duplicates(new, unbacked, days)


# -- What these jobs return, stated in DuckDB SQL (compared in tests) ---------

TRANSFERS_SQL = f"""WITH l AS (SELECT *, {strip('date')} AS d, abs(signed_amount_cents) AS c FROM ledger_transactions
  WHERE {iso_date(strip('date'))} AND signed_amount_cents <> 0 AND currency IS NOT NULL),
p AS (SELECT o.id AS out_id, i.id AS in_id, o.account_id AS out_account_id, i.account_id AS in_account_id,
             o.d AS out_date, i.d AS in_date, i.c AS cents, i.currency
      FROM l o JOIN l i ON o.c = i.c AND o.currency = i.currency AND o.account_id <> i.account_id
      WHERE o.signed_amount_cents < 0 AND i.signed_amount_cents > 0
        AND abs(date_diff('day', CAST(o.d AS DATE), CAST(i.d AS DATE))) <= 3)
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY out_id) = 1 AND count(*) OVER (PARTITION BY in_id) = 1"""

RECURRING_SQL = f"""WITH m AS (SELECT account_id, {name_key('name')} AS name_key, currency, substr({strip('date')}, 1, 7) AS month,
    count(*) AS payments, CAST(sum(-signed_amount_cents) AS BIGINT) AS cents FROM ledger_transactions
  WHERE {iso_date(strip('date'))} AND signed_amount_cents < 0 AND {name_key('name')} <> '' GROUP BY ALL),
s AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER)
    - row_number() OVER (PARTITION BY account_id, name_key, currency ORDER BY month) AS series FROM m)
SELECT account_id, name_key, currency, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       CAST(sum(payments) AS BIGINT) AS payments, CAST(sum(cents) AS BIGINT) AS total_cents, arg_max(cents, month) AS last_cents
FROM s GROUP BY account_id, name_key, currency, series HAVING count(*) >= 3"""

_MATCH_NAME = f"upper({strip("coalesce(name, '')")})"
_DECIMAL = f"TRY_CAST({strip('amount')} AS DECIMAL(38,18))"

REVERTED_SQL = f"""WITH k AS (SELECT account_id, coalesce({strip('date')}, '') AS d,
    CAST(round_even(abs({_DECIMAL}) * 100, 0) AS BIGINT) AS c, {_MATCH_NAME} AS n, count(*) AS wanted
  FROM (SELECT DISTINCT ON (import_id, row_no) * FROM import_rows WHERE published AND {iso_date('date')} AND {_DECIMAL} IS NOT NULL)
  GROUP BY ALL),
l AS (SELECT *, row_number() OVER (PARTITION BY account_id, coalesce({strip('date')}, ''),
    {ledger_cents()}, {_MATCH_NAME} ORDER BY created_at DESC, id DESC) AS number FROM ledger_transactions)
SELECT l.id, l.account_id, l.date, l.name, l.signed_amount_cents, l.created_at FROM l JOIN k ON k.account_id = l.account_id
  AND k.d = coalesce({strip('l.date')}, '') AND k.c = {ledger_cents('l.signed_amount_cents', 'l.amount_cents')}
  AND k.n = {_MATCH_NAME.replace('name', 'l.name')} WHERE number <= wanted"""

DOUBLE_BOOKINGS_SQL = "WITH " + KEYED_CTE + f""", b AS (SELECT account_id, date, cents, name_key, max(n) AS backed FROM (
    SELECT account_id, date, cents, name_key, path, count(*) AS n FROM keyed GROUP BY ALL) GROUP BY ALL),
l AS (SELECT *, coalesce({strip('date')}, '') AS d, {ledger_cents()} AS c, {name_key('name')} AS k FROM ledger_transactions),
r AS (SELECT *, count(*) OVER w AS booked, row_number() OVER (w ORDER BY created_at DESC, id DESC) AS number
      FROM l WINDOW w AS (PARTITION BY account_id, d, c, k))
SELECT r.id, r.account_id, r.date, r.name, r.signed_amount_cents, r.created_at, b.backed
FROM r JOIN b ON b.account_id = r.account_id AND b.date = r.d AND b.cents = r.c AND b.name_key = r.k
WHERE r.number <= r.booked - b.backed"""

FROM_HISTORY_SQL = f"""WITH l AS (SELECT id, {name_key('name')} AS k, category_id FROM ledger_transactions),
v AS (SELECT k, category_id, count(*) AS votes, (SELECT min(pos) FROM ledger_categories c WHERE c.id = category_id) AS pos
      FROM l WHERE category_id <> '' AND category_id IN (SELECT id FROM ledger_categories) GROUP BY ALL),
b AS (SELECT *, CAST(sum(votes) OVER (PARTITION BY k) AS BIGINT) AS examples FROM v
      QUALIFY row_number() OVER (PARTITION BY k ORDER BY votes DESC, pos) = 1)
SELECT l.id, l.k AS name_key, b.category_id, b.votes, b.examples FROM l JOIN b USING (k)
WHERE coalesce(l.category_id, '') = '' AND l.k <> '' AND {classify('l.k')} IS NULL"""

PROBABLE_SQL = f"""WITH n AS ({NEW_ROWS_SQL}), u AS ({LEDGER_WITHOUT_STATEMENT_SQL})
SELECT n.path, n.row_no, u.id, n.account_id, n.cents, n.date, n.name, {strip('u.date')} AS ledger_date, u.name AS ledger_name,
       CAST(abs(date_diff('day', TRY_CAST({strip('u.date')} AS DATE), TRY_CAST(n.date AS DATE))) AS INTEGER) AS days_apart
FROM n JOIN u ON u.account_id = n.account_id AND u.cents = n.cents WHERE {iso_date('n.date')} AND {iso_date(strip('u.date'))}
  AND abs(date_diff('day', TRY_CAST({strip('u.date')} AS DATE), TRY_CAST(n.date AS DATE))) <= 3"""

_ITEM = "account_id, date, name, signed_amount_cents, amount_cents, category_id"
EXPORT_CHANGES_SQL = f"""WITH items AS ({EXPORT_ITEMS_SQL}), done AS ({EXPORT_COMPLETENESS_SQL}),
i AS (SELECT items.* FROM items JOIN (SELECT request_id, fetched_at FROM ledger_pages) USING (request_id) WHERE id <> ''
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1),
s AS (SELECT account_id, min({strip('date')}) AS low, max({strip('date')}) AS high FROM i
      WHERE {iso_date(strip('date'))} AND account_id IN (SELECT account_id FROM done WHERE complete) GROUP BY account_id)
SELECT id, 'insert' AS change, {_ITEM} FROM i WHERE id NOT IN (SELECT id FROM ledger_transactions)
UNION ALL
SELECT id, 'update', {_ITEM} FROM (SELECT id, {_ITEM} FROM i EXCEPT SELECT id, {_ITEM} FROM ledger_transactions)
WHERE id IN (SELECT id FROM ledger_transactions)
UNION ALL
SELECT id, 'delete', {_ITEM} FROM ledger_transactions l JOIN s USING (account_id)
WHERE {iso_date(strip('date'))} AND {strip('date')} BETWEEN low AND high AND id NOT IN (SELECT id FROM i)"""
