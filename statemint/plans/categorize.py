"""Categorization jobs over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemint.operators import categorize as cz
from statemint.functions.rules import DEFAULT_RULES, rule_categories
from statemint.plans.common import open_tables
from statemint.plans.sql_text import classify, ledger_cents, name_key, q, rule_pos, strip


def classify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rule category of every ledger transaction."""
    return cz.classify_transactions(open_tables(spark, folder).ledger_transactions)


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category name to id lookup of the ledger."""
    return cz.read_categories(open_tables(spark, folder).ledger_categories)


def resolve_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category id and outcome of every ledger transaction."""
    t = open_tables(spark, folder)
    return cz.resolve_categories(t.ledger_transactions, t.ledger_categories)


def match_imported(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows created by published import batches."""
    t = open_tables(spark, folder)
    return cz.match_imported(t.import_rows, t.ledger_transactions)


def categorization_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts of categorizing the imported ledger rows."""
    t = open_tables(spark, folder)
    return cz.categorization_summary(cz.categorize_imported(t.import_rows, t.ledger_transactions,
                                                            t.ledger_categories))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows won by each rule."""
    return cz.rule_hit_counts(open_tables(spark, folder).ledger_transactions)


def top_unclassified_names(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent ledger names no rule covers."""
    return cz.top_unclassified_names(open_tables(spark, folder).ledger_transactions)


def category_list_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Defects of the category list."""
    return cz.category_list_issues(open_tables(spark, folder).ledger_categories)


# -- What these jobs return, stated in DuckDB SQL (compared in tests) ---------

CLASSIFIED_SQL = f"""SELECT id, k AS name_key, {classify('k')} AS category
FROM (SELECT id, {name_key('name')} AS k FROM ledger_transactions)"""

CATEGORY_LOOKUP_SQL = """SELECT name, arg_max(id, pos) AS id FROM ledger_categories
WHERE id IS NOT NULL AND id <> '' GROUP BY name"""

RESOLVED_CATEGORIES_SQL = f"""WITH c AS ({CLASSIFIED_SQL}), lookup AS ({CATEGORY_LOOKUP_SQL})
SELECT c.id, c.category, l.id AS category_id,
       CASE WHEN c.category IS NULL THEN 'unmatched' WHEN l.id IS NULL THEN 'category_missing'
            ELSE 'resolved' END AS outcome
FROM c LEFT JOIN lookup l ON l.name = c.category"""

_MATCH_KEYS = f"""keys AS (SELECT DISTINCT account_id, coalesce({strip('date')}, '') AS d,
    CAST(round_even(abs(TRY_CAST({strip('amount')} AS DECIMAL(38,18))) * 100, 0) AS BIGINT) AS c,
    upper({strip("coalesce(name, '')")}) AS n
  FROM import_rows WHERE published AND TRY_CAST({strip('amount')} AS DECIMAL(38,18)) IS NOT NULL)"""

MATCH_IMPORTED_SQL = f"""WITH {_MATCH_KEYS}
SELECT t.id, t.account_id, t.date, t.name FROM ledger_transactions t
WHERE EXISTS (SELECT 1 FROM keys k WHERE k.account_id = t.account_id AND k.d = coalesce({strip('t.date')}, '')
              AND k.c = {ledger_cents('t.signed_amount_cents', 't.amount_cents')}
              AND k.n = upper({strip("coalesce(t.name, '')")}))"""

CATEGORIZATION_SUMMARY_SQL = f"""WITH m AS ({MATCH_IMPORTED_SQL}), r AS ({RESOLVED_CATEGORIES_SQL})
SELECT r.outcome, r.category, count(*) AS n FROM m JOIN r ON r.id = m.id GROUP BY ALL"""

RULE_HITS_SQL = f"""WITH p AS (SELECT {rule_pos(name_key('name'))} AS rule_pos FROM ledger_transactions),
rules AS (SELECT * FROM (VALUES {", ".join(f"({i}, {q(r.category)})" for i, r in enumerate(DEFAULT_RULES, 1))})
          v(rule_pos, category)
          UNION ALL SELECT NULL, NULL)
SELECT CAST(rules.rule_pos AS INTEGER) AS rule_pos, rules.category,
       (SELECT count(*) FROM p WHERE p.rule_pos IS NOT DISTINCT FROM rules.rule_pos) AS n FROM rules"""

TOP_UNCLASSIFIED_SQL = f"""WITH c AS ({CLASSIFIED_SQL}),
g AS (SELECT name_key, count(*) AS n FROM c WHERE category IS NULL AND name_key <> '' GROUP BY name_key)
SELECT CAST(row_number() OVER (ORDER BY n DESC, name_key) AS INTEGER) AS rank, name_key, n
FROM g ORDER BY n DESC, name_key LIMIT 20"""

CATEGORY_ISSUES_SQL = f"""WITH named AS (SELECT * FROM ledger_categories WHERE id IS NOT NULL AND id <> ''),
wanted AS (SELECT unnest([{", ".join(q(c) for c in rule_categories())}]) AS name)
SELECT 'empty_id' AS issue, name, id, pos FROM ledger_categories WHERE id IS NULL OR id = ''
UNION ALL
SELECT 'duplicate_name', name, id, pos FROM named WHERE name IN (SELECT name FROM named GROUP BY name HAVING count(*) >= 2)
UNION ALL
SELECT 'rule_category_missing', name, NULL, NULL FROM wanted WHERE name NOT IN (SELECT name FROM named)"""
