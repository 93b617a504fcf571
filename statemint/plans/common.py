"""Building blocks shared by the plans: the standard derivations from the
table folder (listed statements, canonical rows, resolved accounts, keys)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from statemint.operators import accounts, files, reconcile, statements
from statemint.session import work_dir
from statemint.sources.tables import Tables


def open_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def listed_statements(t: Tables) -> DataFrame:
    """Statements a conversion run picks up, with uploader's account name."""
    return files.scan_statement_files(t.statement_files, keep=("account_name", "password_protected"))


def canonical(t: Tables, layout=statements.DEFAULT_LAYOUT) -> DataFrame:
    return statements.canonical_transactions(t.statement_rows, layout)


def resolved_accounts(t: Tables, override=None) -> DataFrame:
    return accounts.resolve_accounts(listed_statements(t), t.ledger_accounts, override)


def statement_keyed(t: Tables, override=None) -> DataFrame:
    """Importable rows of listed statements whose account resolves, keyed."""
    return reconcile.statement_keyed(canonical(t), resolved_accounts(t, override))


def date_ranges(t: Tables, override=None) -> DataFrame:
    return reconcile.statement_date_range(canonical(t), resolved_accounts(t, override))


def ledger_keys(t: Tables) -> DataFrame:
    """Distinct dedup keys of the whole ledger.

    Limiting them to the statements' date ranges (``ledger_keys(ranges=)``)
    would need the statements parsed twice in one plan; that pays only
    when the ranges are already materialized, as in the import job.
    """
    return reconcile.ledger_keys(t.ledger_transactions)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write a DataFrame as a Parquet table in the session's shared work
    folder and continue from that copy: one job computes it (a reliable
    ``checkpoint()`` would compute it a second time to write it), and the
    copy survives lost executors."""
    path = f"{work_dir(df.sparkSession)}/statemint/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reconciled(t: Tables, override=None) -> DataFrame:
    return reconcile.reconcile_statement_rows(canonical(t), resolved_accounts(t, override), ledger_keys(t),
                                              materialize=checkpointed)
