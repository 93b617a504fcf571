"""Ledger accounts: list order, case-insensitive name resolution, and the
name collisions that make resolution ambiguous."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.functions.text import lookup_key


def read_accounts(accounts: DataFrame) -> DataFrame:
    """``id, name, pos`` of every account; ``pos`` is list order."""
    return accounts.select("id", "name", "pos")


def account_lookup(accounts: DataFrame) -> DataFrame:
    """``lookup_key, account_id``: per lower-cased name (nothing trimmed),
    the account with the smallest ``pos``.  Null names match nothing."""
    return (accounts.where(F.col("name").isNotNull())
            .groupBy(lookup_key("name").alias("lookup_key"))
            .agg(F.min_by("id", "pos").alias("account_id")))


def resolve_accounts(statements: DataFrame, accounts: DataFrame,
                     override: Optional[str] = None) -> DataFrame:
    """``path, account_name, account_id, resolved`` per statement.

    ``override`` replaces every statement's typed account name.  The lookup
    table has one row per distinct account name, so AQE broadcasts it.
    """
    name = F.lit(override).cast("string") if override is not None else F.col("account_name")
    st = statements.select("path", name.alias("account_name"))
    joined = st.join(account_lookup(accounts), lookup_key(st["account_name"]) == F.col("lookup_key"), "left")
    return joined.select("path", "account_name", "account_id",
                         F.col("account_id").isNotNull().alias("resolved"))


def account_name_collisions(accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Accounts whose names differ only in case.

    One row per account in a group of two or more sharing a lower-cased
    name; ``winner`` marks the smallest ``pos`` (the account resolution
    picks) and ``statements`` counts the statements typed with that name.
    """
    named = accounts.where(F.col("name").isNotNull()).select(
        "id", "name", "pos", lookup_key("name").alias("lookup_key"))
    w = Window.partitionBy("lookup_key")
    groups = named.withColumn("size", F.count("*").over(w)).withColumn("min_pos", F.min("pos").over(w)) \
        .where(F.col("size") >= 2)
    typed = (statements.where(F.col("account_name").isNotNull())
             .groupBy(lookup_key("account_name").alias("lookup_key")).agg(F.count("*").alias("statements")))
    return (groups.join(typed, "lookup_key", "left")
            .select("id", "name", "pos", "lookup_key",
                    (F.col("pos") == F.col("min_pos")).alias("winner"),
                    F.coalesce(F.col("statements"), F.lit(0)).cast("bigint").alias("statements")))


def unresolved_statements(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Statements whose typed account name resolves to no account, with the
    account a trimmed, case-insensitive comparison would pick (smallest
    ``pos``), as a fix to suggest to the uploader."""
    from statemint.functions.text import strip_ws
    resolved = resolve_accounts(statements, accounts).where(~F.col("resolved"))
    loose = (accounts.where(F.col("name").isNotNull())
             .groupBy(F.lower(strip_ws("name")).alias("_k"))
             .agg(F.min_by(F.struct("id", "name"), "pos").alias("_s")))
    joined = resolved.join(loose, F.lower(strip_ws(resolved["account_name"])) == F.col("_k"), "left")
    return joined.select("path", "account_name", F.col("_s.id").alias("suggested_account_id"),
                         F.col("_s.name").alias("suggested_name"))
