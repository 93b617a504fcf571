"""Import batches: staging new statement rows, publishing them into the
ledger, and the ids that make publishing idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date
from statemint.functions.money import to_cents
from statemint.functions.text import name_key

BATCH_COLUMNS = ["import_id", "account_id", "path", "row_no", "date", "amount", "name", "valid", "published"]
ID_PREFIX = "stm-"


def batch_id(account_id: Column, fingerprint: Column) -> Column:
    """Batch id of an account's rows: stable for the same rows, distinct
    between accounts."""
    return F.concat(F.lit("batch-"), F.substring(F.sha2(F.concat_ws("|", account_id, fingerprint), 256), 1, 24))


def stage_batches(new_rows: DataFrame, row_col: str = "row_no") -> DataFrame:
    """One batch per account holding all its new rows, with per-row
    validity (the date is a real ISO date) and ``published`` false.

    The batch id hashes the account and an order-independent fingerprint
    of its rows (count and sum of row hashes), so a rerun on the same input
    gets the same id.  The fingerprint is a grouped aggregate with one row
    per account, joined back by account.
    """
    rows = new_rows.withColumn("_h", F.xxhash64("path", row_col, "date", "amount", "name"))
    prints = rows.groupBy("account_id").agg(
        F.count("*").alias("_n"), F.sum(F.col("_h").cast("decimal(38,0)")).alias("_s"))
    ids = prints.select("account_id", batch_id(F.col("account_id"),
                                               F.concat_ws(":", F.col("_n").cast("string"),
                                                           F.col("_s").cast("string"))).alias("import_id"))
    return rows.join(ids, "account_id").select(
        "import_id", "account_id", "path", F.col(row_col).alias("row_no"), "date", "amount", "name",
        is_iso_date(F.col("date")).alias("valid"), F.lit(False).alias("published"))


def statement_row_id(account_id, path, row_no, date, cents, name_key) -> Column:
    """Ledger id of a published statement row, derived only from account,
    path, row and key; the prefix keeps it apart from service-made ids."""
    text = F.concat_ws("|", account_id, path, row_no.cast("string"), date, cents.cast("string"), name_key)
    return F.concat(F.lit(ID_PREFIX), F.substring(F.sha2(text, 256), 1, 32))


def ledger_rows(valid_rows: DataFrame, published_at: Column, currency: str = "IDR", keep=()) -> DataFrame:
    """Ledger rows for valid batch rows, ids from their dedup key; ``keep``
    names further columns to carry along."""
    if "cents" not in valid_rows.columns:
        valid_rows = valid_rows.withColumn("cents", to_cents(F.col("amount")))
    if "name_key" not in valid_rows.columns:
        valid_rows = valid_rows.withColumn("name_key", name_key("name"))
    signed = to_cents(F.col("amount"), absolute=False)
    return valid_rows.select(
        statement_row_id(F.col("account_id"), F.col("path"), F.col("row_no"), F.col("date"),
                         F.col("cents"), F.col("name_key")).alias("id"),
        "account_id", "date", "name", signed.alias("signed_amount_cents"),
        F.abs(signed).alias("amount_cents"), F.lit(None).cast("string").alias("category_id"),
        F.lit(currency).alias("currency"), published_at.alias("created_at"), *keep)


def unpublished(rows: DataFrame, ledger: DataFrame, materialize=lambda df: df) -> DataFrame:
    """Rows whose id the ledger does not hold yet (task retries and reruns
    publish nothing twice).

    A derived id embeds the row's account and date, so a ledger row with
    the same id has the same account and date.  Only published rows between
    the first and last new date of their account are compared.  These bounds
    are one row per account; ``materialize`` keeps them, so that Spark knows
    their size and filters the ledger before it is shuffled.
    """
    ranges = materialize(rows.groupBy("account_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last")))
    present = (ledger.where(F.col("id").startswith(ID_PREFIX)).select("id", "account_id", "date").join(ranges, "account_id")
               .where(F.col("date").between(F.col("_first"), F.col("_last"))).select("id"))
    return rows.join(present, "id", "left_anti")
