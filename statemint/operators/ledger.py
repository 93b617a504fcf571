"""Reports and maintenance over the ledger table and its import batches.

All reports are single group-bys with map-side partial aggregation, so an
account holding a large share of the ledger costs one task a few rows per
partition, not its whole share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date
from statemint.functions.money import to_cents, try_cast
from statemint.functions.text import strip_ws
from statemint.operators.reconcile import KEY, ledger_key_columns

DEFAULT_REFRESH_SINCE = "2026-06-01 00:00:00"


def read_decimal(c) -> Column:
    """Trimmed text read as a decimal number (plain or exponent notation);
    null when it does not read."""
    return try_cast(strip_ws(c), "decimal(38,18)")


def dated_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose trimmed date is a real ISO date, with their month."""
    d = strip_ws("date")
    return ledger.where(is_iso_date(d)).withColumn("month", F.substring(d, 1, 7))


def cashflow_aggregates() -> list[Column]:
    s = F.col("signed_amount_cents")
    return [
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.when(s > 0, s)), F.lit(0)).cast("bigint").alias("inflow_cents"),
        F.coalesce(F.sum(F.when(s < 0, -s)), F.lit(0)).cast("bigint").alias("outflow_cents"),
        F.count_if(s.isNull() | (s == 0)).alias("unsigned"),
    ]


def monthly_cashflow(ledger: DataFrame) -> DataFrame:
    """Per account, month and currency: rows, inflow, outflow, net cents
    and rows without a signed amount."""
    out = dated_rows(ledger).groupBy("account_id", "month", "currency").agg(*cashflow_aggregates())
    return out.select("account_id", "month", "currency", "n", "inflow_cents", "outflow_cents",
                      (F.col("inflow_cents") - F.col("outflow_cents")).alias("net_cents"), "unsigned")


def months_to_refresh(ledger: DataFrame, since: str = DEFAULT_REFRESH_SINCE) -> DataFrame:
    """Account months holding rows created strictly after ``since``."""
    rows = dated_rows(ledger.where(F.col("created_at") > F.lit(since).cast("timestamp_ntz")))
    return rows.groupBy("account_id", "month").agg(
        F.count("*").alias("changed"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"))


def ledger_double_entries(ledger: DataFrame) -> DataFrame:
    """Dedup keys held by two or more ledger rows, with their ids."""
    k = ledger_key_columns(ledger.select("id", "account_id", "date", "name", "signed_amount_cents", "amount_cents"))
    k = k.where((F.col("key_date") != "") & (F.col("cents") != 0)).withColumn("date", F.col("key_date"))
    return (k.groupBy(*KEY).agg(F.count("*").alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n") >= 2))


def approx_distinct_payees(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account and month: rows and a HyperLogLog++ estimate of the
    distinct name keys (relative standard deviation ``rsd``)."""
    from statemint.functions.text import name_key
    rows = dated_rows(ledger.select("account_id", "date", "name"))
    return rows.groupBy("account_id", "month").agg(
        F.approx_count_distinct(name_key("name"), rsd).cast("bigint").alias("payees"),
        F.count("*").alias("n"))


def delete_transactions(ledger: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger without the listed ids, and a one-row count of distinct
    listed ids that were present.  Unknown ids are ignored."""
    listed = ids.select("id").distinct()
    kept = ledger.join(listed, "id", "left_anti").select(*ledger.columns)
    deleted = listed.join(ledger.select("id"), "id", "left_semi").agg(F.count("*").alias("deleted"))
    return kept, deleted


def read_import_rows(import_rows: DataFrame, import_id: str) -> DataFrame:
    """Rows of one import batch; the filter reaches the scan (and prunes
    partitions when the table is partitioned by batch)."""
    return import_rows.where(F.col("import_id") == F.lit(import_id))


def import_row_valid() -> Column:
    """An import row is valid when its date is a real ISO date and its
    amount reads as a decimal number."""
    return is_iso_date(F.col("date")) & read_decimal("amount").isNotNull()


def import_summary(import_rows: DataFrame) -> DataFrame:
    """Per batch: account, published flag, status and row counts."""
    valid = import_row_valid()
    g = import_rows.groupBy("import_id").agg(
        F.min("account_id").alias("account_id"),
        F.bool_or("published").alias("published"),
        F.count("*").alias("n_rows"),
        F.count_if(valid).alias("valid_rows"))
    return g.select("import_id", "account_id", "published",
                    F.when(F.col("published"), "complete").otherwise("pending").alias("status"),
                    "n_rows", "valid_rows", (F.col("n_rows") - F.col("valid_rows")).alias("invalid_rows"),
                    F.when(F.col("published"), F.col("valid_rows")).otherwise(F.lit(0)).cast("bigint")
                    .alias("created_rows"))


def held_batch_id(import_id, row_no) -> Column:
    """Ledger id of a published held row, derived only from its batch and
    row number; the prefix keeps it apart from service-made uuids."""
    return F.concat(F.lit("imp-"), F.substring(F.sha2(F.concat_ws("|", import_id, row_no.cast("string")), 256), 1, 32))


def publish_held_rows(import_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """New ledger rows for the valid rows of batches held for review.

    Rows already published under the same id are skipped, so publishing
    twice adds nothing.
    """
    amount = read_decimal("amount")
    held = (import_rows.where(~F.col("published"))
            .where(is_iso_date(F.col("date")) & amount.isNotNull() & (amount != 0))
            .dropDuplicates(["import_id", "row_no"]))
    rows = held.select(
        "import_id", "row_no",
        held_batch_id(F.col("import_id"), F.col("row_no")).alias("id"),
        "account_id", "date", F.coalesce(F.col("name"), F.lit("")).alias("name"),
        to_cents(amount, absolute=False).alias("signed_amount_cents"))
    rows = rows.withColumn("amount_cents", F.abs("signed_amount_cents"))
    slots = rows.select("account_id", "date").distinct()
    present = ledger.join(slots, ["account_id", "date"], "left_semi").select("id")
    return rows.join(present, "id", "left_anti").select(
        "import_id", "row_no", "id", "account_id", "date", "name", "signed_amount_cents", "amount_cents")


def import_batch_overlap(import_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per batch held for review: its rows, how many of them the ledger
    already holds and how many another batch holds, by dedup key.

    Rows whose amount does not read or whose date is empty have no key and
    count only in ``rows``.  The other-batch check is a grouped aggregate
    per key (smallest and largest batch id) joined back, so a key shared by
    many rows is pre-aggregated before it is shuffled.
    """
    from statemint.functions.text import name_key
    from statemint.operators.reconcile import ledger_keys
    amount = read_decimal("amount")
    keyed = import_rows.select(
        "import_id", "account_id", "published",
        F.coalesce(strip_ws("date"), F.lit("")).alias("date"),
        to_cents(amount).alias("cents"), name_key("name").alias("name_key"))
    has_key = (F.col("date") != "") & F.col("cents").isNotNull() & (F.col("cents") != 0)
    key = ["account_id", "date", "cents", "name_key"]
    batches = keyed.where(has_key).groupBy(*key).agg(F.min("import_id").alias("_lo"),
                                                      F.max("import_id").alias("_hi"))
    held = keyed.where(~F.col("published"))
    flagged = (held.join(ledger_keys(ledger).withColumn("_in_ledger", F.lit(True)), key, "left")
               .join(batches, key, "left"))
    other = F.col("_lo").isNotNull() & ((F.col("_lo") != F.col("import_id")) | (F.col("_hi") != F.col("import_id")))
    first_other = F.when(F.col("_lo") != F.col("import_id"), F.col("_lo")).otherwise(
        F.when(F.col("_hi") != F.col("import_id"), F.col("_hi")))
    return flagged.groupBy("import_id").agg(
        F.min("account_id").alias("account_id"),
        F.count("*").alias("rows"),
        F.count_if(F.coalesce(F.col("_in_ledger"), F.lit(False))).alias("in_ledger"),
        F.count_if(other).alias("in_other_batches"),
        F.min(F.when(other, first_other)).alias("other_batch"))
