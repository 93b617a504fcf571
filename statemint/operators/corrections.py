"""Taking ledger rows back: reverted imports, double bookings, and what an export no longer holds.

The first two remove a number of rows per key, the latest first.  A key may hold a large
part of the ledger, so rows are numbered by a sort over all of them, not by a window
that would put a key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date
from statemint.functions.money import ledger_cents, to_cents
from statemint.functions.text import match_key, strip_ws
from statemint.operators.ledger import import_row_valid, read_decimal
from statemint.operators.reconcile import KEY, ledger_key_columns

MATCH_KEY = ["account_id", "m_date", "m_cents", "m_name"]
REMOVED_COLUMNS = ["id", "account_id", "date", "name", "signed_amount_cents", "created_at"]


def numbered(rows: DataFrame, key: list[str], *order, materialize) -> DataFrame:
    """Adds ``number``, from 1 within each key.

    Rows are sorted over all tasks.  Where a key spans several partitions, the
    number of its rows in those before is added.  ``materialize`` keeps the
    sorted rows.
    """
    placed = materialize(rows.orderBy(*key, *order).withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    spans = placed.groupBy(*key, "_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_from"))
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(spans.select(*key, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_from"))
                                      .alias("_shift")))
    return placed.join(starts, [*key, "_part"]).withColumn("number", F.col("_place") + F.col("_shift") + 1) \
        .drop("_place", "_part", "_shift")


def import_keys(import_rows: DataFrame) -> DataFrame:
    """``import_id, row_no`` of valid published rows, with the key that finds their ledger rows."""
    rows = import_rows.where(F.col("published") & import_row_valid()).dropDuplicates(["import_id", "row_no"])
    return rows.select("import_id", "row_no", "account_id", F.coalesce(strip_ws("date"), F.lit("")).alias("m_date"),
                       to_cents(read_decimal("amount")).alias("m_cents"), match_key("name").alias("m_name"))


def imported_rows(imported: DataFrame, ledger: DataFrame, materialize) -> tuple[DataFrame, DataFrame]:
    """The ledger rows that ``import_keys`` created, and per import how many rows have none left.

    Of each key as many ledger rows count as were imported, the latest first, so
    older entries with the same key are left alone.
    """
    imported = materialize(imported)
    wanted = materialize(imported.groupBy(*MATCH_KEY).agg(F.count("*").alias("wanted")))
    rows = ledger.select(*REMOVED_COLUMNS, F.coalesce(strip_ws("date"), F.lit("")).alias("m_date"),
                         ledger_cents(F.col("signed_amount_cents"), F.col("amount_cents")).alias("m_cents"),
                         match_key("name").alias("m_name"))
    found = materialize(numbered(rows.join(wanted, MATCH_KEY), MATCH_KEY, F.desc("created_at"), F.desc("id"),
                                 materialize=materialize).where("number <= wanted"))
    held = materialize(found.groupBy(*MATCH_KEY).agg(F.count("*").alias("held")))
    without = (numbered(imported, MATCH_KEY, "import_id", "row_no", materialize=materialize).join(held, MATCH_KEY, "left")
               .groupBy("import_id").agg(F.count_if(F.col("number") > F.coalesce("held", F.lit(0))).alias("without_ledger_row")))
    return found.select(*REMOVED_COLUMNS), without


def double_bookings(ledger: DataFrame, keyed: DataFrame, materialize) -> DataFrame:
    """Ledger rows beyond the number that the statements show, the latest first.

    ``backed`` is the largest number of rows with the key in any one statement, as
    overlapping statements repeat a transaction.  Keys without a statement stay.
    """
    backed = keyed.groupBy(*KEY, "path").agg(F.count("*").alias("n")).groupBy(*KEY).agg(F.max("n").alias("backed"))
    rows = ledger_key_columns(ledger).where((F.col("key_date") != "") & (F.col("cents") != 0))
    key = ["account_id", "key_date", "cents", "name_key"]
    booked = rows.groupBy(*key).agg(F.count("*").alias("booked"))
    surplus = materialize(booked.join(backed.withColumnRenamed("date", "key_date"), key).where("booked > backed"))
    found = numbered(rows.join(surplus, key), key, F.desc("created_at"), F.desc("id"), materialize=materialize)
    return found.where("number <= booked - backed").select(*REMOVED_COLUMNS, "backed")


def export_changes(ledger: DataFrame, items: DataFrame, complete: DataFrame, materialize) -> DataFrame:
    """What makes the ledger equal to the exported ``items``, one row per id with its ``change``.

    An id that the export holds more than once counts as last fetched.  Ledger rows
    are deleted only in ``complete(account_id)`` accounts and between the first and
    last date of their items.
    """
    columns = ["account_id", "date", "name", "signed_amount_cents", "amount_cents", "category_id"]
    latest = items.where(F.col("id") != "").groupBy("id").agg(
        F.max_by(F.struct(*columns), F.struct("fetched_at", "request_id", "pos")).alias("item"))
    latest = materialize(latest.select("id", "item.*"))
    old = ledger.select("id", F.struct(*columns).alias("old"))
    joined = latest.select("id", F.struct(*columns).alias("item")).join(old, "id", "left")
    changed = joined.where(~F.col("item").eqNullSafe(F.col("old"))).select(
        "id", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"), "item.*")
    date = strip_ws("date")
    spans = latest.where(is_iso_date(date)).groupBy("account_id").agg(F.min(date).alias("low"), F.max(date).alias("high"))
    gone = (ledger.join(spans.join(complete, "account_id", "left_semi"), "account_id")
            .where(is_iso_date(date) & date.between(F.col("low"), F.col("high")))
            .join(latest.select("id"), "id", "left_anti").select("id", F.lit("delete").alias("change"), *columns))
    return changed.unionByName(gone)
