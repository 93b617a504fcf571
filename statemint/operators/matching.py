"""Pairs and series of transactions: transfers between own accounts, payments
entered twice under different names, and standing payments.

Rows that may belong together are shuffled once, by amount and span of days, and
sliding windows over the days leave those that have a counterpart within reach.
Only these are joined, as equal days, so nothing is compared that doesn't match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date
from statemint.functions.text import name_key, strip_ws
from statemint.operators.reconcile import ledger_key_columns


def within_days(day: str, days: int) -> Column:
    """One row for every day at most ``days`` away."""
    return F.explode(F.sequence(F.date_sub(day, days), F.date_add(day, days)))


def in_spans(rows: DataFrame, days: int, *key: str) -> DataFrame:
    """Shuffle rows by ``key`` and span of ``day``, a number, with all that are up to ``days`` from it.

    Rows near the end of a span go to the next one too; ``home`` is true in their own.
    """
    span = lambda day: F.floor(day / (16 * (days + 1))).cast("int")
    spans = F.sequence(span(F.col("day") - days), span(F.col("day") + days))
    return (rows.withColumn("span", F.explode(spans)).withColumn("home", span(F.col("day")) == F.col("span"))
            .repartition(*key, "span"))


def match_transfers(ledger: DataFrame, days: int = 3, materialize=lambda df: df) -> DataFrame:
    """Outflows and inflows of equal amount and currency in two accounts, at most
    ``days`` apart, that have no other candidate on either side.

    Candidates are counted, not listed: all within reach, less those of the own
    account.  If one is left, the same difference between sums of days tells its
    day, so both rows of a pair name the same two days.  Rows are shuffled once, by
    amount and span of days.
    """
    s = F.col("signed_amount_cents")
    out = F.col("signed") < 0
    rows = ledger.select("id", "account_id", strip_ws("date").alias("date"), "currency", s.alias("signed")).where(
        is_iso_date(F.col("date")) & (s != 0) & F.col("currency").isNotNull())
    rows = rows.select("id", "account_id", "currency", F.abs("signed").alias("cents"), out.alias("out"),
                       F.unix_date(F.to_date("date")).alias("day"))
    key = ["currency", "cents", "span"]
    n_out, n_in = F.count_if("out"), F.count_if(~F.col("out"))
    daily = in_spans(rows, days, "currency", "cents").groupBy(*key, "day", "home", "account_id").agg(
        n_out.alias("n_out"), n_in.alias("n_in"), F.min(F.when(F.col("out"), F.col("id"))).alias("out_id"),
        F.min(F.when(~F.col("out"), F.col("id"))).alias("in_id"))
    near = lambda *by: Window.partitionBy(*by).orderBy("day").rangeBetween(-days, days)
    others = lambda value: F.sum(value).over(near(*key)) - F.sum(value).over(near(*key, "account_id"))
    seen = materialize(daily.select(
        "*", others(F.col("n_out")).alias("outs"), others(F.col("n_in")).alias("ins"),
        others(F.col("n_out") * F.col("day")).alias("from_day"), others(F.col("n_in") * F.col("day")).alias("to_day"),
    ).where("home and (n_out = 1 and ins = 1 or n_in = 1 and outs = 1)"))
    date = lambda day: F.date_from_unix_date(F.col(day).cast("int")).cast("string")
    single = ["currency", "cents", "from_day", "to_day"]
    outs = seen.where("n_out = 1 and ins = 1").select(
        "currency", "cents", F.col("day").cast("long").alias("from_day"), "to_day", F.col("account_id").alias("out_account_id"), "out_id")
    ins = seen.where("n_in = 1 and outs = 1").select(
        "currency", "cents", "from_day", F.col("day").cast("long").alias("to_day"), F.col("account_id").alias("in_account_id"), "in_id")
    return outs.join(ins, single).where("out_account_id <> in_account_id").select(
        "out_id", "in_id", "out_account_id", "in_account_id", date("from_day").alias("out_date"), date("to_day").alias("in_date"),
        "cents", "currency")


def unmatched_in_reach(keyed: DataFrame, ledger: DataFrame, days: int = 3, materialize=lambda df: df) -> tuple[DataFrame, DataFrame]:
    """New statement rows and ledger rows without a statement, as far as one of the
    other kind has the same account and cents at most ``days`` away.

    Both sides are shuffled once.  A ledger row counts as one without a statement
    only if its date lies between the account's first and last statement date.
    """
    ranges = materialize(keyed.groupBy("account_id").agg(F.min("date").alias("first"), F.max("date").alias("last")))
    day = lambda date: F.unix_date(F.to_date(date)).alias("day")
    new = keyed.where(is_iso_date("date")).select(
        "account_id", "cents", day("date"), "name", "path", "row_no", F.lit(None).cast("string").alias("id"),
        F.lit(False).alias("booked"), F.lit(True).alias("covered"))
    covered = F.col("date").between(F.col("first"), F.col("last"))
    held = ledger_key_columns(ledger.select("id", "account_id", "date", "name", "signed_amount_cents", "amount_cents")).where(
        is_iso_date("key_date") & (F.col("cents") != 0)).join(ranges, "account_id").where(
        covered | F.col("key_date").between(F.col("first"), F.col("last"))).select(
        "account_id", "cents", day("key_date"), "name", F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("row_no"), "id", F.lit(True).alias("booked"), covered.alias("covered"))
    key = ["account_id", "cents"]
    rows = in_spans(new.unionByName(held), days, *key).withColumn("name_key", name_key("name"))
    same = Window.partitionBy(*key, "span", "day", "name_key")
    near = Window.partitionBy(*key, "span").orderBy("day").rangeBetween(-days, days)
    single = rows.withColumn("matched", F.min("booked").over(same) != F.max("booked").over(same)).where("covered and not matched")
    found = materialize(single.withColumn("both", F.min("booked").over(near) != F.max("booked").over(near)).where(
        "home and both").withColumn("date", F.date_from_unix_date("day").cast("string")))
    return (found.where("not booked").select("path", "row_no", *key, "date", "name"),
            found.where("booked").select("id", *key, "date", "name"))


def probable_duplicates(new_rows: DataFrame, unbacked: DataFrame, days: int = 3) -> DataFrame:
    """New statement rows and ledger rows without a statement that share account
    and cents and are at most ``days`` apart, whatever their names."""
    new = new_rows.where(is_iso_date(F.col("date"))).select(
        "path", "row_no", "account_id", "cents", "date", "name", within_days("date", days).alias("day"))
    held = unbacked.withColumn("ledger_date", strip_ws("date")).where(is_iso_date(F.col("ledger_date"))).select(
        "id", "account_id", "cents", "ledger_date", F.col("name").alias("ledger_name"), F.to_date("ledger_date").alias("day"))
    return new.join(held, ["account_id", "cents", "day"]).select(
        "path", "row_no", "id", "account_id", "cents", "date", "name", "ledger_date", "ledger_name",
        F.abs(F.date_diff("day", F.to_date("date"))).alias("days_apart"))


def recurring_payments(ledger: DataFrame, months: int = 3) -> DataFrame:
    """Payees an account paid in at least ``months`` consecutive months.

    Payments are summed per payee and month first, so a series is found among a
    few rows, which the calendar bounds.
    """
    payee = ["account_id", "name_key", "currency"]
    date = strip_ws("date")
    paid = ledger.where(is_iso_date(date) & (F.col("signed_amount_cents") < 0)).select(
        "account_id", name_key("name").alias("name_key"), "currency", F.substring(date, 1, 7).alias("month"),
        (-F.col("signed_amount_cents")).alias("cents")).where("name_key <> ''")
    monthly = paid.groupBy(*payee, "month").agg(F.count("*").alias("payments"), F.sum("cents").alias("cents"))
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    series = number - F.row_number().over(Window.partitionBy(*payee).orderBy("month"))
    return (monthly.withColumn("series", series).groupBy(*payee, "series").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("months"),
        F.sum("payments").alias("payments"), F.sum("cents").alias("total_cents"),
        F.max_by("cents", "month").alias("last_cents")).where(F.col("months") >= months).drop("series"))
