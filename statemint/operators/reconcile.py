"""Statement rows against the ledger.

The dedup key of a transaction is ``(account_id, date, cents, name_key)``:
the trimmed ISO-or-raw date, the absolute amount in cents and the
normalized name.  The sign is ignored, so a same-day refund of a purchase
counts as a duplicate; keys form a set, so repeated statement rows are all
new or all duplicates.

Plan shape: ledger keys are a distinct aggregation on the four key columns
(map-side partial aggregation first), and statement rows meet them in one
hash-partitioned anti, semi or outer join on those columns.  The rule
across statements (a key survives only in the smallest path of its
account) is a grouped minimum per key joined back on the same columns, so
it shares the join's partitioning, and a key repeated across a large share
of the rows is pre-aggregated rather than sorted in one window task.
Accounts and per-account date bounds are one row per account and are
broadcast by AQE at runtime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date
from statemint.functions.money import ledger_cents, to_cents
from statemint.functions.rules import DEFAULT_RULES, classify
from statemint.functions.text import name_key, strip_ws

KEY = ["account_id", "date", "cents", "name_key"]
KEYED_COLUMNS = ["path", "row_no", "account_id", "date", "amount", "name", "cents", "name_key"]


def importable(date: Column, amount: Column) -> Column:
    """A row can be imported when its trimmed date is not '' and its
    amount is not 0 (failed amounts are 0)."""
    return (strip_ws(date) != "") & (amount != 0)


def filter_importable(canon: DataFrame) -> DataFrame:
    """``path, row_no, date, amount, name`` of importable rows; date trimmed."""
    return canon.where(importable(F.col("date"), F.col("amount"))) \
        .select("path", "row_no", strip_ws("date").alias("date"), "amount", "name")


def with_statement_key(df: DataFrame) -> DataFrame:
    """Add ``cents`` (absolute amount times 100) and ``name_key``."""
    return df.withColumn("cents", to_cents(F.col("amount"))).withColumn("name_key", name_key("name"))


def statement_keyed(canon: DataFrame, resolved: DataFrame) -> DataFrame:
    """Importable rows of statements whose account resolves, with their key.

    ``resolved`` is the per-statement table of ``resolve_accounts``; its
    join also limits rows to the listed statements.
    """
    accounts = resolved.where(F.col("resolved")).select("path", "account_id")
    rows = filter_importable(canon).join(accounts, "path")
    return with_statement_key(rows).select(*KEYED_COLUMNS)


def ledger_key_columns(ledger: DataFrame) -> DataFrame:
    """The key of every ledger row next to its own columns."""
    return (ledger
            .withColumn("key_date", F.coalesce(strip_ws("date"), F.lit("")))
            .withColumn("cents", ledger_cents(F.col("signed_amount_cents"), F.col("amount_cents")))
            .withColumn("name_key", name_key("name")))


def ledger_key_rows(ledger: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """``(account_id, date, cents, name_key)`` of every ledger row; keys with
    date '' or cents 0 are left out.

    With ``ranges`` (``statement_date_range``), only keys of those accounts
    dated within their bounds are kept.  That only saves work when the keys
    meet statement rows: every importable statement key of an account lies
    inside its bounds.

    Semi and anti joins take these rows as they are: Spark splits a hot key
    there, which it can't do once the keys are an aggregate.
    """
    k = ledger_key_columns(ledger.select("account_id", "date", "name", "signed_amount_cents", "amount_cents"))
    k = k.where((F.col("key_date") != "") & (F.col("cents") != 0))
    if ranges is not None:
        b = ranges.where(F.col("start_date").isNotNull()).select("account_id", "start_date", "end_date")
        k = k.join(b, "account_id").where(F.col("key_date").between(F.col("start_date"), F.col("end_date")))
    return k.select("account_id", F.col("key_date").alias("date"), "cents", "name_key")


def ledger_keys(ledger: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct keys the ledger holds, see ``ledger_key_rows``."""
    return ledger_key_rows(ledger, ranges).distinct()


def statement_date_range(canon: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per resolved account with a non-zero row: smallest and largest
    trimmed non-empty date, compared as text (null when none)."""
    accounts = resolved.where(F.col("resolved")).select("path", "account_id")
    rows = canon.where(F.col("amount") != 0).join(accounts, "path")
    d = strip_ws("date")
    filled = F.when(d != "", d)
    return rows.groupBy("account_id").agg(F.min(filled).alias("start_date"), F.max(filled).alias("end_date"))


def filter_ledger_window(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ledger rows of accounts with bounds whose date lies within them,
    compared as text; accounts with null bounds keep every row."""
    b = ranges.select("account_id", "start_date", "end_date")
    inside = F.col("start_date").isNull() | F.col("date").between(F.col("start_date"), F.col("end_date"))
    return ledger.join(b, "account_id").where(inside).select(*ledger.columns)


def new_transactions(keyed: DataFrame, lkeys: DataFrame) -> DataFrame:
    """Statement rows whose key the ledger does not hold; repeats all kept."""
    return keyed.join(lkeys.select(*KEY), KEY, "left_anti").select(*KEYED_COLUMNS)


def duplicate_transactions(keyed: DataFrame, lkeys: DataFrame) -> DataFrame:
    """Statement rows whose key the ledger already holds, values unchanged."""
    return keyed.join(lkeys.select(*KEY), KEY, "left_semi").select(*KEYED_COLUMNS)


def first_paths(keyed: DataFrame, order_col: str = "path", key=KEY) -> DataFrame:
    """Per account key, the smallest path (or other arrival order) holding it.

    A grouped minimum with map-side partial aggregation rather than a
    window: a key repeated across a large share of the rows is reduced to
    one row per task before the shuffle, and the join back on the key is a
    join whose skewed partitions AQE can split.
    """
    return keyed.groupBy(*key).agg(F.min(order_col).alias("_first"))


def dedup_across_statements(keyed: DataFrame, materialize=None) -> DataFrame:
    """Rows kept as if statements were imported one by one in path order:
    a key survives only in the smallest path of its account that holds it;
    repeats inside that path all stay."""
    if materialize is not None:
        keyed = materialize(keyed)
    return keyed.join(first_paths(keyed), KEY).where(F.col("path") == F.col("_first")) \
        .select(*KEYED_COLUMNS)


def reconcile_statement_rows(canon: DataFrame, resolved: DataFrame, lkeys: DataFrame,
                             materialize=None) -> DataFrame:
    """One status per record of a listed statement, first that applies:
    'unresolved_account', 'not_importable', 'duplicate' (key in the ledger
    or held by a smaller path of the account), else 'new'.

    One pass: rows that cannot carry a key join on a key with a null
    account (which matches nothing) and a per-row salt in place of the
    name, so they spread over all partitions instead of piling up under one
    null key.  ``materialize`` (such as ``DataFrame.checkpoint``) is applied
    to the keyed rows, which feed both the first-path table and the join, so
    the statements are parsed once.
    """
    rows = canon.join(resolved.select("path", "account_id", "resolved"), "path")
    rows = with_statement_key(rows.withColumn("date", strip_ws("date")))
    eligible = F.col("resolved") & importable(F.col("date"), F.col("amount"))
    salt = F.concat(F.lit("\u0000"), F.col("path"), F.lit("#"), F.col("row_no").cast("string"))
    probe = rows.select(
        "path", "row_no", "resolved", "amount", "name",
        F.when(F.col("resolved"), F.col("account_id")).alias("shown_account"),
        eligible.alias("eligible"),
        F.when(eligible, F.col("account_id")).alias("account_id"),
        "date", "cents",
        F.when(eligible, F.col("name_key")).otherwise(salt).alias("_join_name"),
        F.col("name_key").alias("shown_name_key"))
    if materialize is not None:
        probe = materialize(probe)
    keys = lkeys.select("account_id", "date", "cents", F.col("name_key").alias("_join_name"),
                        F.lit(True).alias("in_ledger"))
    join_cols = ["account_id", "date", "cents", "_join_name"]
    firsts = first_paths(probe.where("eligible"), key=join_cols)
    flagged = probe.join(keys, join_cols, "left").join(firsts, join_cols, "left")
    status = (F.when(~F.col("resolved"), "unresolved_account")
              .when(~F.col("eligible"), "not_importable")
              .when(F.col("in_ledger") | (F.col("path") != F.col("_first")), "duplicate")
              .otherwise("new"))
    return flagged.select("path", "row_no", F.col("shown_account").alias("account_id"), "date", "amount", "name",
                          "cents", F.col("shown_name_key").alias("name_key"), status.alias("status"))


def dedup_summary(reconciled: DataFrame) -> DataFrame:
    """Per resolved account: rows parsed (amount not 0), new and duplicate."""
    return (reconciled.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count_if(F.col("amount") != 0).alias("parsed"),
                 F.count_if(F.col("status") == "new").alias("new"),
                 F.count_if(F.col("status") == "duplicate").alias("duplicate")))


def preview_import(reconciled: DataFrame, n_new: int = 10, n_duplicate: int = 5) -> DataFrame:
    """Dry run: per account, the first new and duplicate rows by
    ``(path, row_no)`` and the number of new rows beyond the first ones.

    The bound on every rank lets Spark limit each task to its own top rows
    per account and section before the shuffle.
    """
    rows = reconciled.where(F.col("status").isin("new", "duplicate")).select(
        "account_id", F.col("status").alias("section"), "path", "row_no", "date", "amount", "name")
    w = Window.partitionBy("account_id", "section").orderBy("path", "row_no")
    top = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max(n_new, n_duplicate)).where(
        ((F.col("section") == "new") & (F.col("rank") <= n_new))
        | ((F.col("section") == "duplicate") & (F.col("rank") <= n_duplicate)))
    counts = rows.groupBy("account_id").agg(
        F.greatest(F.count_if(F.col("section") == "new") - n_new, F.lit(0)).cast("bigint").alias("more_new"))
    return top.join(counts, "account_id").select(
        "account_id", "section", F.col("rank").cast("int").alias("rank"), "date",
        F.format_number(F.bround("amount", 0), 0).alias("amount_text"), "name", "more_new")


def ledger_without_statement(ledger: DataFrame, ranges: DataFrame, keyed: DataFrame) -> DataFrame:
    """Ledger rows inside the statement period whose key no statement row
    of the same account holds, such as entries made by hand."""
    windowed = ledger_key_columns(filter_ledger_window(ledger, ranges))
    windowed = windowed.where((F.col("key_date") != "") & (F.col("cents") != 0))
    held = keyed.select(*KEY).withColumnRenamed("date", "key_date")
    return (windowed.join(held, ["account_id", "key_date", "cents", "name_key"], "left_anti")
            .select("id", "account_id", "date", "signed_amount_cents", "name", "cents", "name_key"))


def statement_overlap(keyed: DataFrame, materialize=None) -> DataFrame:
    """Per statement: rows, rows whose key a smaller path of the account
    also holds, and the smallest such path."""
    if materialize is not None:
        keyed = materialize(keyed)
    first = keyed.join(first_paths(keyed), KEY)
    shadowed = F.col("_first") < F.col("path")
    return first.groupBy("path", "account_id").agg(
        F.count("*").alias("rows"),
        F.count_if(shadowed).alias("shadowed"),
        F.min(F.when(shadowed, F.col("_first"))).alias("first_other"))


def category_net_by_month(keyed: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Monthly count and signed net cents per account and rule category,
    for rows with a real ISO date; no ledger comparison."""
    rows = keyed.where(is_iso_date(F.col("date")))
    return (rows.groupBy("account_id", F.substring("date", 1, 7).alias("month"),
                         classify("name_key", rules).alias("category"))
            .agg(F.count("*").alias("n"), signed_cents_sum().alias("net_cents")))


def missing_statement_months(keyed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Months between an account's first and last covered one that no
    statement row covers, with the number of ledger rows dated in them.

    The months of an account are gathered as a set, which the calendar
    bounds, so the statements are read once.
    """
    covered = (keyed.where(is_iso_date(F.col("date"))).groupBy("account_id")
               .agg(F.collect_set(F.substring("date", 1, 7)).alias("months")))
    first_day = lambda month: F.concat(month, F.lit("-01")).cast("date")
    days = F.sequence(first_day(F.array_min("months")), first_day(F.array_max("months")), F.expr("interval 1 month"))
    months = F.transform(days, lambda d: F.substring(d.cast("string"), 1, 7))
    gaps = covered.select("account_id", F.explode(F.array_except(months, F.col("months"))).alias("month"))
    dated = ledger.select("account_id", strip_ws("date").alias("date")).where(is_iso_date(F.col("date")))
    counts = dated.groupBy("account_id", F.substring("date", 1, 7).alias("month")).agg(F.count("*").alias("n"))
    return gaps.join(counts, ["account_id", "month"], "left").select(
        "account_id", "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("ledger_rows"))


def signed_cents_sum() -> Column:
    return F.sum(F.col("amount") * 100).cast("bigint")


def missing_by_category(new_rows: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Count and signed net cents of new statement rows per rule category;
    null category is its own group."""
    return (new_rows.groupBy(classify("name_key", rules).alias("category"))
            .agg(F.count("*").alias("new_rows"), signed_cents_sum().alias("net_cents")))


def new_transactions_against_export(keyed: DataFrame, items: DataFrame) -> DataFrame:
    """Statement rows of exported accounts whose key the export lacks."""
    accounts = items.select("account_id").distinct()
    rows = keyed.join(accounts, "account_id", "left_semi")
    return new_transactions(rows, ledger_key_rows(items))


def reconcile_balances(changes: DataFrame, ledger: DataFrame, currency: str = "IDR") -> DataFrame:
    """Per statement, the change of the bank's balance and what the ledger booked in its period.

    ``changes`` holds ``path, account_id, first_date, last_date, bank_cents``.  The
    ledger is summed up by account and day, then as a running total over the days;
    each statement takes the difference between two of these totals, however long
    its period is and however many statements cover the same days.
    """
    day = strip_ws("date")
    booked = ledger.where((F.col("currency") == currency) & is_iso_date(day)).groupBy("account_id", day.alias("day")).agg(
        F.sum("signed_amount_cents").alias("cents"))
    ends = changes.select("account_id", F.explode(F.array("first_date", "last_date")).alias("day")).distinct()
    days = booked.unionByName(ends.withColumn("cents", F.lit(0).cast("long"))).groupBy("account_id", "day").agg(
        F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    total = F.sum("cents").over(Window.partitionBy("account_id").orderBy("day"))
    totals = days.select("account_id", "day", total.alias("after"), (total - F.col("cents")).alias("before"))
    first = totals.select("account_id", F.col("day").alias("first_date"), "before")
    last = totals.select("account_id", F.col("day").alias("last_date"), "after")
    found = changes.join(first, ["account_id", "first_date"]).join(last, ["account_id", "last_date"])
    ledger_cents = F.col("after") - F.col("before")
    return found.select("path", "account_id", "first_date", "last_date", "bank_cents", ledger_cents.alias("ledger_cents"),
                        (F.col("bank_cents") - ledger_cents).alias("difference_cents"))
