"""The import run and its batch and ledger jobs.

Every job reads the ledger and the batches of a ``Store`` (a fresh one when
none is given) and adds what it changes as one commit; nothing it reads is
overwritten.  New rows are materialized in the store before anything is
published, so the returned table still shows what this run added after
the ledger has changed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date
from statemint.functions.files import output_name
from statemint.functions.text import strip_ws
from statemint.operators import accounts as acc
from statemint.operators import categorize as cz
from statemint.operators import converted as cv
from statemint.operators import imports as im
from statemint.operators import ledger as lg
from statemint.operators import reconcile as rc
from statemint.operators import statements as st
from statemint.plans.common import checkpointed, listed_statements, open_tables, reconciled
from statemint.plans.convert import run_conversion
from statemint.sources.csv_files import IMPORT_HEADER, import_records, write_text_files
from statemint.sources.store import Commit, Store, now_literal, run_stamp
from statemint.sources.tables import Tables

log = logging.getLogger(__name__)

SOURCE_COLUMNS = ["path", "source_row", "date", "amount", "name"]
PUBLISHED_COLUMNS = ["account_id", "path", "source_row", "date", "name", "signed_amount_cents", "amount_cents"]


@dataclass
class ImportResult:
    new_rows: DataFrame     # every new row, valid or not, with its batch
    published: DataFrame    # rows written to the ledger by this run
    summary: DataFrame      # per batch: status and valid, invalid, created counts
    store: Store


def statement_sources(spark: SparkSession, folder: str, commit: Commit, listed: DataFrame | None = None,
                      first_by: tuple[str, ...] = ("path",)) -> DataFrame:
    """``path, source_row, date, amount, name`` of every listed statement.

    A statement whose output name the given manifest holds supplies its earlier
    converted CSV rows, and so does one that this store converted itself: there,
    the path counts too, as several statements may share a name.  Every other
    statement is read now, also where another of the same name gets the CSV.
    """
    t = open_tables(spark, folder)
    store = commit.store
    listed = listed if listed is not None else listed_statements(t)
    named = listed.select("path", output_name("path").alias("output_name"))
    from_csv = supplied_by_csv(store, named, t.conversion_manifest)
    old = from_csv.join(csv_rows(store, t.converted_rows), "output_name").select(*SOURCE_COLUMNS)
    conversion = run_conversion(spark, folder, statements=listed, first_by=first_by, commit=commit)
    converted = conversion.status.where(F.col("status") == "converted").select("path")
    same_name = listed.select("path").join(from_csv, "path", "left_anti").join(converted, "path", "left_anti")
    others = st.canonical_transactions(t.statement_rows.join(same_name, "path", "left_semi"))
    columns = ["path", F.col("row_no").alias("source_row"), "date", "amount", "name"]
    return old.unionByName(conversion.rows.select(*columns)).unionByName(others.select(*columns))


def supplied_by_csv(store: Store, named: DataFrame, manifest: DataFrame) -> DataFrame:
    """Statements of ``named(path, output_name)`` whose converted rows stand for them."""
    given = named.join(manifest.select("output_name"), "output_name", "left_semi")
    own = named.join(store.own_manifest().select("output_name", "path"), ["output_name", "path"], "left_semi")
    return store.stage("sources", "supplied_by_csv", given.select("path", "output_name").union(
        own.select("path", "output_name")).distinct())


def csv_rows(store: Store, base: DataFrame) -> DataFrame:
    """``output_name, source_row, date, amount, name`` of all converted CSV files."""
    rows = cv.normalize_for_import(cv.read_converted_csv(store.converted_rows(base)))
    return rows.withColumnRenamed("line_no", "source_row")


def report_unresolved(store: Store, resolved: DataFrame, accounts: DataFrame) -> None:
    """List the statements that no ledger account matches in the store's
    ``unresolved_statements`` table, the names there are in ``available_accounts``,
    and log their number."""
    n = store.write_table("unresolved_statements", resolved.where(~F.col("resolved")).select("path", "account_name")).count()
    if n:
        store.write_table("available_accounts", accounts.select("name", "pos"))
        log.warning("%d statement(s) have no matching ledger account; see unresolved_statements and "
                    "available_accounts in %s", n, store.path("tables"))


def find_new_rows(sources: DataFrame, resolved: DataFrame, ledger: DataFrame, store: Store, run_id: str,
                  first_col: str = "path") -> DataFrame:
    """Importable rows of resolved statements whose key neither the ledger
    nor an earlier statement of the account (by ``first_col``) holds.

    The keyed rows are materialized first, and the ledger keys are limited to
    each account's date range among them: every key that can match lies inside
    it, and the small per-account bounds, written first so that Spark knows their
    size, filter the ledger before its keys are shuffled.  Both joins read plain rows on their large side, so that Spark can
    split a key that many rows share.
    """
    rows = sources.join(resolved.where(F.col("resolved")).select("path", "account_id", *(
        [first_col] if first_col != "path" and first_col in resolved.columns else [])), "path")
    rows = rows.where(rc.importable(F.col("date"), F.col("amount"))).withColumn("date", strip_ws("date"))
    keyed = store.stage(run_id, "keyed_sources", rc.with_statement_key(rows))
    ranges = store.stage(run_id, "ranges", keyed.groupBy("account_id").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date")))
    new = store.stage(run_id, "not_in_ledger", keyed.join(rc.ledger_key_rows(ledger, ranges), rc.KEY, "left_anti"))
    firsts = store.stage(run_id, "first_statements", rc.first_paths(new, first_col))
    return new.join(firsts, rc.KEY).where(F.col(first_col) == F.col("_first")).drop("_first")


def publish_new_rows(commit: Commit, new: DataFrame, ledger: DataFrame, publish: bool = True,
                     categories: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the new rows as one batch per account, and their valid ones to the ledger.

    With ``categories`` (name to id), ledger rows carry the id of their rule
    category.  Returns the batches and the rows that were published.
    """
    store, run_id = commit.store, commit.run_id
    batches = store.stage(run_id, "batches", im.stage_batches(new, row_col="source_row"))
    commit.add_import_rows(batches.withColumn("published", F.lit(publish)).select(*im.BATCH_COLUMNS))
    valid = new.where(is_iso_date(F.col("date"))).withColumnRenamed("source_row", "row_no")
    rows = im.ledger_rows(valid, now_literal(), keep=("path", "row_no"))
    if categories is not None:
        rows = cz.apply_categories(rows, categories)
    if not publish:
        return batches, rows.limit(0)
    published = store.stage(run_id, "published", im.unpublished(
        rows, ledger, lambda ranges: store.stage(run_id, "published_ranges", ranges)))
    commit.append_ledger(published.select(*ledger.columns))
    return batches, published


def run_import(spark: SparkSession, folder: str, store: Store | None = None, publish: bool = True,
               run_id: str | None = None, account: str | None = None) -> ImportResult:
    """Convert, deduplicate, stage and (optionally) publish in one run.

    Statements whose account does not resolve are skipped and reported.
    Rows that a batch held for review already has are not held again.
    Each account's new rows form one batch; with ``publish`` its valid rows
    are appended to the ledger under ids derived from account, path, row
    and key, skipping ids already present.  Conversions, batches and ledger
    rows become visible together at the end: a run that stops leaves nothing,
    and a rerun finds every row in the ledger and adds nothing.
    """
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "import")
    with store.commit(run_id) as commit:
        listed = listed_statements(t)
        resolved = store.stage(commit.run_id, "accounts", acc.resolve_accounts(listed, t.ledger_accounts, account))
        report_unresolved(store, resolved, t.ledger_accounts)
        sources = statement_sources(spark, folder, commit, listed)
        ledger = store.ledger(t.ledger_transactions)
        new = find_new_rows(sources, resolved, ledger, store, commit.run_id)
        if not publish:
            held = rc.with_statement_key(store.import_rows().where(~F.col("published")).withColumn(
                "amount", F.col("amount").cast("decimal(18,2)")))
            new = new.join(held.select(*rc.KEY), rc.KEY, "left_anti")
        new = store.stage(commit.run_id, "new_rows", new)
        batches, published = publish_new_rows(commit, new, ledger, publish)
    return ImportResult(batches.withColumnRenamed("row_no", "source_row"),
                        published.withColumnRenamed("row_no", "source_row").select(*PUBLISHED_COLUMNS),
                        import_report(store, batches), store)


def import_report(store: Store, batches: DataFrame) -> DataFrame:
    """Write and log what became of the given batches."""
    summary = lg.import_summary(store.import_rows().join(batches.select("import_id").distinct(), "import_id",
                                                         "left_semi"))
    summary = store.write_table("import_summary", summary)
    totals = summary.agg(F.count("*"), F.sum("valid_rows"), F.sum("invalid_rows"), F.sum("created_rows")).first()
    log.info("%d batch(es): %s valid, %s invalid, %s created row(s); by batch in %s", *totals,
             store.path("tables", "import_summary"))
    return summary


def import_statements(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Publish every statement transaction the ledger lacks; returns the
    rows published by this run."""
    return run_import(spark, folder, store, publish=True).published


def import_statements_for_review(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Stage every new statement transaction in per-account batches held
    for review; the ledger is not changed."""
    r = run_import(spark, folder, store, publish=False)
    return r.new_rows.select("import_id", "account_id", "path", "source_row", "date", "amount", "name",
                             "valid", "published")


def new_batches(t: Tables, store: Store) -> DataFrame:
    """The new statement rows of each account as one batch, not stored yet."""
    return store.stage("batches", "new", im.stage_batches(reconciled(t).where(F.col("status") == "new")))


def stage_import(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """New statement rows of each account as one import batch with per-row
    validity, written to the store's import table."""
    store = store or Store.fresh(spark, "stage")
    with store.commit() as commit:
        batches = new_batches(open_tables(spark, folder), store).select(*im.BATCH_COLUMNS)
        commit.add_import_rows(batches)
    return batches


def publish_import(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Stage the new rows, publish the valid ones and return the new ledger."""
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "publish")
    with store.commit() as commit:
        batches = new_batches(t, store)
        ledger = store.ledger(t.ledger_transactions)
        commit.add_import_rows(batches.withColumn("published", F.lit(True)).select(*im.BATCH_COLUMNS))
        commit.append_ledger(im.unpublished(im.ledger_rows(batches.where("valid"), now_literal()), ledger, checkpointed))
    return store.ledger(t.ledger_transactions)


def publish_held_batches(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Publish the valid rows of batches held for review and mark those
    batches published; returns the rows added to the ledger."""
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "held")
    with store.commit() as commit:
        batches = store.import_rows(t.import_rows)
        held = store.stage(commit.run_id, "held", batches.where(~F.col("published")).select("import_id").distinct())
        added = store.stage(commit.run_id, "held_rows", lg.publish_held_rows(batches, store.ledger(t.ledger_transactions)))
        currency = t.ledger_accounts.select(F.col("id").alias("account_id"), "currency")
        commit.append_ledger(added.join(currency, "account_id", "left").select(
            "id", "account_id", "date", "name", "signed_amount_cents", "amount_cents",
            F.lit(None).cast("string").alias("category_id"), "currency", now_literal().alias("created_at")))
        commit.mark_batches(held)
    return added


def write_import_csv(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """New rows of each account as ``date,amount,name`` CSV, one file per
    account; returns the records."""
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "import-csv")
    records = store.stage(run_stamp(), "import_records",
                          import_records(reconciled(t).where(F.col("status") == "new")))
    write_text_files(records, "account_id", IMPORT_HEADER, store.path("import_csv", run_stamp()), extension=".csv")
    return records


def apply_categories(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Write resolved rule categories over the ledger as a new snapshot."""
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "categorize")
    ledger = store.ledger(t.ledger_transactions)
    with store.commit() as commit:
        commit.replace_ledger(cz.apply_categories(ledger, t.ledger_categories))
    return store.ledger(t.ledger_transactions)


def categorize_imported(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Categorize the ledger rows created by published imports: writes the
    updated ledger, reports the update count and each missing rule
    category once per affected row; returns the updated rows."""
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "categorize-imported")
    run_id = run_stamp()
    ledger = store.ledger(t.ledger_transactions)
    batches = store.import_rows(t.import_rows)
    outcomes = store.stage(run_id, "outcomes", cz.categorize_imported(batches, ledger, t.ledger_categories))
    updates = outcomes.where(F.col("outcome") == "resolved").select("id", "category", "category_id")
    new_ids = updates.select("id", F.col("category_id").alias("_new_id"))
    cols = ledger.columns
    with store.commit(run_id) as commit:
        commit.replace_ledger(ledger.join(new_ids, "id", "left").select(
            *[F.coalesce("_new_id", "category_id").alias("category_id") if c == "category_id" else c for c in cols]))
    for r in outcomes.where(F.col("outcome") == "category_missing").groupBy("category").count().collect():
        log.warning("category %r is missing from the category list (%d row(s))", r.category, r["count"])
    log.info("categorized %d imported transaction(s)", updates.count())
    return updates


def delete_transactions(spark: SparkSession, folder: str, ids: DataFrame | list[str] | None = None,
                        store: Store | None = None) -> DataFrame:
    """Delete ledger rows by id into a new snapshot and return it.

    Without ``ids``, deletes the extra copies of double entries: for every
    dedup key held by several rows, all ids but the smallest.
    """
    t = open_tables(spark, folder)
    store = store or Store.fresh(spark, "delete")
    ledger = store.ledger(t.ledger_transactions)
    if ids is None:
        doubles = lg.ledger_double_entries(ledger)
        ids = doubles.select(F.explode(F.slice("ids", 2, 1 << 30)).alias("id"))
    elif isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "id string")
    kept, deleted = lg.delete_transactions(ledger, ids)
    n = deleted.first()["deleted"]
    with store.commit() as commit:
        commit.replace_ledger(kept)
    log.info("deleted %d transaction(s)", n)
    return store.ledger(t.ledger_transactions)
