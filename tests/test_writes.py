"""Write jobs: CSV round trips, idempotent conversion and import, ledger
snapshots."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from statemint.plans import imports
from tests.small_tables import statement, write_tables


def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_import_is_idempotent(spark, data_dir, store):
    first = imports.run_import(spark, sf(data_dir), store)
    published = first.published.count()
    assert published > 0
    ledger_rows = store.ledger(spark.read.parquet(os.path.join(sf(data_dir), "ledger_transactions.parquet"))).count()
    second = imports.run_import(spark, sf(data_dir), store)
    assert second.published.count() == 0
    assert store.ledger(spark.read.parquet(os.path.join(sf(data_dir), "ledger_transactions.parquet"))).count() \
        == ledger_rows
    summary = first.summary.collect()
    assert all(r.status == "complete" for r in summary)
    assert sum(r.created_rows for r in summary) == published


def test_statements_of_one_name_keep_their_accounts(spark, tmp_path, store):
    # made-up statements: two accounts upload a file of the same name, and one of them has a bad date
    at = datetime(2025, 5, 1)
    write_tables(spark, tmp_path, ledger_accounts=[("id-a", "a", 0, "IDR"), ("id-b", "b", 1, "IDR")],
                 statement_files=[("/a/s.xlsx", 1, at, "A", False), ("/b/s.xlsx", 1, at, "B", False)],
                 statement_rows=statement("/a/s.xlsx", ("01 Apr 2025", "lunch", "5,00"))
                 + statement("/b/s.xlsx", ("02 Apr 2025", "rent", "5,00"), ("soon", "?", "5,00")))
    first = imports.import_statements(spark, str(tmp_path), store).collect()
    assert sorted((r.account_id, r.path, r.name, r.signed_amount_cents) for r in first) == [
        ("id-a", "/a/s.xlsx", "lunch", -500), ("id-b", "/b/s.xlsx", "rent", -500)]
    for _ in range(2):
        assert imports.import_statements(spark, str(tmp_path), store).count() == 0
    assert store.import_rows().where("name = '?'").groupBy("import_id").count().where("count > 1").count() == 0


def test_review_leaves_ledger(spark, data_dir, store):
    rows = imports.import_statements_for_review(spark, sf(data_dir), store)
    assert rows.where("published").count() == 0
    assert rows.groupBy("account_id").agg(F.countDistinct("import_id").alias("n")).where("n > 1").count() == 0
    assert store.parts("ledger") == []


def test_publish_held_twice_adds_nothing(spark, data_dir, store):
    added = imports.publish_held_batches(spark, sf(data_dir), store).count()
    again = imports.publish_held_batches(spark, sf(data_dir), store).count()
    assert added > 0 and again == 0


def test_delete_counts_distinct_present_ids(spark, data_dir, store):
    base = spark.read.parquet(os.path.join(sf(data_dir), "ledger_transactions.parquet"))
    some = [r.id for r in base.orderBy("id").limit(3).collect()]
    out = imports.delete_transactions(spark, sf(data_dir), some + some[:1] + ["no-such-id"], store)
    assert out.count() == base.count() - 3
    assert out.where(F.col("id").isin(some)).count() == 0


def test_apply_categories_keeps_rows(spark, data_dir, store):
    base = spark.read.parquet(os.path.join(sf(data_dir), "ledger_transactions.parquet"))
    out = imports.apply_categories(spark, sf(data_dir), store)
    assert out.count() == base.count()
    assert out.select("id").distinct().count() == base.select("id").distinct().count()
