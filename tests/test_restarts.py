"""Write jobs that stop half way and run again, and jobs that follow each other on one store."""

import os

import pytest

from statemint.plans import imports
from statemint.sources.store import Commit, Store

PUBLISHED = ["account_id", "date", "name", "signed_amount_cents"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def ledger(spark, folder, store):
    base = spark.read.parquet(f"{folder}/ledger_transactions.parquet")
    return sorted(map(str, store.ledger(base).select("id", *PUBLISHED).collect()))


@pytest.fixture(scope="module")
def clean(spark, folder):
    """The ledger after an import that nothing stops."""
    store = Store.fresh(spark, "clean")
    imports.import_statements(spark, folder, store)
    return ledger(spark, folder, store)


def stop_at(monkeypatch, target, method, calls):
    """Let a call of a method fail, counted from 0."""
    original = getattr(target, method)

    def counted(self, *args, **options):
        nonlocal calls
        calls -= 1
        if calls == -1:
            raise RuntimeError("stopped for this test")
        return original(self, *args, **options)

    monkeypatch.setattr(target, method, counted)


@pytest.mark.parametrize("target, method, calls", [(Commit, "add", i) for i in range(4)] + [(Store, "write_log", 0)])
def test_stopped_import_loses_and_repeats_nothing(spark, folder, store, clean, monkeypatch, target, method, calls):
    stop_at(monkeypatch, target, method, calls)
    with pytest.raises(RuntimeError):
        imports.import_statements(spark, folder, store)
    assert store.log() == []
    imports.import_statements(spark, folder, store)
    assert ledger(spark, folder, store) == clean
    assert store.import_rows().where("not published").count() == 0


def test_review_twice_then_publish(spark, folder, store):
    first = imports.import_statements_for_review(spark, folder, store)
    held = first.count()
    assert held > 0
    assert imports.import_statements_for_review(spark, folder, store).count() == 0
    assert store.import_rows().count() == held
    assert imports.publish_held_batches(spark, folder, store).count() > 0
    assert store.import_rows().where("not published").count() == 0


def test_import_then_categorize(spark, folder, store):
    published = imports.import_statements(spark, folder, store).count()
    assert published > 0
    assert imports.categorize_imported(spark, folder, store).count() > 0
