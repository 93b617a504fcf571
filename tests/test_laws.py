"""Laws over the small tables: partitions of the importable rows, results
that do not depend on partitioning, and plan shapes."""

import os

import pytest
from pyspark.sql import functions as F

from statemint.operators import reconcile as rc
from statemint.plans import categorize, reconcile, statements
from statemint.plans.common import canonical, ledger_keys, open_tables, resolved_accounts, statement_keyed


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return open_tables(spark, os.path.join(data_dir, "sf0.001"))


def keys_of(df):
    return sorted((r.path, r.row_no) for r in df.select("path", "row_no").collect())


def test_new_and_duplicate_split_importable_rows(tables):
    keyed = statement_keyed(tables)
    lk = ledger_keys(tables)
    new, dup = keys_of(rc.new_transactions(keyed, lk)), keys_of(rc.duplicate_transactions(keyed, lk))
    assert not set(new) & set(dup)
    assert sorted(new + dup) == keys_of(keyed)


def test_new_status_equals_first_path_new_rows(tables):
    keyed = statement_keyed(tables)
    expected = keys_of(rc.dedup_across_statements(rc.new_transactions(keyed, ledger_keys(tables))))
    statuses = rc.reconcile_statement_rows(canonical(tables), resolved_accounts(tables), ledger_keys(tables))
    assert keys_of(statuses.where(F.col("status") == "new")) == expected
    assert statuses.count() == canonical(tables).join(resolved_accounts(tables), "path").count()


def test_statuses_do_not_depend_on_partitioning(tables):
    base = rc.reconcile_statement_rows(canonical(tables), resolved_accounts(tables), ledger_keys(tables))
    grid = tables.statement_rows.repartition(7, "row_no").sortWithinPartitions(F.rand(1))
    from statemint.operators.statements import canonical_transactions
    shuffled = rc.reconcile_statement_rows(canonical_transactions(grid), resolved_accounts(tables),
                                           ledger_keys(tables).repartition(3))
    a = base.select("path", "row_no", "status")
    b = shuffled.select("path", "row_no", "status")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rule_hits_add_up(spark, data_dir, tables):
    hits = categorize.rule_hit_counts(spark, os.path.join(data_dir, "sf0.001"))
    assert hits.agg(F.sum("n")).first()[0] == tables.ledger_transactions.count()
    assert hits.count() == 12


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reconcile.new_transactions, reconcile.reconcile_statement_rows, reconcile.missing_by_category,
    statements.canonical_transactions, categorize.resolve_categories,
])
def test_no_python_on_the_data_path(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_windows_are_partitioned(spark, data_dir):
    for job in (reconcile.reconcile_statement_rows, reconcile.dedup_across_statements, reconcile.preview_import):
        text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
        for line in text.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and not line.split("windowspecdefinition(")[1].startswith("specifiedwindowframe")
