"""Several bank layouts converted into one schema.

A layout is data (``operators.statements.Layout``): the folder its
statements are uploaded to, the header labels to look for, how labels map
to the bound columns, rows per record, constants and an optional
``DataFrame -> DataFrame`` hook.  Each layout converts only the grid rows of
its own folder (a ``startswith`` filter that reaches the Parquet scan), and
the results are combined with ``unionByName``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.operators import statements as st
from statemint.plans.common import open_tables

# The statement layout of the upload folder ``layout_a``.
LAYOUT_A = replace(st.DEFAULT_LAYOUT, name="layout_a", folder="/data/statements/layout_a/")

# An English-labelled layout with one sheet row per transaction, kept as a
# second configured bank; folders without uploads simply yield no rows.
LAYOUT_B = st.Layout(
    name="layout_b",
    folder="/data/statements/layout_b/",
    keywords=("Transaction Date", "Description", "Credit", "Debit", "Balance"),
    columns=(("date_cell", "Transaction Date"), ("name_cell", "Description"),
             ("credit_cell", "Credit"), ("debit_cell", "Debit"), ("balance_cell", "Balance")),
    rows_per_record=1,
    account="Layout B",
)

DEFAULT_LAYOUTS = (LAYOUT_A, LAYOUT_B)


def convert_with_layouts(grid: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """Canonical rows of every layout, tagged with the layout name."""
    parts = []
    for layout in layouts:
        rows = grid if layout.folder is None else grid.where(F.col("path").startswith(layout.folder))
        canon = st.canonical_transactions(rows, layout)
        parts.append(canon.select(F.lit(layout.name).alias("layout"), *canon.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def convert_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Statements of all configured layouts as canonical transactions."""
    t = open_tables(spark, folder)
    listed = t.statement_files.select("path")
    return convert_with_layouts(t.statement_rows.join(listed, "path", "left_semi"))
