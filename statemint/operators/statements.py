"""From decoded sheet grids to canonical transactions.

A grid row is ``(path, row_no, cells, kinds)``: one sheet row of one
statement.  The header row of each sheet is found by keyword, data rows are
read by header label, the first row of each record is kept, and dates and
amounts are cleaned into one fixed schema.

Plan shape: the header search is one aggregation on ``path`` with map-side
partial aggregation (each task ships at most one header per file), joined
back to the grid on ``path``; AQE broadcasts the header table when it is
small and otherwise keeps a sort-merge join whose skewed partitions it
splits.  Everything after the join is row-local.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace
from typing import Callable, Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.functions.dates import is_iso_date, parse_statement_date
from statemint.functions.money import MONEY, amount_cell, parse_amount_cell, to_cents, try_cast
from statemint.functions.text import strip_ws

# Header labels of the supported statement layout, in sheet order.
STATEMENT_LABELS = ("No", "Date", "Remarks", "Incoming Transactions (IDR)",
                    "Outgoing Transactions (IDR)", "Balance (IDR)")

CANONICAL_COLUMNS = ("date", "amount", "name", "currency", "category", "tags", "account", "notes")


@dataclass(frozen=True)
class Layout:
    """How one bank's statements are laid out and mapped.

    ``columns`` maps each bound column to its header label; ``kinds`` names
    the bound columns whose cell kinds are kept.  ``rows_per_record`` is 2
    when every transaction spans two sheet rows.  ``transform`` is an
    optional ``DataFrame -> DataFrame`` hook applied to the canonical rows.
    """

    name: str = "idr_statement"
    folder: Optional[str] = None
    keywords: tuple[str, ...] = STATEMENT_LABELS
    min_matches: int = 2
    columns: tuple[tuple[str, str], ...] = (
        ("no_cell", "No"),
        ("date_cell", "Date"),
        ("name_cell", "Remarks"),
        ("credit_cell", "Incoming Transactions (IDR)"),
        ("debit_cell", "Outgoing Transactions (IDR)"),
        ("balance_cell", "Balance (IDR)"),
    )
    kinds: tuple[str, ...] = ("date_cell", "credit_cell", "debit_cell")
    rows_per_record: int = 2
    currency: str = "IDR"
    account: str = "Mandiri"
    transform: Optional[Callable[[DataFrame], DataFrame]] = field(default=None, compare=False)


DEFAULT_LAYOUT = Layout()


def find_header_rows(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """First sheet row per path whose trimmed cells equal at least
    ``min_matches`` distinct labels (whole cell, case-sensitive).

    Returns ``path, header_row, header_cells, found``.  A path without such
    a row gets row 1, the trimmed cells of its row 1 and ``found`` false.

    Only candidate rows and first rows (a few per file) reach the
    aggregation that carries cell arrays; the list of all paths is a
    separate hash aggregation over the ``path`` column alone.
    """
    trimmed = F.transform("cells", lambda c: strip_ws(c))
    labels = F.array(*[F.lit(k) for k in layout.keywords])
    candidate = F.size(F.array_intersect(trimmed, labels)) >= layout.min_matches
    few = (grid.select("path", "row_no", trimmed.alias("cells"), candidate.alias("candidate"))
           .where(F.col("candidate") | (F.col("row_no") == 1)))
    per_path = few.groupBy("path").agg(
        F.min(F.when(F.col("candidate"), F.struct("row_no", "cells"))).alias("hit"),
        F.max(F.when(F.col("row_no") == 1, F.col("cells"))).alias("first_cells"),
    )
    paths = grid.select("path").distinct()
    found = F.col("hit").isNotNull()
    return paths.join(per_path, "path", "left").select(
        "path",
        F.coalesce(F.col("hit.row_no"), F.lit(1)).alias("header_row"),
        F.when(found, F.col("hit.cells")).otherwise(F.col("first_cells")).alias("header_cells"),
        found.alias("found"),
    )


def _kind_name(cell_col: str) -> str:
    return cell_col.replace("_cell", "_kind")


def bind_header_columns(grid: DataFrame, headers: DataFrame | None = None,
                        layout: Layout = DEFAULT_LAYOUT, keep_header_row: bool = False) -> DataFrame:
    """Data rows below the header, read by header label.

    The position of a label is that of the first header cell equal to it.
    A missing label, a short row or a null cell gives ''; kinds default to
    'text'.  Values are neither trimmed nor parsed.
    """
    if headers is None:
        headers = find_header_rows(grid, layout)
    joined = grid.join(headers.select("path", "header_row", "header_cells"), "path") \
        .where(F.col("row_no") > F.col("header_row"))
    out = [F.col("path"), F.col("row_no")]
    kinds = []
    for name, label in layout.columns:
        idx = F.array_position(F.col("header_cells"), F.lit(label)).cast("int") - 1
        out.append(F.coalesce(F.get(F.col("cells"), idx), F.lit("")).alias(name))
        if name in layout.kinds:
            kinds.append(F.coalesce(F.get(F.col("kinds"), idx), F.lit("text")).alias(_kind_name(name)))
    extra = [F.col("header_row")] if keep_header_row else []
    return joined.select(*out, *kinds, *extra)


def select_record_rows(bound: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                       keep_header_row: bool = False) -> DataFrame:
    """First row of each record: offset from the header divisible by
    ``rows_per_record`` and a date cell that is not exactly ''.  Needs the
    ``header_row`` column (``bind_header_columns(keep_header_row=True)``)."""
    offset = F.col("row_no") - F.col("header_row") - 1
    kept = bound.where((offset % layout.rows_per_record == 0) & (F.col("date_cell") != ""))
    return kept if keep_header_row else kept.drop("header_row")


def statement_records(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Grid to record rows: header search, binding and record selection."""
    bound = bind_header_columns(grid, layout=layout, keep_header_row=True)
    return select_record_rows(bound, layout)


def parse_amounts(records: DataFrame) -> DataFrame:
    """``path, row_no, credit, debit`` as exact money."""
    return records.select(
        "path", "row_no",
        parse_amount_cell("credit_cell", "credit_kind").alias("credit"),
        parse_amount_cell("debit_cell", "debit_kind").alias("debit"),
    )


def parse_dates(records: DataFrame) -> DataFrame:
    """``path, row_no, date``: ISO text where the cell parses."""
    return records.select("path", "row_no", parse_statement_date("date_cell", "date_kind").alias("date"))


def canonical_columns(records: DataFrame, layout: Layout = DEFAULT_LAYOUT, keep=()) -> DataFrame:
    """Records in the eight-column transaction schema with lineage."""
    for c in ("date_kind", "credit_kind", "debit_kind"):
        if c not in records.columns:
            records = records.withColumn(c, F.lit("text"))
    for c in ("name_cell", "credit_cell", "debit_cell"):
        if c not in records.columns:
            records = records.withColumn(c, F.lit(""))
    credit = parse_amount_cell("credit_cell", "credit_kind")
    debit = parse_amount_cell("debit_cell", "debit_kind")
    df = records.select(
        "path", "row_no", *keep,
        parse_statement_date("date_cell", "date_kind").alias("date"),
        try_cast(credit - debit, MONEY).alias("amount"),
        F.col("name_cell").alias("name"),
        F.lit(layout.currency).alias("currency"),
        F.lit("").alias("category"),
        F.lit("").alias("tags"),
        F.lit(layout.account).alias("account"),
        F.lit("").alias("notes"),
    )
    return layout.transform(df) if layout.transform is not None else df


def observed(df: DataFrame, label: str) -> DataFrame:
    """Count the rows passing this point as an observed metric.

    Besides the count, the observation point keeps Catalyst from pushing
    later filters below it and inlining the parsing expressions above into
    each predicate, so every record is parsed exactly once.
    """
    return df.observe(f"{label}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def canonical_transactions(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, keep=()) -> DataFrame:
    """Every statement record of the grid as a canonical transaction."""
    return observed(canonical_columns(statement_records(grid, layout), layout, keep), "canonical")


def conform_columns(df: DataFrame, mapping: dict[str, str], target=CANONICAL_COLUMNS) -> DataFrame:
    """Rename source columns by ``mapping``, order them as ``target``, fill
    missing targets with '' and drop everything else.  Of several columns for
    one target the leftmost counts.  Values are not parsed; lineage columns
    ``path`` and ``row_no`` are kept when present."""
    source: dict[str, str] = {}
    for c in df.columns:
        source.setdefault(mapping.get(c, c), c)
    lineage = [c for c in ("path", "row_no") if c in source and c not in target]
    return df.select(*lineage, *[F.col(source[c]).alias(c) if c in source else F.lit("").alias(c) for c in target])


def conform_sheets(grid: DataFrame, mapping: dict[str, str], target=CANONICAL_COLUMNS,
                   keep: dict[str, str] | None = None) -> DataFrame:
    """Fit sheets whose first row holds the labels to the ``target`` columns.

    ``mapping`` goes from labels to targets; a label that is a target's own name
    stands for it.  Of several labels for one target the leftmost in the sheet
    counts.  Cells keep their text, dates without their time; an empty cell or a
    missing label gives ''.  Rows without any text are left out.  ``keep`` adds
    columns with the cells under further labels.
    """
    known = {t: t for t in target} | mapping
    targets = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    mapped = F.transform("cells", lambda label: F.try_element_at(targets, F.coalesce(label, F.lit(""))))
    place = lambda found, wanted: F.coalesce(F.array_position(found, wanted), F.lit(0)).cast("int") - 1
    wanted = {t: place(mapped, t) for t in target} | {c: place(F.col("cells"), label) for c, label in (keep or {}).items()}
    places = grid.where("row_no = 1").select("path", F.struct(*[i.alias(c) for c, i in wanted.items()]).alias("place"))
    filled = F.exists("cells", lambda cell: F.coalesce(cell, F.lit("")) != "")
    rows = grid.where((F.col("row_no") > 1) & filled).join(places, "path")

    def cell(column: str):
        text = F.get("cells", F.col("place")[column])
        is_date = F.get("kinds", F.col("place")[column]) == "date"
        return F.coalesce(F.when(is_date, F.substring(text, 1, 10)).otherwise(text), F.lit("")).alias(column)

    return rows.select("path", "row_no", *[cell(c) for c in wanted])


def unimportable_rows(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Records that cannot be imported cleanly, with the first reason that
    applies ('empty_date', 'zero_amount', 'unparsed_date') and raw cells."""
    canon = canonical_transactions(grid, layout, keep=("date_cell", "credit_cell", "debit_cell"))
    date = strip_ws(F.col("date"))
    reason = (F.when(date == "", "empty_date")
              .when(F.col("amount") == 0, "zero_amount")
              .when(~is_iso_date(date), "unparsed_date"))
    return canon.select("path", "row_no", reason.alias("reason"), "date", "amount", "name",
                        "date_cell", "credit_cell", "debit_cell").where(F.col("reason").isNotNull())


def records_with_balance(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Canonical transactions with their ``balance_cell`` and ``balance_kind``."""
    with_balance = replace(layout, kinds=tuple(dict.fromkeys((*layout.kinds, "balance_cell"))))
    return canonical_transactions(grid, with_balance, keep=("balance_cell", "balance_kind"))


def balance_changes(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``path, first_date, last_date, bank_cents`` of every statement with a real date.

    ``bank_cents`` is how the balance changed from before the first record to after
    the last; null if one of the two has no balance.
    """
    rows = records_with_balance(grid, layout).select(
        "path", "row_no", F.when(is_iso_date("date"), F.col("date")).alias("day"),
        F.struct(amount_cell("balance_cell", "balance_kind").alias("balance"), "amount").alias("record"))
    ends = rows.groupBy("path").agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                                    F.min_by("record", "row_no").alias("first"), F.max_by("record", "row_no").alias("last"))
    change = F.col("last.balance") - F.col("first.balance") + F.col("first.amount")
    return ends.where("first_date is not null").select(
        "path", "first_date", "last_date", to_cents(change, absolute=False).alias("bank_cents"))


def balance_breaks(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Records whose running balance differs from the previous record's
    balance plus this record's amount.

    A break means a record is missing between the two, or an amount or a
    balance was misread (an unparsed amount counts as 0).  Records without
    a balance cell are skipped; the first record of each statement has no
    previous balance.  The window runs per statement, so its size is
    bounded by one workbook.
    """
    rows = (records_with_balance(grid, layout).where(F.col("balance_cell") != "")
            .withColumn("balance", parse_amount_cell("balance_cell", "balance_kind")))
    w = Window.partitionBy("path").orderBy("row_no")
    prev = rows.withColumn("previous_balance", F.lag("balance").over(w))
    expected = try_cast(F.col("previous_balance") + F.col("amount"), MONEY)
    return (prev.where(F.col("previous_balance").isNotNull())
            .select("path", "row_no", "date", "amount", "name", "previous_balance", "balance",
                    expected.alias("expected_balance"),
                    try_cast(F.col("balance") - expected, MONEY).alias("difference"))
            .where(F.col("difference") != 0))
