"""Statement rows against the ledger: keys, new and duplicate rows, the
rule across statements."""

from decimal import Decimal

from statemint.operators import reconcile as rc

KEYED = "path string, row_no int, account_id string, date string, amount decimal(18,2), name string"
LEDGER = "id string, account_id string, date string, name string, signed_amount_cents bigint, amount_cents bigint"


def keyed(spark, rows):
    return rc.with_statement_key(spark.createDataFrame(rows, KEYED))


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def test_new_and_duplicate_split(spark):
    st = keyed(spark, [
        ("/m", 3, "A", "2025-02-11", Decimal("-32750"), "Toko Bunga"),
        ("/m", 5, "A", "2025-02-12", Decimal("9100.5"), "Bunga bank"),
        ("/m", 7, "A", "2025-02-20", Decimal("-8000"), "PARKIR MAL"),
        ("/m", 9, "A", "2025-02-20", Decimal("8000"), "Parkir  mal"),       # refund of the same amount
        ("/m", 11, "A", "2025-02-12", Decimal("9100.5"), "Bunga bank"),     # repeat inside the file
        ("/m", 13, "B", "2025-02-11", Decimal("-32750"), "Toko Bunga"),     # same purchase, other account
    ])
    lg = ledger(spark, [("x", "A", "2025-02-11", "toko  bunga", -3275000, 3275000),
                        ("y", "A", "2025-02-20", "parkir mal", None, 800000),
                        ("z", "A", "", "no date", 0, 0)])
    keys = rc.ledger_keys(lg)
    assert keys.count() == 2
    new = sorted(r.row_no for r in rc.new_transactions(st, keys).collect())
    dup = sorted(r.row_no for r in rc.duplicate_transactions(st, keys).collect())
    assert new == [5, 11, 13] and dup == [3, 7, 9]


def test_signed_zero_falls_back(spark):
    lg = ledger(spark, [("t", "A", " 2026-01-01 ", None, 0, 700)])
    k = rc.ledger_keys(lg).first()
    assert (k.date, k.cents, k.name_key) == ("2026-01-01", 700, "")


def test_first_path_keeps_key(spark):
    st = keyed(spark, [
        ("/b", 1, "A", "2026-01-01", Decimal("10"), "X"),
        ("/a", 7, "A", "2026-01-01", Decimal("10"), "x"),
        ("/a", 9, "A", "2026-01-01", Decimal("-10"), "X"),
        ("/c", 1, "B", "2026-01-01", Decimal("10"), "X"),
    ])
    kept = sorted((r.path, r.row_no) for r in rc.dedup_across_statements(st).collect())
    assert kept == [("/a", 7), ("/a", 9), ("/c", 1)]
    over = {r.path: (r.rows, r.shadowed, r.first_other) for r in rc.statement_overlap(st).collect()}
    assert over == {"/a": (2, 0, None), "/b": (1, 1, "/a"), "/c": (1, 0, None)}


def test_statuses_cover_every_row(spark):
    canon = spark.createDataFrame([
        ("/a", 1, "2026-01-01", Decimal("10"), "X"), ("/a", 2, " ", Decimal("10"), "Y"),
        ("/a", 3, "2026-01-02", Decimal("0"), "Z"), ("/b", 1, "2026-01-01", Decimal("10"), "X"),
        ("/u", 1, "2026-01-01", Decimal("10"), "X"),
    ], "path string, row_no int, date string, amount decimal(18,2), name string")
    resolved = spark.createDataFrame([("/a", "A", True), ("/b", "A", True), ("/u", None, False)],
                                     "path string, account_id string, resolved boolean")
    lg = ledger(spark, [("t", "A", "2026-01-05", "q", 1, 1)])
    got = {(r.path, r.row_no): r.status for r in
           rc.reconcile_statement_rows(canon, resolved, rc.ledger_keys(lg)).collect()}
    assert got == {("/a", 1): "new", ("/a", 2): "not_importable", ("/a", 3): "not_importable",
                   ("/b", 1): "duplicate", ("/u", 1): "unresolved_account"}


def test_unresolved_statements_suggest_trimmed_match(spark):
    from statemint.operators.accounts import unresolved_statements
    accounts = spark.createDataFrame([("a1", "Payroll 003", 0), ("a2", "payroll 003", 1), ("a3", None, 2)],
                                     "id string, name string, pos int")
    statements = spark.createDataFrame([("/x", "Payroll 003 "), ("/y", "PAYROLL 003"), ("/z", None)],
                                       "path string, account_name string")
    got = {r.path: r.suggested_account_id for r in unresolved_statements(statements, accounts).collect()}
    assert got == {"/x": "a1", "/z": None}


def test_import_batch_overlap(spark):
    from statemint.operators.ledger import import_batch_overlap
    rows = spark.createDataFrame([
        ("b1", "A", "/p", 1, "2026-01-01", "10.00", "Shop", False),
        ("b1", "A", "/p", 2, "2026-01-02", "5.00", "Cafe", False),
        ("b1", "A", "/p", 3, "", "5.00", "No date", False),
        ("b2", "A", "/q", 1, "2026-01-02", "-5.00", "cafe", True),
        ("b3", "A", "/r", 1, "2026-01-03", "7.00", "Other", False),
    ], "import_id string, account_id string, path string, row_no int, date string, amount string, "
       "name string, published boolean")
    lg = ledger(spark, [("t", "A", "2026-01-01", "SHOP", 1000, 1000)])
    got = {r.import_id: (r.rows, r.in_ledger, r.in_other_batches, r.other_batch)
           for r in import_batch_overlap(rows, lg).collect()}
    assert got == {"b1": (3, 1, 1, "b2"), "b3": (1, 0, 0, None)}


def test_balances_against_the_ledger(spark):
    # made-up statements: agreeing, overlapping with a gap, without a balance, and outside the ledger's days
    changes = spark.createDataFrame([
        ("/a", "x", "2025-01-01", "2025-01-31", 700), ("/b", "x", "2025-01-31", "2025-02-28", 0),
        ("/c", "x", "2025-01-02", "2025-01-02", None), ("/d", "y", "2020-01-01", "9999-12-31", -5)],
        "path string, account_id string, first_date string, last_date string, bank_cents long")
    ledger = spark.createDataFrame([
        ("x", "2025-01-01", 1000, "IDR"), ("x", " 2025-01-31 ", -300, "IDR"), ("x", "2025-02-03", None, "IDR"),
        ("x", "2024-12-31", 9, "IDR"), ("x", "2025-03-01", 9, "IDR"), ("x", "2025-01-05", 9, "USD"), ("x", "2025-01-99", 9, "IDR")],
        "account_id string, date string, signed_amount_cents long, currency string")
    found = {r.path: (r.bank_cents, r.ledger_cents, r.difference_cents) for r in rc.reconcile_balances(changes, ledger).collect()}
    assert found == {"/a": (700, 700, 0), "/b": (0, -300, 300), "/c": (None, 0, None), "/d": (-5, 0, -5)}
