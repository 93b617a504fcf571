"""Sheet grids to canonical transactions."""

from decimal import Decimal

from statemint.operators import statements as st

HEADER = ["No", "Date", "Remarks", "Incoming Transactions (IDR)", "Outgoing Transactions (IDR)", "Balance (IDR)"]


def statement_grid(header_at=6, header=HEADER, path="/s/a.xlsx", extra_col=False):
    pre = [["BANK CONTOH", None, None, None, None, None], ["Mutasi Rekening", None, None, None, None, None],
           ["No. 987", None, None, None, None, None], ["Juni 2025", None, None, None, None, None],
           [None] * 6][: header_at - 2] + [[None] * 6]
    pre = pre[: header_at - 1]
    body = [
        ["1", "03 Jun 2025", "Royalti buku", "750,000.00", None, "1,250,000.00"],
        [None, None, "ref 7781", None, None, None],
        ["2", "07 Jun 2025", "Kopi Senja", None, "45,500.00", "1,204,500.00"],
        [None, None, "ref 7802", None, None, None],
        ["3", "15 Jun 2025", "Listrik", None, "310,250.00", "894,250.00"],
        [None, None, "ref 7830", None, None, None],
        ["4", "28 Jun 2025", "Arisan", "200,000.00", None, "1,094,250.00"],
        [None, None, "ref 7911", None, None, None],
    ]
    rows = pre + [header] + body
    if extra_col:
        rows = [[None] + r for r in rows]
    return [(path, i + 1, r, None) for i, r in enumerate(rows)]


def canon(spark, rows):
    df = spark.createDataFrame(rows, "path string, row_no int, cells array<string>, kinds array<string>")
    return [(r.date, r.amount, r.name) for r in st.canonical_transactions(df).orderBy("row_no").collect()]


EXPECTED = [("2025-06-03", Decimal("750000.00"), "Royalti buku"), ("2025-06-07", Decimal("-45500.00"), "Kopi Senja"),
            ("2025-06-15", Decimal("-310250.00"), "Listrik"), ("2025-06-28", Decimal("200000.00"), "Arisan")]


def test_statement_converts(spark):
    assert canon(spark, statement_grid()) == EXPECTED


def test_header_on_first_and_second_row(spark):
    assert canon(spark, statement_grid(header_at=1)) == EXPECTED
    assert canon(spark, statement_grid(header_at=2)) == EXPECTED


def test_padded_reordered_and_shifted_labels(spark):
    rows = statement_grid()
    padded = [" No ", "Date ", "Remarks", "Incoming Transactions (IDR)", "Outgoing Transactions (IDR)", "Balance (IDR)"]
    rows[5] = (rows[5][0], rows[5][1], padded, None)
    assert canon(spark, rows) == EXPECTED
    assert canon(spark, statement_grid(extra_col=True)) == EXPECTED
    order = [2, 0, 1, 5, 4, 3]
    swapped = [(p, n, [c[i] for i in order], k) for p, n, c, k in statement_grid()]
    assert canon(spark, swapped) == EXPECTED


def test_no_header_gives_no_rows_and_is_flagged(spark):
    rows = [("/s/x.xlsx", 1, ["hello", None], None), ("/s/x.xlsx", 2, ["03 Jun 2025", "1"], None)]
    df = spark.createDataFrame(rows, "path string, row_no int, cells array<string>, kinds array<string>")
    h = st.find_header_rows(df).first()
    assert (h.header_row, h.found, list(h.header_cells)) == (1, False, ["hello", None])
    assert st.canonical_transactions(df).count() == 0


def test_missing_second_row_shifts_parity(spark):
    rows = statement_grid()
    del rows[7]   # the first record loses its continuation row
    rows = [(p, i + 1, c, k) for i, (p, _, c, k) in enumerate(rows)]
    assert [r[0] for r in canon(spark, rows)] == ["2025-06-03"]


def test_number_and_date_kinds(spark):
    rows = statement_grid()
    p, n, cells, _ = rows[6]
    rows[6] = (p, n, ["1", "2025-06-03 00:00:00", "Royalti buku", "750000", None, "1"],
               ["number", "date", "text", "number", "text", "number"])
    assert canon(spark, rows)[0] == EXPECTED[0]


def test_unimportable_reasons(spark):
    rows = statement_grid()
    p, n, c, k = rows[8]
    rows[8] = (p, n, ["2", "02 Mei 2025", "Kopi", None, "1,000.00", None], None)
    p, n, c, k = rows[10]
    rows[10] = (p, n, ["3", "15 Jun 2025", "Zero", None, "invalid", None], None)
    df = spark.createDataFrame(rows, "path string, row_no int, cells array<string>, kinds array<string>")
    got = sorted((r.row_no, r.reason) for r in st.unimportable_rows(df).collect())
    assert got == [(9, "unparsed_date"), (11, "zero_amount")]


def test_conform_columns(spark):
    df = spark.createDataFrame([("2025-11-30", 12.5, "Kopi Senja", "x")],
                               "booked string, total double, payee string, branch string")
    out = st.conform_columns(df, {"booked": "date*", "total": "amount*", "payee": "name"},
                             ("date*", "amount*", "name", "currency", "category", "tags", "account", "notes"))
    assert out.columns == ["date*", "amount*", "name", "currency", "category", "tags", "account", "notes"]
    assert out.first()["currency"] == ""
    only_date = st.conform_columns(df.select("booked"), {"booked": "date*"},
                                   ("date*", "amount*", "name"))
    assert only_date.first().asDict() == {"date*": "2025-11-30", "amount*": "", "name": ""}


def test_balance_breaks(spark):
    rows = statement_grid()
    df = spark.createDataFrame(rows, "path string, row_no int, cells array<string>, kinds array<string>")
    assert st.balance_breaks(df).count() == 0
    p, n, cells, k = rows[8]
    rows[8] = (p, n, ["2", "07 Jun 2025", "Kopi Senja", None, "invalid", "1,204,500.00"], None)
    df = spark.createDataFrame(rows, "path string, row_no int, cells array<string>, kinds array<string>")
    got = [(r.row_no, r.difference) for r in st.balance_breaks(df).collect()]
    assert got == [(9, Decimal("-45500.00"))]
