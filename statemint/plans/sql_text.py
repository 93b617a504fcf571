"""DuckDB SQL building blocks for the statements of what the plans return.

Each plan module states what some of its jobs return as one DuckDB query
over the tables (registered as views under their names).  Tests run both
and compare.  The blocks here spell out the shared steps in SQL: white
space handling, the name key, statement parsing and the dedup keys.
"""

from __future__ import annotations

from statemint.functions.dates import MONTH_ABBREVIATIONS
from statemint.functions.rules import DEFAULT_RULES
from statemint.operators.statements import STATEMENT_LABELS

# Unicode white space as an RE2 character class.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def name_key(x: str) -> str:
    collapsed = f"regexp_replace(coalesce({x}, ''), '{WS}+', ' ', 'g')"
    return f"upper({strip(collapsed)})"


def iso_date(x: str) -> str:
    return (f"coalesce(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({x}, 1, 4) <> '0000' "
            f"AND TRY_CAST({x} AS DATE) IS NOT NULL, false)")


def classify(k: str) -> str:
    whens = []
    for r in DEFAULT_RULES:
        cond = " OR ".join(f"contains({k}, {q(kw)})" for kw in r.keywords)
        whens.append(f"WHEN {cond} THEN {q(r.category)}")
    return "CASE " + " ".join(whens) + " END"


def rule_pos(k: str) -> str:
    whens = []
    for i, r in enumerate(DEFAULT_RULES, start=1):
        cond = " OR ".join(f"contains({k}, {q(kw)})" for kw in r.keywords)
        whens.append(f"WHEN {cond} THEN {i}")
    return "CASE " + " ".join(whens) + " END"


def ledger_cents(signed: str = "signed_amount_cents", unsigned: str = "amount_cents") -> str:
    return f"abs(coalesce(nullif({signed}, 0), {unsigned}, 0))"


_LABELS = ", ".join(q(x) for x in STATEMENT_LABELS)
_MONTHS = "[" + ", ".join(q(m) for m in MONTH_ABBREVIATIONS) + "]"
_DMY = f"([0-9]{{1,2}}){WS}+([A-Za-z]{{3}}){WS}+([0-9]{{4}})"


def amount_or_null(cell: str, kind: str) -> str:
    digits = strip(f"replace(regexp_replace({cell}, '[,.]', '', 'g'), 'Rp', '')")
    number = f"TRY_CAST(round(TRY_CAST({strip(cell)} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))"
    text = (f"CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST(TRY_CAST({digits} AS DECIMAL(36,0)) * 0.01 AS DECIMAL(18,2)) END")
    return f"CASE WHEN {kind} = 'number' THEN {number} ELSE {text} END"


def _amount(cell: str, kind: str) -> str:
    return f"coalesce({amount_or_null(cell, kind)}, 0)::DECIMAL(18,2)"


def _date(cell: str, kind: str) -> str:
    t = strip(cell)
    mon = f"list_position({_MONTHS}, lower(regexp_extract({t}, '{_DMY}', 2)))"
    iso = (f"regexp_extract({t}, '{_DMY}', 3) || '-' || lpad(CAST({mon} AS VARCHAR), 2, '0') || '-' || "
           f"lpad(regexp_extract({t}, '{_DMY}', 1), 2, '0')")
    return (f"CASE WHEN {cell} = '' THEN '' WHEN {kind} = 'date' THEN substr({cell}, 1, 10) "
            f"WHEN regexp_full_match({t}, '{_DMY}') AND coalesce({mon}, 0) > 0 "
            f"AND regexp_extract({t}, '{_DMY}', 3) <> '0000' AND TRY_CAST({iso} AS DATE) IS NOT NULL THEN {iso} "
            f"ELSE {cell} END")


def bind(label: str, arr: str, default: str) -> str:
    return f"coalesce({arr}[nullif(list_position(h.header_cells, {q(label)}), 0)], {q(default)})"


HEADERS_CTE = f"""
tg AS (SELECT path, row_no, list_transform(cells, lambda c: {strip('c')}) AS tc FROM statement_rows),
cand AS (SELECT DISTINCT path, row_no, tc FROM tg
         WHERE len(list_distinct(list_filter(tc, lambda c: c IN ({_LABELS})))) >= 2),
hit AS (SELECT path, min(row_no) AS hr FROM cand GROUP BY path),
r1 AS (SELECT path, any_value(tc) AS tc FROM tg WHERE row_no = 1 GROUP BY path),
hdr AS (SELECT p.path, coalesce(h.hr, 1) AS header_row,
               CASE WHEN h.hr IS NOT NULL THEN c.tc ELSE r1.tc END AS header_cells,
               h.hr IS NOT NULL AS found
        FROM (SELECT DISTINCT path FROM statement_rows) p
        LEFT JOIN hit h ON h.path = p.path
        LEFT JOIN cand c ON c.path = h.path AND c.row_no = h.hr
        LEFT JOIN r1 ON r1.path = p.path)"""

BOUND_CTE = HEADERS_CTE + f""",
bound AS (SELECT g.path, g.row_no, h.header_row,
    {bind('No', 'g.cells', '')} AS no_cell,
    {bind('Date', 'g.cells', '')} AS date_cell,
    {bind('Remarks', 'g.cells', '')} AS name_cell,
    {bind('Incoming Transactions (IDR)', 'g.cells', '')} AS credit_cell,
    {bind('Outgoing Transactions (IDR)', 'g.cells', '')} AS debit_cell,
    {bind('Balance (IDR)', 'g.cells', '')} AS balance_cell,
    {bind('Date', 'g.kinds', 'text')} AS date_kind,
    {bind('Incoming Transactions (IDR)', 'g.kinds', 'text')} AS credit_kind,
    {bind('Outgoing Transactions (IDR)', 'g.kinds', 'text')} AS debit_kind
  FROM statement_rows g JOIN hdr h ON h.path = g.path WHERE g.row_no > h.header_row)"""

CANONICAL_CTE = BOUND_CTE + f""",
rec AS (SELECT * FROM bound WHERE (row_no - header_row - 1) % 2 = 0 AND date_cell <> ''),
canon AS (SELECT path, row_no, {_date('date_cell', 'date_kind')} AS date,
                 {_amount('credit_cell', 'credit_kind')} AS credit, {_amount('debit_cell', 'debit_kind')} AS debit,
                 TRY_CAST({_amount('credit_cell', 'credit_kind')} - {_amount('debit_cell', 'debit_kind')}
                          AS DECIMAL(18,2)) AS amount,
                 name_cell AS name, 'IDR' AS currency, '' AS category, '' AS tags, 'Mandiri' AS account,
                 '' AS notes, date_cell, credit_cell, debit_cell, credit_kind, debit_kind
          FROM rec)"""

LISTED_CTE = """
listed AS (SELECT * FROM statement_files
           WHERE ends_with(regexp_extract(path, '[^/]*$'), '.xlsx')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
             AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_') AND length > 0),
acct AS (SELECT lower(name) AS k, arg_min(id, pos) AS account_id FROM ledger_accounts
         WHERE name IS NOT NULL GROUP BY 1),
res AS (SELECT l.path, l.account_name, a.account_id FROM listed l LEFT JOIN acct a ON lower(l.account_name) = a.k)"""

KEYED_CTE = CANONICAL_CTE + "," + LISTED_CTE + f""",
keyed AS (SELECT c.path, c.row_no, r.account_id, {strip('c.date')} AS date, c.amount, c.name,
                 CAST(abs(c.amount) * 100 AS BIGINT) AS cents, {name_key('c.name')} AS name_key
          FROM canon c JOIN res r ON r.path = c.path
          WHERE r.account_id IS NOT NULL AND {strip('c.date')} <> '' AND c.amount <> 0),
lk AS (SELECT DISTINCT * FROM (
         SELECT account_id, coalesce({strip('date')}, '') AS date, {ledger_cents()} AS cents,
                {name_key('name')} AS name_key FROM ledger_transactions)
       WHERE date <> '' AND cents <> 0)"""

OUTPUT_NAME = r"regexp_replace(regexp_extract(path, '[^/]*$'), '^(\.*[^.].*)\.[^.]*$', '\1') || '_converted.csv'"
