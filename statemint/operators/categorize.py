"""Categorizing ledger transactions with the ordered keyword rules.

Classification is a ``CASE`` over built-in ``contains`` tests, evaluated in
generated code; the category list is a name-to-id lookup with one row per
category name, joined by name (AQE broadcasts it).  Writing categories back
is a single pass over the ledger plus that small join, never a self join on
``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.functions.money import ledger_cents, to_cents, try_cast
from statemint.functions.rules import DEFAULT_RULES, classify, rule_categories, rule_position
from statemint.functions.text import match_key, name_key, strip_ws

OUTCOMES = ("resolved", "category_missing", "unmatched")


def classify_transactions(ledger: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """``id, name_key, category`` per ledger row."""
    k = ledger.select("id", name_key("name").alias("name_key"))
    return k.select("id", "name_key", classify("name_key", rules).alias("category"))


def read_categories(categories: DataFrame) -> DataFrame:
    """Name-to-id lookup: rows with a null or '' id are dropped and, per
    exact name, the id of the largest ``pos`` wins."""
    return (categories.where(F.col("id").isNotNull() & (F.col("id") != ""))
            .groupBy("name").agg(F.max_by("id", "pos").alias("id")))


def _resolve(classified: DataFrame, lookup: DataFrame) -> DataFrame:
    ids = lookup.select(F.col("name").alias("category"), F.col("id").alias("category_id"))
    joined = classified.join(ids, "category", "left")
    outcome = (F.when(F.col("category").isNull(), "unmatched")
               .when(F.col("category_id").isNull(), "category_missing")
               .otherwise("resolved"))
    return joined.withColumn("outcome", outcome)


def resolve_categories(ledger: DataFrame, categories: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """``id, category, category_id, outcome`` per ledger row."""
    return _resolve(classify_transactions(ledger, rules), read_categories(categories)) \
        .select("id", "category", "category_id", "outcome")


def apply_categories(ledger: DataFrame, categories: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The ledger with resolved category ids written over old ones; rows
    without a resolved category keep theirs.  Columns and row count are
    unchanged."""
    cols = ledger.columns
    tagged = ledger.withColumn("_category", classify(name_key("name"), rules))
    ids = read_categories(categories).select(F.col("name").alias("_category"), F.col("id").alias("_new_id"))
    out = tagged.join(ids, "_category", "left")
    return out.select(*[F.coalesce(F.col("_new_id"), F.col("category_id")).alias("category_id")
                        if c == "category_id" else F.col(c) for c in cols])


def categorize_from_history(ledger: DataFrame, categories: DataFrame, rules=DEFAULT_RULES,
                            materialize=lambda df: df) -> DataFrame:
    """``id, name_key, category_id, votes, examples`` of rows that neither have a
    category nor fall under a rule, but whose payee was categorized before.

    Each categorized row of any account votes; ties go to the smallest ``pos``.
    The votes are kept first, so that Spark can split a frequent payee in the join.
    """
    known = categories.where("id <> ''").groupBy(F.col("id").alias("category_id")).agg(F.min("pos").alias("pos"))
    named = ledger.select("id", name_key("name").alias("name_key"), "category_id")
    votes = named.join(known, "category_id").groupBy("name_key", "category_id", "pos").agg(F.count("*").alias("votes"))
    best = materialize(votes.groupBy("name_key").agg(
        F.max(F.struct("votes", (-F.col("pos")).alias("first"), "category_id")).alias("best"),
        F.sum("votes").alias("examples")))
    empty = F.coalesce(F.col("category_id"), F.lit("")) == ""
    open_rows = named.where(empty & (F.col("name_key") != "") & classify("name_key", rules).isNull())
    return open_rows.drop("category_id").join(best, "name_key").select(
        "id", "name_key", "best.category_id", "best.votes", "examples")


def import_match_keys(import_rows: DataFrame) -> DataFrame:
    """Match-back keys of published import rows whose amount reads as a
    number: trimmed date, absolute cents and the trimmed upper-case name
    with inner spacing kept."""
    amount = try_cast(strip_ws("amount"), "decimal(38,18)")
    rows = import_rows.where(F.col("published") & amount.isNotNull())
    return rows.select("account_id", F.coalesce(strip_ws("date"), F.lit("")).alias("m_date"),
                       to_cents(amount).alias("m_cents"), match_key("name").alias("m_name")).distinct()


def match_imported(import_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows whose match-back key equals that of a published import
    row; each ledger row at most once."""
    keys = import_match_keys(import_rows)
    lk = ledger.select("id", "account_id", "date", "name",
                       F.coalesce(strip_ws("date"), F.lit("")).alias("m_date"),
                       ledger_cents(F.col("signed_amount_cents"), F.col("amount_cents")).alias("m_cents"),
                       match_key("name").alias("m_name"))
    return lk.join(keys, ["account_id", "m_date", "m_cents", "m_name"], "left_semi") \
        .select("id", "account_id", "date", "name")


def categorize_imported(import_rows: DataFrame, ledger: DataFrame, categories: DataFrame,
                        rules=DEFAULT_RULES) -> DataFrame:
    """All categorization outcomes of the imported ledger rows:
    ``id, category, category_id, outcome``."""
    matched = match_imported(import_rows, ledger)
    return resolve_categories(matched, categories, rules)


def categorization_summary(outcomes: DataFrame) -> DataFrame:
    """Rows per (outcome, category) of a categorization run."""
    return outcomes.groupBy("outcome", "category").agg(F.count("*").alias("n"))


def rule_hit_counts(ledger: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Rows won by each rule position, zero included, plus a row with
    null position for rows no rule matches."""
    pos = rule_position(name_key("name"), rules)
    k = ledger.select(pos.alias("p"))
    counts = [F.count_if(F.col("p") == i).alias(f"n{i}") for i in range(1, len(rules) + 1)]
    totals = k.agg(*counts, F.count_if(F.col("p").isNull()).alias("none"))
    rows = [F.struct(F.lit(i).cast("int").alias("rule_pos"), F.lit(r.category).alias("category"),
                     F.col(f"n{i}").alias("n")) for i, r in enumerate(rules, start=1)]
    rows.append(F.struct(F.lit(None).cast("int").alias("rule_pos"), F.lit(None).cast("string").alias("category"),
                         F.col("none").alias("n")))
    return totals.select(F.inline(F.array(*rows)))


def top_unclassified_names(ledger: DataFrame, n: int = 20, rules=DEFAULT_RULES) -> DataFrame:
    """The most frequent non-empty name keys no rule covers, ranked by
    count, ties by name key in code-point order."""
    # Count per name key first and classify the (far fewer) groups.  The
    # rules read the key as an aggregate result, so the optimizer cannot push
    # the category filter below the aggregation and back onto every row.
    keys = ledger.select(name_key("name").alias("_k"))
    groups = keys.groupBy("_k").agg(F.count("*").alias("n"), F.max("_k").alias("name_key"))
    top = (groups.where((F.col("name_key") != "") & classify("name_key", rules).isNull())
           .orderBy(F.desc("n"), "name_key").limit(n))
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), "name_key")).cast("int").alias("rank"),
                      "name_key", "n")


def category_list_issues(categories: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Defects of the category list: rows with an empty id, names held by
    two rows with ids, and rule categories no row with an id names."""
    has_id = F.col("id").isNotNull() & (F.col("id") != "")
    empty = categories.where(~has_id).select(F.lit("empty_id").alias("issue"), "name", "id", "pos")
    named = categories.where(has_id)
    dup = (named.withColumn("_n", F.count("*").over(Window.partitionBy("name"))).where(F.col("_n") >= 2)
           .select(F.lit("duplicate_name").alias("issue"), "name", "id", "pos"))
    wanted = F.array(*[F.lit(c) for c in rule_categories(rules)])
    missing = (named.agg(F.collect_set("name").alias("_names"))
               .select(F.explode(F.array_except(wanted, F.col("_names"))).alias("name"))
               .select(F.lit("rule_category_missing").alias("issue"), "name",
                       F.lit(None).cast("string").alias("id"), F.lit(None).cast("int").alias("pos")))
    return empty.unionByName(dup).unionByName(missing)
