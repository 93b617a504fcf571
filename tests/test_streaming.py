"""Streaming jobs: restart from the checkpoint, nothing twice."""

import os

from pyspark.sql import functions as F

from statemint.operators import imports as im
from statemint.operators import ledger as lg
from statemint.streaming import cashflow


def split(df, col, parts, folder):
    t = F.unix_micros(F.col(col).cast("timestamp"))
    lo, hi = df.agg(F.min(t), F.max(t)).first()
    width = (hi - lo) // parts + 1
    for i in range(parts):
        df.where(((t - F.lit(lo)) / F.lit(width)).cast("int") == i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/arrival={i:04d}")


def test_cashflow_stream_equals_batch_after_restart(spark, data_dir, store):
    folder = os.path.join(data_dir, "sf0.001")
    ledger = spark.read.parquet(f"{folder}/ledger_transactions.parquet")
    arrivals = store.path("arrivals")
    early = ledger.where(F.col("created_at") < "2025-06-01")
    split(early, "created_at", 2, arrivals + "/early")
    cashflow.stream_monthly_cashflow(spark, arrivals + "/*/*", store)
    split(ledger.where(F.col("created_at") >= "2025-06-01"), "created_at", 2, arrivals + "/late")
    again = cashflow.stream_monthly_cashflow(spark, arrivals + "/*/*", store)
    expected = lg.monthly_cashflow(ledger)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_published_rows_are_found_by_one_row_an_account(spark):
    """Made-up rows; the ledger holds one of them and an entry of its own."""
    rows = spark.createDataFrame([(f"stm-{i}", f"A{i % 2}", f"2025-01-{i + 10}") for i in range(10)],
                                 "id string, account_id string, date string")
    ledger = spark.createDataFrame([("stm-4", "A0", "2025-01-14"), ("own", "A0", "2025-01-12")], rows.schema)
    kept = []
    left = im.unpublished(rows, ledger, lambda df: kept.append(df) or df)
    assert sorted(r.id for r in left.collect()) == [f"stm-{i}" for i in range(10) if i != 4]
    assert [df.count() for df in kept] == [2]
