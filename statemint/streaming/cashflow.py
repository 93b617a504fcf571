"""The monthly cashflow report kept current while ledger rows arrive.

Ledger files are read as a stream; a stateful aggregation keyed by
``(account_id, month, currency)`` holds the running sums in the checkpoint,
so a restart never counts a row twice and a row created months after its
date updates its own month.  The state has one entry per account month, so
it grows with the number of accounts and months, not with the rows.  After
each micro-batch the whole (small) report is written as a new version of
the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.operators import ledger as lg
from statemint.sources.store import Store

REPORT_COLUMNS = ["account_id", "month", "currency", "n", "inflow_cents", "outflow_cents", "net_cents", "unsigned"]


def stream_monthly_cashflow(spark: SparkSession, ledger_dir: str, store: Store,
                            files_per_batch: int | None = 1) -> DataFrame:
    """Fold newly arrived ledger files into the cashflow report and return
    the report as of the last processed batch."""
    schema = spark.read.parquet(ledger_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = lg.dated_rows(reader.parquet(ledger_dir))
    report = rows.groupBy("account_id", "month", "currency").agg(*lg.cashflow_aggregates()).select(
        "account_id", "month", "currency", "n", "inflow_cents", "outflow_cents",
        (F.col("inflow_cents") - F.col("outflow_cents")).alias("net_cents"), "unsigned")
    out = store.path("streams", "monthly_cashflow")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch={batch_id:09d}")

    q = (report.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", store.path("checkpoints", "monthly_cashflow"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    versions = [c for c in store.children(out) if c.startswith("batch=") and "_SUCCESS" in store.children(f"{out}/{c}")]
    if not versions:
        return spark.createDataFrame([], "account_id string, month string, currency string, n bigint, "
                                         "inflow_cents bigint, outflow_cents bigint, net_cents bigint, "
                                         "unsigned bigint")
    return spark.read.parquet(f"{out}/{versions[-1]}")
