"""Steps that several operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.session import work_dir
from statemint.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared work folder."""
    return f"{work_dir(spark)}/statemint/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder and continue from the copy.

    The copy survives lost executors and cuts the lineage.  Joins against a
    saved table are plain scans, whose hot keys Spark can split at run time.
    """
    spark = df.sparkSession
    path = new_folder(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(a, b)``.

    The component is its smallest node.  Alternating star contraction: each
    round attaches neighbours to the smallest node around them, first from the
    larger side and then from the smaller, until every edge points at its
    component's smallest node.  Each round is written out, so none recomputes
    the rounds before it.
    """
    edges = saved(edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                  .where("low < high").distinct())
    before = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = (both.where("other > node").join(smallest, "node")
                  .select(F.col("root").alias("low"), F.col("other").alias("high")).distinct())
        larger = saved(larger)
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        joined = larger.join(roots, "high")
        edges = saved(joined.select(F.col("root").alias("low"), "high")
                      .union(joined.where("low > root").select(F.col("root").alias("low"), F.col("low").alias("high")))
                      .distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
