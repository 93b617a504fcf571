"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, in
the columns of ``documents``; the last returns pieces of sequences.  ``run``
applies the stages to the ``documents`` of a folder, and writes and rereads what
each one returns, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm import decontamination, packing, pii, quality, simhash
from statemint.llm.support import saved, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that probably have the top grade: neither poor text nor toxic."""
    labels = quality.graded_labels(table(spark, folder, "labels"))
    model = quality.train(table(spark, folder, "documents"), labels, levels=3)
    return quality.rate(docs, model).where("top_grade_probability >= 0.5").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.first_of_groups(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_copies(docs, table(spark, folder, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = pii.mask(docs, pii.train())
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
