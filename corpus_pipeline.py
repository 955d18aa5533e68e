"""Prepare a document corpus for training, stage by stage.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder) with the
documents that the step before kept, and returns the documents that it keeps
with the same columns; the last returns their places in training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import decontamination, packing, personal_data, simhash, toxicity
from lendlake.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(model)("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group, that with the smallest id."""
    return simhash.one_per_group(docs, words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.clean_documents(docs, benchmark)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets."""
    made = personal_data.redacted_documents(docs, personal_data.train_tagger(docs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return made.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; every stage's result is written
    to the shared work folder and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
