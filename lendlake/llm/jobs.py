"""Jobs over a folder of tables: each reads the tables it needs, applies one
operator of this subpackage to all rows and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    clusters,
    decontamination,
    embeddings,
    fill_middle,
    language_model,
    languages,
    licenses,
    packing,
    pages,
    personal_data,
    quality,
    simhash,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"), words=3, max_bits=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), sequence=1024)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside one fold."""
    docs = table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels"))
    return (docs.select("doc_id", toxicity.toxicity_score(model)("text").alias("score"))
            .select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, re-parameterised ones included."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"),
                                                  table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    docs = table(spark, folder, "documents")
    return personal_data.personal_data(docs, personal_data.train_tagger(docs))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from the documents outside one fold of seven."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = language_model.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector, within its label."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.98)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are, or name on a line of their own."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside one fold."""
    docs = table(spark, folder, "documents")
    model = quality.train_quality(docs, table(spark, folder, "labels"))
    return (docs.select("doc_id", quality.quality_score(model)("text").alias("score"))
            .select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages.main_texts(table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the documents outside one fold of four."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = languages.document_languages(docs, languages.train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text restored from that."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"), seed=1)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored_text(), 256).alias("restored_sha256"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector and how tight the clusters are."""
    return clusters.cluster_vectors(table(spark, folder, "embeddings"), clusters=16, rounds=3, seed=1)
