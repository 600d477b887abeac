"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the source data directory.
Every stage except the last returns a DataFrame with the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from jointstats.llm.mixing import explode_copies
from jointstats.llm.near_duplicates import (
    cluster_near_duplicates,
    select_representatives,
)
from jointstats.llm.quality import score_quality, train_quality_model
from jointstats.llm.queries import encode_and_verify, mix_by_source_language_topic
from jointstats.llm.secrets import redact_secrets
from jointstats.runtime import materialize
from jointstats.sources.tables import SourceTables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules and a model trained on `labels`; drop null texts."""
    model = train_quality_model(docs, SourceTables(spark, data_dir)["labels"])
    return score_quality(docs, model).where("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact or near duplicates."""
    return select_representatives(cluster_near_duplicates(docs)).select(
        *DOCUMENT_COLUMNS
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. All rows are kept, including null texts."""
    length = when(size("edits") > 0, F.length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample about half of the corpus by word count, balanced by source, language and topic.

    Null is treated as its own category in each of these columns.
    """
    return explode_copies(mix_by_source_language_topic(docs)).select(*DOCUMENT_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    A null text produces no tokens.
    """
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = SourceTables(spark, data_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
