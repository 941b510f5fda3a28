"""Pipeline stages from raw documents to training batches. Each takes the current documents and the corpus directory.

Filters preserve the input columns. Null and empty texts pass the toxicity, near-duplicate and benchmark
filters, but exact deduplication treats them as duplicates of each other. Both deduplication stages
collapse duplicate rows into one. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    packing,
    token_counts,
    toxicity,
)
from tallyhouse.llm.tables import assign_fold, read_table
from tallyhouse.llm.toxicity_model import ToxicityModel


def label_is_held_out() -> Column:
    return assign_fold(5) == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the 20% holdout set."""
    return toxicity.train(
        docs, read_table(spark, sf_dir, "labels").filter(~label_is_held_out())
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5."""
    return toxicity.drop_toxic(
        docs,
        train_toxicity_model(spark, read_table(spark, sf_dir, "documents"), sf_dir),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per connected component of near-duplicates (5-word shingle Jaccard similarity >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the batch packing plan, allowing for one end-of-text token after each document."""
    counts_df = token_counts.count_tokens(docs, token_counts.load_vocabulary())
    return packing.pack_sequences(counts_df.withColumn("n_tokens", col("n_tokens") + 1))
