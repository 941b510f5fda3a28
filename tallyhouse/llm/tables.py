"""Helpers for the Parquet tables in a corpus directory.

`documents` has `doc_id` and `text`, `labels` has `doc_id` and `toxic`, and `benchmark` has `item_id` and
either `text` or `question` and `answer`. Any table may have additional columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.session import apply_defaults


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` as a string, so other tools can reproduce it. Null IDs yield null."""
    return crc32(col("doc_id").cast("string")) % n_folds
