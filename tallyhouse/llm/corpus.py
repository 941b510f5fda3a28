"""Spark helpers shared by the corpus operators: `doc_id` and `text` handling, batching and materialisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import iter_bounded_slices
from tallyhouse.session import materialize

BATCH_BYTES = 4 << 20
# Per-row memory overhead in a task, excluding the text.
ROW_BYTES = 32

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Hash `doc_id` and `text` to distinguish rows with a shared or null ID.

    Only duplicate rows have both the same `doc_id` and the same key.
    """
    return xxhash64(col("doc_id").cast("bigint"), text_or_empty())


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to their `results` on `doc_id` (null-safe) and `row_key`."""
    results = results.withColumnsRenamed({"doc_id": "found_id"}).alias("found")
    join_condition = col("doc_id").eqNullSafe(col("found.found_id")) & (
        row_key() == col("found.row_key")
    )
    return docs.join(results, join_condition, how)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow batches of whole rows with about `batch_bytes` of `text`, which must be non-null."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, batch_bytes
            ):
                yield func(batch[row_slice])

    return df.mapInArrow(process_partition, schema)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each action's shuffle files as soon as the action finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` to shared storage and let Spark clean up the shuffle files used to compute it."""
    with dropping_shuffle_files(df.sparkSession):
        return materialize(df)
