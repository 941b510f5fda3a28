"""Build training batches using length buckets that minimize padding.

Each sequence is padded to its bucket's upper boundary. The sequence length histogram has at most
`max_length` rows regardless of corpus size, so optimal boundaries are computed exactly on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import lengths_to_offsets, sum_by_group
from tallyhouse.llm.corpus import stored
from tallyhouse.operators.ordered import add_window_columns


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return at most `n_buckets` upper boundaries that minimize padding for a histogram sorted by ascending length."""
    n_buckets = min(n_buckets, len(lengths))
    prefix_counts = lengths_to_offsets(counts)
    # `min_cost[k, j]` is the minimum padded size of the first `j` lengths using at most `k` buckets.
    min_cost = np.zeros((n_buckets + 1, len(lengths) + 1), np.int64)
    min_cost[0, 1:] = np.iinfo(np.int64).max // 2
    backpointers = np.zeros_like(min_cost)
    for stop in range(1, len(lengths) + 1):
        costs = min_cost[:-1, :stop] + lengths[stop - 1] * (
            prefix_counts[stop] - prefix_counts[:stop]
        )
        min_cost[1:, stop], backpointers[1:, stop] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, stop = [], len(lengths)
    while stop:
        boundaries.append(int(lengths[stop - 1]))
        stop = backpointers[n_buckets + 1 - len(boundaries), stop]
    return boundaries[::-1]


def pack_sequences(
    lengths: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Split documents, given as `doc_id` and `n_tokens`, into sequences and assign each to a batch.

    Returns one row per sequence of at most `max_length` tokens, with `doc_id`, `token_start`, `n_tokens`,
    `bucket`, the bucket's `padded_length`, `batch_id` and the `slot` within the batch. A batch holds as
    many padded sequences from one bucket as fit in `batch_tokens`; only a bucket's last batch may be
    partial. Sequence order is pseudorandom and determined by `seed`.

    All input rows are packed, including duplicates and rows with a null ID. A document with a null or
    non-positive length produces one row with zero tokens and a null bucket and batch.
    """
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "a batch must hold the longest sequence, and there must be a bucket"
        )
    documents = stored(
        lengths.select(
            col("doc_id").cast("bigint"),
            zeroifnull("n_tokens").cast("bigint").alias("total"),
        )
    )
    starts = sequence(lit(0), col("total") - 1, lit(max_length))
    sequences = (
        documents.filter("total > 0")
        .withColumn("token_start", explode(starts))
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(total - token_start, {max_length}) AS n_tokens",
        )
    )

    histogram = np.array(
        sorted(sequences.groupBy("n_tokens").count().collect()), np.int64
    ).reshape(-1, 2)
    boundaries = np.array(find_optimal_boundaries(*histogram.T, n_buckets), np.int64)
    batch_sizes = batch_tokens // boundaries
    bucket_sizes = sum_by_group(
        np.searchsorted(boundaries, histogram[:, 0]), histogram[:, 1], len(boundaries)
    )
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket = sum(
        ((col("n_tokens") > boundary).cast("int") for boundary in boundaries.tolist()),
        lit(0),
    )
    bucketed_df = sequences.withColumns(
        {"bucket": bucket, "lot": xxhash64(lit(seed), "doc_id", "token_start")}
    )
    ranked_df = add_window_columns(
        bucketed_df,
        ["bucket"],
        ["lot", *sequences.columns],
        sum_before={"rank": lit(1)},
    )
    batched_df = ranked_df.select(
        *sequences.columns,
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (
            _lookup_by_bucket(batch_offsets)
            + call_function("div", col("rank"), _lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (col("rank") % _lookup_by_bucket(batch_sizes)).alias("slot"),
    )
    empty_docs = documents.filter("total <= 0").selectExpr(
        "doc_id", "0L AS token_start", "0L AS n_tokens"
    )
    return batched_df.unionByName(empty_docs, allowMissingColumns=True)


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<bigint>")[col("bucket")]
