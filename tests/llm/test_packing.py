import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packing, queries
from tests.support import assert_same_rows

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint, bucket string"


def padded_size(histogram, boundaries):
    return sum(
        count * min(edge for edge in boundaries if edge >= length)
        for length, count in histogram.items()
    )


def assert_batches_are_full(plan, max_tokens):
    batches = defaultdict(list)
    for row in plan:
        assert row.n_tokens <= row.padded_length
        batches[row.batch_id, row.bucket, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _, _ in batches) == list(range(len(batches)))
    for (_, _, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= max_tokens
        )
    underfilled = [
        bucket
        for (_, bucket, length), slots in batches.items()
        if (len(slots) + 1) * length <= max_tokens
    ]
    assert len(underfilled) == len(set(underfilled))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    boundaries = packing.find_optimal_boundaries(
        *np.array(sorted(histogram.items())).T, n_buckets
    )
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    assert len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*edges, longest]) for edges in candidates
    )


def test_packs_each_token_once_regardless_of_partitioning(spark, like_a_cluster):
    rng = random.Random(3)
    rows = [(i, 7 if i % 3 == 0 else rng.randint(1, 300), "clash") for i in range(900)]
    rows += [(1, 64, None), (1, 64, None), (None, 5, None), (1000, 20_000, None)]
    lengths = spark.createDataFrame(rows, LENGTHS_SCHEMA)
    plan = packing.pack_sequences(lengths, 64, 4, 256).collect()
    chunks = [
        (doc_id, start, min(64, total - start))
        for doc_id, total, _ in rows
        for start in range(0, total, 64)
    ]
    assert Counter(row[:3] for row in plan) == Counter(chunks)
    assert {7, 64} <= {row.padded_length for row in plan}
    assert_batches_are_full(plan, 256)
    assert_same_rows(packing.pack_sequences(lengths.repartition(5), 64, 4, 256), plan)


def test_documents_without_tokens_are_not_batched(spark):
    lengths = spark.createDataFrame(
        [(1, 0, None), (2, None, None), (3, -4, None)], LENGTHS_SCHEMA
    )
    assert_same_rows(
        packing.pack_sequences(lengths),
        [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)],
    )
    assert packing.pack_sequences(lengths.limit(0)).isEmpty()


def test_query_packs_all_tokens_with_low_padding_overhead(spark, folder):
    plan = queries.packed_batches(spark, folder).collect()
    counts = queries.unigram_token_counts(spark, folder).collect()
    assert sum(row.n_tokens for row in plan) == sum(row.n_tokens + 1 for row in counts)
    assert sum(row.padded_length for row in plan) < 1.1 * sum(
        row.n_tokens for row in plan
    )
    assert_batches_are_full(plan, 65536)
