import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bwt, queries, repeats
from tests.llm.samples import (
    SKEWED_ROWS,
    EDGE_CASE_ROWS,
    delivered,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_repeated_spans(rows, min_length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(content) - min_length + 1):
            first_doc_ids.setdefault(content[start : start + min_length], doc_id)
    for doc_id, content in encoded_rows:
        mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[content[start : start + min_length]] < doc_id
            ):
                mask[start : start + min_length] = b"x" * min_length
        retained = bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"x+", mask)
        ], retained


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_lcp_array_matches_common_prefixes_of_sorted_rotations(
    pattern, n_repeats, limit
):
    content = bytes(pattern) * n_repeats
    text = np.frombuffer(content, np.uint8)
    suffix_array = bwt.build_suffix_array(text, limit)
    prefixes = [
        (content * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert bwt.build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    digits = "".join(f"{i:02}" for i in range(50))
    rows = [
        (1, digits * 2),
        (2, f"<{digits[:49]}>"),
        (3, f"é{digits[:50]}>"),
        (4, digits[:30]),
        (5, digits[30:60]),
    ]
    result = repeats.remove_repeats(documents(spark, rows)).filter("size(removed) > 0")
    assert_same_rows(result, [(3, 53, [(2, 52)], "é>".encode())])


def test_duplicates_boilerplate_and_edge_cases_match_brute_force(spark, like_a_cluster):
    original = generate_text(600, "original")
    footer = generate_text(14, "footer")
    rows = [
        (i, f"{generate_text(12, i)} {footer} {generate_text(i % 3, -i)}")
        for i in range(100, 260)
    ]
    rows += [(i, apply_random_edits(original, i % 9, i)) for i in range(30)]
    rows += [
        (40, "ab" * 4000),
        (41, "ba" * 3000 + "c"),
        (42, "語" * 20),
        *EDGE_CASE_ROWS,
    ]
    result = repeats.remove_repeats(documents(spark, rows), crowd=8, block_bytes=40_000)
    assert_same_rows(result, list(brute_force_repeated_spans(rows, 50)))


def test_removes_same_spans_from_all_duplicates_of_hot_rows(spark):
    result = repeats.remove_repeats(documents(spark, SKEWED_ROWS), block_bytes=20_000)
    assert_same_rows(result, list(brute_force_repeated_spans(SKEWED_ROWS, 50)))


@pytest.mark.parametrize("size", [1, 9, 17])
def test_custom_min_lengths_match_brute_force_on_binary_alphabet(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.randrange(-20, 20), "".join(rng.choices("ab", k=rng.randrange(120))))
        for _ in range(50)
    ]
    result = repeats.remove_repeats(documents(spark, rows), size, block_bytes=1000)
    assert_same_rows(result, list(brute_force_repeated_spans(rows, size)))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, "a" * 60), (None, "a" * 60)]]
)
def test_handles_empty_input_null_text_and_null_ids(spark, rows):
    assert_same_rows(
        repeats.remove_repeats(documents(spark, rows)),
        list(brute_force_repeated_spans(rows, 50)),
    )


def test_query_matches_brute_force(spark, folder):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_repeated_spans(
            delivered(folder), 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)
