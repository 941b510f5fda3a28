import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard_join, partenum, queries
from tests.llm.samples import (
    SKEWED_ROWS,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    delivered,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def get_shingles(text, length):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, 1))
    } - {()}


def brute_force_components(rows, length, percent):
    """Return the ID, shingle count, component ID and component size for each row."""
    shingles = []
    postings = defaultdict(list)
    components = [{i} for i in range(len(rows))]
    for i, (_, text) in enumerate(rows):
        shingles.append(get_shingles(text, length))
        for j, overlap in Counter(
            j for shingle in shingles[i] for j in postings[shingle]
        ).items():
            if 100 * overlap >= percent * (
                len(shingles[i]) + len(shingles[j]) - overlap
            ):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
        for shingle in shingles[i]:
            postings[shingle].append(i)
    ids = [{rows[member][0] for member in members} - {None} for members in components]
    return [
        (row[0], len(shingles[i]), min(ids[i], default=None), len(components[i]))
        for i, row in enumerate(rows)
    ]


def brute_force_similar_pairs(rows, length, percent):
    """Return the similar pairs of representative IDs, and each row's ID, representative ID and link count."""
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""].append(doc_id)
    shingles = {text: get_shingles(text, length) for text in ids}
    rep_ids = {text: min(set(ids[text]) - {None}, default=None) for text in ids}
    pairs = []
    n_links = {text: len(ids[text]) - 1 if shingles[text] else 0 for text in ids}
    for a, b in combinations(filter(shingles.get, ids), 2):
        overlap = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - overlap
        if 100 * overlap >= percent * union_size:
            pair_ids = sorted(
                [rep_ids[a], rep_ids[b]],
                key=lambda doc_id: (doc_id is not None, doc_id or 0),
            )
            pairs.append((*pair_ids, overlap / union_size))
            n_links[a] += len(ids[b])
            n_links[b] += len(ids[a])
    return pairs, [
        (doc_id, rep_ids[text or ""], n_links[text or ""]) for doc_id, text in rows
    ]


def make_near_duplicate_rows():
    rng = random.Random(1)
    chain_words = words(400, "chain")
    small_vocab = words(14, "few")
    texts = [
        apply_random_edits(generate_text(120, i % 3), i % 7, i) for i in range(240)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text(60, 'boilerplate')} {generate_text(i % 25, i)}"
        for i in range(100)
    ]
    texts += [" ".join(rng.sample(small_vocab, rng.randint(1, 6))) for _ in range(120)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_signature_mismatches_at_threshold_are_below_retained_count(percent):
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 200), 1000, 5000]:
        n_differences = overlap * (100 - percent) // percent
        for n_left_only in {0, n_differences // 2, n_differences}:
            features = rng.integers(0, 2**64, overlap + n_differences, np.uint64)
            left = features[: overlap + n_left_only]
            right = features[n_left_only:]
            sigs = partenum.compute_signatures(
                np.append(left, right), np.array([len(left), len(right)]), percent
            )
            is_shared = np.isin(
                sigs.hashes, sigs.hashes[sigs.set_of_visit[sigs.visit] == 1]
            )
            visits = [
                visit for visit in set(sigs.visit) if sigs.set_of_visit[visit] == 0
            ]
            mismatches = {
                visit: (~is_shared[sigs.visit == visit]).sum() for visit in visits
            }
            assert any(
                mismatches[visit]
                < sigs.needed_of_visit[visit]
                <= sum(sigs.visit == visit)
                for visit in visits
            )


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(100)]
    rows = [
        (3, " ".join(tokens)),
        (2, "\n".join(tokens[:85]).upper()),
        (1, " ".join(tokens[16:])),
    ]
    result = jaccard_join.find_near_duplicates(documents(spark, rows), 1, 85)
    assert_same_rows(
        result.select("doc_id", "component_id", "leads"),
        [(1, 1, True), (2, 2, True), (3, 2, False)],
    )


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (1, 60)])
def test_connected_components_match_brute_force(spark, like_a_cluster, length, percent):
    rows = make_near_duplicate_rows()
    result = jaccard_join.find_near_duplicates(
        documents(spark, rows), length, percent, 4000, 60_000
    )
    assert_same_rows(
        result.drop("row_key", "leads"), brute_force_components(rows, length, percent)
    )


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (1, 60)])
def test_pairs_and_link_counts_match_brute_force(
    spark, like_a_cluster, length, percent
):
    rows = (
        make_near_duplicate_rows()
        + SKEWED_ROWS
        + [(None, generate_text(120, 0).upper())]
    )
    rows += [
        (i, apply_random_edits(generate_text(200, "clique"), 1, i))
        for i in range(1000, 1030)
    ]
    pairs, members = jaccard_join.find_similar_pairs(
        documents(spark, rows), length, percent, 4000, 60_000
    )
    expected_pairs, expected_members = brute_force_similar_pairs(rows, length, percent)
    assert len(expected_pairs) > 1000
    assert_same_rows(
        pairs.selectExpr("a.doc_id AS a", "b.doc_id AS b", "jaccard"), expected_pairs
    )
    assert_same_rows(
        members.selectExpr("doc_id", "representative.doc_id AS first", "n_links"),
        expected_members,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "alone")]])
def test_finds_no_pairs_without_shared_shingles(spark, rows):
    pairs, members = jaccard_join.find_similar_pairs(documents(spark, rows))
    assert pairs.isEmpty()
    assert_same_rows(
        members.select("doc_id", "n_links"), [(doc_id, 0) for doc_id, _ in rows]
    )


def test_components_include_all_duplicates_of_hot_rows(spark):
    result = jaccard_join.find_near_duplicates(
        documents(spark, SKEWED_ROWS), block_bytes=20_000
    )
    assert_same_rows(
        result.drop("row_key", "leads"), brute_force_components(SKEWED_ROWS, 5, 80)
    )


def test_keeps_one_row_per_component(spark):
    text = generate_text(200, "family")
    docs = documents(
        spark,
        [
            (2, text),
            (1, apply_random_edits(text, 1, 0)),
            (3, apply_random_edits(text, 40, 0)),
            *EDGE_CASE_ROWS,
            (9002, ""),
        ],
    )
    result = jaccard_join.drop_near_duplicates(docs)
    expected_ids = [
        None,
        None,
        -(2**63),
        1,
        3,
        9001,
        9002,
        9002,
        9003,
        9004,
        9005,
        9006,
        9006,
        9007,
        9008,
        9009,
    ]
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    assert_columns_preserved(result, docs)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_or_null_input(spark, rows):
    result = jaccard_join.find_near_duplicates(documents(spark, rows))
    assert_same_rows(
        result.drop("row_key", "leads"), brute_force_components(rows, 5, 80)
    )


def test_query_matches_brute_force(spark, folder):
    assert_same_rows(
        queries.near_duplicate_groups(spark, folder),
        brute_force_components(delivered(folder), 4, 85),
    )
