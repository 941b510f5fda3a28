import duckdb
import pytest

from tallyhouse.definitions import build_definition_sql
from tallyhouse.llm import exact_dedup, queries
from tests.llm.samples import EDGE_CASE_ROWS, assert_columns_preserved, documents
from tests.support import assert_same_rows, get_physical_plan

SHARED_PREFIX = "s" * exact_dedup.PREFIX_BYTES
ROWS = [
    (1, f"{SHARED_PREFIX}a"),
    (2, f"{SHARED_PREFIX}b"),
    (3, f"{SHARED_PREFIX}a"),
    (4, f"t{SHARED_PREFIX}"),
    (5, "Case"),
    (6, "case"),
    (7, "case "),
]


def brute_force_dedup(rows):
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(set(member_ids) - {None}, default=None)
        yield doc_id, keep_id, len(member_ids), doc_id == keep_id


@pytest.mark.parametrize("bitmap_words", [1, exact_dedup.BITMAP_WORDS])
def test_groups_match_brute_force_regardless_of_bitmap_saturation(
    spark, like_a_cluster, bitmap_words
):
    rows = [
        *ROWS,
        *EDGE_CASE_ROWS,
        *((100 + i, str(i % 150 if i % 3 else 0)) for i in range(300)),
    ]
    result = exact_dedup.find_duplicate_groups(
        documents(spark, rows), bitmap_words=bitmap_words
    )
    assert_same_rows(result, list(brute_force_dedup(rows)))


def test_hashes_only_texts_with_same_length_and_prefix(spark):
    result = exact_dedup._with_digests(
        documents(spark, ROWS), exact_dedup.PREFIX_BYTES, exact_dedup.BITMAP_WORDS
    )
    assert_same_rows(
        result.where("digest IS NOT NULL").select("row.doc_id"), [(1,), (2,), (3,)]
    )


def test_keeps_one_row_per_distinct_text(spark):
    rows = [*ROWS, *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    result = exact_dedup.drop_exact_duplicates(docs)
    expected = {
        row for row, (*_, is_kept) in zip(rows, brute_force_dedup(rows)) if is_kept
    }
    assert_same_rows(result.select("doc_id", "text"), list(expected))
    assert_columns_preserved(result, docs)


def test_handles_empty_input(spark):
    assert exact_dedup.find_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, folder):
    result = queries.exact_copies(spark, folder)
    table = duckdb.read_parquet(f"{folder}/documents.parquet")
    assert_same_rows(
        result,
        table.query("documents", build_definition_sql("exact_copies")).to_arrow_table(),
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
