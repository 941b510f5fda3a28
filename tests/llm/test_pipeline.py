"""Tests for the corpus pipeline. The injected toxic text and benchmark items are synthetic."""

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import stored
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_ROWS = [(i, generate_text(150, i)) for i in range(100, 200)]
# The rows that each filter stage should drop.
BAD_ROWS_BY_STAGE = {
    "toxicity": [
        (i, f"{generate_text(60, i)} you stupid worthless idiot")
        for i in range(200, 240)
    ],
    "exact_dedup": [(1, CLEAN_ROWS[0][1]), (2, CLEAN_ROWS[0][1])],
    "jaccard_join": [
        (300, apply_random_edits(CLEAN_ROWS[1][1], 1, 0)),
        (301, CLEAN_ROWS[2][1] + " "),
    ],
    "decontamination": [(400, f"{generate_text(100, 400)} {BENCHMARK_ITEM}")],
}


def write_corpus(spark, path, rows):
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(150, 230)]
    documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_filter_drops_only_expected_rows(spark, tmp_path):
    rows = CLEAN_ROWS + sum(BAD_ROWS_BY_STAGE.values(), [])
    input_dir = write_corpus(spark, tmp_path, rows)
    docs = documents(spark, rows)
    expected = set(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, input_dir))
        expected = expected - set(BAD_ROWS_BY_STAGE[name])
        assert sorted(docs.select("doc_id", "text").collect()) == sorted(expected), name
        assert_columns_preserved(docs, documents(spark, []))


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], set()), (EDGE_CASE_ROWS, {row[0] for row in EDGE_CASE_ROWS} - {9001, 9005})],
)
def test_end_to_end_run_packs_remaining_documents(spark, tmp_path, rows, packed):
    assert {
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows)
        ).collect()
    } == packed


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    def interrupt(spark, docs, folder):
        raise InterruptedError

    input_dir = write_corpus(
        spark, tmp_path, CLEAN_ROWS + sum(BAD_ROWS_BY_STAGE.values(), [])
    )
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(warehouse, input_dir, "first")

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(
        ["--input", input_dir, "--warehouse", warehouse.root, "--run-id", "first"]
    )
    assert (
        f"corpus_zone.decontamination: {len(CLEAN_ROWS)} rows"
        in capsys.readouterr().out
    )

    with pytest.raises(InterruptedError):
        corpus_pipeline.build(warehouse, input_dir, "second")
    tables = corpus_pipeline.build(warehouse, input_dir, "first")
    assert (
        sorted(tables["decontamination"].read().select("doc_id", "text").collect())
        == CLEAN_ROWS
    )
    assert {row.doc_id for row in tables["packing"].read().collect()} == dict(
        CLEAN_ROWS
    ).keys()
