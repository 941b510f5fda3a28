"""Tests for toxicity scoring and filtering. The toxic sentences are synthetic test data."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, stages, toxicity
from tallyhouse.llm.sentences import split_sentences
from tallyhouse.llm.string_kernel import KernelMachine, SubsequenceKernel
from tallyhouse.llm.toxicity_model import ToxicityModel
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    delivered,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_kernel(kernel, left, right):
    def build_feature_vector(word):
        word, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(word)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(word[index] for index in indices)] += kernel.decay**gaps
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    right_vector = build_feature_vector(right)
    return sum(
        weight * right_vector.get(key, 0)
        for key, weight in build_feature_vector(left).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    insults = [rng.choice(INSULTS) if doc_id % 4 == 0 else "" for doc_id in range(600)]
    rows = [
        (doc_id, f"{generate_text(4, doc_id)} {insult} {generate_text(4, -doc_id)}.")
        for doc_id, insult in enumerate(insults)
    ]
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    labels += [
        (None, 1),
        (1, None),
        (2, 0),
        (9001, 0),
        (9005, 0),
        (9007, 0),
        (12345, 1),
    ]
    return toxicity.train(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        n_landmarks=128,
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(3, 0.5, 12)])
def test_kernel_matrix_and_margins_match_brute_force(kernel):
    words = ["idiot", "idxiot", "banananana", "ñandú", "ñanndú", "a", "cat"]
    expected = np.array(
        [[brute_force_kernel(kernel, left, right) for right in words] for left in words]
    )
    assert kernel.matrix(pa.array(words), pa.array(words)) == pytest.approx(
        expected, abs=1e-6
    )
    machine = KernelMachine(kernel, words, list(range(7)), -1.0)
    assert machine.margins(pa.array(words)) == pytest.approx(
        expected @ np.arange(7) - 1, abs=1e-5
    )


def test_simple_obfuscations_are_normalized():
    sentences = split_sentences(
        pa.array(["You I.D.1.0.T! S t u p i d, so a b", "", "c d\nÉcole"])
    )
    words = sentences.vocabulary.take(sentences.words).cast(pa.string()).to_pylist()
    assert words == ["you", "idiot", "stupid", "so", "a", "b", "c", "d", "école"]
    assert sentences.sentence_of_word.tolist() == [0, 0, 1, 1, 1, 1, 2, 2, 3]
    assert sentences.offsets.tolist() == [0, 6, 6, 9]


def test_detects_unseen_spellings_with_gaps_and_insertions(spark, model):
    spellings = [
        "i-d-i-o-t",
        "s t u p i d",
        "stuupid",
        "worthxless",
        "patheetic",
        "w0rthhless",
        "IDIOTT",
    ]
    rows = [
        (1, f"{generate_text(5, word)} {word} {generate_text(3, 1)}")
        for word in spellings
    ]
    rows += [(0, generate_text(9, f"clean {i}")) for i in range(50)]
    predictions_df = toxicity.score(documents(spark, rows), model).selectExpr(
        "doc_id", "int(score >= 0.5)"
    )
    assert_same_rows(predictions_df, [(label, label) for label, _ in rows])


def test_detects_insults_split_by_a_space_within_a_sentence(model):
    splits = [
        (insult[:i], insult[i:]) for insult in INSULTS for i in range(1, len(insult))
    ]
    scores, most_toxic_terms = model.judge(
        pa.array(
            [
                f"{generate_text(5, head)} {head} {tail} {generate_text(3, 1)}"
                for head, tail in splits
            ]
        )
    )
    assert (scores >= 0.5).all()
    assert most_toxic_terms.to_pylist() == [head + tail for head, tail in splits]
    assert (
        model.judge(pa.array(["stu. pid", "stu\npid", "stu", "", "pid"]))[0] < 0.5
    ).all()


def test_learns_toxic_bigram_of_benign_words(spark):
    phrases = ["pond life", "pond water", "long life", "life pond"]
    rows = [
        (
            doc_id,
            f"{generate_text(4, doc_id)} {phrases[doc_id % 4]} {generate_text(4, -doc_id)}.",
        )
        for doc_id in range(440)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    model = toxicity.train(documents(spark, rows), labels_df, n_landmarks=128)
    scores, _ = model.judge(pa.array([text for _, text in rows[400:]]))
    assert (scores >= 0.5).tolist() == [True, False, False, False] * 10


def test_upper_bound_pruning_keeps_all_positive_margins():
    machine = KernelMachine(
        SubsequenceKernel(),
        generate_text(80, "landmarks").split(),
        np.linspace(-2, 4, 80).tolist(),
        -0.3,
    )
    query_words = pa.array(
        [*generate_text(3000, "asked").split(), "", "kakakakakakaka"]
    )
    margins = machine.margins(query_words)
    assert (margins > 0).any()
    assert machine.positive_margins(query_words) == pytest.approx(
        np.where(margins > 0, margins, -np.inf)
    )


def test_scores_full_text_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [
        (9009, f"{generate_text(40_000, 5)} stupid worthless idiot"),
        (None, "pathetic idiot"),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + toxic_rows)
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert_same_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_columns_preserved(filtered_df, docs_df)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(
        toxicity.score(documents(spark, EDGE_CASE_ROWS[:2]), model),
        [(9001, 0.0, None), (9002, 0.0, None)],
    )
    assert toxicity.score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(9005, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.train(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert toxicity.drop_toxic(docs_df, model).count() == docs_df.count()


def test_training_sample_respects_size_limits_and_excludes_held_out_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit_model", lambda texts, *_: texts.to_pylist())
    docs_df = documents(spark, [(doc_id, f"{doc_id:04}") for doc_id in range(200)])
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    assert len(toxicity.train(docs_df, labels_df, max_texts=40)) == 40
    assert len(toxicity.train(docs_df, labels_df, max_bytes=80)) == 20
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    training_ids = set(
        map(int, stages.train_toxicity_model(spark, docs_df, str(tmp_path)))
    )
    assert training_ids == {
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_query_predicts_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = dict(delivered(folder, "labels", ("doc_id", "toxic")))
    scores = queries.toxicity_scores(spark, folder).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert len(scores) == len(delivered(folder))
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_model_is_fitted_outside_the_driver_process(spark, monkeypatch):
    def fit_stub_with_pid(texts, is_toxic, weights, kernel, n_landmarks):
        return ToxicityModel(
            KernelMachine(kernel, sorted(texts.to_pylist()), [1.0, 2.0], 0.5),
            [float(os.getpid())],
        )

    monkeypatch.setattr(toxicity, "fit_model", fit_stub_with_pid)
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    fitted_model = toxicity.train(
        documents(spark, [(1, "idiot"), (2, "friend")]), labels_df
    )
    assert fitted_model.machine == KernelMachine(
        SubsequenceKernel(), ["friend", "idiot"], [1.0, 2.0], 0.5
    )
    assert fitted_model.curve != [os.getpid()]
