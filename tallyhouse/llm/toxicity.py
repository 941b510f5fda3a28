"""Toxicity scoring and filtering with a string-kernel SVM (see `toxicity_model`).

The model is trained on one executor from a bounded sample of labelled texts. It holds a few kilobytes of landmark
words, is serialized in the task closure, and scores every word of every document in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import map_batches, row_key, stored, texts, text_or_empty
from tallyhouse.llm.string_kernel import SubsequenceKernel
from tallyhouse.llm.toxicity_model import ToxicityModel, fit_model
from tallyhouse.operators.joins import union_all

# Each distinct word is scored once per batch, so larger batches reduce repeated work.
_BATCH_BYTES = 8 << 20

_SAMPLE_SCHEMA = pa.schema(
    {"key": pa.int64(), "toxic": pa.bool_(), "text": pa.string()}
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 10_000,
    max_bytes: int = 16 << 20,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    n_landmarks: int = 1024,
) -> ToxicityModel:
    """Train a model on the sentences or documents that `labels` marks, by `doc_id`, as `toxic` (1) or clean (0).

    Uses a hash-based stratified sample of at most `max_texts` texts and `max_bytes` bytes, with 25% of each
    budget reserved for toxic texts. Null IDs and labels are ignored, IDs with conflicting labels are treated
    as toxic, and duplicate rows count once. If either class is missing, the model gives all texts the same score.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels_by_doc = stored(
        labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    n_labelled = dict(labels_by_doc.groupBy("toxic").count().collect())
    class_fractions = {True: 0.25, False: 0.75}

    def sample_class(df: DataFrame, toxic: bool) -> DataFrame:
        ordered_df = df.filter(col("toxic") == toxic).orderBy(xxhash64(*df.columns))
        return ordered_df.limit(int(max_texts * class_fractions[toxic]))

    # Broadcast the sampled IDs (at most `max_texts`) to avoid shuffling the corpus.
    candidates_df = texts(docs).join(
        broadcast(
            union_all(sample_class(labels_by_doc, toxic) for toxic in class_fractions)
        ),
        "doc_id",
    )
    candidates_df = stored(
        candidates_df.select(row_key(), "toxic", make_valid_utf8("text")).toDF(
            "key", "toxic", "text"
        )
    )
    sizes_df = candidates_df.select(
        "key", "toxic", octet_length("text").alias("size")
    ).distinct()
    selected_keys = []
    for toxic, fraction in class_fractions.items():
        remaining_bytes = max_bytes * fraction
        for row in sample_class(sizes_df, toxic).collect():
            if row["size"] <= remaining_bytes:
                remaining_bytes -= row["size"]
                selected_keys.append(f"{row.key}L")
    sample_df = candidates_df.filter(
        f"key IN ({', '.join(selected_keys) or 'NULL'})"
    ).dropDuplicates(["key"])

    # Training needs many times the sample size in memory, so run it on an executor and collect only the model.
    fit = partial(_fit_sample, n_labelled, kernel, n_landmarks)
    (model_row,) = (
        sample_df.repartition(1).mapInArrow(fit, "model binary").collect()
        if selected_keys
        else next(fit([])).to_pylist()
    )
    return cloudpickle.loads(model_row["model"])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1, and the `worst_word` (if any is toxic) for each row of `docs`.

    The score depends only on the text. Null texts and texts with no words score 0.
    """
    texts_df = texts(docs).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id bigint, score double, worst_word string"
    return map_batches(
        texts_df, partial(_score_batch, model), schema, batch_bytes=_BATCH_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` that score below `threshold`, preserving all columns and duplicate rows."""
    wrapped_df = docs.select(
        struct("*").alias("row"), make_valid_utf8(text_or_empty()).alias("text")
    )
    filter_batch = partial(_filter_non_toxic, model, threshold)
    return map_batches(
        wrapped_df,
        filter_batch,
        wrapped_df.select("row").schema,
        batch_bytes=_BATCH_BYTES,
    ).select("row.*")


def _fit_sample(
    n_labelled: Mapping[bool, int],
    kernel: SubsequenceKernel,
    n_landmarks: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sample = pa.Table.from_batches(
        [batch.cast(_SAMPLE_SCHEMA) for batch in batches], _SAMPLE_SCHEMA
    ).sort_by("key")
    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    class_weights = [
        n_labelled.get(toxic, 0) / max((is_toxic == toxic).sum(), 1)
        for toxic in (True, False)
    ]
    model = fit_model(
        sample["text"].combine_chunks(),
        is_toxic,
        np.where(is_toxic, *class_weights),
        kernel,
        n_landmarks,
    )
    # Release unused Arrow memory because the Python worker is reused for other tasks.
    pa.default_memory_pool().release_unused()
    yield pa.record_batch({"model": [cloudpickle.dumps(model)]})


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    scores, worst_words = model.judge(batch["text"])
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "score": scores, "worst_word": worst_words}
    )


def _filter_non_toxic(
    model: ToxicityModel, threshold: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    return batch.select(["row"]).filter(model.judge(batch["text"])[0] < threshold)
