"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended.
There is no pruning: the model stores every n-gram in the training data.

Training runs from the highest order down. For each order, the shards sum the counts, store them as
sorted hash arrays, and send each n-gram's total to exactly one of the blocks that contain it. From
these totals, each block computes partial continuation counts and context statistics for the next
lower order, so n-grams are only ever shuffled as hashes. For scoring, blocks send their n-grams to the
shards, where each worker memory-maps one file at a time. Neither the workers nor the driver ever load
the full model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import exchange, hash_arrays
from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_by_group,
)
from tallyhouse.llm.corpus import stored, texts
from tallyhouse.llm.exchange import Inbox, KeySpace
from tallyhouse.llm.words import WHITESPACE, split_words
from tallyhouse.operators.joins import union_all
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.filesystem import Folder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_START, _END = np.uint64(1), np.uint64(2)
_METADATA_FILE = "model.json"
_TALLY_MESSAGE_SCHEMA = f"{exchange.MESSAGE_SCHEMA}, tally array<bigint>"
_SCORES_SCHEMA = "doc_id bigint, copies bigint, n_tokens bigint, n_known bigint, unigram_log10 double, log10_probability double"


@dataclass(frozen=True)
class ShardLayout:
    """Storage layout of the counts for each n-gram order.

    An n-gram's `count` is its frequency at the highest order, and its continuation count (distinct preceding
    tokens) at lower orders. As a context, it stores the `total` of its extensions' counts, and how many
    extensions have a count of `one`, `two` or `more`. Unigrams also store their raw `frequency`.
    """

    folder: str
    order: int
    n_blocks: int

    def space(self, n: int) -> KeySpace:
        return KeySpace.for_blocks(self.n_blocks, topic=n, whole_hashes=n == 1)

    def fields(self, n: int) -> list[str]:
        return [
            "count",
            *["total", "one", "two", "more"] * (n < self.order),
            *["frequency"] * (n == 1),
        ]

    def file(self, n: int, shard: int) -> str:
        return f"{self.folder}/order-{n}/shard-{shard}.arrow"


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a trained model: file layout, per-order discounts and token statistics."""

    layout: ShardLayout
    discounts: list[list[float]]
    empty_context: dict[str, int]
    n_tokens: int
    n_distinct: int


def train(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    block_bytes: int | None = None,
) -> NgramModel:
    """Count all n-grams up to `order` and save the model to `folder`, by default a new shared scratch directory.

    Every row is counted, including duplicates and rows with a null ID. An empty text contributes only
    its end token, and training on no documents gives an empty vocabulary.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    model_dir = Folder(spark, folder or new_scratch_path(spark, "language-model"))
    if model_dir.names():
        raise FileExistsError(f"{model_dir.uri()} is not empty")
    rows, n_blocks = exchange.collapse_duplicates(
        texts(docs), block_bytes or exchange.get_block_bytes(spark)
    )
    layout = ShardLayout(model_dir.uri(), order, n_blocks)
    blocks = exchange.partition_into_blocks(rows, n_blocks)

    replies, discounts = None, []
    for n in range(order, 0, -1):
        count = partial(_count_ngrams, layout, n)
        counts = (
            exchange.map_blocks(blocks, count)
            if n == order
            else exchange.cogroup_with_replies(blocks, replies, count)
        )
        counts = counts.union(
            exchange.seed_all_shards(spark, layout.space(n), len(layout.fields(n)))
        )
        shard_results = stored(
            exchange.map_shards(
                counts, partial(_store_shard, layout), _TALLY_MESSAGE_SCHEMA
            )
        )
        stats = shard_results.agg(*(F.sum(col("tally")[i]) for i in range(7))).first()
        discounts.insert(0, estimate_discounts(*stats[:4]))
        replies = shard_results.filter(col("block") != exchange.NO_BLOCK)

    n_singletons, n_doubletons, _, _, n_distinct, total, n_tokens = stats
    empty_context = {
        "total": total,
        "one": n_singletons,
        "two": n_doubletons,
        "more": n_distinct - n_singletons - n_doubletons,
    }
    model = NgramModel(layout, discounts, empty_context, n_tokens, n_distinct)
    model_dir.create(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def load(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model that `train` saved to `folder`."""
    model_dir = Folder(spark, folder)
    metadata = json.loads(model_dir.read(_METADATA_FILE))
    return NgramModel(
        **metadata
        | {"layout": ShardLayout(**metadata["layout"] | {"folder": model_dir.uri()})}
    )


def score(
    docs: DataFrame,
    model: NgramModel,
    n_batches: int = 3,
    block_bytes: int | None = None,
) -> DataFrame:
    """Score every row of `docs`, including empty texts, duplicates and rows with a null ID.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), the model's `log10_probability` and
    `perplexity`, and a baseline `unigram_log10` probability with add-one smoothing. Blocks are scored
    in `n_batches` sequential batches to reduce peak shuffle disk usage.
    """
    block_bytes = block_bytes or exchange.get_block_bytes(docs.sparkSession)
    rows, n_blocks = exchange.collapse_duplicates(texts(docs), block_bytes)
    results = []
    for batch in range(min(n_batches, n_blocks)):
        blocks = exchange.partition_into_blocks(rows, n_blocks).filter(
            col("block") % n_batches == batch
        )
        requests = exchange.map_blocks(blocks, partial(_request_counts, model.layout))
        replies = exchange.map_shards(
            requests, partial(_serve_count_requests, model.layout)
        )
        results.append(
            stored(
                exchange.cogroup_with_replies(
                    blocks, replies, partial(_score_block, model), _SCORES_SCHEMA
                )
            )
        )
    scores = exchange.expand_duplicates(union_all(results))
    return scores.withColumn(
        "perplexity", F.pow(10, -col("log10_probability") / col("n_tokens"))
    )


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


class _TokenizedBlock:
    """A block's concatenated texts, each wrapped in start and end tokens. The start token is a context of any length."""

    def __init__(self, block: pa.Table, layout: ShardLayout):
        words = split_words(block["text"], WHITESPACE)
        self.layout = layout
        self.lengths = words.counts + 2
        self.copies = block["copies"].to_numpy()
        bounds = lengths_to_offsets(self.lengths)
        self.starts = bounds[:-1]
        self.hashes = np.full(bounds[-1], _END)
        self.hashes[self.starts] = _START
        self.hashes[
            np.arange(len(words.starts)) + 2 * lengths_to_segment_ids(words.counts) + 1
        ] = words.hashes()

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys, one end position per key, and the index of the key ending at each position."""
        hashes = self.hashes
        for _ in range(1, n):
            hashes = np.roll(hashes, 1) * GOLDEN_GAMMA + self.hashes
            hashes[self.starts] = _START
        return distinct(self.layout.space(n).keys(mix64(hashes)))

    def frequencies(self, ngram_ids: np.ndarray) -> np.ndarray:
        frequencies = sum_by_group(
            ngram_ids, np.repeat(self.copies, self.lengths), ngram_ids.max() + 1
        )
        frequencies[ngram_ids[0]] -= self.copies.sum()
        return frequencies


def _count_ngrams(
    layout: ShardLayout, n: int, block: pa.Table, replies: pa.Table | None = None
) -> pa.Table:
    """Emit a block's partial counts for order `n`. Lower orders use the order `n + 1` totals in `replies`."""
    tokens = _TokenizedBlock(block, layout)
    keys, _, ngram_ids = tokens.grams(n)
    if n == layout.order:
        values = [tokens.frequencies(ngram_ids)]
    else:
        (totals,) = exchange.read_replies(replies, 1, topic=n + 1)
        ends, totals = tokens.grams(n + 1)[1][totals > 0], totals[totals > 0]
        context_ids = ngram_ids[ends - 1]
        values = [
            np.bincount(ngram_ids[ends], minlength=len(keys)),
            sum_by_group(context_ids, totals, len(keys)),
        ]
        values += [
            np.bincount(context_ids[mask], minlength=len(keys))
            for mask in (totals == 1, totals == 2, totals > 2)
        ]
    if n == 1:
        values.append(tokens.frequencies(ngram_ids))
    return layout.space(n).send(block, keys, *values)


def _store_shard(layout: ShardLayout, inbox: Inbox) -> pa.Table:
    """Write a shard and send each n-gram's count to its first block. The `NO_BLOCK` reply carries the shard's stats."""
    columns = [inbox.total(values) for values in inbox.values]
    uri = layout.file(inbox.topic, inbox.shard)
    key_bits = layout.space(inbox.topic).local_bits
    hash_arrays.write_shard(uri, inbox.keys, key_bits, columns)
    counts = columns[0]
    reply_counts = np.zeros(len(inbox.ranks), np.int64)
    reply_counts[inbox.first_entries()] = counts
    stats = [
        *((counts == k).sum() for k in (1, 2, 3, 4)),
        (counts > 0).sum(),
        counts.sum(),
        columns[-1].sum(),
    ]
    replies = inbox.reply(reply_counts)
    return replies.append_column(
        "tally", pa.array([stats] + [None] * (len(replies) - 1), pa.list_(pa.int64()))
    )


def _request_counts(layout: ShardLayout, block: pa.Table) -> pa.Table:
    tokens = _TokenizedBlock(block, layout)
    return pa.concat_tables(
        layout.space(n).send(block, tokens.grams(n)[0])
        for n in range(1, layout.order + 1)
    )


def _serve_count_requests(layout: ShardLayout, inbox: Inbox) -> pa.Table:
    uri = layout.file(inbox.topic, inbox.shard)
    key_bits = layout.space(inbox.topic).local_bits
    columns = hash_arrays.lookup_counts(uri, inbox.keys, key_bits)
    return inbox.reply(*(column[inbox.ranks] for column in columns))


def _score_block(model: NgramModel, block: pa.Table, replies: pa.Table) -> pa.Table:
    tokens = _TokenizedBlock(block, model.layout)
    doc_indices = lengths_to_segment_ids(tokens.lengths)

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        values[tokens.starts] = 0
        return sum_by_group(doc_indices, values, len(block))

    probability = 1 / (model.n_distinct + 1)
    context_stats = {
        name: np.array([value]) for name, value in model.empty_context.items()
    }
    context_ids = np.zeros(len(doc_indices), np.int64)
    for n, (d1, d2, d3_plus) in enumerate(model.discounts, start=1):
        fields = model.layout.fields(n)
        ngram_ids = tokens.grams(n)[2]
        ngram_stats = dict(
            zip(fields, exchange.read_replies(replies, len(fields), topic=n))
        )
        discounted = (
            ngram_stats["count"]
            - np.array([0, d1, d2, d3_plus])[np.minimum(ngram_stats["count"], 3)]
        )
        backoff_mass = (
            d1 * context_stats["one"]
            + d2 * context_stats["two"]
            + d3_plus * context_stats["more"]
        )
        # An unseen context backs off entirely to the lower-order probability.
        backoff_mass = np.where(context_stats["total"] > 0, backoff_mass, 1)
        totals = np.maximum(context_stats["total"], 1)
        probability = (
            discounted[ngram_ids] + backoff_mass[context_ids] * probability
        ) / totals[context_ids]
        context_stats = ngram_stats
        context_ids = np.roll(ngram_ids, 1)
        if n == 1:
            frequencies = ngram_stats["frequency"][ngram_ids]

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "copies": tokens.copies,
            "n_tokens": tokens.lengths - 1,
            "n_known": sum_per_doc(np.minimum(frequencies, 1)),
            "unigram_log10": sum_per_doc(
                np.log10((frequencies + 1) / (model.n_tokens + model.n_distinct + 1))
            ),
            "log10_probability": sum_per_doc(np.log10(np.minimum(probability, 1))),
        }
    )
