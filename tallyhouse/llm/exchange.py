"""Join a corpus's hashes to per-hash values without creating a Spark row per hash.

Documents are partitioned into *blocks* of roughly equal size, and hashes into *shards* by their leading
bits. Each block pre-aggregates its hashes and sends each shard one row holding a compressed array.
The shard replies in the same order, and a cogroup joins the replies back to the block's texts.
This avoids skew: even a hash that occurs in every document reaches its shard only once per block.

Each row holds about 1 / n_shards of a block's hashes, so larger corpora should use larger blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from tallyhouse.llm.arrays import distinct, lengths_to_offsets, sum_by_group
from tallyhouse.llm.corpus import ROW_BYTES, stored

BLOCK_BYTES = 4 << 20
BLOCK_BYTES_CONF_KEY = "spark.tallyhouse.blockBytes"
MESSAGE_SCHEMA = "topic bigint, shard bigint, block bigint, payload binary"
NO_BLOCK = -1

# With a million keys per shard, a key of this width has a collision probability of 1 in 70 million.
_BITS_WITHIN_SHARD = 46
# A row counts as skewed if its duplicates take up more than this fraction of a block.
_SKEW_THRESHOLD = 0.25
_COPIES_PER_CHUNK = 4096


def get_block_bytes(spark: SparkSession) -> int:
    """Return the default bytes of text per block: the `BLOCK_BYTES_CONF_KEY` setting, or `BLOCK_BYTES` if unset."""
    value = spark.conf.get(BLOCK_BYTES_CONF_KEY, str(BLOCK_BYTES))
    if not value.isdecimal() or not int(value):
        raise ValueError(
            f"{BLOCK_BYTES_CONF_KEY} must be a positive number of bytes, not {value!r}"
        )
    return int(value)


def collapse_duplicates(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a `copies` count, and the number of blocks needed to hold their `text`.

    Hash partitioning cannot spread out identical rows, so duplicates that would skew a block are
    aggregated map-side and collapsed into one row. All other rows pass through without a shuffle.
    """
    row_hash = xxhash64(*df.columns)
    row_bytes = octet_length("text").cast("bigint") + ROW_BYTES
    counts = df.groupBy(row_hash.alias("repeated"), row_bytes.alias("size")).count()
    counts = counts.withColumn(
        "crowds", expr("(count - 1) * size") > block_bytes * _SKEW_THRESHOLD
    )
    total_bytes, n_skewed = counts.selectExpr(
        "sum(size * if(crowds, 1, count))", "count_if(crowds)"
    ).first()
    collapsed = df.withColumn("copies", lit(1).cast("bigint"))
    if n_skewed:
        skewed_keys = stored(counts.filter("crowds").select("repeated"))
        join_condition = row_hash == col("repeated")
        skewed_counts = (
            df.join(skewed_keys, join_condition, "left_semi")
            .groupBy(*df.columns)
            .count()
        )
        collapsed = collapsed.join(skewed_keys, join_condition, "left_anti").union(
            skewed_counts
        )
    return collapsed, (total_bytes or 0) // block_bytes + 1


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, spreading large counts across tasks. `df` is read twice."""
    chunks = df.filter("copies > 1").withColumn(
        "done", expr(f"explode(sequence(1L, copies - 1, {_COPIES_PER_CHUNK}L))")
    )
    duplicates = chunks.repartition("done", "copies").selectExpr(
        "*",
        f"explode(array_repeat(true, int(least(copies - done, {_COPIES_PER_CHUNK})))) AS is_repeat",
    )
    return df.union(duplicates.select(*df.columns)).drop("copies")


def partition_into_blocks(
    df: DataFrame, n_blocks: int, key_columns: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Hash-partition rows into blocks by `key_columns`. All consumers within a query reuse this shuffle."""
    return df.withColumn(
        "block", pmod(xxhash64(*key_columns), lit(n_blocks))
    ).repartition("block")


def map_blocks(blocks: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Apply `func` to each block and return the resulting messages."""
    return blocks.groupBy("block").applyInArrow(
        lambda block: func(block), MESSAGE_SCHEMA
    )


def map_shards(
    messages: DataFrame, func: Callable[[Inbox], pa.Table], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Group messages by topic and shard, apply `func` to each group and return the replies."""
    return messages.groupBy("topic", "shard").applyInArrow(
        lambda group: func(Inbox(group)), schema
    )


def cogroup_with_replies(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup each block with its replies and apply `func` to the pair."""
    cogrouped = blocks.groupBy("block").cogroup(
        replies.select("topic", "shard", "block", "payload").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_replies: func(block, block_replies), schema
    )


@dataclass(frozen=True)
class KeySpace:
    """Sharding scheme: a key is the leading `key_bits` of a hash, and its leading `shard_bits` are its shard ID."""

    shard_bits: int
    key_bits: int
    topic: int = 0

    @classmethod
    def for_blocks(
        cls, n_blocks: int, topic: int = 0, whole_hashes: bool = False
    ) -> KeySpace:
        """Create a key space with one to two shards per block, so that a shard is no larger than a block."""
        shard_bits = max(n_blocks - 1, 1).bit_length()
        return cls(
            shard_bits,
            64 if whole_hashes else min(64, shard_bits + _BITS_WITHIN_SHARD),
            topic,
        )

    @property
    def local_bits(self) -> int:
        return self.key_bits - self.shard_bits

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.key_bits)

    def send(self, block: pa.Table, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
        """Build a block's messages to the shards. Keys must be distinct and ascending, and values non-negative."""
        shards, sizes = np.unique(
            keys >> np.uint64(self.local_bits), return_counts=True
        )
        local_keys = keys & np.uint64((1 << self.local_bits) - 1)
        shard_starts = lengths_to_offsets(sizes)[:-1]
        deltas = np.diff(local_keys, prepend=np.uint64(0))
        deltas[shard_starts] = local_keys[shard_starts]
        return _build_messages(
            self.topic,
            shards,
            block["block"][0].as_py(),
            _pack([deltas, *values], sizes),
        )


class Inbox:
    """A shard's messages, decoded into entries ordered by block. An entry's key is `keys[ranks[entry]]`."""

    def __init__(self, messages: pa.Table):
        messages = messages.sort_by("block")
        self.topic = messages["topic"][0].as_py()
        self.shard = messages["shard"][0].as_py()
        self._blocks = messages["block"].to_numpy()
        (deltas, *self.values), self._sizes = _unpack(messages["payload"])
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(deltas.view(np.uint64))]
        )
        keys = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(self._sizes)[:-1]], self._sizes
        )
        self.keys, _, self.ranks = distinct(keys)

    def senders(self) -> np.ndarray:
        """Return the source block ID of each entry."""
        return np.repeat(self._blocks, self._sizes)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry `values` by key."""
        return sum_by_group(self.ranks, values, len(self.keys))

    def first_entries(self) -> np.ndarray:
        """Return, for each key, the index of its entry with the lowest block ID."""
        first_indices = np.full(len(self.keys), len(self.ranks))
        np.minimum.at(first_indices, self.ranks, np.arange(len(self.ranks)))
        return first_indices

    def reply(self, *values: np.ndarray) -> pa.Table:
        """Build the replies that send each block the values for its entries."""
        return _build_messages(
            self.topic, self.shard, self._blocks, _pack(values, self._sizes)
        )


def seed_all_shards(
    spark: SparkSession, key_space: KeySpace, n_values: int
) -> DataFrame:
    """Build an empty message from `NO_BLOCK` to every shard, so that shards without keys are processed too."""
    (payload,) = _pack([np.zeros(0, np.int64)] * (1 + n_values), np.array([0]))
    topic, block = (lit(value).cast("bigint") for value in (key_space.topic, NO_BLOCK))
    messages = spark.range(1 << key_space.shard_bits).select(
        topic, "id", block, lit(payload)
    )
    return messages.toDF("topic", "shard", "block", "payload")


def read_replies(replies: pa.Table, n_values: int, topic: int = 0) -> list[np.ndarray]:
    """Decode a block's replies on `topic` into value arrays aligned with the keys it sent."""
    payloads = replies.filter(replies["topic"].to_numpy() == topic).sort_by("shard")[
        "payload"
    ]
    return _unpack(payloads)[0] if len(payloads) else [np.zeros(0, np.int64)] * n_values


def _build_messages(
    topic: int,
    shards: np.ndarray | int,
    blocks: np.ndarray | int,
    payloads: list[bytes],
) -> pa.Table:
    routing_keys = {"topic": topic, "shard": shards, "block": blocks}
    columns = {
        name: np.broadcast_to(value, len(payloads)).astype(np.int64)
        for name, value in routing_keys.items()
    }
    return pa.table(columns | {"payload": pa.array(payloads, pa.binary())})


def _pack(columns: Sequence[np.ndarray], sizes: np.ndarray) -> list[bytes]:
    """Split 64-bit columns into byte planes (byte shuffle) and compress consecutive segments of the given sizes."""
    widths = [
        max(int(column.view(np.uint64).max(initial=0)).bit_length() + 7, 8) // 8
        for column in columns
    ]
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    sources = (
        column.view(np.uint8)[byte::8]
        for column, width in zip(columns, widths)
        for byte in range(width)
    )
    for plane, source in zip(planes, sources):
        plane[:] = source
    header = bytes([len(widths), *widths])
    compress = zstandard.ZstdCompressor(1).compress
    bounds = lengths_to_offsets(sizes)
    return [
        header + compress(planes[:, start:stop].copy())
        for start, stop in zip(bounds, bounds[1:])
    ]


def _unpack(payloads: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Decompress packed segments and return their concatenated columns and the size of each segment."""
    decompress = zstandard.ZstdDecompressor().decompress
    segments = []
    for payload in payloads.to_pylist():
        widths = payload[1 : 1 + payload[0]]
        segments.append(
            (
                widths,
                np.frombuffer(decompress(payload[1 + len(widths) :]), np.uint8).reshape(
                    sum(widths), -1
                ),
            )
        )
    sizes = np.array([planes.shape[1] for _, planes in segments])
    max_widths = [max(widths) for widths in zip(*(widths for widths, _ in segments))]
    column_planes = [np.zeros((width, sizes.sum()), np.uint8) for width in max_widths]
    for (widths, planes), start in zip(segments, lengths_to_offsets(sizes).tolist()):
        for target, width in zip(column_planes, widths):
            target[:width, start : start + planes.shape[1]], planes = (
                planes[:width],
                planes[width:],
            )
    columns = [np.zeros(sizes.sum(), np.int64) for _ in column_planes]
    for column, planes in zip(columns, column_planes):
        for byte, plane in enumerate(planes):
            column.view(np.uint8)[byte::8] = plane
    return columns, sizes
