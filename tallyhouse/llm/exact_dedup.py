"""Exact deduplication by progressive refinement, using built-in Spark functions.

Texts are grouped by length, and texts of equal length by a prefix hash. Only candidates that match another
text on both are hashed in full. The candidate groups are broadcast to the scan as a fixed-size bitmap, so
prefiltering does not shuffle any text. A false positive only costs one unnecessary hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import stored, text_or_empty
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import latest_per_key

PREFIX_BYTES = 64
# Maximum number of 64-bit bitmap rows to broadcast. Set it to about one sixth of the number of candidate groups.
BITMAP_WORDS = 1 << 22


def find_duplicate_groups(
    docs: DataFrame,
    carry: Sequence[str] = (),
    prefix_bytes: int = PREFIX_BYTES,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the passthrough columns in `carry` for each row of `docs`.

    Texts are compared byte for byte, with null treated as empty. `keep_id` is the largest ID in a duplicate
    group, or null if all its IDs are null. Identical rows each count towards `group_size` and get the same
    `kept` value.
    """
    hashed_docs = _with_digests(docs, prefix_bytes, bitmap_words)
    payload = struct(
        col("row.doc_id"), *(col("row")[name].alias(name) for name in carry)
    )
    digests = stored(hashed_docs.select("digest", payload.alias("row")))
    doc_id = col("row.doc_id").cast("bigint")
    candidates = digests.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    singletons = digests.filter("digest IS NULL").withColumns(
        {"keep_id": doc_id, "group_size": lit(1)}
    )
    return (
        skew_join(candidates, groups, "digest")
        .unionByName(singletons)
        .select(
            doc_id.alias("doc_id"),
            "keep_id",
            "group_size",
            doc_id.eqNullSafe(col("keep_id")).alias("kept"),
            *(col("row")[name].alias(name) for name in carry),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest ID. Null text is treated as empty."""
    hashed_docs = _with_digests(docs, prefix_bytes, bitmap_words)
    deduplicated = latest_per_key(
        hashed_docs.filter("survives"), ["digest"], ["row.doc_id"]
    )
    return hashed_docs.filter("NOT survives").unionByName(deduplicated).select("row.*")


def _with_digests(docs: DataFrame, prefix_bytes: int, bitmap_words: int) -> DataFrame:
    """Return each `row` as a struct, a `survives` flag for passing the prefilter, and a text `digest` if it passed."""
    content = text_or_empty().cast("binary")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        content.alias("content"),
        octet_length(text_or_empty()).alias("length"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix"),
    )
    blocking_keys = stored(keyed_docs.select("length", "prefix"))
    duplicate_lengths = blocking_keys.groupBy("length").count().filter("count > 1")
    length_candidates = skew_join(
        blocking_keys, duplicate_lengths, "length", "left_semi"
    )
    candidate_groups = (
        length_candidates.groupBy("length", "prefix").count().filter("count > 1")
    )

    word_index = pmod(
        shiftright(xxhash64("length", "prefix"), 6), lit(bitmap_words)
    ).alias("word")
    bit_mask = expr("shiftleft(1L, int(xxhash64(length, prefix) & 63))")
    bitmap = stored(
        candidate_groups.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    is_candidate = zeroifnull("bits").bitwiseAND(bit_mask) != 0
    return (
        keyed_docs.select("*", word_index)
        .join(broadcast(bitmap), "word", "left")
        .select(
            "row",
            is_candidate.alias("survives"),
            when(is_candidate, unhex(sha2("content", 256))).alias("digest"),
        )
    )
