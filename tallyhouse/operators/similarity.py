"""Exact similarity join of texts using trigram Jaccard similarity.

With trigrams sorted by ascending frequency, two similar texts share two trigrams in their prefixes (Wang,
Li and Feng, "Can we beat the prefix filtering?", 2012). These pairs of rare trigrams are the join keys,
so a block of any size is distributed across the cluster without an all-pairs comparison. A bitmap filter
in the join prunes most candidate pairs before they are shuffled (Sandes, Teodoro and Melo,
"Bitmap filter", 2020). The remaining candidates are verified against their full trigram sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.baskets import generate_tiled_pairs
from tallyhouse.operators.evaluation import compute_once
from tallyhouse.operators.joins import skew_join
from tallyhouse.session import checkpoint, materialize

# Texts with more trigrams than this would produce too many pairs, so they use single-trigram signatures.
_MAX_ALL_PAIRS_SIZE = 64
_BITMAP_WORDS = ("bits_0", "bits_1")
_BITS_PER_CODE_POINT = 21


def find_similar_pairs(
    df: DataFrame, blocking_keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return all pairs `id_a` < `id_b` with equal `blocking_keys` and `text` similarity of at least `threshold`.

    Each row must have a unique `id`. Identical texts are deduplicated for comparison and expanded again
    in the result. Texts shorter than three characters never match.
    """
    keys = [*blocking_keys, "text"]
    df = df.dropna(subset=keys).filter(length("text") >= 3)
    texts = checkpoint(
        df.groupBy(*keys).agg(F.min("id").alias("text_id"), count("*").alias("size"))
    )
    duplicates = checkpoint(
        skew_join(df, texts.filter("size > 1"), keys).select("text_id", "id", "size")
    )

    exact_pairs = (
        generate_tiled_pairs(duplicates.toDF("basket", "item", "size"))
        .filter("item < other")
        .select("*", lit(1.0))
    )
    similar_pairs = _find_similar_texts(
        texts.withColumn("block", struct(*blocking_keys)), threshold
    )
    for side in ("text_a", "text_b"):
        similar_pairs = skew_join(
            similar_pairs,
            duplicates.select(col("text_id").alias(side), "id"),
            side,
            "left",
        )
        similar_pairs = similar_pairs.withColumn(side, coalesce("id", side)).drop("id")
    ordered_pairs = similar_pairs.select(
        least("text_a", "text_b"), greatest("text_a", "text_b"), "similarity"
    )
    return ordered_pairs.union(exact_pairs).toDF("id_a", "id_b", "similarity")


def _find_similar_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (`text_a`, `text_b`) of distinct texts that meet `threshold`, with their `similarity`."""
    tokenized_df = checkpoint(_trigrams_by_rarity(texts))
    grams = tokenized_df.select("text_id", "block", "grams")
    candidates = skew_join(
        _generate_candidate_pairs(tokenized_df, threshold),
        grams.toDF("text_a", "block_a", "grams_a"),
        "text_a",
    )
    candidates = skew_join(
        candidates, grams.toDF("text_b", "block_b", "grams_b"), "text_b"
    ).filter("block_a = block_b")
    intersection_size = col("shared")
    union_size = F.size("grams_a") + F.size("grams_b") - intersection_size
    return (
        compute_once(candidates, shared=F.size(array_intersect("grams_a", "grams_b")))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "text_a", "text_b", (intersection_size / union_size).alias("similarity")
        )
    )


def _generate_candidate_pairs(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs (`text_a`, `text_b`) with no false negatives."""
    # The smaller text of a similar pair needs a higher overlap ratio than the larger one.
    larger = _generate_signatures(texts, threshold, _min_overlap(threshold)).alias("a")
    smaller = _generate_signatures(
        texts, 2 * threshold / (1 + threshold), col("size")
    ).alias("b")
    # Each differing bit implies at least one trigram that appears in only one of the two texts.
    hamming_distance = sum(
        bit_count(col(f"a.{word}").bitwiseXOR(col(f"b.{word}")))
        for word in _BITMAP_WORDS
    )
    min_symmetric_diff = greatest(hamming_distance, col("a.size") - col("b.size"))
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    # Force a sort-merge join: Spark's size estimate ignores the exploded signatures, so it might broadcast them.
    return (
        larger.join(smaller.hint("merge"), "signature")
        .filter("a.size > b.size OR (a.size = b.size AND a.text_id > b.text_id)")
        .filter(
            min_symmetric_diff * max_diff_ratio.denominator
            <= (col("a.size") + col("b.size")) * max_diff_ratio.numerator
        )
        .selectExpr("a.text_id AS text_a", "b.text_id AS text_b")
        .distinct()
    )


def _trigrams_by_rarity(texts: DataFrame) -> DataFrame:
    """Encode each text's distinct trigrams as integer `grams`, rarest first, with their `size` and bitmap."""
    trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...)).")))
    code_points = (
        F.ascii(substring("trigram", i + 1, 1)).cast("bigint") for i in range(3)
    )
    gram_id = sum(
        shiftleft(code_point, i * _BITS_PER_CODE_POINT)
        for i, code_point in enumerate(code_points)
    )
    grams = texts.withColumn("trigram", explode(trigrams)).select(
        "text_id", "block", gram_id.alias("gram")
    )

    bit_mask = expr("shiftleft(1L, pmod(hash(gram), 64))")
    word_index = pmod(xxhash64("gram"), lit(len(_BITMAP_WORDS)))
    return (
        grams.join(materialize(grams.groupBy("gram").count()), "gram", "left")
        .groupBy("text_id", "block")
        .agg(
            sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"),
            count("*").cast("int").alias("size"),
            *(
                bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(name)
                for i, name in enumerate(_BITMAP_WORDS)
            ),
        )
    )


def _generate_signatures(
    texts: DataFrame, overlap_ratio: Fraction, min_match_size: Column
) -> DataFrame:
    """Generate join keys that match a text to any other sharing at least `overlap_ratio` of its trigrams."""

    def hash_with_preceding(gram: Column, index: Column) -> Column:
        return transform(
            F.slice("rare", 1, index),
            lambda preceding_gram: xxhash64("block", gram, preceding_gram),
        )

    size = col("size")
    pair_signatures = flatten(transform("rare", hash_with_preceding))
    single_signatures = transform("rare", lambda gram: xxhash64("block", gram))
    signatures = concat(
        when(min_match_size <= _MAX_ALL_PAIRS_SIZE, pair_signatures).otherwise(array()),
        when((size == 1) | (size > _MAX_ALL_PAIRS_SIZE), single_signatures).otherwise(
            array()
        ),
    )
    prefix = F.slice("grams", 1, size - _min_overlap(overlap_ratio) + 2)
    return texts.withColumn("rare", prefix).select(
        explode(signatures).alias("signature"), "text_id", "size", *_BITMAP_WORDS
    )


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum number of shared trigrams: `size` times `ratio`, rounded up."""
    return ceil(col("size") * ratio.numerator / ratio.denominator).cast("int")
