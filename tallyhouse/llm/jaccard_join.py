"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles, using PartEnum signatures.

1. Each block computes signatures for its shingle sets and looks up their global frequencies. A set keeps only
   as many of its rarest signatures as it needs to find every match (prefix filtering). Most sets keep only
   unique signatures and need no comparisons. The rest are assigned to *buckets*; signatures that occur in
   exactly the same sets share a bucket.
2. Each bucket's members are compared with its most central member, and join the *star* cluster of the most
   central set they match. This groups any number of duplicates with few comparisons per member.
3. Only buckets that span several stars are revisited. Their members outside the largest star are compared
   with all other members, in tiles of bounded size.

No edge that could change a connected component is skipped, and redundant pairs are not enumerated.
To list all matching pairs, `find_similar_pairs` runs step 1 and then compares whole buckets in tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from tallyhouse.llm import exchange, partenum
from tallyhouse.llm.arrays import (
    run_start_mask,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_by_group,
)
from tallyhouse.llm.corpus import join_on_row_key, row_key, stored, texts
from tallyhouse.llm.exchange import Inbox, KeySpace
from tallyhouse.llm.shingles import count_intersections, build_shingle_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import latest_per_key, top_n_per_key
from tallyhouse.session import cached

TILE_SHINGLES = 1 << 18

# Each set counts as at least this many shingles when sizing tiles, which also bounds the sets per tile.
_MIN_WEIGHT = 512
# A node is a shingle set within a block. Its ID packs centrality, block ID and index in the block, from high bits to low.
_BLOCK_BITS, _PLACE_BITS = 28, 27

_EDGE_SCHEMA = "a bigint, b bigint"
_SIGNED_ROWS_SCHEMA = "doc_id bigint, row_key bigint, copies bigint, n_shingles bigint, node bigint, buckets array<bigint>, text string"


@dataclass(frozen=True)
class _JoinConfig:
    shingle_words: int
    percent: int
    space: KeySpace
    tile_shingles: int


class SimilarityJoinResult(NamedTuple):
    """The result of `find_similar_pairs`."""

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Assign each row of `docs` to a connected component of near duplicates.

    Returns one row per input row: `doc_id`, `row_key`, `n_shingles`, `component_id`, `component_size` and `leads`.

    Texts are split on ASCII whitespace, with A-Z lowercased, and turned into sets of shingles of
    `shingle_words` words. A shorter text forms a single shingle. Two rows match if their Jaccard similarity
    is at least `percent` percent. `component_id` is the component's smallest `doc_id` (nulls last), and
    `leads` marks that row. A text without words matches nothing.
    Rows are identified by ID and text, so duplicate rows get the same result.
    """
    join, signed = _assign_signature_buckets(
        docs, shingle_words, percent, tile_shingles, block_bytes
    )
    components = connected_components(_build_bucket_edges(join, signed))
    return _label_components(
        exchange.expand_duplicates(signed.drop("buckets", "text")), components
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one representative row per component, plus all rows without words. All columns are preserved."""
    clustered = find_near_duplicates(docs, shingle_words, percent).filter(
        "component_size > 1"
    )
    duplicate_keys = stored(
        clustered.groupBy("doc_id", "row_key", "leads")
        .count()
        .filter("NOT leads OR count > 1")
    )
    repeated = join_on_row_key(
        docs, stored(duplicate_keys.filter("leads")), "left_semi"
    ).select(struct("*"), row_key())
    deduplicated = latest_per_key(repeated.toDF("row", "key"), ["key"], ["key"]).select(
        "row.*"
    )
    return join_on_row_key(docs, duplicate_keys, "left_anti").union(deduplicated)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int | None = None,
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct texts, plus each row's representative and match count.

    Shingling and matching follow `find_near_duplicates`. Identical texts are represented by the row with
    the smallest `doc_id` (nulls last), as a struct of `doc_id` and `row_key`.
    `pairs` lists each matching pair of representatives once, with `a` < `b`, and their `jaccard`
    similarity. `members` has one row per input row: `doc_id`, `row_key`, `representative` and `n_links`,
    the number of other rows it matches, including exact duplicates (zero for a text without words).

    Exact duplicates add no comparisons, but a cluster of distinct texts that all match has quadratically many pairs.
    """
    rows = texts(docs).withColumns(
        {"row_key": row_key(), "digest": unhex(sha2("text", 256))}
    )
    unique_docs = stored(top_n_per_key(rows, ["digest"], [asc_nulls_last("doc_id")], 1))
    join, signed = _assign_signature_buckets(
        unique_docs, shingle_words, percent, tile_shingles, block_bytes
    )
    candidates = _get_bucket_members(signed).selectExpr(
        "*", "node AS star", "node <> arena AS probes"
    )
    edges = _compare_in_tiles(
        join, candidates, signed, _list_links, f"{_EDGE_SCHEMA}, jaccard double"
    ).distinct()

    representative = struct("doc_id", "row_key").alias("representative")
    for endpoint in ("a", "b"):
        joined = skew_join(
            edges, signed.select(col("node").alias(endpoint), representative), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("representative", endpoint)
    pairs = stored(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "jaccard")
    )

    keys = stored(rows.drop("text"))
    text_groups = unique_docs.select("digest", representative).join(
        keys.groupBy("digest").count(), "digest"
    )
    text_groups = stored(
        text_groups.join(signed.select(representative, "n_shingles"), "representative")
    )
    members = skew_join(keys, _count_links(text_groups, pairs), "digest")
    return SimilarityJoinResult(
        pairs, members.select("doc_id", "row_key", "representative", "n_links")
    )


def _assign_signature_buckets(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    tile_shingles: int,
    block_bytes: int | None,
) -> tuple[_JoinConfig, DataFrame]:
    """Run step 1 and return the join config and the rows with their node IDs and buckets."""
    if not 1 <= percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle at least one word"
        )
    block_bytes = block_bytes or exchange.get_block_bytes(docs.sparkSession)
    rows, n_blocks = exchange.collapse_duplicates(
        texts(docs).withColumn("row_key", row_key()), block_bytes
    )
    join = _JoinConfig(
        shingle_words, percent, KeySpace.for_blocks(n_blocks), tile_shingles
    )
    blocks = exchange.partition_into_blocks(rows, n_blocks, ["row_key"])
    replies = exchange.map_shards(
        exchange.map_blocks(blocks, partial(_send_signatures, join)),
        partial(_count, join),
    )
    return join, stored(
        exchange.cogroup_with_replies(
            blocks, replies, partial(_choose_buckets, join), _SIGNED_ROWS_SCHEMA
        )
    )


def _get_bucket_members(signed: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's most central node as `arena`."""
    entries = signed.select(explode("buckets").alias("bucket"), "node", "n_shingles")
    centres = entries.groupBy("bucket").agg(
        F.max("node").alias("arena"), count("*").alias("n_members")
    )
    return skew_join(entries, centres.filter("n_members > 1"), "bucket")


def _build_bucket_edges(join: _JoinConfig, signed: DataFrame) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full similarity graph."""
    find_edges = partial(
        _compare_in_tiles,
        join,
        signed=signed,
        compare=_build_spanning_edges,
        schema=_EDGE_SCHEMA,
    )
    with cached(_get_bucket_members(signed)) as members:
        star_edges = find_edges(
            members.selectExpr("*", "node AS star", "node = arena AS probes")
        )

        # Skip two-member buckets: their only pair has already been compared.
        stars = star_edges.groupBy(col("a").alias("node")).agg(F.max("b").alias("star"))
        with_stars = members.filter("n_members > 2").join(stars, "node", "left")
        with cached(
            with_stars.selectExpr(
                "bucket", "node", "n_shingles", "coalesce(star, node) AS star"
            )
        ) as with_stars:
            star_sizes = with_stars.groupBy("bucket", "star").count().groupBy("bucket")
            largest = star_sizes.agg(
                F.max(struct("count", "star"))["star"].alias("arena"),
                count("*").alias("n_stars"),
            )
            unresolved = skew_join(with_stars, largest.filter("n_stars > 1"), "bucket")
            return star_edges.union(
                find_edges(unresolved.selectExpr("*", "star <> arena AS probes"))
            )


def _compare_in_tiles(
    join: _JoinConfig,
    members: DataFrame,
    signed: DataFrame,
    compare: Callable[[_JoinConfig, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to tile pairs, pairing each member flagged `probes` with all others in its `arena` group."""
    node_texts = signed.filter("text IS NOT NULL").select("node", "text")
    with cached(
        members.select("arena", "node", "star", "probes", "n_shingles").distinct()
    ) as members:
        weight = greatest("n_shingles", lit(_MIN_WEIGHT))
        tile_counts = members.groupBy("arena").agg(
            ceil(F.sum(when(col("probes"), weight)) / join.tile_shingles).alias(
                "probe_tiles"
            ),
            ceil(F.sum(when(~col("probes"), weight)) / join.tile_shingles).alias(
                "other_tiles"
            ),
        )
        # Probe tiles are numbered first and pair with every other tile. The rest pair only with probe tiles.
        tile_assignments = skew_join(
            members.drop("n_shingles"), tile_counts, "arena"
        ).selectExpr(
            "* EXCEPT (probe_tiles, other_tiles)",
            "if(probes, pmod(xxhash64(node), probe_tiles), probe_tiles + pmod(xxhash64(node), other_tiles)) AS tile",
            "if(probes, probe_tiles + other_tiles, probe_tiles) AS n_partners",
        )
        # Both sides grow with the corpus, and a shuffle hash join avoids sorting the texts.
        tile_pairs = (
            node_texts.join(tile_assignments.hint("shuffle_hash"), "node")
            .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
            .filter("partner <> tile")
            .withColumns(
                {
                    "tile": least("tile", "partner"),
                    "partner": greatest("tile", "partner"),
                }
            )
            .groupBy("arena", "tile", "partner")
        )
        return stored(
            tile_pairs.applyInArrow(lambda meeting: compare(join, meeting), schema)
        )


def _count_links(text_groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `n_links`, the number of matches per row, to each group of `count` identical texts."""
    symmetric_pairs = (
        pairs.select("a", "b")
        .union(pairs.select("b", "a"))
        .toDF("representative", "partner")
    )
    matches = skew_join(
        symmetric_pairs,
        text_groups.selectExpr("representative AS partner", "count"),
        "partner",
    )
    match_counts = matches.groupBy("representative").agg(
        F.sum("count").alias("n_others")
    )
    n_links = expr("if(n_shingles > 0, count - 1, 0) + zeroifnull(n_others)")
    return text_groups.join(match_counts, "representative", "left").withColumn(
        "n_links", n_links
    )


def _label_components(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.filter("n_shingles > 0").join(components, "node", "left")
    labelled = stored(labelled.withColumn("component", coalesce("component", "node")))
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    component_stats = labelled.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias("size")
    )
    with_stats = skew_join(
        labelled, component_stats.filter("size > 1"), "component", "left"
    )
    representative = coalesce("leader", sort_key)
    return with_stats.unionByName(
        df.filter("n_shingles = 0"), allowMissingColumns=True
    ).select(
        "doc_id",
        "row_key",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        representative.eqNullSafe(sort_key).alias("leads"),
    )


class _ShingleSets:
    """Shingle sets and signatures for the distinct texts in a block."""

    def __init__(self, join: _JoinConfig, block: pa.Table):
        self.rows = block.sort_by("row_key")
        encoded = self.rows["text"].combine_chunks().dictionary_encode()
        _, self.example_row, self.set_of_row = distinct(encoded.indices.to_numpy())
        features, self.sizes = build_shingle_sets(
            encoded.dictionary, join.shingle_words
        )
        self.signatures = partenum.compute_signatures(
            features, self.sizes, join.percent
        )
        self.holder = self.signatures.set_of_visit[self.signatures.visit]
        self.keys, self.first_with_key, self.key = distinct(
            join.space.keys(self.signatures.hashes)
        )


def _send_signatures(join: _JoinConfig, block: pa.Table) -> pa.Table:
    """Emit each signature's count within the block and an ID for the group of sets that contain it."""
    sets = _ShingleSets(join, block)
    counts = np.bincount(sets.key)
    group_ids = sets.holder[sets.first_with_key]
    is_shared = counts[sets.key] > 1
    group_hashes = sum_by_group(
        sets.key[is_shared],
        mix64((sets.holder[is_shared] + 1).view(np.uint64)),
        len(counts),
    )
    group_ids[counts > 1] = len(sets.sizes) + distinct(group_hashes[counts > 1])[2]
    return join.space.send(block, sets.keys, counts, group_ids)


def _count(join: _JoinConfig, inbox: Inbox) -> pa.Table:
    """Reply with each signature's global count and bucket, a hash of the sets containing it. Collisions merge buckets."""
    counts = inbox.total(inbox.values[0])
    group_hashes = inbox.total(
        mix64(((inbox.senders() + 1) << 32 | inbox.values[1]).view(np.uint64))
    )
    buckets = np.where(
        counts > 1, group_hashes >> np.uint64(40 - join.space.shard_bits), np.uint64(0)
    )
    return inbox.reply(counts[inbox.ranks], buckets[inbox.ranks])


def _choose_buckets(join: _JoinConfig, block: pa.Table, replies: pa.Table) -> pa.Table:
    """Assign node IDs and buckets to a block's rows. Only one row per candidate set carries its buckets and text."""
    sets = _ShingleSets(join, block)
    counts, buckets = (values[sets.key] for values in exchange.read_replies(replies, 2))
    visit = sets.signatures.visit
    n_needed = sets.signatures.needed_of_visit
    # All sets use the same signature ordering, so two matching sets both keep their rarest shared signature.
    n_needed = n_needed - np.bincount(visit[counts == 1], minlength=len(n_needed))
    shared = np.flatnonzero((counts > 1) & (n_needed > 0)[visit])
    shared = shared[
        np.lexsort((counts[shared] * len(sets.keys) + sets.key[shared], visit[shared]))
    ]
    prefix_indices = shared[
        concat_ranges(0, np.bincount(visit[shared])) < n_needed[visit[shared]]
    ]
    row_indices = sets.example_row[sets.holder[prefix_indices]]
    buckets = buckets[prefix_indices]
    order = np.lexsort((buckets, row_indices))
    order = order[run_start_mask(row_indices[order], buckets[order])]
    n_buckets = np.bincount(row_indices[order], minlength=len(block))

    # A cluster's original text shares more of its signatures, and with more sets, than any edited copy.
    n_sets = len(sets.sizes)
    mean_log_freq = sum_by_group(sets.holder, np.log2(counts), n_sets) / np.bincount(
        sets.holder, minlength=n_sets
    ).clip(1)
    centrality = (8 * mean_log_freq).clip(max=255).astype(np.int64)
    nodes = (
        centrality << _BLOCK_BITS | block["block"][0].as_py()
    ) << _PLACE_BITS | np.arange(n_sets)
    return pa.table(
        {
            "doc_id": sets.rows["doc_id"],
            "row_key": sets.rows["row_key"],
            "copies": sets.rows["copies"],
            "n_shingles": sets.sizes[sets.set_of_row],
            "node": nodes[sets.set_of_row],
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets(n_buckets), buckets[order]
            ),
            "text": sets.rows["text"].take(
                pa.array(np.arange(len(block)), mask=n_buckets == 0)
            ),
        }
    )


def _find_similar_in_tiles(
    join: _JoinConfig, meeting: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile pair's star IDs and, for each probe match, both sides' star indices and the Jaccard similarity."""
    meeting = meeting.select(["probes", "star", "text"]).sort_by(
        [("probes", "descending"), ("star", "ascending")]
    )
    features, sizes = build_shingle_sets(meeting["text"], join.shingle_words)
    n_probes = meeting["probes"].to_numpy().sum()
    is_star_start = run_start_mask(meeting["star"].to_numpy())
    stars = meeting["star"].to_numpy()[is_star_start]
    star_indices = np.cumsum(is_star_start) - 1

    overlap_matrix = count_intersections(features, sizes, star_indices, n_probes)
    probe, other = np.nonzero(
        (100 + join.percent) * overlap_matrix
        >= join.percent * np.add.outer(sizes[:n_probes], sizes)
    )
    overlap = overlap_matrix[probe, other]
    return (
        stars,
        star_indices[probe],
        star_indices[other],
        overlap / (sizes[probe] + sizes[other] - overlap),
    )


def _list_links(join: _JoinConfig, meeting: pa.Table) -> pa.Table:
    """Return the probe matches in a tile pair, with the smaller node ID as `a`. Each star must be a single node."""
    nodes, probe, other, similarity = _find_similar_in_tiles(join, meeting)
    is_ordered = probe < other
    a, b = np.sort([nodes[probe[is_ordered]], nodes[other[is_ordered]]], axis=0)
    return pa.table({"a": a, "b": b, "jaccard": similarity[is_ordered]})


def _build_spanning_edges(join: _JoinConfig, meeting: pa.Table) -> pa.Table:
    """Reduce a tile pair's matches to edges from each star `a` to its root `b`, a probe star, preserving connectivity."""
    stars, probe, other, _ = _find_similar_in_tiles(join, meeting)
    roots = _find_component_roots(probe, other, len(stars))
    is_child = roots != np.arange(len(stars))
    return pa.table({"a": stars[is_child], "b": stars[roots[is_child]]})


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component, for a small in-memory graph."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
