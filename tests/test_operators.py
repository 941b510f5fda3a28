"""Tests comparing generic operators with brute force on skewed data, where one key has at least a third of the rows."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators import baskets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import embed, embed_all, skew_left_join, skew_join
from tallyhouse.operators.nearest import find_nearest_neighbours
from tallyhouse.operators.ordered import (
    as_of_join,
    count_smaller_values,
    add_window_columns,
)
from tallyhouse.operators.pagerank import compute_basket_pagerank
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.plans.reports.queries import product_rank
from tests.samples import make_df
from tests.support import assert_same_rows, get_physical_plan, rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_windows_when_groups_span_partitions(
    spark, like_a_cluster, dice, keys
):
    samples = [
        (dice.choice([1, 1, 1, None, dice.randrange(30)]), dice.choice([None, 5, n]))
        for n in range(600)
    ]
    df = (
        make_df(spark, samples, "key int, at int")
        .repartition(5)
        .selectExpr(*keys, "at", "nullif(at % 3, 0) AS value")
    )
    value = col("value")
    actual = add_window_columns(
        df,
        keys,
        ["at"],
        sum_before={"n": lit(1)},
        last_before={"last": value},
        next_value={"next": value},
    )
    window = f"{'PARTITION BY key' if keys else ''} ORDER BY at"
    expected = df.selectExpr(
        "*",
        f"row_number() OVER ({window}) - 1",
        f"last(value, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lead(value) OVER ({window})",
    )
    assert_same_rows(actual, expected)


def test_count_smaller_values_gives_ties_the_same_count(spark, like_a_cluster, dice):
    values = [dice.choice([3, dice.randrange(50)]) for _ in range(300)]
    actual = count_smaller_values(
        make_df(spark, [(value,) for value in values], "value int"), [], "value"
    )
    assert_same_rows(
        actual,
        [(value, sum(other < value for other in values)) for value in set(values)],
    )


def test_as_of_join_matches_latest_row_at_or_before_event_time(
    spark, like_a_cluster, dice
):
    def make_row(row_id):
        return (
            dice.choice([1, 1, None, dice.randrange(9)]),
            dice.choice([None, *range(40)]),
            row_id,
        )

    events = [make_row(n) for n in range(300)]
    history = [make_row(n) for n in range(150)]
    expected = []
    for key, time, row_id in events:
        candidates = [
            row[1:]
            for row in history
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        expected.append((key, time, row_id, *max(candidates, default=(None, None))))
    left = make_df(spark, events, "key int, at int, id int")
    right = make_df(spark, history, "key int, since int, v int")
    assert_same_rows(as_of_join(left, right, "key", "at", "since"), expected)


@pytest.fixture
def hot_rows(spark, like_a_cluster, configure):
    """Return a DataFrame where 90% of rows have key 0, and lower the AQE thresholds so Spark detects the skew."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "md5(string(id)) AS padding"
    )


def test_skew_join_splits_hot_key_against_aggregated_side(hot_rows):
    joined = skew_join(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert len(joined.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined)


def test_skew_left_join_splits_hot_key_and_keeps_unmatched_rows(spark, hot_rows):
    parents = make_df(spark, [(0,), (10,), (10,), (11,), (None,)], "key bigint")
    joined = skew_left_join(parents, hot_rows, "key")
    assert_same_rows(joined, parents.join(hot_rows, "key", "left"))
    assert "skew=true" in get_physical_plan(joined)


@pytest.fixture
def contents(dice):
    small_baskets = [{0, *dice.sample(range(40), dice.randrange(5))} for _ in range(60)]
    large_baskets = [set(dice.sample(range(40), size)) for size in (39, 30, 30, 12, 9)]
    return [*small_baskets, *large_baskets, {100}, {101, 102}]


def make_basket_items_df(spark, contents):
    return make_df(
        spark,
        [(n, item) for n, items in enumerate(contents) for item in items],
        "basket bigint, item bigint",
    )


def count_cooccurrences(contents):
    return Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )


@pytest.mark.parametrize("tile, min_shared", [(8, 3), (8, 2), (8, 1), (1000, 3)])
def test_frequent_pairs_are_exact_across_tile_sizes_and_support_thresholds(
    spark, contents, tile, min_shared
):
    item_counts = Counter(item for items in contents for item in items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in count_cooccurrences(contents).items()
        if n >= min_shared
    ]
    pairs = baskets.find_frequent_pairs(
        baskets.with_basket_size(make_basket_items_df(spark, contents)),
        min_shared,
        tile,
    )
    assert_same_rows(
        pairs.select("item", "other", "n_both", "n_item", "n_other"), expected
    )


@pytest.mark.parametrize("tile", [8, 1000])
def test_neighbour_counts_are_exact(spark, contents, tile):
    counts = Counter(item for pair in count_cooccurrences(contents) for item in pair)
    expected = [(item, counts[item]) for item in set().union(*contents)]
    assert_same_rows(
        baskets.count_neighbours(
            baskets.with_basket_size(make_basket_items_df(spark, contents)), tile
        ),
        expected,
    )


def test_huge_basket_is_not_exploded_into_pairs(spark):
    huge_basket = spark.range(300_000).selectExpr("-1L AS basket", "id AS item")
    basket_items = baskets.with_basket_size(
        huge_basket.union(make_basket_items_df(spark, [{1, 2}, {1, 2, -5}]))
    )
    assert rows(
        baskets.find_frequent_pairs(basket_items, 3).select("item", "other", "n_both")
    ) == [(1, 2, 3)]
    assert rows(baskets.count_neighbours(basket_items).filter("item < 2")) == [
        (-5, 2),
        (0, 299_999),
        (1, 300_000),
    ]


def test_frequent_itemsets_respect_max_size(spark, contents):
    itemset_counts = Counter(
        s
        for items in contents
        for size in (1, 2, 3)
        for s in combinations(sorted(items), size)
    )
    expected = [
        (list(items), n, n / len(contents))
        for items, n in itemset_counts.items()
        if n >= 4
    ]
    assert_same_rows(
        baskets.find_frequent_itemsets(
            make_basket_items_df(spark, contents), Fraction(1, 20), 2, 3
        ),
        expected,
    )


def solve_pagerank(contents):
    index = {item: n for n, item in enumerate(set().union(*contents))}
    n_nodes = len(index)
    weights = np.zeros((n_nodes, n_nodes))
    for (a, b), count in count_cooccurrences(contents).items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    out_weights = weights.sum(axis=0)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n_nodes
    )
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix, np.full(n_nodes, 0.15 / n_nodes)
    )
    return [
        (item, int((weights[n] > 0).sum()), float(scores[n]))
        for item, n in index.items()
    ]


def test_pagerank_matches_dense_solution_with_chain_and_isolated_nodes(spark, contents):
    contents = [*contents, *({n, n + 1} for n in range(200, 208))]
    expected = [(item, score) for item, _, score in solve_pagerank(contents)]
    assert_same_rows(
        compute_basket_pagerank(
            baskets.with_basket_size(make_basket_items_df(spark, contents))
        ),
        expected,
    )


@pytest.mark.parametrize("contents", [[{1}, {2}], [{1, 2}]])
def test_pagerank_is_uniform_on_two_node_graphs(spark, contents):
    assert_same_rows(
        compute_basket_pagerank(
            baskets.with_basket_size(make_basket_items_df(spark, contents))
        ),
        [(1, 0.5), (2, 0.5)],
    )


def test_product_rank_matches_dense_solution(spark, folder):
    orders = defaultdict(set)
    for line in pq.read_table(f"{folder}/raw_order_detail.parquet").to_pylist():
        orders[line["salesorderid"]].add(line["productid"])
    assert_same_rows(product_rank(spark, folder), solve_pagerank(list(orders.values())))


def test_connected_components_with_long_chain_hub_duplicate_edge_and_self_loop(
    spark, like_a_cluster
):
    chain = [(n, n + 1) for n in range(1000)]
    hub = [(-1, n) for n in range(2000, 2600)]
    edges = [*chain, *hub, (5000, 5001), (5000, 5001), (7000, 7000)]
    groups = defaultdict(set)
    for node, component in rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        groups[component].add(node)
    assert sorted(groups.values(), key=min) == [
        {-1, *range(2000, 2600)},
        set(range(1001)),
        {5000, 5001},
    ]


def test_connected_components_merge_across_edge_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    edges = make_df(spark, [(n, n + 2) for n in range(120)], "a bigint, b bigint")
    groups = defaultdict(set)
    for node, component in rows(connected_components(edges, edges_at_once=40)):
        groups[component].add(node)
    assert sorted(groups.values(), key=min) == [
        set(range(0, 122, 2)),
        set(range(1, 122, 2)),
    ]


def test_embed_all_matches_left_join_and_joins_dimension_once(spark, like_a_cluster):
    sales = make_df(
        spark,
        [*enumerate([None, None, 0, 1, 1, 2, 2, 7, 7])],
        "sale bigint, shop_id bigint",
    )
    shop_rows = [
        (None, "no id"),
        (0, "zero"),
        (1, "old name"),
        (1, "new name"),
        (2, None),
        (9, "no sales"),
    ]
    shops = make_df(spark, shop_rows, "shop_id bigint, name string")
    wide = embed_all(sales, {"shop": shops}, spread_by="sale")
    assert get_physical_plan(wide).count("Join ") == 1
    assert_same_rows(wide, embed(sales, shops, "shop"))


def test_similar_pairs_match_brute_force_jaccard(spark, like_a_cluster, dice):
    def add_typo(text):
        position = dice.randrange(len(text))
        replacement = dice.choice(["", "x", "yz", "\N{SAILBOAT}\N{CANOE}"])
        return (
            text[:position]
            + replacement
            + text[position + dice.randrange(1 + len(text) // 6) :]
        )

    originals = [
        "".join(dice.choices("abcdefgh", k=length))
        for length in (4, 6, 9, 14, 20, 30, 64, 70, 76, 90, 400)
    ]
    texts = [add_typo(text) for text in originals for _ in range(14)]
    texts += [originals[4]] * 80 + ["aaa", "aaaa", "ab", "ab"] * 2
    samples = [(n, dice.choice("ppq"), text) for n, text in enumerate(texts)]
    trigrams = [{text[i : i + 3] for i in range(len(text) - 2)} for text in texts]
    expected = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for (a, block_a, _), (b, block_b, _) in combinations(samples, 2)
        if block_a == block_b
        and trigrams[a]
        and 10 * len(trigrams[a] & trigrams[b]) >= 7 * len(trigrams[a] | trigrams[b])
    ]
    actual = find_similar_pairs(
        make_df(spark, samples, "id bigint, city string, text string"),
        ["city"],
        Fraction(7, 10),
    )
    assert_same_rows(actual, expected)


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 6)


@pytest.mark.parametrize("size", [1, 3, 400])
def test_nearest_neighbours_across_poles_antimeridian_and_dense_clusters(
    spark, like_a_cluster, dice, size
):
    coords = [
        (0.0, 0.0),
        (0.0, 180.0),
        (90.0, 10.0),
        (90.0, -170.0),
        (5.0, 179.99),
        (5.0, -179.99),
    ]
    coords += [(dice.uniform(-90, 90), dice.uniform(-180, 180)) for _ in range(100)]
    coords += [(dice.gauss(-12, 0.001), dice.gauss(-77, 0.001)) for _ in range(150)] + [
        (-12.0, -77.0)
    ] * 144
    coords = coords[:size]
    expected = []
    for point_id, coord in enumerate(coords):
        neighbours = sorted(
            (haversine_km(coord, other), other_id)
            for other_id, other in enumerate(coords)
            if other_id != point_id
        )
        expected += [
            (point_id, position, other_id, km)
            for position, (km, other_id) in enumerate(neighbours[:3], start=1)
        ]
    points = make_df(
        spark,
        [(n, *coord) for n, coord in enumerate(coords)],
        "id int, latitude double, longitude double",
    )
    actual = find_nearest_neighbours(points, 3).selectExpr(
        "id", "position", "neighbour", "round(distance_km, 6)"
    )
    assert_same_rows(actual, expected)


def test_identical_huge_baskets_are_not_exploded_into_pairs(spark):
    identical_baskets = spark.range(100_000).selectExpr(
        "id % 5 AS basket", "id DIV 5 AS item"
    )
    counts = baskets.count_neighbours(baskets.with_basket_size(identical_baskets))
    assert rows(counts.groupBy("n_neighbours").count()) == [(19_999, 20_000)]
