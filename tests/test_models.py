"""Tests for model quality on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.plans.models import demand, queries, weather
from tallyhouse.plans.models.buyers import predict_category_buyers
from tallyhouse.plans.models.classifier import area_under_roc
from tallyhouse.plans.models.recommender import (
    Recommender,
    compute_hit_rate,
    split_purchases,
)
from tallyhouse.plans.models.segments import assign_segments
from tallyhouse.sources.inputs import Inputs
from tests.samples import make_df, sources
from tests.support import assert_same_rows, run_reference_query, run_duckdb_sql, rows


@pytest.fixture
def large(data_dir):
    """Return the path to a dataset large enough to evaluate model quality."""
    return str(data_dir / "sf0.1")


def assign_clusters(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def cost(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segment_cost_is_close_to_best_kmeans_restart(spark, data_dir, scale):
    segments = queries.customer_segments(spark, str(data_dir / scale)).toArrow()
    assert_same_rows(
        segments.select(range(4)),
        run_reference_query(str(data_dir / scale), "customer_rfm").select(range(4)),
    )
    points = np.log1p(
        segments.select(range(1, 4)).to_pandas().astype(float).clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments["segment"].to_numpy()

    costs = []
    for seed in range(15):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(60):
            centroids = compute_centroids(points, assign_clusters(points, centroids))
        costs.append(cost(points, assign_clusters(points, centroids)))
    assert set(labels) == set(range(5))
    assert cost(points, labels) <= 1.05 * min(costs)
    assert (
        assign_clusters(points, compute_centroids(points, labels)) == labels
    ).mean() >= 0.97


def test_customers_with_identical_features_share_one_segment(spark):
    schema = "customerid bigint, recency_days bigint, frequency bigint, monetary decimal(38,9)"
    profiles = make_df(spark, [(n, 3, 1, Decimal(-n)) for n in range(9)], schema)
    assert assign_segments(profiles).select("segment").distinct().count() == 1


def test_buyer_model_meets_auc_threshold_on_test_set(spark, large):
    scored = queries.category_buyer_model(spark, large).toArrow()
    labels_sql = """
        SELECT personid, bool_or(coalesce(category.name = 'Boats', false)) AS label, personid % 5 = 0 AS is_test
        FROM (FROM raw_order_header QUALIFY revisionnumber = max(revisionnumber) OVER (PARTITION BY salesorderid))
        JOIN raw_customer USING (customerid) JOIN raw_person ON personid = raw_person.businessentityid
        LEFT JOIN raw_order_detail USING (salesorderid) LEFT JOIN raw_product product USING (productid)
        LEFT JOIN raw_lookup sub
          ON sub.source_table = 'ProductSubcategory' AND sub.productsubcategoryid = product.productsubcategoryid
        LEFT JOIN raw_lookup category
          ON category.source_table = 'ProductCategory' AND category.productcategoryid = sub.productcategoryid
        WHERE onlineorderflag GROUP BY personid"""
    assert_same_rows(scored.select(range(3)), run_duckdb_sql(large, labels_sql))
    test_set = scored.to_pandas().query("is_test")
    buyer_scores, non_buyer_scores = (
        test_set.probability[test_set.label == label].to_numpy()
        for label in (True, False)
    )
    assert (buyer_scores[:, None] > non_buyer_scores).mean() >= 0.7


def test_held_out_labels_do_not_leak_into_buyer_model(spark):
    def predict_probabilities(buyer_ids):
        ids = range(1, 21)
        survey = "<IndividualSurvey><Gender>{}</Gender></IndividualSurvey>"
        source = sources(
            spark,
            Person=[
                {
                    "businessentityid": n,
                    "demographics": survey.format(n % 2) if n < 19 else None,
                }
                for n in ids
            ],
            Customer=[{"customerid": n, "personid": n} for n in ids],
            SalesOrderHeader=[{"salesorderid": n, "customerid": n} for n in ids],
            SalesOrderDetail=[{"salesorderid": n} for n in buyer_ids],
            Product=[{"productsubcategoryid": 1}],
            ProductSubcategory=[{}],
            ProductCategory=[{"name": "Boats"}],
        )
        return rows(
            predict_category_buyers(source).select("businessentityid", "probability")
        )

    predictions = predict_probabilities([1, 3, 7, 9])
    assert_same_rows(predictions, predict_probabilities([1, 3, 7, 9, 10, 20]))
    assert (
        predictions[4][1]
        == predictions[0][1]
        > predictions[18][1]
        > predictions[1][1]
        > 0
    )
    assert len({probability for _, probability in predict_probabilities([5])}) == 1


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large
):
    purchases_sql = """
        SELECT DISTINCT orderdate < '2022-04-01' AS past, customerid, productid
        FROM (FROM raw_order_header QUALIFY revisionnumber = max(revisionnumber) OVER (PARTITION BY salesorderid))
        JOIN raw_order_detail USING (salesorderid)"""
    history = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for is_past, customer, product in rows(run_duckdb_sql(large, purchases_sql)):
        (history if is_past else held_out)[customer].add(product)
    for customer, *recommendation in rows(
        queries.product_recommendations(spark, large)
    ):
        recommendations[customer].append(recommendation)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() == history.keys()
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        positions, products, scores = zip(*recommendations[customer])
        assert positions == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & buyer_counts.keys() - purchased) == 10
        hits += bool(held_out[customer] & set(products))
        baseline_hits += bool(
            held_out[customer]
            & set(
                [product for product in popular_products if product not in purchased][
                    :10
                ]
            )
        )
    assert hits > 1.3 * baseline_hits


def test_recommends_all_unpurchased_products_in_small_catalog(spark):
    lines = [(1, 1, 7), (1, 1, 8), (1, 1, 9), (2, 2, 9), (3, 3, 8)]
    history = make_df(
        spark, lines, "salesorderid long, customerid long, productid long"
    )
    recommender = Recommender(history)
    for recommendations in (recommender.recommend(), recommender.popular()):
        assert rows(recommendations.drop("score")) == [
            (2, 1, 8),
            (2, 2, 7),
            (3, 1, 9),
            (3, 2, 7),
        ]


def test_forecast_beats_flat_baseline(spark, large):
    results = queries.order_forecast(spark, large).toPandas()
    june_actuals = [
        row
        for row in rows(run_reference_query(large, "stream_daily_revenue"))
        if row[0] >= date(2022, 6, 1) and row[1]
    ]
    assert len(
        results
    ) == 30 * results.territoryid.nunique() and results.actual.sum() == sum(
        row[2] for row in june_actuals
    )
    assert ((results.forecast - results.actual) ** 2).sum() < 0.9 * (
        (results.baseline - results.actual) ** 2
    ).sum()


def test_future_orders_do_not_leak_into_forecast(spark):
    start = date(2022, 6, 1)
    train_rows = [(1, start - timedelta(n), 2) for n in range(1, 29)]
    non_train_rows = [(1, start, 900), (2, start, 5), (None, date(2022, 5, 1), 5)]
    daily_orders = make_df(
        spark,
        train_rows + non_train_rows,
        "territoryid long, sale_date date, n_orders long",
    )
    expected = [(1, start, 900, 2.0, 2.0), (1, date(2022, 6, 2), 0, 2.0, 2.0)]
    assert_same_rows(demand.forecast_orders(daily_orders, start, 2), expected)


def test_rain_model_beats_constant_baseline(spark, large):
    rain = (
        run_reference_query(large, "daily_upsert")
        .select(["station_id", "date", "precipitation"])
        .drop_null()
    )
    rained = {(station, day): amount >= 1 for station, day, amount in rows(rain)}
    rained_prev_day = {
        (station, day + timedelta(1)): label for (station, day), label in rained.items()
    }
    examples = [
        (*key, rained_prev_day[key], label)
        for key, label in rained.items()
        if key in rained_prev_day
    ]
    base_rate = np.mean([example[3] for example in examples if example[1].year < 2022])

    predictions = queries.rain_next_day(spark, large).toArrow()
    assert_same_rows(
        predictions.select(range(4)),
        [example for example in examples if example[1].year >= 2022],
    )
    labels = predictions["label"].to_numpy().astype(float)
    probabilities = predictions["probability"].to_numpy()
    assert ((probabilities - labels) ** 2).mean() <= 0.85 * (
        (base_rate - labels) ** 2
    ).mean()


def test_same_day_rain_does_not_leak_into_prediction(spark):
    def predict_last_day(last_amount):
        amounts = [n // 3 % 2 * 5 for n in range(40)] + [last_amount]
        records = [
            ("007", date(2021, 11, 25) + timedelta(n), Decimal(amount))
            for n, amount in enumerate(amounts)
        ]
        daily = make_df(
            spark, records, "station_id string, date date, precipitation decimal(38,9)"
        )
        return rows(
            weather.predict_rain_probability(daily, date(2022, 1, 1)).select(
                "date", "probability"
            )
        )[-1][1]

    assert predict_last_day(0) == pytest.approx(predict_last_day(30))


def test_top_recommendations_are_independent_of_requested_count(spark, folder):
    history, _ = split_purchases(Inputs(spark, folder).source, date(2022, 4, 1))
    assert_same_rows(
        Recommender(history, 30).recommend().where("position <= 10"),
        Recommender(history).recommend(),
    )


def test_evaluation_metrics(spark):
    schema = "customerid long, productid long"
    recommendations = make_df(spark, [(1, 7), (1, 8), (2, 7), (3, 7)], schema)
    held_out = [(1, 7), (1, 8), (2, 8), (4, 7)]
    assert compute_hit_rate(recommendations, make_df(spark, held_out, schema)) == 0.5
    outcomes = [
        (True, 0.75, True),
        (True, 0.5, True),
        (False, 0.5, True),
        (False, 0.25, True),
        (True, 0.0, False),
    ]
    scored = make_df(
        spark, outcomes, "label boolean, probability double, is_test boolean"
    )
    assert area_under_roc(scored.where("is_test")) == 0.875
    assert weather.compute_brier_scores(scored) == (0.15625, 0.5)
