"""Predict which individual customers buy from a product category, based on their survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, greatest, lit, log1p, year

from tallyhouse.plans.models.classifier import with_probability
from tallyhouse.plans.warehouse import dimensions
from tallyhouse.plans.warehouse.orders import current_orders
from tallyhouse.plans.warehouse.surveys import PERSON_SURVEY, with_answers
from tallyhouse.session import checkpoint
from tallyhouse.sources.inputs import SourceReader

_TEST_SPLIT_MODULUS = 5


def predict_category_buyers(
    read_source: SourceReader, category: str = "Boats"
) -> DataFrame:
    """Predict the `probability` that each person with online orders buys from `category`.

    IDs divisible by five form the test set (`is_test`): they are scored but excluded from training.
    """
    binned_features = {
        "totalcomprasytd": floor(log1p(greatest("totalcomprasytd", lit(0)))),
        "primerafechacompra": year("primerafechacompra"),
        "fechanacimiento": floor(year("fechanacimiento") / 10),
    }
    feature_cols = PERSON_SURVEY.columns
    is_test = col("businessentityid") % _TEST_SPLIT_MODULUS == 0
    persons = checkpoint(
        with_answers(read_source, PERSON_SURVEY)
        .withColumns(binned_features)
        .join(_build_labels(read_source, category), "businessentityid")
        .select("businessentityid", "label", is_test.alias("is_test"), *feature_cols)
    )
    return with_probability(persons, persons.filter("NOT is_test"), feature_cols).drop(
        *feature_cols
    )


def _build_labels(read_source: SourceReader, category: str) -> DataFrame:
    """Label each person with online orders by whether any of those orders includes a product in `category`."""
    subcategories = dimensions.subcategories(read_source).filter(
        col("categoria") == category
    )
    products = read_source("Product").join(
        subcategories, "productsubcategoryid", "left_semi"
    )
    matching_orders = (
        read_source("SalesOrderDetail")
        .join(products, "productid", "left_semi")
        .select("salesorderid")
        .distinct()
    )
    return (
        current_orders(read_source, "customerid", "onlineorderflag")
        .filter("onlineorderflag")
        .join(matching_orders.withColumn("hit", lit(True)), "salesorderid", "left")
        .join(read_source("Customer"), "customerid")
        .groupBy(col("personid").alias("businessentityid"))
        .agg((count("hit") > 0).alias("label"))
    )
