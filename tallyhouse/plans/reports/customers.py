"""Reports on customer demographics, value and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    datediff,
    grouping_id,
    lit,
    months_between,
    to_date,
    when,
)

from tallyhouse.functions.amounts import DECIMAL
from tallyhouse.functions.months import month_label, month_start
from tallyhouse.operators.ordered import count_smaller_values
from tallyhouse.plans.warehouse.orders import current_orders, compute_customer_totals
from tallyhouse.plans.warehouse.surveys import PERSON_SURVEY, with_answers
from tallyhouse.session import checkpoint
from tallyhouse.sources.inputs import SourceReader

RFM_GRADES = 5


def build_demographics_cube(source: SourceReader) -> DataFrame:
    """Aggregate buyers, orders and revenue for every combination of income, education and gender.

    Orders are pre-aggregated per person to avoid a distinct count.
    """
    group_cols = ["income", "education", "gender"]
    totals = F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue")
    by_person = (
        compute_customer_totals(source)
        .join(source("Customer"), "customerid")
        .groupBy("personid")
        .agg(*totals)
    )
    persons = with_answers(source, PERSON_SURVEY).selectExpr(
        "businessentityid AS personid",
        "ingresoanual AS income",
        "educacion AS education",
        "genero AS gender",
    )
    return (
        by_person.join(persons, "personid")
        .cube(*group_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("n_persons"),
            *totals,
        )
        .select("rolled_up", *group_cols, "n_persons", "n_orders", "revenue")
    )


def build_purchase_profiles(source: SourceReader) -> DataFrame:
    """Return each customer's recency, frequency and monetary value as of the latest order date in the data."""
    totals = checkpoint(compute_customer_totals(source))
    as_of_date = totals.agg(to_date(F.max("last_order"))).first()[0]
    return totals.select(
        "customerid",
        datediff(lit(as_of_date), to_date("last_order"))
        .cast("bigint")
        .alias("recency_days"),
        col("n_orders").alias("frequency"),
        col("revenue").alias("monetary"),
    )


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers who rank strictly lower.

    Distinct values are ranked across the cluster. Only the minimum value for each score (at most 15
    rows) is collected to the driver, so customers can be scored without a join.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metric_values = profiles.select(
        *(metric.cast(DECIMAL).alias(name) for name, metric in metrics.items())
    )
    ranked = count_smaller_values(
        metric_values.unpivot([], list(metrics), "name", "merit"), ["name"], "merit"
    )
    grade = (
        call_function(
            "div", RFM_GRADES * col("n_smaller"), lit(max(profiles.count(), 1))
        )
        + 1
    )
    cutoffs = (
        ranked.groupBy("name", grade.alias("grade"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score(name: str) -> Column:
        grades = (
            when(metrics[name] >= cutoff.least, cutoff.grade)
            for cutoff in cutoffs
            if cutoff.name == name
        )
        return array_max(array(lit(1), *grades))

    return profiles.withColumns({name: build_score(name) for name in metrics})


def compute_cohort_retention(source: SourceReader) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    activity = (
        current_orders(source, "customerid", "orderdate", "subtotal")
        .groupBy("customerid", month_start("orderdate").alias("month"))
        .agg(F.sum("subtotal").alias("revenue"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customerid"))
        )
        .groupBy("first_month", "month")
        .agg(count("*").alias("n_active"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    return activity.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("first_month"))
    ).select(
        month_label("first_month").alias("cohort"),
        months_between("month", "first_month").cast("int").alias("age_months"),
        "cohort_size",
        "n_active",
        (col("n_active") / col("cohort_size")).alias("retention"),
        "revenue",
    )
