"""Data quality checks for the sales sources."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions import amounts, xml_text
from tallyhouse.functions.months import month_label
from tallyhouse.operators.joins import skew_join, union_all
from tallyhouse.plans.warehouse import dimensions, facts
from tallyhouse.plans.warehouse.orders import current_orders, deduplicate_lines
from tallyhouse.plans.warehouse.surveys import SURVEYS, with_answers
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import SourceReader


def _aggregate_line_totals(source: SourceReader) -> DataFrame:
    lines = deduplicate_lines(source, "salesorderid", "linetotal")
    return lines.groupBy("salesorderid").agg(
        count("*").alias("n_lines"), F.sum("linetotal").alias("lines_total")
    )


def find_unreconciled_orders(
    source: SourceReader, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders with no header, no lines, or a subtotal not within `tolerance` of the sum of their lines."""
    difference = amounts.subtract_exact(col("subtotal"), col("lines_total"))
    issue = (
        when(isnull("subtotal"), "no_header")
        .when(isnull("n_lines"), "no_lines")
        .when(F.abs(difference) > tolerance, "amount")
    )
    return (
        current_orders(source, "subtotal")
        .join(_aggregate_line_totals(source), "salesorderid", "full")
        .select(
            "salesorderid",
            issue.alias("issue"),
            zeroifnull("n_lines").alias("n_lines"),
            "subtotal",
            "lines_total",
            difference.alias("difference"),
        )
        .filter("issue IS NOT NULL")
    )


def measure_revenue_overcount(source: SourceReader) -> DataFrame:
    """Compare deduplicated monthly revenue with the totals of the fact table and the wide table."""
    true_totals = (
        current_orders(source, "orderdate")
        .join(_aggregate_line_totals(source), "salesorderid", "left")
        .groupBy(month_label("orderdate").alias("month"))
        .agg(count("*").alias("n_orders"), F.sum("lines_total").alias("true_amount"))
    )
    warehouse_totals = (
        _with_wide_row_count(facts.build_sales_fact(source), source)
        .groupBy(month_label("fechaventa").alias("month"))
        .agg(
            count("*").alias("fact_rows"),
            amounts.zero_if_null(F.sum("montototal")).alias("fact_amount"),
            F.sum("wide_rows").alias("wide_rows"),
            amounts.zero_if_null(
                F.sum(amounts.multiply_exact(col("montototal"), col("wide_rows")))
            ).alias("wide_amount"),
        )
    )
    # A month may contain only superseded revisions of orders that have since moved to another month.
    return true_totals.join(warehouse_totals, "month", "right").withColumns(
        {
            "n_orders": zeroifnull("n_orders"),
            "true_amount": amounts.zero_if_null("true_amount"),
        }
    )


def _with_wide_row_count(fact: DataFrame, source: SourceReader) -> DataFrame:
    """Add each fact row's join fan-out as `wide_rows`, without building the wide table.

    A fact row produces one wide row per combination of matching dimension rows, so per-key counts are
    sufficient. This avoids processing the XML and the nested order lines.
    """
    persons = materialize(dimensions.persons(source).select("personaid"))
    dimension_dfs = (
        dimensions.build_customer_dimension(source, persons),
        dimensions.stores(source),
        dimensions.build_territory_dimension(source),
        dimensions.build_salesperson_dimension(source, persons),
    )
    fan_out = lit(1)
    for dimension in dimension_dfs:
        join_key = dimension.columns[0]
        fact = skew_join(
            fact,
            dimension.groupBy(join_key).agg(count("*").alias(f"n_{join_key}")),
            join_key,
            "left",
        )
        fan_out *= coalesce(f"n_{join_key}", lit(1))
    return fact.withColumn("wide_rows", fan_out)


def find_survey_errors(source: SourceReader) -> DataFrame:
    """Return surveys with malformed XML or an unexpected root element, and answers invalid for their data type."""
    # With `inline` instead of `inline_outer`, Spark would parse each document again to filter out error-free ones.
    errors = union_all(
        with_answers(source, survey).select(
            lit(survey.label).alias("source"),
            "businessentityid",
            inline_outer("problems"),
        )
        for survey in SURVEYS
    )
    return errors.filter("reason IS NOT NULL")


def profile_xml_paths(documents: DataFrame) -> DataFrame:
    """Profile the leaf values of the well-formed XML in `document`, grouped by `source` and path."""
    value = col("value")
    return (
        documents.select("source", inline(xml_text.extract_leaves("document")))
        .groupBy("source", "path")
        .agg(
            count_if("is_first").alias("n_documents"),
            count("*").alias("n_leaves"),
            count_if(value == "").alias("n_empty"),
            count_distinct(when(value != "", value)).alias("n_distinct"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )
