"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once and reused by downstream filters and projections.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would, for example,
    parse a string once per reference. Generator output is not inlined, so it acts as an optimization barrier.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
