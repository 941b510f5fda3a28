"""Rollups over the employee hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    sequence,
    substring,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.session import checkpoint

# Nodes are materialized paths: an employee's node is the manager's node followed by this many bytes.
BYTES_PER_LEVEL = 2


def summarize_org_hierarchy(records: DataFrame) -> DataFrame:
    """Count each employee's direct reports, and total the headcount and vacation hours under them at any depth.

    Only the last delivered record per employee is used. Each node is exploded into all of its
    ancestor paths (proper prefixes), which avoids recursion and tolerates missing levels.
    """
    latest_records = latest_per_key(
        records, ["businessentityid"], ["file_id", "record_no"]
    )
    employees = checkpoint(
        latest_records.select(
            "businessentityid", "organizationnode", "hiredate", "vacationhours"
        )
    )
    path_length = length("organizationnode")
    prefix_length = col("prefix_length")
    descendant_totals = (
        employees.filter(path_length > 0)
        .withColumn("prefix_length", explode(sequence(lit(0), path_length - 1)))
        .groupBy(
            substring("organizationnode", 1, prefix_length).alias("organizationnode")
        )
        .agg(
            count_if(prefix_length == path_length - BYTES_PER_LEVEL).alias("n_direct"),
            count("*").alias("n_under"),
            F.sum("vacationhours").alias("vacation_hours_under"),
        )
    )
    metric_columns = descendant_totals.columns[1:]
    employees_with_totals = skew_join(
        employees, descendant_totals, "organizationnode", "left"
    ).fillna(0, metric_columns)
    return employees_with_totals.select(
        "businessentityid", "organizationnode", "hiredate", *metric_columns
    )
