"""Infer a draft schema for a CSV source from all its records, to avoid writing one by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    format_string,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    url_encode,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.functions.typed_text import parse
from tallyhouse.operators.evaluation import compute_once
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.keyed import top_n_per_key
from tallyhouse.session import materialize
from tallyhouse.sources.text_files import write_files

# Candidate types, narrowest first, each mapped to the Spark type used to parse it.
_CANDIDATE_TYPES = {
    "INTEGER": "bigint",
    "NUMERIC": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
}


def infer_fields(records: DataFrame, min_match_percent: int = 95) -> DataFrame:
    """Return one row per field of each source's most common header, inferred from the records matching it.

    A field gets the first type that matches at least `min_match_percent` of its non-empty values, so a
    few invalid records do not make it a string. Zero-padded numbers are treated as string codes. Records
    with an unclosed quote are ignored. Each file is aggregated map-side, so only its counts are shuffled.
    """
    well_formed_df = records.filter(~csv_text.has_unclosed_quote(col("record")))
    split_df = compute_once(
        well_formed_df, texts=csv_text.fields(col("record"))
    ).withColumn("width", size("texts"))
    names = transform("texts", lambda name: coalesce(name, lit(""))).alias("names")
    headers = materialize(
        split_df.filter("record_no = 0").select(
            "source_table", names, "file_id", "width"
        )
    )
    header_counts = headers.groupBy("source_table", "names").agg(
        count("*").alias("n"), F.min("file_id").alias("first")
    )
    top_headers = top_n_per_key(
        header_counts, ["source_table"], [desc("n"), "first"], 1
    ).select("source_table", "names")

    value = col("col")
    count_exprs = {"n_records": count("*"), "n_filled": count_if(value != "")}
    count_exprs |= {
        name: count_if(_matches_type(value, spark_type))
        for name, spark_type in _CANDIDATE_TYPES.items()
    }
    values = split_df.filter("record_no > 0").select(
        "file_id", "width", posexplode("texts")
    )
    file_counts = values.groupBy("file_id", "width", "pos").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    matched_counts = file_counts.join(
        skew_join(headers, top_headers, ["source_table", "names"]), ["file_id", "width"]
    )
    totals = matched_counts.groupBy("source_table", "pos").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )

    n_non_empty = col("n_filled")
    type_matches = (
        when(
            (n_non_empty > 0) & (100 * col(name) >= min_match_percent * n_non_empty),
            _inference_result(name, n_non_empty - col(name)),
        )
        for name in _CANDIDATE_TYPES
    )
    inferred = coalesce(*type_matches, _inference_result("STRING", lit(0)))
    fields = top_headers.select("source_table", posexplode("names")).join(
        totals, ["source_table", "pos"], "left"
    )
    return fields.fillna(0).select(
        "source_table",
        (col("pos") + 1).alias("position"),
        col("col").alias("name"),
        inferred["type"].alias("type"),
        when((n_non_empty > 0) & (n_non_empty == col("n_records")), "REQUIRED")
        .otherwise("NULLABLE")
        .alias("mode"),
        "n_records",
        (col("n_records") - n_non_empty).alias("n_empty"),
        inferred["n_unfit"].alias("n_unfit"),
    )


def write_schemas(fields: DataFrame, output_dir: str) -> int:
    """Write each source's schema to `<source>.json` for use in a manifest, and return the number of files."""
    field = struct("position", struct("name", "type", "mode").alias("field"))
    schema_json = to_json(sort_array(collect_list(field))["field"], {"pretty": "true"})
    fields_by_path = fields.groupBy(
        format_string("%s.json", url_encode("source_table")).alias("path")
    )
    return write_files(fields_by_path.agg(schema_json.alias("content")), output_dir)


def _matches_type(value: Column, spark_type: str) -> Column:
    is_zero_padded = value.rlike(r"\A-?0[0-9]++(?:\.[0-9]++)?\z")
    return parse(value, spark_type).isNotNull() & ~is_zero_padded


def _inference_result(name: str, n_mismatched: Column) -> Column:
    return struct(lit(name).alias("type"), n_mismatched.cast("bigint").alias("n_unfit"))
