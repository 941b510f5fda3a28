"""Data quality audits for keys. They use partial aggregation, so a hot key shuffles one row per task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import union_all
from tallyhouse.sources.literal import create_literal_table


def count_keys(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the row count `n_rows`, the distinct non-null key count `n_keys` and any extra aggregates."""
    return df.agg(
        count("*").alias("n_rows"), count_distinct(key).alias("n_keys"), *extra_aggs
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, row count and null count of each column in the given tables."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            count("*").alias("n"), array(*map(count, df.columns)).alias("filled")
        )
        names, types = (
            split(lit("\n".join(values)), "\n")[col("pos")]
            for values in zip(*df.dtypes)
        )
        profile_cols = (
            lit(name),
            col("pos") + 1,
            names,
            types,
            "n",
            col("n") - col("col"),
        )
        profile = counts.select("n", posexplode("filled")).select(*profile_cols)
        return profile.toDF(
            "table_name", "position", "column_name", "data_type", "n_rows", "n_null"
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def profile_keys(keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count null keys, duplicate keys and keys with conflicting rows for each named (table, key) pair.

    Rows are compared by a 64-bit fingerprint to avoid shuffling wide rows.
    """
    fingerprints = union_all(
        df.select(
            lit(name).alias("audit"),
            col(key_col).cast("string").alias("key"),
            _row_fingerprint(df),
        )
        for name, (df, key_col) in keys.items()
    )
    per_key = fingerprints.groupBy("audit", "key").agg(
        count("*").alias("n"),
        (F.min("fingerprint") != F.max("fingerprint")).alias("rows_differ"),
    )
    n, has_key = col("n"), col("key").isNotNull()
    counts = per_key.groupBy("audit").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(~has_key, n)).alias("n_null"),
        count("key").alias("n_keys"),
        count_if(has_key & (n > 1)).alias("n_repeated_keys"),
        count_if(has_key & col("rows_differ")).alias("n_conflicting_keys"),
        F.max(when(has_key, n)).alias("max_rows"),
    )
    return _fill_missing_audits(counts, keys)


def count_orphans(foreign_keys: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count null and orphaned foreign keys for each named (child values, parent keys) pair.

    Each DataFrame must have one column. They are unioned and grouped, so all audits share one shuffle.
    """
    unioned = union_all(
        side.select("*", lit(name), lit(is_parent)).toDF("value", "audit", "is_parent")
        for name, sides in foreign_keys.items()
        for side, is_parent in zip(sides, (False, True))
    )
    per_value = unioned.groupBy("audit", "value").agg(
        count_if(~col("is_parent")).alias("n"), bool_or("is_parent").alias("is_known")
    )
    n, is_null = col("n"), col("value").isNull()
    is_orphan = ~is_null & ~col("is_known")
    counts = per_value.groupBy("audit").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(is_null, n)).alias("n_null"),
        F.sum(when(is_orphan, n)).alias("n_orphans"),
        count_if(is_orphan).alias("n_orphan_keys"),
    )
    return _fill_missing_audits(counts, foreign_keys)


def count_row_changes(
    old_df: DataFrame, new_df: DataFrame, group_col: str
) -> DataFrame:
    """Return the `n_added` and `n_removed` row counts for each `group_col` value where the DataFrames differ.

    The comparison covers whole rows, is null-safe and counts duplicates. Rows are shuffled only as SHA-256 digests.
    """
    signed_digests = union_all(
        df.select(
            group_col, _row_digest(df.select(*old_df.columns)), lit(sign).alias("n")
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    n = col("n")
    deltas = (
        signed_digests.groupBy(group_col, "digest")
        .agg(F.sum(n).alias("n"))
        .filter(n != 0)
    )
    n_added, n_removed = (F.sum(greatest(delta, lit(0))) for delta in (n, -n))
    return deltas.groupBy(group_col).agg(
        n_added.alias("n_added"), n_removed.alias("n_removed")
    )


def _row_digest(df: DataFrame) -> Column:
    # JSON timestamps default to millisecond precision. JSON is also lossy for invalid UTF-8, so include the fingerprint.
    micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampNTZFormat": micros_format,
        "timestampFormat": f"{micros_format}XXX",
    }
    row_json = to_json(struct(*df.columns, _row_fingerprint(df)), json_options)
    return unhex(sha2(row_json, 256)).alias("digest")


def _row_fingerprint(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return xxhash64(*df.columns, *map(isnull, df.columns)).alias("fingerprint")


def _fill_missing_audits(counts: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fill in zero counts so that audits of empty tables still appear in the result."""
    audits = create_literal_table(
        counts.sparkSession, ({"audit": name} for name in names), "audit string"
    )
    return audits.join(counts, "audit", "left").fillna(0)
