"""Streaming ingestion of CSV files into one raw table per source and feed."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import union_all
from tallyhouse.session import checkpoint, materialize, run_concurrently
from tallyhouse.sources.csv_files import (
    cast_fields,
    get_invalid_records,
    validate_records,
    split_valid_records,
    split_records,
)
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.tables import IdempotencyToken, Table
from tallyhouse.sources.zones import Warehouse
from tallyhouse.streaming import runner

_TARGET_COLUMNS = ["feed", "source_table"]
_FILE_KEY_COLUMNS = [*_TARGET_COLUMNS, "file_path", "digest"]


class CsvLoader:
    """Appends valid records to their typed table and invalid records to the quarantine table.

    A ledger table tracks the digest of every file, so duplicates are skipped however late they arrive.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.ledger = warehouse.raw("delivered_files")
        self.quarantine = warehouse.quarantine("delivered_records")

    def table(self, feed: str, source: str) -> Table:
        """Return the raw table for a feed and source. The feed name comes from the data, so it is escaped."""
        return self.warehouse.raw(
            f"{source}_"
            + re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", feed)
        )

    def start(
        self, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start loading a stream of files. Files from unknown sources are ignored."""
        supported_files = files.filter(col("source_table").isin(*SOURCE_SCHEMAS)).drop(
            "arrived_at"
        )
        return runner.start(
            supported_files, self.warehouse, "csv_load", self._load, trigger_interval
        )

    def summary(self) -> DataFrame:
        """Count loaded and skipped files, and loaded and quarantined rows, per feed and source."""
        ledger = self.ledger.read()
        is_loaded = col("loaded").cast("int")
        metric_dfs = [
            ledger.select(*_TARGET_COLUMNS, lit("n_files"), is_loaded),
            ledger.select(*_TARGET_COLUMNS, lit("n_resent"), col("copies") - is_loaded),
            self.quarantine.read().select(*_TARGET_COLUMNS, lit("n_bad"), lit(1)),
        ]
        for feed, source in _collect_targets(ledger):
            metric_dfs.append(
                self.table(feed, source)
                .read()
                .select(*map(lit, (feed, source, "n_loaded", 1)))
            )
        return (
            union_all(df.toDF(*_TARGET_COLUMNS, "figure", "n") for df in metric_dfs)
            .groupBy(*_TARGET_COLUMNS)
            .pivot("figure", ["n_files", "n_resent", "n_loaded", "n_bad"])
            .sum("n")
            .fillna(0)
        )

    def _load(self, files: DataFrame, stamp: IdempotencyToken) -> None:
        # The ledger is committed last, so a retried batch treats the same files as new.
        if self.ledger.has(stamp):
            return
        entries = checkpoint(self._ledger_entries(files))
        new_files = files.join(entries.filter("loaded"), "file_id", "left_semi")
        validated_df = materialize(
            validate_records(split_records(new_files), SOURCE_SCHEMAS), "source_table"
        )
        parsed_df = split_valid_records(validated_df)

        def append_records(feed: str, source: str) -> None:
            records = parsed_df.filter(
                (col("feed") == feed) & (col("source_table") == source)
            )
            self.table(feed, source).append(
                cast_fields(records, SOURCE_SCHEMAS[source]), stamp=stamp
            )

        writes = [
            partial(append_records, feed, source)
            for feed, source in _collect_targets(entries.filter("loaded"))
        ]
        run_concurrently(
            files.sparkSession,
            [
                partial(
                    self.quarantine.append,
                    get_invalid_records(validated_df),
                    stamp=stamp,
                ),
                *writes,
            ],
        )
        self.ledger.append(entries, stamp=stamp)

    def _ledger_entries(self, files: DataFrame) -> DataFrame:
        """Deduplicate a batch's files and count their `copies`. `loaded` is false if an earlier batch loaded the file."""
        entries = (
            files.withColumn("digest", sha2("content", 256))
            .groupBy(*_FILE_KEY_COLUMNS)
            .agg(F.min("file_id").alias("file_id"), count("*").alias("copies"))
        )
        already_loaded = (
            self.ledger.read().filter("loaded")
            if self.ledger.exists()
            else entries.limit(0)
        )
        files_to_skip = already_loaded.select(
            *_FILE_KEY_COLUMNS, lit(False).alias("loaded")
        )
        return entries.join(files_to_skip, _FILE_KEY_COLUMNS, "left").fillna(
            {"loaded": True}
        )


def _collect_targets(files: DataFrame) -> list[tuple[str, str]]:
    """Collect the distinct (feed, source) pairs that identify the files' target tables."""
    return files.select(*_TARGET_COLUMNS).distinct().collect()
