"""Build training batches from raw documents: four filters, then packing, with each stage materialized in turn."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import Table, Warehouse, build_session
from tallyhouse.llm import stages
from tallyhouse.llm.corpus import dropping_shuffle_files, stored
from tallyhouse.llm.tables import read_table
from tallyhouse.sources.tables import IdempotencyToken

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("jaccard_join", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_batches),
]
ZONE = "corpus_zone"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter `documents` and return the batch plan. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def build(warehouse: Warehouse, sf_dir: str, run_id: str) -> dict[str, Table]:
    """Run the same stages as `run`, atomically overwriting a table named after each stage in `ZONE`.

    Rerunning with the same `run_id` resumes from the first incomplete stage. Use a new `run_id`
    whenever the documents, labels or benchmark items change.
    """
    spark = warehouse.spark
    token = IdempotencyToken("corpus_pipeline", run_id)
    docs = read_table(spark, sf_dir, "documents")
    tables = {}
    for name, stage in STAGES:
        table = tables[name] = warehouse.table(ZONE, name)
        if not table.has(token):
            result = stage(spark, docs, sf_dir)
            with dropping_shuffle_files(spark):
                table.replace(result, stamp=token)
        docs = table.read()
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run `build` from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder that keeps the result of each stage",
    )
    parser.add_argument(
        "--run-id", required=True, help="names the run; the same id resumes it"
    )
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit does not name it"
    )
    args = parser.parse_args(argv)
    for name, table in build(
        Warehouse(build_session(args.master), args.warehouse), args.input, args.run_id
    ).items():
        print(f"{ZONE}.{name}: {table.read().count()} rows")


if __name__ == "__main__":
    main()
