"""Spark session setup, the shared scratch folder, and checkpointing and caching helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 8

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build runs far more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application has a single user, and per-session class loaders slow down compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams checkpoint in every micro-batch; let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` and `memory` default to the spark-submit settings."""
    overrides = {
        "spark.master": master,
        "spark.driver.memory": memory,
        **(settings or {}),
    }
    options = _STARTUP_SETTINGS | {
        key: value for key, value in overrides.items() if value is not None
    }
    spark = SparkSession.builder.appName("tallyhouse").config(map=options).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the tuning defaults that the jobs rely on, without overriding existing settings."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A small shuffle can feed expensive work, such as writing a file per day, so keep all cores in use.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Exports arrive as many small files, and by default Spark packs at most 32 into a task.
        "spark.sql.files.openCostInBytes": "512k",
        # A value may hold a whole page or file, so the default batch of 4096 can exhaust a task's memory.
        "spark.sql.parquet.columnarReaderBatchSize": 512,
        # Run partition discovery with one task per core instead of one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
    if _is_local(spark):
        # Streaming keeps one state store per shuffle partition, regardless of the number of cores.
        defaults["spark.sql.shuffle.partitions"] = cores
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not _is_local(spark):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="tallyhouse-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Checkpoint `rows` as Parquet, which allows pruning on read and accurate size estimates for join planning."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
