"""Runner for checkpointed, restartable streaming queries that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.tables import IdempotencyToken
from tallyhouse.sources.zones import Warehouse

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, IdempotencyToken], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `write_batch`.

    The query runs at `trigger_interval` (e.g. "1 minute") or, without one, processes all available data and stops.
    The checkpoint is stored under `name` in the warehouse. When Spark replays the last batch after a restart,
    it gets the same idempotency token, so tables skip writes they have already committed.
    """
    spark = stream.sparkSession
    if spark.conf.get(_STATE_STORE_KEY, None) is None:
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_PROVIDER)
        spark.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, IdempotencyToken(name, f"{query_id}/{batch_id}"))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/streams/{name}")
