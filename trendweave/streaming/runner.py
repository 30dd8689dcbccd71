"""Helpers for starting streaming queries and awaiting their termination.

Every job writes through ``foreachBatch`` using idempotent merges. Combined with the file offsets in
its checkpoint, this gives exactly-once semantics across restarts.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendweave.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    # Checkpoint only the entries changed by each micro-batch instead of whole state store files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark warns that chained stateful operators could drop late rows, which cannot happen without a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

# A query copies the session config on startup, so only one query at a time may override it.
_query_start_lock = threading.Lock()


def start(
    stream_df: DataFrame,
    job_name: str,
    warehouse: Warehouse,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query that passes each micro-batch and its batch ID to ``handler``.

    The checkpoint is stored in the warehouse so that progress and output are retained or moved together.
    State is stored in RocksDB rather than on the heap because there is no watermark to evict it.

    Args:
        every: Trigger interval, such as "5 minutes". If None, the query processes all available
            input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_folder(warehouse, job_name))
        .foreachBatch(handler)
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    with _query_start_lock, ExitStack() as stack:
        for key, value in _STATE_STORE_SETTINGS.items():
            if (previous_value := conf.get(key, None)) is None:
                stack.callback(conf.unset, key)
            else:
                stack.callback(conf.set, key, previous_value)
            conf.set(key, value)
        return writer.start()


def checkpoint_folder(warehouse: Warehouse, job_name: str) -> str:
    return f"{warehouse.root}/_checkpoints/{job_name}"


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
