"""Write each micro-batch to a stored table as a load with a stable ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.runtime import materialize

# For small state. Each shuffle partition has its own state store that every batch must commit.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
# For state that grows with the data. The default state store keeps everything on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[str, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(load_id, batch_df)`` for each micro-batch. Retries reuse the load ID.

    The query processes all available data and stops, unless given a ``trigger_interval`` such as
    ``"1 minute"``. Its checkpoint is stored in ``folder``, alongside the output tables.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def drain_batch(batch_df: DataFrame) -> None:
    """Consume an already written batch, since a stateful query cannot commit its state otherwise."""
    materialize(batch_df)
