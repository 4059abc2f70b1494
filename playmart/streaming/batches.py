"""Commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.session import default_settings
from playmart.sources.scratch import scratch_scope
from playmart.sources.store import Changes, Store, Table

# RocksDB keeps streaming aggregation state on disk instead of on the executor heap. Row count
# tracking is disabled to avoid an extra lookup per key.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ChangesBuilder = Callable[[DataFrame], Changes]
"""A function that maps a micro-batch to the rows to append to each table."""


def commit_batch(
    store: Store,
    name: str,
    build_changes: ChangesBuilder,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Atomically commit a batch's changes and its ID, unless that ID is already committed.

    Spark replays the last batch if the query stopped between this commit and its own checkpoint.
    """
    last_batch_id = store.mark(name)
    if last_batch_id is not None and batch_id < last_batch_id:
        raise RuntimeError(
            f"The checkpoint of {name} is older than the tables in {store.root}"
        )
    if batch_id == last_batch_id:
        # Stateful operators only commit their state once the batch is fully consumed.
        batch.write.format("noop").mode("overwrite").save()
        return
    with scratch_scope(store.spark):
        store.commit(append=build_changes(batch), marks={name: batch_id})


def start_batches(
    stream: DataFrame,
    store: Store,
    target: Table,
    build_changes: ChangesBuilder,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the query that writes ``target``. A table reset starts a new checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the query processes
    all available data and then stops. The checkpoint is stored under the store's root.
    """
    name = f"{target.name}-{store.created_in(target)}"
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(
            lambda df, batch_id: commit_batch(store, name, build_changes, df, batch_id)
        )
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, STATE_SETTINGS):
        return writer.start()
