"""Exactly-once delivery of micro-batches to a store."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wiretally.storage.scratch import scratch_scope
from wiretally.storage.store import ConcurrentWriteError, Store, Transaction

# Keyword arguments of `DataStreamWriter.trigger`, such as {"availableNow": True}.
Trigger = Mapping[str, Any] | None


def start_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Run `process_batch` on every micro-batch, resuming from the checkpoint of the job `name`.

    The checkpoint is kept inside the store so that both are backed up and restored together. A
    batch is retried if it conflicts with a concurrent write, such as a load of the host list.
    """

    def process_with_retry(batch: DataFrame, batch_id: int) -> None:
        while True:
            with suppress(ConcurrentWriteError):
                process_batch(batch, batch_id)
                return

    writer = stream.writeStream.foreachBatch(process_with_retry)
    writer = writer.option("checkpointLocation", f"{store.root}/checkpoints/{name}")
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_updates(
    stream: DataFrame,
    store: Store,
    name: str,
    update: Callable[[Transaction, DataFrame], object],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Apply `update` exactly once to every micro-batch.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID is
    committed atomically with the batch's changes, so a replay is detected and skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as transaction:
            last_committed_id = transaction.batches.get(name, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is older than the store {store.root}"
                )
            if batch_id > last_committed_id:
                update(transaction, batch)
                transaction.batches[name] = batch_id

    return start_query(stream, store, name, process_batch, trigger)
