"""Streaming jobs that update a store's all-time totals from capture files or raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wiretally.jobs.imports import DELIVERIES, import_deliveries, import_flows
from wiretally.jobs.tables import upsert_totals
from wiretally.operators.flows import aggregate_flow_totals, valid_flows
from wiretally.sources.listing import list_folder
from wiretally.sources.streams import list_empty_captures, tick_stream, watch_folder
from wiretally.storage.store import Store, Transaction
from wiretally.streaming.sink import Trigger, start_query, start_updates

_DEFAULT_SYNC_TRIGGER = {"processingTime": "1 minute"}

# All micro-batches share one run number, so batch boundaries can't affect last-seen tie-breaking.
_STREAM_RUN = 0


def start_folder_sync(
    store: Store, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Run `import_flows` on `folder` immediately and then on every trigger (default: each minute).

    Use this for a sensor that repairs files in place. Spark's file source never reprocesses such a
    file, whereas every import retries it, and a no-op import is cheap.
    """
    # Fail fast on a missing folder rather than later in the streaming thread.
    list_folder(store.spark, folder)

    def process_batch(*_: object) -> None:
        import_flows(store, folder)

    return start_query(
        tick_stream(store.spark),
        store,
        "folder_sync",
        process_batch,
        trigger or _DEFAULT_SYNC_TRIGGER,
    )


def start_folder_import(
    store: Store, pattern: str, max_files: int | None = None, trigger: Trigger = None
) -> StreamingQuery:
    """Import immutable deliveries as they arrive in the folders matching `pattern`.

    The first valid file to arrive for each window is imported; a repaired file arrives as a new
    delivery in another folder. The outcome of each delivery is recorded in `DELIVERIES`, which
    also makes replaying a micro-batch idempotent.
    """

    def process_batch(listing: DataFrame, _: int) -> None:
        empty_files = list_empty_captures(pattern, known=store.read(DELIVERIES))
        import_deliveries(
            store, empty_files.unionByName(listing), arrival=["arrived_at", "path"]
        )

    file_stream = watch_folder(store.spark, pattern, max_files)
    return start_query(file_stream, store, "folder_import", process_batch, trigger)


def start_flow_totals(
    records: DataFrame, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Add every valid flow in the `records` stream to the totals, however late it arrives."""

    def update(transaction: Transaction, batch: DataFrame) -> None:
        upsert_totals(
            transaction, aggregate_flow_totals(valid_flows(batch)), _STREAM_RUN
        )

    return start_updates(records, store, "flow_totals", update, trigger)
