"""The tables at the heart of a store. Tokens name no sensor, so each sensor has its own."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wiretally.functions import windows
from wiretally.operators.captures import with_window_bounds
from wiretally.operators.flows import merge_totals, with_run_id, with_derived_keys
from wiretally.operators.hosts import (
    PREFIX_LEVELS,
    HostIndex,
    host_ranges,
    resolve_block_names,
)
from wiretally.schemas import (
    FLOW_KEY,
    SERVICES_SCHEMA,
    TOTALS_SCHEMA,
    conform_to_schema,
)
from wiretally.storage.store import Snapshot, Store, Table, Transaction

# `first_run` and `last_run` are the store versions that inserted a key and last added to it.
TOTALS = Table(
    "totals", f"{TOTALS_SCHEMA}, first_run bigint, last_run bigint", bucket_by=FLOW_KEY
)

# `merged_rows` and `total_volume` are known for windows that were imported from CSV files, the
# latter only if it fits into 64 bits.
LEDGER = Table(
    "ledger",
    "file_token string, basename string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "ingested_at timestamp_ntz, merged_rows bigint, total_volume bigint",
)

HOSTS = Table(
    "hosts",
    "address string, hostname string, start_int bigint, end_int bigint, prefix_len int",
)

# The host list prepared for matching. It is written once per load, not once per report.
HOST_BLOCKS = Table(
    "host_blocks", "level int, block bigint, name string", partition_by="level"
)

SERVICES = Table("services", SERVICES_SCHEMA)


def upsert_totals(
    transaction: Transaction, totals: DataFrame, run: int | None = None
) -> None:
    """Add `totals`, with one row per flow key, to the stored ones as the work of `run`."""
    stamped = with_run_id(totals, transaction.run if run is None else run)
    transaction.upsert(TOTALS, stamped, merge_totals)


def index_hosts(transaction: Transaction) -> None:
    """Prepare the blocks of a host list that has just been replaced."""
    transaction.replace(HOST_BLOCKS, resolve_block_names(transaction.read(HOSTS)))


def read_host_index(snapshot: Snapshot) -> HostIndex:
    """The index of the host list in force. Getting it runs no job."""
    return HostIndex(
        {level: snapshot.read(HOST_BLOCKS, [level]) for level in PREFIX_LEVELS}
    )


def read_totals(store: Store) -> DataFrame:
    """The all-time totals, with the addresses' numbers and the fingerprint."""
    return with_derived_keys(store.read(TOTALS).drop("first_run", "last_run"))


def read_changes(store: Store, since_version: int) -> DataFrame:
    """The totals, with the `change_kind` that imports after `since_version` made to each row."""
    change_kind = (
        when(col("first_run") > since_version, "inserted")
        .when(col("last_run") > since_version, "updated")
        .otherwise("kept")
    )
    return (
        store.read(TOTALS)
        .withColumn("change_kind", change_kind)
        .drop("first_run", "last_run")
    )


def build_ledger_entries(captures: DataFrame, now: datetime | None = None) -> DataFrame:
    """Ledger rows for `captures`, ingested at the UTC time `now`."""
    moment = now or datetime.now(UTC)
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    ingested_at = lit(moment.isoformat()).cast("timestamp_ntz")
    entries = with_window_bounds(captures).withColumnRenamed("file_name", "basename")
    return conform_to_schema(
        entries.withColumn("ingested_at", ingested_at), LEDGER.schema
    )


def with_token_bounds(ledger: DataFrame) -> DataFrame:
    """Add `start_ts` and `end_ts` to ledger rows that have only their `file_token`."""
    return with_window_bounds(
        ledger.withColumn("window", windows.token_to_window(col("file_token")))
    )


def restore(
    store: Store,
    *,
    totals: DataFrame | None = None,
    ledger: DataFrame | None = None,
    host_entries: DataFrame | None = None,
    services: DataFrame | None = None,
) -> Store:
    """Set a store's tables from a backup or another system, all in one commit."""
    with store.transaction() as transaction:
        if totals is not None:
            transaction.replace(TOTALS, with_run_id(totals, transaction.run))
        if ledger is not None:
            transaction.replace(LEDGER, with_token_bounds(ledger))
        if host_entries is not None:
            transaction.replace(HOSTS, host_ranges(host_entries))
            index_hosts(transaction)
        if services is not None:
            transaction.replace(SERVICES, services)
    return store
