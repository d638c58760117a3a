"""Use fault injection to verify that imports recover from a worst-case crash on real storage."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wiretally.functions.columns import sum_columns_or_zero
from wiretally.jobs.imports import import_records
from wiretally.jobs.tables import LEDGER, TOTALS
from wiretally.operators.frames import union_all
from wiretally.schemas import VOLUMES
from wiretally.storage.store import Snapshot, Store, Table, Transaction


class _SimulatedCrash(Exception):
    pass


class _FailingTransaction(Transaction):
    def replace(self, table: Table, rows: DataFrame) -> None:
        if table is LEDGER:
            raise _SimulatedCrash
        super().replace(table, rows)


class _FailingStore(Store):
    def begin(self) -> Transaction:
        return _FailingTransaction(self, self.snapshot().version)


def compute_store_metrics(snapshot: Snapshot) -> DataFrame:
    """Return one row with the ledger file count, the flow key count and the three volume sums."""
    totals = snapshot.read(TOTALS).select("src", *VOLUMES)
    rows = totals.unionByName(
        snapshot.read(LEDGER).select("file_token"), allowMissingColumns=True
    )
    return rows.agg(
        count("file_token").alias("ledger_files"),
        count("src").alias("flow_keys"),
        *sum_columns_or_zero(*VOLUMES),
    )


def run_crash_recovery_test(
    store: Store, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Import three times, crashing the first run between the totals write and the ledger write.

    Returns the metrics a new reader sees after each `stage`. The `stopped` metrics must match the
    store's initial state, and `restarted` and `repeated` must match a single successful import.
    """
    stage_metrics = []
    for stage, store_cls in (
        ("stopped", _FailingStore),
        ("restarted", Store),
        ("repeated", Store),
    ):
        with suppress(_SimulatedCrash):
            import_records(store_cls(store.spark, store.root), listing, records)
        metrics = compute_store_metrics(Store(store.spark, store.root).snapshot())
        stage_metrics.append(metrics.select(lit(stage).alias("stage"), "*"))
    return union_all(stage_metrics)
