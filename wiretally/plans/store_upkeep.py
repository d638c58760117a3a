"""Import, correction and retention scenarios, each run on a new store, plus a store audit."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, to_date

from wiretally.analytics.audit import audit_store
from wiretally.functions import clock
from wiretally.jobs import history, maintenance, recovery, sensors
from wiretally.jobs.imports import import_records
from wiretally.jobs.tables import TOTALS, build_ledger_entries, read_changes, restore
from wiretally.operators.captures import deduplicate_by_token, filter_captures
from wiretally.operators.flows import aggregate_flow_totals
from wiretally.plans.inputs import Inputs
from wiretally.schemas import FLOW_KEY, TOTALS_SCHEMA, conform_to_schema
from wiretally.storage.store import Store


def import_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental import at the end of each arrival week and return the final totals."""
    data = Inputs(spark, data_dir)
    store = data.new_store()
    listing = data["capture_files"]
    for week in _arrival_weeks(listing):
        import_records(
            store, listing.filter(_arrival_week() <= week), data["flow_records"]
        )
    return conform_to_schema(store.read(TOTALS), TOTALS_SCHEMA)


def merge_into_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all new capture windows and return the stored totals with each row's change type."""
    data = Inputs(spark, data_dir)
    store = _restore_existing_store(data)
    base_version = store.snapshot().version
    import_records(store, data["capture_files"], data["flow_records"])
    return read_changes(store, since_version=base_version)


def import_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state visible to readers after an interrupted import, its restart and a rerun."""
    data = Inputs(spark, data_dir)
    store = _restore_existing_store(data)
    return recovery.run_crash_recovery_test(
        store, data["capture_files"], data["flow_records"]
    )


def backfill_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily totals one arrival week at a time and return the result."""
    data = Inputs(spark, data_dir)
    store = data.new_store()
    listing = data["capture_files"]
    for week in _arrival_weeks(listing):
        new_files = listing.filter(_arrival_week() == week)
        history.update_daily_totals(store, new_files, data["flow_records"])
    return store.read(history.DAILY_TOTALS)


def retract_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract every capture whose window is not 15 minutes long and return the changed totals."""
    data = Inputs(spark, data_dir)
    flows = data.flows()
    imported_captures = deduplicate_by_token(
        filter_captures(flows.select("file_name").distinct())
    )
    store = restore(
        data.new_store(),
        totals=aggregate_flow_totals(flows),
        ledger=build_ledger_entries(imported_captures),
    )
    is_nonstandard_window = col("end_ts") - col("start_ts") != expr(
        "INTERVAL 15 MINUTES"
    )
    return maintenance.retract(store, flows, is_nonstandard_window)


def expire_stale_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored flows that have been inactive for three weeks and return the archive."""
    data = Inputs(spark, data_dir)
    store = restore(
        data.new_store(),
        totals=data["stored_totals"],
        host_entries=data["host_entries"],
        services=data["service_map"],
    )
    maintenance.archive_stale_totals(store, data.flows())
    value_cols = [
        "total_volume",
        "last_active_ts",
        "idle_days",
        "dst_hostname",
        "app_name",
    ]
    return store.read(maintenance.ARCHIVE).select(*FLOW_KEY, *value_cols)


def combine_sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow key's volume at the main and inbox sensors, and which ones observed it."""
    data = Inputs(spark, data_dir)
    inbox_flows = sensors.reconstruct_delivered_flows(
        data["inbox_files"], data["inbox_lines"]
    )
    return sensors.combine_sensors(
        data.new_path("sensors"), main=data.flows(), inbox=inbox_flows
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows violating key or other constraints in the stored totals, ledger and services."""
    data = Inputs(spark, data_dir)
    return audit_store(
        data["stored_totals"], data["stored_ledger"], data["service_map"]
    )


def _restore_existing_store(data: Inputs) -> Store:
    return restore(
        data.new_store(), totals=data["stored_totals"], ledger=data["stored_ledger"]
    )


def _arrival_week() -> Column:
    return clock.monday_of(to_date("arrived_at"))


def _arrival_weeks(listing: DataFrame) -> list[date]:
    return sorted(listing.agg(collect_set(_arrival_week())).first()[0])
