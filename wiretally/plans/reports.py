"""Queries that build and export the enriched flow report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiretally.jobs.export import export, read_export
from wiretally.jobs.imports import import_records
from wiretally.jobs.lookups import load_latest_version, find_relabelled_flows
from wiretally.jobs.report_view import REPORT_VIEW, create_report_view
from wiretally.jobs.tables import restore
from wiretally.operators.flows import aggregate_flow_totals
from wiretally.operators.lookups import HOST_LOOKUP, SERVICE_LOOKUP
from wiretally.plans.inputs import Inputs
from wiretally.schemas import REPORT_TITLES
from wiretally.storage.filesystem import escape_glob
from wiretally.storage.store import Store
from wiretally.storage.views import open_views


def enriched_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all-time flow totals with hostnames, service and last seen from the report view."""
    data = Inputs(spark, data_dir)
    create_report_view(_store_with_lookups(data, aggregate_flow_totals(data.flows())))
    return spark.table(REPORT_VIEW)


def stored_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report view from a new session after each `stage` of loading and importing."""
    data = Inputs(spark, data_dir)
    store = restore(
        data.new_store(), totals=data["stored_totals"], ledger=data["stored_ledger"]
    )
    stages = {
        "opened": lambda target: create_report_view(target, published=True),
        "hosts": lambda target: restore(target, host_entries=data["host_entries"]),
        "services": lambda target: restore(target, services=data["service_map"]),
        "imported": lambda target: import_records(
            target, data["capture_files"], data["flow_records"]
        ),
    }
    output_path = data.new_path("readings")
    for stage, run_stage in stages.items():
        run_stage(Store(spark, store.root))
        reader_session = spark.newSession()
        open_views(Store(reader_session, store.root))
        report = (
            reader_session.table(REPORT_VIEW)
            .select(*REPORT_TITLES.values())
            .toDF(*REPORT_TITLES)
        )
        report.select(lit(stage).alias("stage"), "*").write.parquet(
            output_path, mode="append"
        )
    return spark.read.parquet(escape_glob(output_path))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report on the stored totals as sorted CSV, and read it back."""
    data = Inputs(spark, data_dir)
    output_path = data.new_path("report")
    export(_store_with_lookups(data, data["stored_totals"]), output_path)
    return read_export(spark, output_path)


def export_report_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report on all captured flows as sorted Parquet, and read it back."""
    data = Inputs(spark, data_dir)
    output_path = data.new_path("report")
    export(
        _store_with_lookups(data, aggregate_flow_totals(data.flows())),
        output_path,
        "parquet",
    )
    return read_export(spark, output_path)


def reload_lookups_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid version of each lookup and return stored flows whose names change."""
    data = Inputs(spark, data_dir)
    store = _store_with_lookups(data, data["stored_totals"])
    previous_snapshot = store.snapshot()
    for lookup in (HOST_LOOKUP, SERVICE_LOOKUP):
        load_latest_version(store, lookup, data.editions(lookup))
    return find_relabelled_flows(previous_snapshot, store.snapshot())


def _store_with_lookups(data: Inputs, totals: DataFrame) -> Store:
    lookups = {"host_entries": data["host_entries"], "services": data["service_map"]}
    return restore(data.new_store(), totals=totals, **lookups)
