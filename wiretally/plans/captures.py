"""Queries for capture file discovery, record validation and data quality."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.analytics import capture_health
from wiretally.jobs import landing
from wiretally.operators.flows import roll_up_files
from wiretally.plans.inputs import Inputs


def capture_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed file as a capture, with its time window, or as unrecognized."""
    return capture_health.classify_file_names(Inputs(spark, data_dir)["capture_files"])


def pending_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures not yet recorded in the import ledger, in import order."""
    data = Inputs(spark, data_dir)
    listing = data["capture_files"]
    ledger = data["stored_ledger"]
    return capture_health.get_pending_imports(listing, ledger, data["flow_records"])


def clean_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed table of valid flows."""
    data = Inputs(spark, data_dir)
    report = landing.write_clean_flows(data["flow_records"], data.new_path("flows"))
    return report.flows.drop("flow_day")


def rejected_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected flow records."""
    data = Inputs(spark, data_dir)
    return landing.quarantine(data["flow_records"], data.new_path("quarantine"))


def per_file_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by file and flow key."""
    return roll_up_files(Inputs(spark, data_dir).flows())


def capture_quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, duplicate, valid and suspicious rows in each file."""
    data = Inputs(spark, data_dir)
    return capture_health.compute_quality_stats(
        data["capture_files"], data["flow_records"]
    )


def capture_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each header variant from the inbox sensor and the data quality of its rows."""
    data = Inputs(spark, data_dir)
    return capture_health.summarize_header_variants(
        data["inbox_files"], data["inbox_lines"]
    )


def capture_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time intervals with no usable capture data."""
    data = Inputs(spark, data_dir)
    return capture_health.find_coverage_gaps(data["capture_files"], data.flows())


def overlapping_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with overlapping windows and the traffic they may double-count."""
    return capture_health.find_overlapping_captures(
        Inputs(spark, data_dir)["flow_records"]
    )


def identical_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose rows duplicate those of another file."""
    return capture_health.find_duplicate_files(Inputs(spark, data_dir)["flow_records"])


def late_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, by day, the files and traffic that arrived more than an hour late."""
    data = Inputs(spark, data_dir)
    return capture_health.summarize_late_arrivals(data["capture_files"], data.flows())
