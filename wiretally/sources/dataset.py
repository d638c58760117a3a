"""Schemas and reader for the landed Parquet tables used by the predefined query plans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wiretally.schemas import RECORDS_SCHEMA, SERVICES_SCHEMA, TOTALS_SCHEMA

_LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

SCHEMAS = {
    # Primary sensor: raw rows from its capture files, and its folder listing.
    "flow_records": RECORDS_SCHEMA,
    "capture_files": "file_name string, arrived_at timestamp_ntz",
    # Secondary sensor: every file delivered to its folder, and the CSV data lines.
    "inbox_files": "file_id bigint, file_path string, header_text string, arrived_at timestamp_ntz",
    "inbox_lines": _LINES_SCHEMA,
    # The current lookup tables, and full CSV snapshots of both.
    "host_entries": "address string, hostname string",
    "service_map": SERVICES_SCHEMA,
    "lookup_files": "file_id bigint, kind string, header_text string, arrived_at timestamp_ntz",
    "lookup_lines": _LINES_SCHEMA,
    # Totals and ingestion ledger from previous imports.
    "stored_totals": TOTALS_SCHEMA,
    "stored_ledger": "file_token string, basename string, ingested_at timestamp_ntz",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at `<folder>/<name>.parquet`, using explicit schemas."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
