"""Column names and schemas shared across the library."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

FLOW_KEY = ["src", "dst", "application", "dport"]
VOLUMES = ["total_volume", "dst_to_src", "src_to_dst"]
FLOW_FIELDS = FLOW_KEY + VOLUMES

# Column headers in the capture files that sensors write.
CAPTURE_TITLES = {
    "src": "Source Address",
    "dst": "Destination Address",
    "application": "Application",
    "dport": "Destination Port",
    "total_volume": "Total Volume",
    "dst_to_src": "Dest to Src Volume",
    "src_to_dst": "Src to Dest Volume",
}

# Column headers of the published report, in output order.
REPORT_TITLES = {
    **CAPTURE_TITLES,
    "src_hostname": "MatchedSourceHostname",
    "dst_hostname": "MatchedDestHostname",
    "app_name": "DestinationAppNameFromAddressandPort",
    "last_seen": "LastSeen",
    "unique_key": "uniquekey",
}

FLOW_KEY_SCHEMA = "src string, dst string, application string, dport int"
VOLUMES_SCHEMA = "total_volume bigint, dst_to_src bigint, src_to_dst bigint"

RECORDS_SCHEMA = ", ".join(f"{name} string" for name in ["file_name", *FLOW_FIELDS])
TOTALS_SCHEMA = (
    f"{FLOW_KEY_SCHEMA}, {VOLUMES_SCHEMA}, last_seen string, last_seen_ts timestamp_ntz"
)
SERVICES_SCHEMA = "dest_address string, dest_port int, app_name string"


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with null."""
    existing_cols = set(df.columns)
    columns = [
        (col(field.name) if field.name in existing_cols else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return df.select(columns)
