"""Build and format the enriched flow report."""

from pyspark.sql import DataFrame

from wiretally.operators.flows import flow_fingerprint
from wiretally.operators.hosts import HostIndex
from wiretally.operators.services import with_service
from wiretally.schemas import REPORT_TITLES

NAME_COLUMNS = ["src_hostname", "dst_hostname", "app_name"]

# Only the port sorts numerically. `last_seen` sorts as a string, which orders it by window start.
REPORT_ORDER = ["last_seen", "dport", "src", "dst", "application"]


def with_names(df: DataFrame, hosts: HostIndex, services: DataFrame) -> DataFrame:
    """Add the source and destination hostnames and the service name, each null if unmatched."""
    return with_service(
        hosts.name(df, src_hostname="src", dst_hostname="dst"), services
    )


def enrich_totals(
    totals: DataFrame, hosts: HostIndex, services: DataFrame
) -> DataFrame:
    """Build one report row per row of `totals`. Names are joined on read, so they stay current."""
    enriched_df = with_names(totals, hosts, services)
    return enriched_df.withColumn("unique_key", flow_fingerprint()).select(
        *REPORT_TITLES
    )


def format_report(report: DataFrame) -> DataFrame:
    """Sort the report and rename its columns to the published headers.

    The fingerprint is computed after the sort to keep it out of the sort's sampling and shuffle.
    """
    sorted_df = report.orderBy(*REPORT_ORDER).withColumn(
        "unique_key", flow_fingerprint()
    )
    return sorted_df.select(*REPORT_TITLES).withColumnsRenamed(REPORT_TITLES)
