"""Queries on the host and service lookups: validation, structure, history and coverage."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.analytics import addresses, host_list, service_use
from wiretally.operators import hosts, services
from wiretally.operators.lookups import HOST_LOOKUP, SERVICE_LOOKUP
from wiretally.plans.inputs import Inputs
from wiretally.storage.parquet import write_table


def lookup_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lookup file passes validation and how many entries it would load."""
    data = Inputs(spark, data_dir)
    host_outcomes, service_outcomes = (
        lookup.outcomes(data.editions(lookup))
        for lookup in (HOST_LOOKUP, SERVICE_LOOKUP)
    )
    return host_outcomes.unionByName(service_outcomes).select(
        "file_id", "kind", "outcome", "raw_rows", "loaded_rows", "dropped_rows"
    )


def rejected_host_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host entries rejected on load, with the rejection reason."""
    return hosts.rejected_entries(Inputs(spark, data_dir)["host_entries"])


def service_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys that prevent a service file from loading."""
    return services.find_duplicate_keys(
        Inputs(spark, data_dir).editions(SERVICE_LOOKUP).rows
    )


def host_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each observed address to every range that contains it, most specific first."""
    data = Inputs(spark, data_dir)
    return host_list.match_address_ranges(data.flows(), data.ranges())


def host_range_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the host range hierarchy, showing nested, duplicate and conflicting ranges."""
    return host_list.build_range_tree(Inputs(spark, data_dir).ranges())


def flatten_host_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the host list into disjoint intervals with one hostname each."""
    return host_list.flatten_ranges(Inputs(spark, data_dir).ranges())


def unused_host_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges that do not supply the hostname of any observed address."""
    data = Inputs(spark, data_dir)
    return host_list.find_unused_ranges(data.flows(), data.ranges())


def host_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each range's hostname history across versions of the host list."""
    data = Inputs(spark, data_dir)
    versions = host_list.Editions.of(data.editions(HOST_LOOKUP))
    return write_table(
        host_list.build_hostname_history(versions), data.new_path("host_history")
    )


def point_in_time_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each source's traffic by its hostname as of the time of the flow."""
    data = Inputs(spark, data_dir)
    versions = host_list.Editions.of(data.editions(HOST_LOOKUP))
    return host_list.aggregate_traffic_by_asof_hostname(data["flow_records"], versions)


def unnamed_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the /24 subnets with active addresses that have no hostname."""
    data = Inputs(spark, data_dir)
    return addresses.find_unnamed_subnets(data.flows(), data.hosts())


def unmapped_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal endpoints that have multiple clients but no entry in the service table."""
    data = Inputs(spark, data_dir)
    return service_use.find_unmapped_endpoints(
        data.flows(), data.hosts(), data["service_map"]
    )


def naming_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's traffic matches the host and service lookups."""
    data = Inputs(spark, data_dir)
    return addresses.compute_naming_coverage(
        data.flows(), data.hosts(), data["service_map"]
    )
