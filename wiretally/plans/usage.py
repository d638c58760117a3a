"""Queries that aggregate traffic by address, service, application, subnet and time."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.analytics import addresses, service_use, subnets, traffic
from wiretally.plans.inputs import Inputs


def totals_by_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals by flow fingerprint, with the applications that share each one."""
    return traffic.aggregate_by_fingerprint(Inputs(spark, data_dir).flows())


def address_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed address with its hostname, traffic, peers and active period."""
    data = Inputs(spark, data_dir)
    return addresses.build_address_inventory(data.flows(), data.hosts())


def conversation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic in both directions between each address pair into one conversation."""
    return addresses.aggregate_conversations(Inputs(spark, data_dir).flows())


def host_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by source and destination hostname."""
    data = Inputs(spark, data_dir)
    return addresses.build_traffic_matrix(data.flows(), data.hosts())


def top_talkers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by volume for each day."""
    data = Inputs(spark, data_dir)
    return traffic.find_top_talkers(data.flows(), data.hosts())


def service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clients, traffic and last use of every registered endpoint."""
    data = Inputs(spark, data_dir)
    return service_use.summarize_service_usage(data.flows(), data["service_map"])


def weekly_service_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each service's volume and clients."""
    data = Inputs(spark, data_dir)
    return service_use.compute_weekly_change(data.flows(), data["service_map"])


def direction_application_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic cube over day, direction and application, including all subtotals."""
    return traffic.build_direction_cube(Inputs(spark, data_dir).flows())


def application_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's hourly volume, moving average and running total."""
    return traffic.compute_hourly_trend(Inputs(spark, data_dir).flows())


def application_port_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's primary port and its traffic on other ports."""
    return traffic.profile_application_ports(Inputs(spark, data_dir).flows())


def flow_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each flow key into spans of continuous activity."""
    return traffic.sessionize_flows(Inputs(spark, data_dir).flows())


def subnet_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by source /24, /16 and /8, with a grand total."""
    return subnets.rollup_by_source_prefix(Inputs(spark, data_dir).flows())


def subnet_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th-percentile and peak 15-minute load for each internal /24."""
    return subnets.compute_p95_load(Inputs(spark, data_dir).flows())


def hierarchical_heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination prefixes that receive 1% of all flows, excluding heavy sub-prefixes."""
    return subnets.find_heavy_hitter_prefixes(Inputs(spark, data_dir).flows())
