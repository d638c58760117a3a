"""Queries for intrusion detection and for firewall policies derived from observed traffic."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.analytics import policy, similarity, threats
from wiretally.plans.inputs import Inputs


def scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe many hosts or ports without receiving responses."""
    return threats.detect_scans(Inputs(spark, data_dir)["flow_records"])


def beacon_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect beaconing: connections that recur at a fixed interval."""
    return threats.detect_beacons(Inputs(spark, data_dir).flows())


def outbound_upload_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an internal host's outbound volume far exceeded its baseline."""
    data = Inputs(spark, data_dir)
    return threats.detect_upload_spikes(data["flow_records"], data.hosts())


def admin_relay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts that make an outbound remote login within an hour of an inbound one."""
    return threats.detect_relay_chains(
        threats.extract_remote_logins(Inputs(spark, data_dir)["flow_records"])
    )


def time_ordered_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the reach and earliest timing of possible lateral movement via remote logins."""
    return threats.trace_lateral_movement(
        threats.extract_remote_logins(Inputs(spark, data_dir)["flow_records"])
    )


def firewall_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate allow rules by source subnet, destination and port range."""
    return policy.generate_allow_rules(Inputs(spark, data_dir).flows())


def firewall_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the captured traffic that allow rules generated from the stored totals would block."""
    data = Inputs(spark, data_dir)
    return policy.find_blocked_flows(
        data["stored_totals"], data.flows(), data["service_map"]
    )


def service_client_cidrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each service's client addresses into a minimal set of CIDR blocks."""
    data = Inputs(spark, data_dir)
    return policy.compute_client_cidrs(data.flows(), data["service_map"])


def similar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sources that share at least half of their destinations."""
    return similarity.find_similar_sources(Inputs(spark, data_dir).flows())
