"""Queries on the dependency graph of services and servers."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.analytics import dependencies, service_use
from wiretally.plans.inputs import Inputs


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the caller-to-callee dependencies between registered services."""
    data = Inputs(spark, data_dir)
    return service_use.find_service_dependencies(data.flows(), data["service_map"])


def application_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group servers that are connected by direct or transitive dependencies."""
    data = Inputs(spark, data_dir)
    return dependencies.find_server_groups(data.flows(), data["service_map"])


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the servers that are part of a dependency cycle."""
    data = Inputs(spark, data_dir)
    return dependencies.find_dependency_cycles(data.flows(), data["service_map"])


def exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service-call hops from the external network to each internal server."""
    data = Inputs(spark, data_dir)
    return dependencies.compute_external_exposure(
        data.flows(), data.hosts(), data["service_map"]
    )


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank, a measure of how much of the network depends on it."""
    data = Inputs(spark, data_dir)
    return dependencies.compute_address_pagerank(data.flows(), data["service_map"])
