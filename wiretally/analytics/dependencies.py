"""Call graph analysis for known services: server groups, cycles, exposure and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wiretally.functions import ipv4
from wiretally.functions.columns import named_struct
from wiretally.operators import graph
from wiretally.operators.flows import with_numbered_ends
from wiretally.operators.hosts import HostIndex
from wiretally.operators.services import with_service
from wiretally.storage.scratch import materialize

# DNS, Kerberos, NTP and LDAP: every server uses them, so they would merge all groups into one.
INFRASTRUCTURE_PORTS = (53, 88, 123, 389)


def find_server_groups(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Find connected components of servers, which must be migrated or firewalled together."""
    servers = materialize(services.select(col("dest_address").alias("src")).distinct())
    calls = _get_service_calls(
        flows.filter(~col("dport").isin(*INFRASTRUCTURE_PORTS)), services
    )
    edges = _build_edges(calls.join(servers, "src", "left_semi"))
    return _summarize_components(graph.connected_components(edges))


def find_dependency_cycles(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Find servers with circular dependencies, which have no valid startup order."""
    return _summarize_components(
        graph.strongly_connected_components(
            _build_edges(_get_service_calls(flows, services))
        )
    )


def compute_external_exposure(
    flows: DataFrame, hosts: HostIndex, services: DataFrame
) -> DataFrame:
    """Return the minimum hop count and entry point for each externally reachable server."""
    calls = _get_service_calls(flows.filter(ipv4.is_private(col("dst"))), services)
    edges = materialize(
        _build_edges(calls.withColumn("internal", ipv4.is_private(col("src"))))
    )
    entry_points = edges.filter("not internal").select(
        col("dst").alias("node"), named_struct(hops=lit(1), entry="dst").alias("label")
    )
    next_hop_label = named_struct(hops=col("label.hops") + 1, entry="label.entry")
    reachable = graph.best_paths(entry_points, edges.filter("internal"), next_hop_label)
    return hosts.name_number(reachable, "hostname", col("node")).select(
        ipv4.to_dotted_quad(col("node")).alias("address"),
        "hostname",
        "label.hops",
        ipv4.to_dotted_quad(col("label.entry")).alias("entry_address"),
    )


def compute_address_pagerank(
    flows: DataFrame, services: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each address's PageRank as a measure of how much the network depends on it."""
    ranks = graph.pagerank(
        _build_edges(_get_service_calls(flows, services)), iterations
    )
    address = ipv4.to_dotted_quad(col("node")).alias("address")
    return ranks.select(address, "in_degree", "out_degree", "score")


def _get_service_calls(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Return the source and destination of calls to known services, excluding self-loops.

    Spark pushes the semi-join below the aggregation only if it can use a broadcast join.
    """
    connections = (
        flows.filter(col("src") != col("dst")).select("src", "dst", "dport").distinct()
    )
    return with_service(connections, services, "left_semi").select("src", "dst")


def _build_edges(calls: DataFrame) -> DataFrame:
    return with_numbered_ends(calls).distinct()


def _summarize_components(components: DataFrame) -> DataFrame:
    """Label each address with its component's lowest address and size, dropping singletons."""
    components = materialize(components)
    groups = components.groupBy("component").agg(
        ipv4.to_dotted_quad(F.min("node")).alias("group_address"),
        count("*").alias("group_size"),
    )
    return components.join(
        materialize(groups.filter("group_size > 1")), "component"
    ).select(
        ipv4.to_dotted_quad(col("node")).alias("address"), "group_address", "group_size"
    )
