"""Address inventory, traffic between addresses, and name resolution coverage.

Flows are always aggregated to address pairs before names are looked up or pairs are unpivoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from wiretally.analytics import measures
from wiretally.functions import ipv4
from wiretally.functions.columns import (
    named_struct,
    explode_structs,
    sum_if,
    sum_columns,
)
from wiretally.operators.hosts import HostIndex
from wiretally.operators.report import with_names
from wiretally.schemas import VOLUMES


def aggregate_conversations(flows: DataFrame) -> DataFrame:
    """Aggregate both directions of each address pair; `address_a` is the numerically lower one."""
    is_forward = ipv4.to_int(col("src")) <= ipv4.to_int(col("dst"))
    return _aggregate_bidirectional(flows, is_forward, *sum_columns("total_volume"))


def build_address_inventory(flows: DataFrame, hosts: HostIndex) -> DataFrame:
    """Return each address's hostname, inbound and outbound traffic, peers and active period."""

    def build_side_struct(side: str, peer_side: str) -> Column:
        return named_struct(
            address=f"address_{side}",
            flows_out=f"flows_{side}_to_{peer_side}",
            flows_in=f"flows_{peer_side}_to_{side}",
            sent_volume=f"volume_{side}_to_{peer_side}",
            received_volume=f"volume_{peer_side}_to_{side}",
            peers=(col("address_a") != col("address_b")).cast("int"),
        )

    metric_cols = ["flows_out", "flows_in", "sent_volume", "received_volume", "peers"]
    addresses = (
        _aggregate_bidirectional(flows, col("src") <= col("dst"), *measures.time_span())
        .select(
            "first_minute",
            "last_minute",
            explode_structs(build_side_struct("a", "b"), build_side_struct("b", "a")),
        )
        .groupBy("address")
        .agg(*sum_columns(*metric_cols), *measures.merge_time_spans())
        .transform(measures.with_span_times)
    )
    enriched = hosts.name(addresses, hostname="address")
    return enriched.select("address", "hostname", *metric_cols, "first_ts", "last_ts")


def build_traffic_matrix(flows: DataFrame, hosts: HostIndex) -> DataFrame:
    """Aggregate traffic by source and destination hostname, falling back to the address."""
    pairs = flows.groupBy("src", "dst").agg(
        measures.flow_count(), *sum_columns(*VOLUMES)
    )
    labels = [
        coalesce(f"{side}_hostname", side).alias(f"{side}_label")
        for side in ("src", "dst")
    ]
    return (
        hosts.name(pairs, src_hostname="src", dst_hostname="dst")
        .groupBy(labels)
        .agg(count("*").alias("address_pairs"), *sum_columns("flows", *VOLUMES))
    )


def find_unnamed_subnets(flows: DataFrame, hosts: HostIndex) -> DataFrame:
    """Return the /24 subnets with unresolved addresses, counting intra-subnet flows once."""
    pairs = flows.groupBy("src", "dst").agg(
        measures.flow_count(), *sum_columns("total_volume")
    )
    same_subnet = ipv4.subnet(col("src")) == ipv4.subnet(col("dst"))
    exploded_sides = explode_structs(
        named_struct(address="src", hostname="src_name", counts=lit(True)),
        named_struct(
            address="dst",
            hostname="dst_name",
            counts=isnotnull("src_name") | ~same_subnet,
        ),
    )
    return (
        hosts.name(pairs, src_name="src", dst_name="dst")
        .select("flows", "total_volume", exploded_sides)
        .filter(isnull("hostname"))
        .groupBy("address")
        .agg(
            *(
                sum_if(col("counts"), name).alias(name)
                for name in ("flows", "total_volume")
            )
        )
        .groupBy(ipv4.subnet(col("address")).alias("cidr"))
        .agg(count("*").alias("addresses"), *sum_columns("flows", "total_volume"))
    )


def compute_naming_coverage(
    flows: DataFrame, hosts: HostIndex, services: DataFrame
) -> DataFrame:
    """Count the flows per day whose source, destination and service resolve to a name."""
    per_endpoint = flows.groupBy(measures.flow_day(), "src", "dst", "dport").agg(
        measures.flow_count(), *sum_columns("total_volume")
    )
    src_named, dst_named, service_named = map(
        isnotnull, ("src_hostname", "dst_hostname", "app_name")
    )
    return (
        with_names(per_endpoint, hosts, services)
        .groupBy("flow_day")
        .agg(
            *sum_columns("flows", "total_volume"),
            sum_if(src_named, "flows").alias("src_named"),
            sum_if(dst_named, "flows").alias("dst_named"),
            sum_if(service_named, "flows").alias("service_named"),
            sum_if(src_named & dst_named & service_named, "flows").alias("fully_named"),
            sum_if(src_named & dst_named & service_named, "total_volume").alias(
                "fully_named_volume"
            ),
        )
    )


def _aggregate_bidirectional(
    flows: DataFrame, is_forward: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate by unordered address pair; `is_forward` is true if the source is `address_a`."""

    def select_by_direction(forward_col: str, reverse_col: str) -> Column:
        return when(col("forward"), col(forward_col)).otherwise(col(reverse_col))

    return (
        flows.withColumn("forward", is_forward)
        .groupBy(
            select_by_direction("src", "dst").alias("address_a"),
            select_by_direction("dst", "src").alias("address_b"),
        )
        .agg(
            count_if("forward").alias("flows_a_to_b"),
            count_if(~col("forward")).alias("flows_b_to_a"),
            F.sum(select_by_direction("src_to_dst", "dst_to_src")).alias(
                "volume_a_to_b"
            ),
            F.sum(select_by_direction("dst_to_src", "src_to_dst")).alias(
                "volume_b_to_a"
            ),
            *extra_aggs,
        )
    )
