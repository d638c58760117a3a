"""Propose network segments: groups of internal addresses that mostly communicate together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from wiretally.functions import ipv4
from wiretally.functions.columns import (
    named_struct,
    explode_structs,
    sum_if,
    sum_columns,
)
from wiretally.operators.communities import louvain
from wiretally.operators.flows import with_numbered_ends
from wiretally.storage.scratch import materialize


def propose_segments(flows: DataFrame) -> DataFrame:
    """Return one row per internal address that has an internal peer, with its `segment`.

    A segment is named after its lowest address. Each address's flow count and volume with internal
    peers are split into intra-segment and cross-segment traffic, and `segment_crossing_share` is
    the fraction of the whole segment's flows that cross its boundary. Edges are weighted by flow
    count rather than volume, so that one large transfer, such as a backup, can't dominate.
    """
    src, dst = col("src"), col("dst")
    edges = materialize(
        flows.filter(ipv4.is_private(src) & ipv4.is_private(dst) & (src != dst))
        .groupBy(least(src, dst).alias("src"), greatest(src, dst).alias("dst"))
        .agg(count("*").alias("weight"), *sum_columns("total_volume"))
        .transform(with_numbered_ends)
    )
    communities = materialize(louvain(edges))
    same_segment = col("src_community") == col("dst_community")
    endpoints = (
        named_struct(node=side, community=f"{side}_community")
        for side in ("src", "dst")
    )
    members = materialize(
        edges.join(communities.toDF("src", "src_community"), "src")
        .join(communities.toDF("dst", "dst_community"), "dst")
        .select("*", explode_structs(*endpoints))
        .groupBy("node", "community")
        .agg(
            sum_if(same_segment, "weight").alias("internal_flows"),
            sum_if(~same_segment, "weight").alias("crossing_flows"),
            sum_if(same_segment, "total_volume").alias("internal_volume"),
            sum_if(~same_segment, "total_volume").alias("crossing_volume"),
        )
    )
    crossing_flows = F.sum("crossing_flows")
    internal_flows = F.sum("internal_flows") / 2
    segments = members.groupBy("community").agg(
        ipv4.to_dotted_quad(F.min("node")).alias("segment"),
        count("*").alias("segment_size"),
        (crossing_flows / (crossing_flows + internal_flows)).alias(
            "segment_crossing_share"
        ),
    )
    return members.join(materialize(segments), "community").select(
        ipv4.to_dotted_quad(col("node")).alias("address"),
        *segments.drop("community").columns,
        *members.drop("node", "community").columns,
    )
