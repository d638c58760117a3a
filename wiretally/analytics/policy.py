"""Firewall rules and allow lists that permit exactly the observed traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    count_distinct,
    explode,
    length,
    lit,
    sequence,
    shiftright,
    substring_index,
    when,
)

from wiretally.analytics import measures
from wiretally.functions import ipv4
from wiretally.functions.columns import bitmap_agg, sum_columns
from wiretally.operators.ordering import with_island
from wiretally.operators.services import with_service

_BITMAP_COLUMNS = ["hosts_0", "hosts_64", "hosts_128", "hosts_192"]


def generate_allow_rules(flows: DataFrame) -> DataFrame:
    """Generate one rule per source subnet, destination and contiguous range of answered ports.

    The sources in each /24 are stored as a 256-bit bitmap, so the gaps-and-islands step processes
    at most one row per port regardless of the number of sources.
    """
    bitmap_words = bitmap_agg(
        substring_index("src", ".", -1).try_cast("int"), len(_BITMAP_COLUMNS)
    )
    group_cols = ["src_cidr", "dst"]
    port = col("dport")
    per_port = (
        _filter_answered_traffic(flows)
        .groupBy(*group_cols, port)
        .agg(
            *(word.alias(name) for name, word in zip(_BITMAP_COLUMNS, bitmap_words)),
            measures.flow_count(),
            F.max("minute").alias("last_minute"),
        )
    )
    return (
        with_island(per_port, group_cols, port, port, max_gap=1)
        .groupBy(*group_cols, "island")
        .agg(
            F.min(port).alias("port_from"),
            F.max(port).alias("port_to"),
            sum(bit_count(bit_or(word)) for word in _BITMAP_COLUMNS)
            .cast("bigint")
            .alias("sources"),
            *sum_columns("flows"),
            F.max("last_minute").alias("last_minute"),
        )
        .drop("island")
        .transform(measures.with_span_times)
    )


def find_blocked_flows(
    totals: DataFrame, flows: DataFrame, services: DataFrame
) -> DataFrame:
    """Find answered `flows` that allow rules generated from the stored `totals` would block.

    Returns one row per missing rule, with the traffic that depends on it.
    """
    rule_key = ["src_cidr", "dst", "dport"]
    existing_rules = (
        _filter_answered_traffic(totals.filter(ipv4.is_address(col("src"))))
        .select(rule_key)
        .distinct()
    )
    required_rules = (
        _filter_answered_traffic(flows)
        .groupBy(rule_key)
        .agg(
            count_distinct("src").alias("sources"),
            measures.flow_count(),
            *sum_columns("total_volume"),
            *measures.time_span(),
        )
        .transform(measures.with_span_times)
    )
    return with_service(
        required_rules.join(existing_rules, rule_key, "left_anti"), services
    ).select(
        *rule_key, "app_name", "sources", "flows", "total_volume", "first_ts", "last_ts"
    )


def compute_client_cidrs(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Compute the minimal set of CIDR blocks that exactly covers each service's clients."""
    connections = with_service(
        flows.select("src", "dst", "dport").distinct(), services, "inner"
    )
    clients = connections.select(
        "app_name", ipv4.to_int(col("src")).alias("first")
    ).distinct()
    first, last = col("first"), col("last")

    # Merge ranges within each /16 first, then merge only those on a /16 boundary with their
    # neighbours. This avoids sorting all clients of a popular service in a single task.
    partial_ranges = _merge_adjacent_ranges(
        clients.withColumn("last", first), shiftright(first, 16)
    )
    on_boundary = (first.bitwiseAND(0xFFFF) == 0) | (last.bitwiseAND(0xFFFF) == 0xFFFF)
    merged_ranges = _merge_adjacent_ranges(
        partial_ranges, when(on_boundary, -1).otherwise(first)
    )
    return _split_into_cidr_blocks(merged_ranges).select(
        "app_name", "cidr", "addresses"
    )


def _filter_answered_traffic(traffic: DataFrame) -> DataFrame:
    """Filter to traffic with a response and a valid port, and add the source subnet."""
    is_eligible = (col("dst_to_src") > 0) & col("dport").between(0, 65535)
    return traffic.filter(is_eligible).withColumn("src_cidr", ipv4.subnet(col("src")))


def _merge_adjacent_ranges(ranges: DataFrame, bucket: Column) -> DataFrame:
    partition_cols = ["app_name", "neighbourhood"]
    ranges = ranges.withColumn("neighbourhood", bucket)
    return (
        with_island(ranges, partition_cols, col("first"), col("last"), max_gap=1)
        .groupBy(*partition_cols, "island")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _split_into_cidr_blocks(ranges: DataFrame) -> DataFrame:
    """Split address ranges into maximal CIDR blocks: those that fit while their parent does not.

    For each prefix length, only the first and last blocks in a range can lack a sibling, so only
    those are checked.
    """
    first, last = col("first"), col("last")
    prefix_len = col("prefix_len")
    start = col("start")
    block_size = ipv4.block_size(prefix_len)

    def fits_in_range(candidate_prefix_len: Column) -> Column:
        block_start = ipv4.block_start(start, candidate_prefix_len)
        return (block_start >= first) & (
            block_start + ipv4.block_size(candidate_prefix_len) - 1 <= last
        )

    min_prefix_len = ipv4.BITS + 1 - length(F.bin(last - first + 1))
    candidate_starts = [
        ipv4.block_start(address, prefix_len)
        for address in (first + block_size - 1, last - block_size + 1)
    ]
    return (
        ranges.withColumn(
            "prefix_len", explode(sequence(min_prefix_len, lit(ipv4.BITS)))
        )
        .withColumn("start", explode(array_distinct(array(*candidate_starts))))
        .filter(fits_in_range(prefix_len) & ~fits_in_range(prefix_len - 1))
        .withColumns({"cidr": ipv4.cidr(start, prefix_len), "addresses": block_size})
    )
