"""Traffic aggregations by IP prefix, for capacity planning and billing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from wiretally.analytics import measures
from wiretally.functions import clock, ipv4
from wiretally.functions.columns import max_by_with_tiebreak, sum_if, sum_columns
from wiretally.operators.frames import group_by_each
from wiretally.schemas import VOLUMES
from wiretally.storage.scratch import ScratchTable, materialize

_HEAVY_BLOCKS_TYPE = (
    "array<struct<prefix_len int, start bigint, all_flows bigint, own_flows bigint>>"
)


def rollup_by_source_prefix(flows: DataFrame) -> DataFrame:
    """Roll up traffic and exact distinct counts by source /24, /16, /8 and /0.

    Flows are pre-aggregated to one row per source and one per (/24, destination). Source counts
    are additive across levels; only destinations need a distinct count at each level.
    """
    is_source_row = isnotnull("src")
    prefix_len = col("prefix_len")
    flows = flows.withColumn("subnet", ipv4.subnet(col("src")))
    network_address = ipv4.to_int(substring_index("subnet", "/", 1))
    return (
        group_by_each(flows, ["subnet"], "src", "dst")
        .agg(measures.flow_count(), *sum_columns(*VOLUMES))
        .withColumn("start", network_address)
        .withColumn("prefix_len", explode(lit([24, 16, 8, 0])))
        .groupBy(ipv4.block_start(col("start"), prefix_len).alias("cidr"), prefix_len)
        .agg(
            sum_if(is_source_row, "flows").alias("flows"),
            count("src").alias("sources"),
            count_distinct("dst").alias("destinations"),
            *(sum_if(is_source_row, volume).alias(volume) for volume in VOLUMES),
        )
        .withColumn("cidr", ipv4.cidr(col("cidr"), prefix_len))
    )


def compute_internal_subnet_loads(flows: DataFrame, period_minutes: int) -> DataFrame:
    """Materialize the `volume` per internal source `cidr` and `period` of `period_minutes`.

    External sources are grouped under a null `cidr`, so that every observed period has a row.
    """
    cidr = when(ipv4.is_private(col("src")), ipv4.subnet(col("src"))).alias("cidr")
    period = clock.floor_to(col("minute"), period_minutes).alias("period")
    return materialize(
        flows.groupBy(cidr, period).agg(F.sum("total_volume").alias("volume"))
    )


def compute_p95_load(flows: DataFrame) -> DataFrame:
    """Compute each internal /24's 95th-percentile and peak load over all observed 15-minute slots.

    Idle slots are treated as zero load using only their count, without generating rows. The
    collected arrays hold at most one entry per slot.
    """
    loads = compute_internal_subnet_loads(flows, clock.MINUTES_PER_QUARTER_HOUR)
    subnet_stats = (
        loads.filter(isnotnull("cidr"))
        .groupBy("cidr")
        .agg(
            count("*").alias("active_slots"),
            count_if(col("volume") < 0).alias("negatives"),
            sort_array(collect_list("volume")).alias("ascending"),
            collect_list("period").alias("active"),
            F.max("volume").alias("busiest"),
            max_by_with_tiebreak("period", "volume").alias("busiest_slot"),
        )
        .withColumn("observed", measures.collect_periods(loads, "period"))
    )
    idle_count = size("observed") - size("active")
    p95_rank = ceil(size("observed") * 95.0 / 100).cast("int")
    p95 = (
        when(p95_rank <= col("negatives"), element_at("ascending", p95_rank))
        .when(p95_rank <= col("negatives") + idle_count, 0)
        .otherwise(element_at("ascending", p95_rank - idle_count))
    )
    first_idle_slot = array_min(array_except("observed", "active"))
    peak_is_active = (col("busiest") > 0) | (idle_count == 0)
    peak_slot = (
        when(peak_is_active, col("busiest_slot"))
        .when(col("busiest") == 0, least("busiest_slot", first_idle_slot))
        .otherwise(first_idle_slot)
    )
    return subnet_stats.select(
        "cidr",
        "active_slots",
        p95.alias("p95_volume"),
        when(peak_is_active, col("busiest")).otherwise(0).alias("peak_volume"),
        clock.minute_to_timestamp(peak_slot).alias("peak_slot"),
    )


def find_heavy_hitter_prefixes(flows: DataFrame, one_in: int = 100) -> DataFrame:
    """Find hierarchical heavy hitters among destination CIDR blocks.

    A block qualifies if it receives at least 1 / `one_in` of all flows, excluding those of its
    heavy sub-blocks. Only blocks whose total reaches that share are candidates, so there are at
    most `one_in` per prefix length. Candidates are found in parallel and then resolved in a single
    fold, longest prefix first.
    """
    counts = flows.groupBy("dst").agg(measures.flow_count())
    counts = ScratchTable(
        counts.withColumn("dst", ipv4.to_int(col("dst"))), total=F.sum("flows")
    )
    min_flows = -(-(counts.metrics["total"] or 1) // one_in)
    prefix_len = col("prefix_len")
    candidates = (
        counts.rows.withColumn("prefix_len", explode(sequence(lit(0), lit(ipv4.BITS))))
        .groupBy(prefix_len, ipv4.block_start(col("dst"), prefix_len).alias("start"))
        .agg(F.sum("flows").alias("all_flows"))
        .filter(col("all_flows") >= min_flows)
    )
    sorted_candidates = sort_array(collect_list(struct(*candidates.columns)), asc=False)
    heavy_hitters = aggregate(
        sorted_candidates,
        array().cast(_HEAVY_BLOCKS_TYPE),
        _make_heavy_block_reducer(min_flows),
    )
    cidr = ipv4.cidr(col("start"), prefix_len).alias("cidr")
    blocks = candidates.agg(heavy_hitters.alias("heavy")).select(inline("heavy"))
    return blocks.select(cidr, prefix_len, "own_flows", "all_flows")


def _make_heavy_block_reducer(min_flows: int) -> Callable[[Column, Column], Column]:
    """Return a reducer that appends blocks with at least `min_flows` outside heavy sub-blocks."""

    def append_if_heavy(heavy_blocks: Column, block: Column) -> Column:
        def is_sub_block(other: Column) -> Column:
            return ipv4.block_start(other.start, block.prefix_len) == block.start

        sub_blocks = F.filter(heavy_blocks, is_sub_block)
        own_flows = aggregate(
            sub_blocks, block.all_flows, lambda acc, x: acc - x.own_flows
        )
        appended = array_append(heavy_blocks, block.withField("own_flows", own_flows))
        return when(own_flows >= min_flows, appended).otherwise(heavy_blocks)

    return append_if_heavy
