"""Approximate aggregations using fixed-size sketches, and volume-weighted sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_add,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wiretally.analytics import measures
from wiretally.functions import windows
from wiretally.functions.columns import sum_columns
from wiretally.schemas import FLOW_KEY

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^13 8-byte hashes: exact up to 8,192 clients, with a standard error of 1.1% beyond that.
_CLIENT_SKETCH_BITS = 13
_SKETCHES_PER_MERGE = 1000
_COPIES_PER_STEP = 100_000


def build_daily_client_sketches(flows: DataFrame) -> DataFrame:
    """Compute the flow count and a Theta sketch of the sources per destination and day.

    A Theta sketch retains the smallest hashes seen, so unlike HyperLogLog's running estimate it is
    unaffected by row order or duplicates.
    """
    client_sketch = theta_sketch_agg("src", _CLIENT_SKETCH_BITS).alias("clients")
    return flows.groupBy("dst", measures.flow_day()).agg(
        measures.flow_count(), client_sketch
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct clients per destination from daily sketches."""
    is_same_day = col("age") == 0
    weekly_sketch = theta_union_agg("clients", _CLIENT_SKETCH_BITS)
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("dst", date_add("flow_day", col("age")).alias("flow_day"))
        .agg(
            F.max(when(is_same_day, col("flows"))).alias("flows"),
            F.max(when(is_same_day, theta_sketch_estimate("clients"))).alias(
                "clients_day"
            ),
            theta_sketch_estimate(weekly_sketch).alias("clients_7d"),
        )
        .filter(isnotnull("flows"))
    )


def estimate_volume_quantiles(flows: DataFrame, k: int = 8000) -> DataFrame:
    """Estimate the `QUANTILES` of flow volume per application using a KLL sketch.

    Every estimate is an observed volume. The normalized rank error is at most about 3 / `k`.
    """
    volume = col("total_volume")
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        flows.groupBy("application", _merge_group_key())
        .agg(
            measures.flow_count(),
            F.min(volume).alias("min_volume"),
            F.max(volume).alias("max_volume"),
            kll_sketch_agg_bigint(volume, k).alias("sketch"),
        )
        .groupBy("application")
        .agg(
            *sum_columns("flows"),
            F.min("min_volume").alias("min_volume"),
            F.max("max_volume").alias("max_volume"),
            kll_merge_agg_bigint("sketch", k).alias("sketch"),
        )
        .select("application", "flows", "min_volume", *quantiles, "max_volume")
    )


def find_heavy_hitter_endpoints(flows: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return all endpoints with at least 1 / `one_in` of the flows, and none below half that share.

    A frequent-items sketch with 16 counters per possible heavy hitter has an error below 25% of
    the threshold, so filtering at 75% of the threshold satisfies both guarantees.
    """
    endpoint = concat_ws(" ", "dst", col("dport").cast("string"))
    num_counters = lit(16 * one_in)
    sketch = call_function("approx_top_k_accumulate", endpoint, num_counters)
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in))
    return (
        flows.groupBy(_merge_group_key())
        .agg(sketch.alias("sketch"), measures.flow_count())
        # Without a grouping key, Spark fails to combine the sketches of an empty partition.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("flows").alias("all_flows"))
        .select("all_flows", inline(top_k))
        .filter(col("count") * one_in >= 0.75 * col("all_flows"))
        .select(
            substring_index("item", " ", 1).alias("dst"),
            substring_index("item", " ", -1).cast("int").alias("dport"),
            col("count").alias("estimated_flows"),
            "all_flows",
        )
    )


def sample_by_volume(
    flows: DataFrame, threshold: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Sample each flow with probability volume / `threshold` (Duffield, Lund and Thorup, 2001).

    Sums of `estimated_volume` are unbiased. Sampling hashes the flow and its index among duplicate
    flows, so the result is independent of file layout and partitioning.
    """
    volume = col("total_volume")
    key_cols = ["file_name", *FLOW_KEY, "total_volume"]
    # Index duplicates in chunks to bound the array size for heavily duplicated flows.
    chunk_starts = sequence(lit(1), "count", lit(_COPIES_PER_STEP))
    copy_indices = sequence(
        "first", least("count", col("first") + (_COPIES_PER_STEP - 1))
    )
    flow_counts = flows.filter(volume > 0).groupBy(key_cols).count()
    indexed_flows = flow_counts.withColumn("first", explode(chunk_starts)).withColumn(
        "copy", explode(copy_indices)
    )
    sample_hash = pmod(xxhash64(lit(seed), *key_cols, "copy"), lit(threshold))
    return indexed_flows.filter(sample_hash < volume).select(
        windows.extract_token(col("file_name")).alias("file_token"),
        *FLOW_KEY,
        volume,
        greatest(volume, lit(threshold)).alias("estimated_volume"),
    )


def _merge_group_key() -> Column:
    """Return the grouping key for a two-stage merge, so no single task receives every sketch."""
    return floor(spark_partition_id() / _SKETCHES_PER_MERGE)
