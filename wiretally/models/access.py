"""Rank first-time service accesses by how unusual they are among similar sources.

Uses collaborative filtering with MinHash clustering (Das et al., 2007). Each source is assigned to
several peer groups, and the more rare services two sources have in common, the more groups they
share. A source's /24 subnet is an additional group, and the only one if it has no history. A
service's likelihood is its usage rate in those groups. There are no pairwise comparisons of
sources, so the cost is linear.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    log2,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.functions import clock, ipv4
from wiretally.functions.columns import sum_columns
from wiretally.operators.ordering import with_rank
from wiretally.operators.services import with_service
from wiretally.storage.scratch import materialize

_HASH_RANGE = 2**52


def unexpected_accesses(
    flows: DataFrame, totals: DataFrame, services: DataFrame, groupings: int = 12
) -> DataFrame:
    """Return service accesses in `flows` absent from the stored `totals`, most surprising first.

    `surprise` is in bits: 10 means that about one in a thousand similar sources uses the service.
    """
    service_totals_df = with_service(totals, services, "inner")
    history = materialize(service_totals_df.select("src", "app_name").distinct())
    connections_df = flows.groupBy("src", "dst", "dport").agg(
        count("*").alias("flows"), F.min("minute").alias("minute")
    )
    new_accesses_df = (
        with_service(connections_df, services, "inner")
        .groupBy("src", "app_name")
        .agg(
            clock.minute_to_timestamp(F.min("minute")).alias("first_ts"),
            *sum_columns("flows")
        )
        .join(history, ["src", "app_name"], "left_anti")
    )
    scored_df = with_likelihood(new_accesses_df, history, groupings)
    scored_df = scored_df.withColumn("surprise", F.round(-log2("likelihood"), 3)).drop(
        "likelihood"
    )
    return with_rank(scored_df, "surprise_rank", -col("surprise"))


def with_likelihood(
    accesses: DataFrame, history: DataFrame, groupings: int = 12
) -> DataFrame:
    """Add the `likelihood` of each new (`src`, `app_name`), given the distinct pairs in `history`.

    Also adds `known_services`, the size of the source's history, which indicates how much data
    supports the estimate.
    """
    user_counts_df = materialize(
        history.groupBy("app_name").agg(count("*").alias("users"))
    )
    source_count = history.select("src").distinct().count()
    popularity = (zeroifnull("users") + 0.5) / (source_count + 1)
    minhashes = [
        _sample_anchor_service(seed, -log(popularity)) for seed in range(groupings)
    ]
    sources_df = materialize(
        history.join(user_counts_df, "app_name")
        .groupBy("src")
        .agg(count("*").alias("known_services"), array(*minhashes).alias("groups"))
    )
    group_sizes_df = materialize(
        _explode_groups(sources_df).groupBy("group").agg(count("*").alias("members"))
    )
    group_usage = _explode_groups(history.join(sources_df, "src")).groupBy(
        "group", "app_name"
    )
    group_usage = materialize(group_usage.agg(count("*").alias("peer_users")))

    # Smooth each group's usage rate with one pseudo-observation at the network-wide rate.
    peer_count = zeroifnull("members") - when(col("known_services") > 0, 1).otherwise(0)
    usage_rate = (zeroifnull("peer_users") + popularity) / (peer_count + 1)
    return (
        _explode_groups(
            accesses.join(sources_df, "src", "left").join(
                user_counts_df, "app_name", "left"
            )
        )
        .fillna(0, "known_services")
        .join(group_sizes_df, "group", "left")
        .join(group_usage, ["group", "app_name"], "left")
        .groupBy(*accesses.columns, "known_services")
        .agg(avg(usage_rate).alias("likelihood"))
    )


def _sample_anchor_service(seed: int, weight: Column) -> Column:
    """Sample one of a source's services by weighted MinHash, consistently across sources."""
    service_hash = xxhash64(lit(seed), "app_name")
    uniform = (pmod(service_hash, lit(_HASH_RANGE)) + 1) / _HASH_RANGE
    return min_by(service_hash, -log(uniform) / weight)


def _explode_groups(df: DataFrame) -> DataFrame:
    subnet = array(xxhash64(ipv4.subnet(col("src"))))
    groups = coalesce(concat("groups", subnet), subnet)
    return df.withColumn("group", explode(groups)).drop("groups")
