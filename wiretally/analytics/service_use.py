"""Usage metrics for registered services and detection of unmapped endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wiretally.analytics import measures
from wiretally.functions import clock, ipv4, windows
from wiretally.functions.columns import (
    max_by_with_tiebreak,
    alias_columns,
    named_struct,
    explode_structs,
    sum_if,
    sum_columns,
)
from wiretally.operators.frames import group_by_each
from wiretally.operators.hosts import HostIndex
from wiretally.operators.services import SERVICE_KEY, with_service
from wiretally.operators.skew import tiled_join
from wiretally.storage.scratch import materialize


def summarize_service_usage(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Summarize clients, traffic and last use per registered endpoint, including unused ones."""
    is_client_row = isnotnull("src")
    flows = flows.withColumnsRenamed({"dst": "dest_address", "dport": "dest_port"})
    usage = (
        group_by_each(
            flows.select("*", measures.flow_day()), SERVICE_KEY, "src", "flow_day"
        )
        .agg(
            measures.flow_count(),
            *sum_columns("total_volume"),
            F.max("window").alias("window")
        )
        .groupBy(SERVICE_KEY)
        .agg(
            sum_if(is_client_row, "flows").alias("flows"),
            count("src").alias("clients"),
            count("flow_day").alias("active_days"),
            sum_if(is_client_row, "total_volume").alias("total_volume"),
            windows.window_to_token(F.max("window")).alias("last_seen"),
        )
    )
    metric_cols = ["flows", "clients", "active_days", "total_volume"]
    return services.join(usage, SERVICE_KEY, "left").fillna(0, metric_cols)


def find_unmapped_endpoints(
    flows: DataFrame, hosts: HostIndex, services: DataFrame, min_clients: int = 2
) -> DataFrame:
    """Find internal endpoints with at least `min_clients` clients and no service table entry."""
    endpoint_key = ["dst", "dport"]
    is_client_row = isnotnull("src")
    metrics = {
        "clients": count("src"),
        "flows": sum_if(is_client_row, "flows"),
        "total_volume": sum_if(is_client_row, "total_volume"),
        "top_application": max_by_with_tiebreak("application", "flows"),
    }
    candidates = (
        group_by_each(
            flows.filter(ipv4.is_private(col("dst"))),
            endpoint_key,
            "src",
            "application",
        )
        .agg(measures.flow_count(), *sum_columns("total_volume"))
        .groupBy(endpoint_key)
        .agg(*alias_columns(metrics))
        .filter(col("clients") >= min_clients)
    )
    unmapped = with_service(candidates, services, "left_anti")
    return hosts.name(unmapped, dst_hostname="dst").select(
        *endpoint_key, "dst_hostname", *metrics
    )


def find_service_dependencies(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Find caller-callee service pairs, attributing a server's traffic to each service it hosts."""
    connections = flows.groupBy("src", "dst", "dport").agg(
        measures.flow_count(),
        *sum_columns("total_volume"),
        F.max("minute").alias("last_minute")
    )
    traffic_aggs = [
        *sum_columns("flows", "total_volume"),
        F.max("last_minute").alias("last_minute"),
    ]
    calls = (
        with_service(connections, services, "inner")
        .groupBy("src", col("app_name").alias("callee"))
        .agg(count_distinct("dst").alias("address_pairs"), *traffic_aggs)
    )
    callers = materialize(services.select("dest_address", "app_name").distinct())
    return (
        tiled_join(callers.toDF("src", "caller"), calls, ["src"])
        .filter(col("caller") != col("callee"))
        .groupBy("caller", "callee")
        .agg(*sum_columns("address_pairs"), *traffic_aggs)
        .transform(measures.with_span_times)
    )


def compute_weekly_change(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Compare each service's volume and clients week over week, where both weeks have any flows."""
    week = clock.monday_of(measures.flow_day()).alias("week")
    connections = flows.groupBy(week, "src", "dst", "dport").agg(
        F.sum("total_volume").alias("volume")
    )
    # Collapse traffic with no matching service to one row per week, to mark that week as observed.
    clients = materialize(
        with_service(connections, services)
        .groupBy(
            "week", "app_name", when(isnotnull("app_name"), col("src")).alias("src")
        )
        .agg(*sum_columns("volume"))
    )
    weeks = clients.select(col("week").alias("week_start")).distinct()
    comparable_weeks = weeks.intersect(weeks.select(date_add("week_start", 7)))
    null_volume = lit(None).cast("bigint")
    exploded_weeks = explode_structs(
        named_struct(week_start="week", current="volume", previous=null_volume),
        named_struct(
            week_start=date_add("week", 7), current=null_volume, previous="volume"
        ),
    )
    return (
        clients.filter(isnotnull("app_name"))
        .select("app_name", "src", exploded_weeks)
        .groupBy("week_start", "app_name", "src")
        .agg(*sum_columns("current", "previous"))
        .groupBy("week_start", "app_name")
        .agg(
            F.sum(zeroifnull("current")).alias("total_volume"),
            F.sum(zeroifnull("previous")).alias("previous_volume"),
            count_if(isnull("previous")).alias("new_clients"),
            count_if(isnull("current")).alias("lost_clients"),
            count_if(isnotnull("current") & isnotnull("previous")).alias(
                "kept_clients"
            ),
        )
        .join(comparable_weeks, "week_start")
    )
