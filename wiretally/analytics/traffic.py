"""Traffic aggregations by application, source and time, for dashboards and trend reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wiretally.analytics import measures
from wiretally.functions import clock, ipv4, windows
from wiretally.functions.columns import max_by_with_tiebreak, sum_if, sum_columns
from wiretally.operators.flows import flow_fingerprint
from wiretally.operators.frames import group_by_each
from wiretally.operators.hosts import HostIndex
from wiretally.operators.ordering import with_island
from wiretally.schemas import FLOW_KEY, VOLUMES
from wiretally.storage.scratch import materialize


def aggregate_by_fingerprint(flows: DataFrame) -> DataFrame:
    """Sum volumes and collect application labels per source, destination and port."""
    return (
        flows.groupBy(*FLOW_KEY)
        .agg(*sum_columns(*VOLUMES), F.max("window").alias("window"))
        .groupBy("src", "dst", "dport")
        .agg(
            flow_fingerprint().alias("unique_key"),
            sort_array(collect_list("application")).alias("applications"),
            *sum_columns(*VOLUMES),
            windows.window_to_token(F.max("window")).alias("last_seen"),
        )
    )


def find_top_talkers(flows: DataFrame, hosts: HostIndex, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` sources by volume, with their share of the daily total.

    Spark applies the `top_n` limit within each task before shuffling by day.
    """
    source_totals = materialize(
        flows.groupBy(measures.flow_day(), "src").agg(*sum_columns("total_volume"))
    )
    daily_totals = source_totals.groupBy("flow_day").agg(
        F.sum("total_volume").alias("day_volume")
    )
    rank_window = Window.partitionBy("flow_day").orderBy(desc("total_volume"), "src")
    ranked = source_totals.withColumn("day_rank", row_number().over(rank_window))
    ranked = ranked.filter(col("day_rank") <= top_n).join(daily_totals, "flow_day")
    share = try_divide("total_volume", "day_volume").alias("volume_share")
    with_hostnames = hosts.name(ranked, hostname="src")
    return with_hostnames.select(
        "flow_day", "day_rank", "src", "hostname", "total_volume", share
    )


def build_direction_cube(flows: DataFrame) -> DataFrame:
    """Build a cube of flows, distinct sources and volume over day, direction and application."""
    src_is_internal = ipv4.is_private(col("src"))
    dst_is_internal = ipv4.is_private(col("dst"))
    direction = when(
        src_is_internal, when(dst_is_internal, "internal").otherwise("outbound")
    ).otherwise(when(dst_is_internal, "inbound").otherwise("transit"))
    return (
        flows.groupBy(
            measures.flow_day(), direction.alias("direction"), "application", "src"
        )
        .agg(measures.flow_count(), *sum_columns("total_volume"))
        .cube("flow_day", "direction", "application")
        .agg(
            *sum_columns("flows"),
            count_distinct("src").alias("sources"),
            *sum_columns("total_volume"),
        )
    )


def compute_hourly_trend(flows: DataFrame) -> DataFrame:
    """Compute hourly volume per application, with a 24-hour moving average and a running total.

    Hours with no traffic at all are treated as sensor outages and skipped rather than zero-filled.
    """
    hour = clock.floor_to(col("minute"), clock.MINUTES_PER_HOUR).alias("hour")
    hourly_totals = materialize(
        flows.groupBy("application", hour).agg(*sum_columns("total_volume"))
    )
    zero_fill_rows = (
        hourly_totals.select("application")
        .distinct()
        .withColumn("hours", measures.collect_periods(hourly_totals, "hour"))
        .select("application", explode("hours"), lit(0))
    )
    app_window = Window.partitionBy("application").orderBy("hour")
    trailing_24h = app_window.rangeBetween(
        clock.MINUTES_PER_HOUR - clock.MINUTES_PER_DAY, Window.currentRow
    )
    return (
        hourly_totals.union(zero_fill_rows)
        .groupBy("application", "hour")
        .agg(*sum_columns("total_volume"))
        .select(
            "application",
            clock.minute_to_timestamp(col("hour")).alias("hour_start"),
            "total_volume",
            avg("total_volume").over(trailing_24h).alias("mean_24h"),
            F.sum("total_volume").over(app_window).alias("running_volume"),
        )
    )


def sessionize_flows(flows: DataFrame) -> DataFrame:
    """Merge each flow key's adjacent or overlapping windows into sessions."""
    start = windows.start_minute(col("window"))
    end = windows.end_minute(col("window"))
    window_totals = flows.groupBy(*FLOW_KEY, "window").agg(*sum_columns("total_volume"))
    return (
        with_island(window_totals, FLOW_KEY, start, end, max_gap=0)
        .groupBy(*FLOW_KEY, "island")
        .agg(
            clock.minute_to_timestamp(F.min(start)).alias("span_start"),
            clock.minute_to_timestamp(F.max(end)).alias("span_end"),
            count("*").alias("windows"),
            *sum_columns("total_volume"),
        )
        .drop("island")
    )


def profile_application_ports(flows: DataFrame) -> DataFrame:
    """Find each application's most used port and count its off-port and foreign-port flows.

    Off-port flows use any other port. Foreign-port flows use a port owned by another application,
    where the owner is the application with the most flows on it. A destination is off-port unless
    it is contacted only on the most used port, so single-port destinations are counted per port.
    """
    only_port = when(F.min("port") == F.max("port"), F.min("port")).alias("only_port")
    is_port_row = isnull("dst")
    port_stats = materialize(
        group_by_each(
            flows.withColumn("port", col("dport")), ["application"], "dport", "dst"
        )
        .agg(measures.flow_count(), only_port)
        .groupBy("application", col("only_port").alias("dport"))
        .agg(
            sum_if(is_port_row, "flows").alias("flows"),
            count("dst").alias("destinations"),
        )
    )
    port_owner = max_by_with_tiebreak("application", "flows").alias("application")
    own_port_totals = (
        port_stats.groupBy("dport")
        .agg(port_owner, F.max("flows").alias("flows"))
        .groupBy("application")
        .agg(F.sum("flows").alias("own_port_flows"))
    )
    top_port = max_by_with_tiebreak("port", "flows")
    return (
        port_stats.withColumn("port", struct("dport", "destinations"))
        .groupBy("application")
        .agg(
            top_port.dport.alias("usual_port"),
            *sum_columns("flows"),
            count("dport").alias("ports"),
            (F.sum("flows") - F.max("flows")).alias("off_port_flows"),
            (F.sum("destinations") - top_port.destinations).alias(
                "off_port_destinations"
            ),
        )
        .join(own_port_totals, "application", "left")
        .withColumn("foreign_port_flows", col("flows") - zeroifnull("own_port_flows"))
        .drop("own_port_flows")
    )
