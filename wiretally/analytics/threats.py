"""Intrusion detection: scans, beaconing, bulk uploads and lateral movement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    get,
    isnull,
    shiftright,
    sort_array,
    unix_date,
    when,
)

from wiretally.analytics import measures
from wiretally.functions import clock, ipv4
from wiretally.functions.columns import (
    max_by_with_tiebreak,
    named_struct,
    sum_if,
    sum_columns,
)
from wiretally.operators.flows import valid_flows, with_numbered_ends
from wiretally.operators.frames import group_by_each
from wiretally.operators.graph import best_paths
from wiretally.operators.hosts import HostIndex
from wiretally.operators.skew import tiled_join
from wiretally.storage.scratch import materialize

# SSH and RDP.
LOGIN_PORTS = (22, 3389)


def detect_scans(records: DataFrame, min_probed: int = 20) -> DataFrame:
    """Detect horizontal and vertical port scans from each source's unanswered flows per day.

    A horizontal scan probes many hosts on one port; a vertical scan probes many ports on one host.
    """
    group_keys = ["src", "flow_day"]
    unanswered_flows = valid_flows(records, where=col("dst_to_src") == 0)
    probes = unanswered_flows.groupBy("src", measures.flow_day(), "dst", "dport")
    return (
        group_by_each(probes.agg(*measures.time_span()), group_keys, "dst", "dport")
        .agg(count("*").alias("probed"), *measures.merge_time_spans())
        .filter(col("probed") >= min_probed)
        .transform(measures.with_span_times)
        .select(
            *group_keys,
            when(isnull("dst"), "horizontal").otherwise("vertical").alias("scan_kind"),
            coalesce("dst", col("dport").cast("string")).alias("target"),
            "probed",
            "first_ts",
            "last_ts",
        )
    )


def detect_beacons(
    flows: DataFrame,
    min_sightings: int = 12,
    min_period_minutes: int = 60,
    jitter_minutes: int = 15,
    min_regular_percent: int = 80,
) -> DataFrame:
    """Find connections whose inter-arrival times are mostly within `jitter_minutes` of the mode."""
    keys = ["src", "dst", "dport"]
    connection_window = Window.partitionBy(keys)
    time_window = connection_window.orderBy("minute")
    gap_frequency_window = connection_window.orderBy(desc("gaps"), "gap")
    is_regular = F.abs(col("gap") - col("period_minutes")) <= jitter_minutes
    return (
        flows.select(*keys, "minute")
        .distinct()
        .withColumn("gap", col("minute") - F.lag("minute").over(time_window))
        .withColumn("sightings", count("*").over(connection_window))
        .filter(col("sightings") >= min_sightings)
        .groupBy(*keys, "sightings", "gap")
        .agg(count("gap").alias("gaps"), *measures.time_span())
        .withColumn("period_minutes", first("gap").over(gap_frequency_window))
        .groupBy(*keys, "sightings", "period_minutes")
        .agg(
            sum_if(is_regular, "gaps").alias("regular_gaps"),
            *measures.merge_time_spans(),
        )
        .filter(col("period_minutes") >= min_period_minutes)
        .filter(
            100 * col("regular_gaps") >= min_regular_percent * (col("sightings") - 1)
        )
        .transform(measures.with_span_times)
    )


def detect_upload_spikes(
    records: DataFrame,
    hosts: HostIndex,
    factor: int = 10,
    baseline_days: int = 7,
    min_days: int = 3,
) -> DataFrame:
    """Find days when an internal host's egress is at least `factor` times its trailing median."""
    date_window = Window.partitionBy("src").orderBy(unix_date("flow_day"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    num_days = F.size("earlier")
    baseline = _exact_median(col("earlier"))
    spikes = (
        valid_flows(
            records, where=ipv4.is_private(col("src")) & ~ipv4.is_private(col("dst"))
        )
        .groupBy("src", measures.flow_day(), "dst")
        .agg(F.sum("src_to_dst").alias("sent_volume"))
        .groupBy("src", "flow_day")
        .agg(
            *sum_columns("sent_volume"),
            max_by_with_tiebreak("dst", "sent_volume").alias("top_dst"),
        )
        .withColumn(
            "earlier", sort_array(collect_list("sent_volume").over(baseline_window))
        )
        .filter(
            (num_days >= min_days)
            & (baseline > 0)
            & (col("sent_volume") >= factor * baseline)
        )
        .withColumn("baseline", baseline.cast("double"))
    )
    with_hostnames = hosts.name(spikes, hostname="src")
    return with_hostnames.select(
        "src", "flow_day", "hostname", "sent_volume", "baseline", "top_dst"
    )


def extract_remote_logins(records: DataFrame) -> DataFrame:
    """Return the distinct `src`, `dst` and `minute` of answered logins to another host."""
    is_answered_login = col("dport").isin(*LOGIN_PORTS) & (col("dst_to_src") > 0)
    flows = valid_flows(records, where=is_answered_login & (col("src") != col("dst")))
    return flows.select("src", "dst", "minute").distinct()


def detect_relay_chains(logins: DataFrame, max_lag_minutes: int = 60) -> DataFrame:
    """Detect pivoting: a login to a `relay`, soon followed by a login from it to a third host.

    The range join is bucketed by relay and time slot, so only logins in the same or adjacent slots
    are compared.
    """
    logins = materialize(logins)
    slot_minutes = max_lag_minutes + 1
    outbound = logins.toDF("relay", "target", "left_at")
    outbound = outbound.withColumn("slot", clock.floor_to(col("left_at"), slot_minutes))
    slot = clock.floor_to(col("minute"), slot_minutes)
    inbound = logins.toDF("origin", "relay", "minute")
    inbound = inbound.withColumn("slot", explode(array(slot, slot + slot_minutes)))
    lag = col("left_at") - col("minute")
    return (
        tiled_join(outbound, inbound, ["relay", "slot"])
        .filter(lag.between(0, max_lag_minutes) & (col("origin") != col("target")))
        .groupBy("origin", "relay", "target")
        .agg(
            count("*").alias("login_pairs"),
            clock.minute_to_timestamp(F.min("minute")).alias("first_ts"),
            F.min(lag).cast("int").alias("min_lag_minutes"),
        )
    )


def trace_lateral_movement(logins: DataFrame) -> DataFrame:
    """Find each host's earliest arrival time and previous hop over login chains from outside."""
    logins_to_internal = logins.filter(ipv4.is_private(col("dst")))
    logins_to_internal = logins_to_internal.withColumn(
        "lateral", ipv4.is_private(col("src"))
    )
    logins = materialize(with_numbered_ends(logins_to_internal))
    arrival = named_struct(minute="minute", via="src")
    entry_points = logins.filter("not lateral").select(
        col("dst").alias("node"), arrival.alias("label")
    )
    is_chronological = col("minute") >= col("label.minute")
    return best_paths(
        entry_points, logins.filter("lateral"), when(is_chronological, arrival)
    ).select(
        ipv4.to_dotted_quad(col("node")).alias("address"),
        clock.minute_to_timestamp(col("label.minute")).alias("reached_ts"),
        ipv4.to_dotted_quad(col("label.via")).alias("via_address"),
    )


def _exact_median(sorted_values: Column) -> Column:
    """Return the median of a sorted integer array as a decimal, or null if the array is empty."""
    size = F.size(sorted_values)
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (size - 1, size))
    return (lower.cast("decimal(20, 0)") + upper) / 2
