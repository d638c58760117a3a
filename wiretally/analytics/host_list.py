"""Structure, usage and history of the host list. `ranges` is the output of `host_ranges`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    row_number,
    shiftright,
    to_date,
    when,
    zeroifnull,
)

from wiretally.analytics import measures
from wiretally.functions import clock, ipv4, windows
from wiretally.functions.columns import sum_columns
from wiretally.operators.captures import filter_captures
from wiretally.operators.flows import observed_addresses, valid_flows
from wiretally.operators.hosts import HostIndex, distinct_ranges, join_containing_ranges
from wiretally.operators.lookups import HOST_LOOKUP
from wiretally.operators.ordering import with_preceding_max, with_island, with_position
from wiretally.sources.csv_files import CsvFiles
from wiretally.storage.scratch import materialize


def match_address_ranges(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return all ranges containing each observed address; `match_rank` 1 supplies its hostname."""
    matches = _rank_matches(flows, materialize(distinct_ranges(ranges)))
    return matches.select("address", "cidr", "prefix_len", "range_name", "match_rank")


def find_unused_ranges(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find ranges that resolve no address: `silent` (no traffic) or `shadowed` by narrower ones."""
    ranges = materialize(distinct_ranges(ranges))
    usage = (
        _rank_matches(flows, ranges)
        .groupBy("cidr")
        .agg(
            count("*").alias("observed_addresses"),
            F.min("match_rank").alias("best_rank"),
        )
    )
    return (
        ranges.join(usage, "cidr", "left")
        .filter(~col("best_rank").eqNullSafe(1))
        .select(
            "cidr",
            "range_name",
            zeroifnull("observed_addresses").alias("observed_addresses"),
            when(isnull("best_rank"), "silent").otherwise("shadowed").alias("status"),
        )
    )


def build_range_tree(ranges: DataFrame) -> DataFrame:
    """Return each distinct range with its entry count, distinct name count, parent and depth."""
    ranges = materialize(
        distinct_ranges(
            ranges,
            count("*").alias("entries"),
            count_distinct("hostname").alias("distinct_names"),
        )
    )
    range_cols = ["cidr", "range_name", "entries", "distinct_names"]
    children = ranges.withColumnsRenamed(
        {"start_int": "first", "prefix_len": "own_prefix_len"}
    )
    ancestor_prefix_len = when(
        col("prefix_len") < col("own_prefix_len"), col("prefix_len")
    )
    parent_cidr = ipv4.cidr(
        ipv4.block_start(col("first"), F.max(ancestor_prefix_len)),
        F.max(ancestor_prefix_len),
    )
    return (
        join_containing_ranges(
            children, col("first"), ranges.select("start_int", "prefix_len")
        )
        .groupBy("first", *range_cols)
        .agg(
            parent_cidr.alias("parent_cidr"),
            count(ancestor_prefix_len).cast("int").alias("depth"),
        )
        .drop("first")
    )


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Flatten ranges into disjoint, maximal address intervals that each resolve to one hostname.

    The hostname can change only at the start of a range or just past its end. Each change point
    closes the interval opened by the previous one.
    """
    ranges = materialize(ranges)
    index = HostIndex.of(ranges)
    boundary = col("border")
    boundaries = ranges.select(
        explode(array("start_int", col("end_int") + 1)).alias("border")
    )
    boundaries = index.name_number(boundaries.distinct(), "hostname", boundary - 1)
    change_points = index.name_number(boundaries, "next_name", boundary).filter(
        ~col("hostname").eqNullSafe(col("next_name"))
    )
    bucket = shiftright(boundary, 16)
    return (
        with_preceding_max(
            change_points, "start_int", boundary, bucket=bucket, order=[boundary]
        )
        .filter(isnotnull("hostname"))
        .select("start_int", (boundary - 1).alias("end_int"), "hostname")
    )


@dataclass(frozen=True)
class Editions:
    """Loadable host file versions and their ranges, numbered by `edition` in arrival order."""

    files: DataFrame
    ranges: DataFrame

    @classmethod
    def of(cls, host_files: CsvFiles) -> "Editions":
        """Validate archived host files and build the version history from the loadable ones."""
        loadable = HOST_LOOKUP.outcomes(host_files).filter(col("outcome") == "loadable")
        arrival_date = to_date("arrived_at")
        order_cols = ["arrived_at", "file_id"]
        files = with_position(
            loadable.select(order_cols),
            "edition",
            bucket=arrival_date,
            order=order_cols,
        )
        files = materialize(files)
        ranges = HOST_LOOKUP.entries(host_files.rows)
        return cls(
            files, ranges.join(files.drop("arrived_at"), "file_id").drop("file_id")
        )


def build_hostname_history(versions: Editions) -> DataFrame:
    """Build the SCD Type 2 history of each range's name. Current names have a null `valid_to`."""
    version = col("edition")
    key_cols = ["cidr", "range_name"]
    validity_periods = (
        with_island(
            distinct_ranges(versions.ranges, per=["edition"]),
            key_cols,
            version,
            version,
            1,
        )
        .groupBy(*key_cols, "island")
        .agg(F.min(version).alias("first"), (F.max(version) + 1).alias("next"))
    )
    files = versions.files.select("edition", "file_id", "arrived_at")
    return (
        validity_periods.join(
            files.toDF("first", "from_file_id", "valid_from"), "first"
        )
        .join(files.toDF("next", "to_file_id", "valid_to"), "next", "left")
        .select("cidr", "from_file_id", "range_name", "valid_from", "valid_to")
    )


def aggregate_traffic_by_asof_hostname(
    records: DataFrame, versions: Editions
) -> DataFrame:
    """Aggregate each source's traffic by the hostname in effect at capture time.

    All rows in a file share one timestamp, so the as-of join runs on file names instead of flows.
    """
    per_version = (
        valid_flows(records)
        .join(
            _resolve_asof_version(records.select("file_name").distinct(), versions),
            "file_name",
        )
        .groupBy("edition", "src")
        .agg(measures.flow_count(), *sum_columns("total_volume"), *measures.time_span())
    )
    return (
        HostIndex.of(versions.ranges, per=["edition"])
        .name(per_version, hostname="src")
        .groupBy("src", "hostname")
        .agg(*sum_columns("flows", "total_volume"), *measures.merge_time_spans())
        .transform(measures.with_span_times)
    )


def _rank_matches(flows: DataFrame, unique_ranges: DataFrame) -> DataFrame:
    addresses = observed_addresses(flows).withColumn(
        "number", ipv4.to_int(col("address"))
    )
    longest_prefix_first = Window.partitionBy("number").orderBy(desc("prefix_len"))
    matches = join_containing_ranges(addresses, col("number"), unique_ranges)
    return matches.withColumn("match_rank", row_number().over(longest_prefix_first))


def _resolve_asof_version(files: DataFrame, versions: Editions) -> DataFrame:
    """Return the host list version in effect at the start of each capture.

    Loads and captures are unioned into one timeline. Loads have a null `file_name`, so they sort
    before captures in the same minute.
    """
    effective_minute = clock.ceil_to_minute(col("arrived_at"))
    loads = versions.files.select(
        effective_minute.alias("minute"), col("edition").alias("loaded")
    )
    capture_starts = filter_captures(files).withColumn(
        "minute", windows.start_minute(col("window"))
    )
    timeline = with_preceding_max(
        capture_starts.unionByName(loads, allowMissingColumns=True),
        "edition",
        col("loaded"),
        bucket=clock.minute_to_date(col("minute")),
        order=["minute", asc_nulls_first("file_name")],
    )
    return materialize(
        timeline.filter(isnotnull("file_name")).select("file_name", "edition")
    )
