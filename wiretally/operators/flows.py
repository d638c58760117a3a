"""Validate raw capture rows, convert them to typed flows and aggregate their totals.

A *record* is a row of seven strings as the sensor wrote it, plus its file name. A *flow* is a
record that passes validation. Values are not trimmed or repaired, and duplicate rows count as
separate flows.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from wiretally.functions import clock, ipv4, text, windows
from wiretally.functions.columns import alias_columns, sum_columns
from wiretally.schemas import FLOW_FIELDS, FLOW_KEY, VOLUMES


def valid_flows(records: DataFrame, where: Column | None = None) -> DataFrame:
    """Return the valid records with numeric fields cast, their `window` and its start `minute`.

    `where` is a predicate on the output columns. It is equivalent to filtering afterwards, but is
    evaluated first, so a selective job avoids validating rows that it would drop anyway.
    """
    file_name = col("file_name")
    is_valid = (
        text.is_non_empty(col("application"))
        & text.is_integer(col("dport"), "int")
        & _all_integers(VOLUMES)
        & _both_addresses_valid()
        & windows.is_capture_name(file_name)
    )
    typed = records.withColumns(
        {
            **typed_numbers(),
            "window": windows.parse_window(file_name),
            "minute": windows.parse_start_minute(file_name),
            "valid": is_valid,
        }
    )
    return typed.filter(col("valid") if where is None else where & col("valid")).drop(
        "valid"
    )


def typed_numbers() -> dict[str, Column]:
    """Return integer casts of port and volumes, meaningful only where `field_error` is null."""
    volumes = {name: col(name).try_cast("bigint") for name in VOLUMES}
    return {"dport": col("dport").try_cast("int"), **volumes}


def field_error() -> Column:
    """Return the first validation error in a record's seven fields, or null if there is none."""
    non_empty_checks = [
        text.is_non_empty(col(name)) for name in ("src", "dst", "application")
    ]
    return (
        when(~reduce(operator.and_, non_empty_checks), "missing_text")
        .when(~_all_integers(["dport", *VOLUMES]).eqNullSafe(True), "bad_number")
        .when(~_both_addresses_valid(), "bad_address")
        .when(col("dport").try_cast("int").isNull(), "wide_port")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that `valid_flows` drops, unchanged, with the rejection `reason`."""
    has_valid_name = windows.is_capture_name(col("file_name"))
    reason = when(has_valid_name, field_error()).otherwise("bad_file_name")
    return records.withColumn("reason", reason).filter(col("reason").isNotNull())


def files_with_wide_ports(records: DataFrame) -> DataFrame:
    """Return the names of files with an otherwise valid row whose port overflows 32 bits.

    The store can't represent such a port, and ingestion is all-or-nothing per file.
    """
    candidates = records.filter(octet_length("dport") >= len(str(2**31)))
    return (
        candidates.filter(field_error() == "wide_port").select("file_name").distinct()
    )


def flow_fingerprint() -> Column:
    """Return the MD5 of `src|dst|dport`. Flow keys that differ only in application share it."""
    return md5(concat_ws("|", "src", "dst", col("dport").cast("string")))


def with_derived_keys(rows: DataFrame) -> DataFrame:
    """Add `src_int`, `dst_int` and the fingerprint `unique_key`."""
    return rows.withColumns(
        {
            "src_int": ipv4.parse(col("src")),
            "dst_int": ipv4.parse(col("dst")),
            "unique_key": flow_fingerprint(),
        }
    )


def typed_flow_table(flows: DataFrame) -> DataFrame:
    """Project flows to the storage schema, with file token, window bounds and derived keys."""
    return flows.select(
        windows.extract_token(col("file_name")).alias("file_token"),
        windows.start_ts(col("window")).alias("start_ts"),
        windows.end_ts(col("window")).alias("end_ts"),
        *FLOW_FIELDS,
    ).transform(with_derived_keys)


def roll_up_files(flows: DataFrame) -> DataFrame:
    """Count flows and sum volumes per file and flow key."""
    file_name = col("file_name")
    return flows.groupBy("file_name", *FLOW_KEY).agg(
        windows.extract_token(file_name).alias("file_token"),
        windows.end_ts(windows.parse_window(file_name)).alias("end_ts"),
        count("*").alias("flows"),
        *sum_columns(*VOLUMES),
    )


def aggregate_flow_totals(flows: DataFrame, recency_col: str = "window") -> DataFrame:
    """Sum volumes per flow key, and add the token and end time of its last-seen window.

    The last-seen window comes from the flow with the greatest `recency_col`. By default that is
    the latest window end, with ties broken by the earliest start.
    """
    latest = col("latest")
    return (
        flows.groupBy(*FLOW_KEY)
        .agg(*sum_columns(*VOLUMES), max_by("window", recency_col).alias("latest"))
        .withColumns(
            {
                "last_seen": windows.window_to_token(latest),
                "last_seen_ts": windows.end_ts(latest),
            }
        )
        .drop("latest")
    )


def with_run_id(totals: DataFrame, run_id: int) -> DataFrame:
    """Set `first_run` and `last_run` to `run_id`, as required by `merge_totals`."""
    return totals.withColumns({"first_run": lit(run_id), "last_run": lit(run_id)})


def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert a run's `new` totals into the `stored` totals, without re-aggregating those.

    Volumes are summed. `last_seen` is taken from the latest window end, with ties broken by the
    earlier run, then by the earliest start.
    """

    def stored_and_new(column: str) -> tuple[Column, Column]:
        return col(f"stored.{column}"), col(f"new.{column}")

    def sort_key(side: str) -> Column:
        age = -clock.interval_since_epoch(col(f"{side}.last_seen_ts"))
        return when(
            age.isNotNull(), struct(age, f"{side}.last_run", f"{side}.last_seen")
        )

    volumes = {
        name: operator.add(*map(zeroifnull, stored_and_new(name))) for name in VOLUMES
    }
    joined = stored.alias("stored").join(new.alias("new"), FLOW_KEY, "full")
    return joined.select(
        *FLOW_KEY,
        *alias_columns(volumes),
        least(sort_key("stored"), sort_key("new"))["last_seen"].alias("last_seen"),
        greatest(*stored_and_new("last_seen_ts")).alias("last_seen_ts"),
        least(*stored_and_new("first_run")).alias("first_run"),
        greatest(*stored_and_new("last_run")).alias("last_run"),
    )


def with_numbered_ends(flows: DataFrame) -> DataFrame:
    """Convert `src` and `dst`, which must be valid IPv4 addresses, to integers."""
    return flows.withColumns({name: ipv4.to_int(col(name)) for name in ("src", "dst")})


def observed_addresses(flows: DataFrame) -> DataFrame:
    """Return the distinct addresses that appear as a source or destination."""
    return flows.select(explode(array("src", "dst")).alias("address")).distinct()


def _all_integers(columns: list[str]) -> Column:
    return reduce(operator.and_, (text.is_integer(col(name)) for name in columns))


def _both_addresses_valid() -> Column:
    return ipv4.is_address(col("src")) & ipv4.is_address(col("dst"))
