"""Streaming aggregations of raw records, independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, to_date, when
from pyspark.sql.streaming import StreamingQuery

from wiretally.functions import clock, ipv4, windows
from wiretally.functions.columns import sum_columns
from wiretally.jobs.tables import SERVICES, read_host_index
from wiretally.operators.flows import valid_flows
from wiretally.operators.frames import size_in_bytes
from wiretally.operators.ordering import with_island
from wiretally.operators.services import with_service
from wiretally.storage.scratch import ScratchTable, materialize
from wiretally.storage.store import Store, Table, Transaction
from wiretally.streaming.sink import Trigger, start_updates

SESSION_GAP_MINUTES = 60

_PAIR_KEY = ["flow_day", "file_token", "address_a", "address_b"]
_PAIR_VOLUMES = ["volume_from_a", "volume_from_b"]
_PAIR_SCHEMA = (
    "flow_day date, file_token string, address_a string, address_b string, "
    "volume_from_a bigint, volume_from_b bigint"
)


def _aggregate_hourly(df: DataFrame) -> DataFrame:
    return df.groupBy("hour_start", "app_name", "src_label").agg(
        *sum_columns("flows", "total_volume")
    )


def _merge_hourly_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    return _aggregate_hourly(stored.unionByName(new))


def _merge_session_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each source's `fragments` into sessions, splitting on the session gap.

    A source has at most two fragments per minute, regardless of how many flows it sends.
    """
    start, last = (clock.ceil_to_minute(col(c)) for c in ("session_start", "last_ts"))
    # Project the sort keys first; ordering by expressions makes each window recompute and re-sort.
    fragments = fragments.withColumns({"start": start, "last": last})
    return (
        with_island(fragments, ["src"], col("start"), col("last"), SESSION_GAP_MINUTES)
        .groupBy("src", "island")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_ts").alias("last_ts"),
            *sum_columns("flows", "total_volume"),
        )
        .drop("island")
    )


def _merge_into_sessions(stored: DataFrame, fragments: DataFrame) -> DataFrame:
    """Merge a batch's per-minute session `fragments` into the `stored` sessions.

    Restricting the merge to the batch's sources costs two joins and extra scans. That is worthwhile
    only if the batch is much smaller than `stored`; otherwise all sessions are merged in one pass.
    """
    if size_in_bytes(stored) <= 2 * size_in_bytes(fragments):
        return _merge_session_fragments(stored.unionByName(fragments))
    # Spark would infer this filter for only one of the joins, which would prevent shuffle reuse.
    stored = stored.filter(isnotnull("src"))
    sources = fragments.select("src")
    updated = _merge_session_fragments(
        stored.join(sources, "src", "left_semi").unionByName(fragments)
    )
    return stored.join(sources, "src", "left_anti").unionByName(updated)


def _aggregate_pair_volumes(df: DataFrame) -> DataFrame:
    return df.groupBy(_PAIR_KEY).agg(*sum_columns(*_PAIR_VOLUMES))


def _upsert_pairs(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.join(new, _PAIR_KEY, "left_anti").unionByName(new)


SERVICE_HOURLY = Table(
    "service_hourly",
    "hour_start timestamp_ntz, app_name string, src_label string, "
    "flows bigint, total_volume bigint",
    partition_by="to_date(hour_start)",
)

SESSIONS = Table(
    "sessions",
    "src string, session_start timestamp_ntz, last_ts timestamp_ntz, "
    "flows bigint, total_volume bigint",
    partition_by="to_date(last_ts)",
)

# One row per address pair, window and batch. A direction with no flows has a null volume.
DIRECTIONS = Table("directions", _PAIR_SCHEMA, partition_by="flow_day")

TWO_WAY_PAIRS = Table("two_way_pairs", _PAIR_SCHEMA, partition_by="flow_day")


def start_service_hourly(
    records: DataFrame, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain `SERVICE_HOURLY`: traffic per hour, service and source host.

    Host and service names are resolved against the store's lookup tables at processing time.
    """

    def update(transaction: Transaction, batch: DataFrame) -> None:
        hosts = read_host_index(transaction)
        services = transaction.read(SERVICES)
        hour = clock.minute_to_timestamp(
            clock.floor_to(col("minute"), clock.MINUTES_PER_HOUR)
        ).alias("hour_start")
        contacts = (
            valid_flows(batch)
            .groupBy(hour, "src", "dst", "dport")
            .agg(count("*").alias("flows"), *sum_columns("total_volume"))
        )
        enriched = hosts.name(with_service(contacts, services, "inner"), hostname="src")
        labelled = enriched.withColumn("src_label", coalesce("hostname", "src"))
        transaction.upsert(
            SERVICE_HOURLY, _aggregate_hourly(labelled), _merge_hourly_totals
        )

    return start_updates(records, store, "service_hourly", update, trigger)


def start_sessions(
    records: DataFrame, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain `SESSIONS`: activity periods per source. A late flow can merge two sessions.

    Each batch reads only the date partitions that may contain a session it could extend. Within
    those partitions, a small batch recomputes only the sessions of its own sources.
    """

    def update(transaction: Transaction, batch: DataFrame) -> None:
        minute_ts = clock.minute_to_timestamp(col("minute"))
        gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
        fragments = ScratchTable(
            valid_flows(batch)
            .groupBy("src", minute_ts.alias("session_start"))
            .agg(count("*").alias("flows"), *sum_columns("total_volume"))
            .withColumn("last_ts", col("session_start")),
            first_day=F.min(to_date(col("last_ts") - gap)).cast("string"),
        )
        if not (first_day := fragments.metrics["first_day"]):
            return
        days = [day for day in transaction.partitions(SESSIONS) if day >= first_day]
        merged = _merge_into_sessions(transaction.read(SESSIONS, days), fragments.rows)
        transaction.replace_partitions(SESSIONS, days, merged)

    return start_updates(records, store, "sessions", update, trigger)


def start_two_way_pairs(
    records: DataFrame, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain `TWO_WAY_PAIRS`: address pairs with flows in both directions within one window.

    Flows are aggregated per direction rather than self-joined, so each is counted once and a busy
    pair costs no more than a quiet one. Each batch re-aggregates only the windows it affects.
    """

    def update(transaction: Transaction, batch: DataFrame) -> None:
        appended = transaction.append(
            DIRECTIONS,
            _aggregate_pair_volumes(_normalize_flow_direction(valid_flows(batch))),
        )
        tokens = materialize(appended.rows.select("file_token").distinct())
        affected = transaction.read(DIRECTIONS, appended.partitions).join(
            tokens, "file_token"
        )
        two_way_pairs = _aggregate_pair_volumes(affected).dropna(subset=_PAIR_VOLUMES)
        transaction.upsert(TWO_WAY_PAIRS, two_way_pairs, _upsert_pairs)

    return start_updates(records, store, "two_way_pairs", update, trigger)


def _normalize_flow_direction(flows: DataFrame) -> DataFrame:
    src = col("src")
    dst = col("dst")
    is_forward = col("forward")
    return (
        flows.filter(src != dst)
        .withColumn("forward", ipv4.to_int(src) < ipv4.to_int(dst))
        .select(
            clock.minute_to_date(col("minute")).alias("flow_day"),
            windows.extract_token(col("file_name")).alias("file_token"),
            when(is_forward, src).otherwise(dst).alias("address_a"),
            when(is_forward, dst).otherwise(src).alias("address_b"),
            when(is_forward, col("total_volume")).alias("volume_from_a"),
            when(~is_forward, col("total_volume")).alias("volume_from_b"),
        )
    )
