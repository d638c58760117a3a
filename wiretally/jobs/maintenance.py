"""Retract captures that were ingested in error, and archive inactive flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, floor, greatest, struct, when

from wiretally.functions import clock, windows
from wiretally.functions.columns import sum_if, sum_columns
from wiretally.jobs.tables import LEDGER, SERVICES, TOTALS, read_host_index
from wiretally.operators.services import with_service
from wiretally.schemas import FLOW_KEY, TOTALS_SCHEMA, VOLUMES, conform_to_schema
from wiretally.storage.scratch import ScratchTable, materialize
from wiretally.storage.store import Store, Table

ARCHIVE = Table(
    "archive",
    f"{TOTALS_SCHEMA}, last_active_ts timestamp_ntz, idle_days int, "
    "dst_hostname string, app_name string",
)

_CHANGE_COLUMNS = [*FLOW_KEY, "action", "withdrawn_volume", *VOLUMES, "last_seen"]
_SECONDS_PER_DAY = 60 * clock.MINUTES_PER_DAY


def retract(store: Store, flows: DataFrame, condition: Column) -> DataFrame:
    """Retract the ledger's captures that match `condition`, as if they had never been imported.

    `flows` are the valid flows already ingested into the store, and must reconcile with the totals
    of every affected key. `last_seen` is recomputed from the remaining captures. Returns the
    affected keys with the `action` taken, the `withdrawn_volume` and their new totals.
    """
    with store.transaction() as transaction:
        totals = transaction.read(TOTALS)
        ledger = transaction.read(LEDGER).withColumn(
            "withdrawn", condition.eqNullSafe(True)
        )
        changes = _compute_corrections(totals, flows, ledger)
        if ledger.filter("withdrawn").isEmpty():
            return changes.select(_CHANGE_COLUMNS).limit(0)
        staged_changes = ScratchTable(changes, unexplained=count_if("unexplained"))
        if staged_changes.metrics["unexplained"]:
            raise ValueError(
                "The flows lack traffic that the store has counted, or hold more."
            )
        corrected_totals = conform_to_schema(
            staged_changes.rows.filter(col("action") == "corrected"), TOTALS.schema
        )
        unchanged_totals = totals.join(staged_changes.rows, FLOW_KEY, "left_anti")
        transaction.replace(TOTALS, unchanged_totals.unionByName(corrected_totals))
        transaction.replace(LEDGER, ledger.filter(~col("withdrawn")))
    return staged_changes.rows.select(_CHANGE_COLUMNS)


def archive_stale_totals(
    store: Store, flows: DataFrame, idle_days: int = 21
) -> DataFrame:
    """Move totals that have been inactive for more than `idle_days` to the archive and return them.

    Recent `flows` count as activity even before they are imported. Idle time is measured against
    the latest event time rather than the wall clock, so a sensor outage does not expire any keys.
    """
    with store.transaction() as transaction:
        totals = transaction.read(TOTALS)
        stale_totals = _find_stale_totals(totals, flows, idle_days)
        enriched_totals = read_host_index(transaction).name(
            stale_totals, dst_hostname="dst"
        )
        enriched_totals = with_service(enriched_totals, transaction.read(SERVICES))
        enriched_totals = materialize(
            conform_to_schema(enriched_totals, ARCHIVE.schema)
        )
        if not enriched_totals.isEmpty():
            transaction.append(ARCHIVE, enriched_totals)
            transaction.replace(
                TOTALS, totals.join(enriched_totals, FLOW_KEY, "left_anti")
            )
    return enriched_totals


def _compute_corrections(
    totals: DataFrame, flows: DataFrame, ledger: DataFrame
) -> DataFrame:
    is_withdrawn = col("withdrawn")
    latest_window = col("latest_remaining")
    ingested_windows = ledger.select(
        windows.token_to_window(col("file_token")).alias("window"), is_withdrawn
    )
    affected_keys = (
        flows.join(ingested_windows, "window")
        .groupBy(*FLOW_KEY)
        .agg(
            bool_or(is_withdrawn).alias("affected"),
            struct(*sum_columns(*VOLUMES)).alias("explained"),
            F.max(when(~is_withdrawn, col("window"))).alias("latest_remaining"),
            *(
                sum_if(is_withdrawn, volume).alias(f"withdrawn_{volume}")
                for volume in VOLUMES
            ),
        )
        .filter("affected")
    )
    has_remaining_flows = latest_window.isNotNull()
    remaining_volumes = {
        volume: col(volume) - col(f"withdrawn_{volume}") for volume in VOLUMES
    }
    return totals.join(affected_keys, FLOW_KEY).select(
        *FLOW_KEY,
        when(has_remaining_flows, "corrected").otherwise("deleted").alias("action"),
        col("withdrawn_total_volume").alias("withdrawn_volume"),
        *(
            when(has_remaining_flows, remaining_volumes[volume]).alias(volume)
            for volume in VOLUMES
        ),
        windows.window_to_token(latest_window).alias("last_seen"),
        windows.end_ts(latest_window).alias("last_seen_ts"),
        "first_run",
        "last_run",
        (struct(*VOLUMES) != col("explained")).alias("unexplained"),
    )


def _find_stale_totals(
    totals: DataFrame, flows: DataFrame, idle_days: int
) -> DataFrame:
    last_activity = materialize(
        flows.groupBy(*FLOW_KEY).agg(windows.end_ts(F.max("window")).alias("active_ts"))
    )
    event_times = last_activity.select("active_ts").union(totals.select("last_seen_ts"))
    max_event_time = materialize(
        event_times.agg(F.max("active_ts").alias("now"))
    ).scalar()
    max_idle_seconds = idle_days * _SECONDS_PER_DAY
    idle_seconds = clock.seconds_between(col("last_active_ts"), max_event_time)
    return (
        totals.filter(
            clock.seconds_between(col("last_seen_ts"), max_event_time)
            > max_idle_seconds
        )
        .join(last_activity, FLOW_KEY, "left")
        .withColumn("last_active_ts", greatest("last_seen_ts", "active_ts"))
        .filter(idle_seconds > max_idle_seconds)
        .withColumn("idle_days", floor(idle_seconds / _SECONDS_PER_DAY).cast("int"))
    )
