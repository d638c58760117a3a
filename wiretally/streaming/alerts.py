"""Streaming alerts on raw records, emitted in the same micro-batch that triggers them."""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
)
from pyspark.sql.streaming import StreamingQuery

from wiretally.functions import clock, windows
from wiretally.jobs.tables import TOTALS, read_host_index
from wiretally.operators.flows import valid_flows
from wiretally.schemas import FLOW_KEY, FLOW_KEY_SCHEMA
from wiretally.session import shuffle_partitions
from wiretally.storage.scratch import ScratchTable, materialize
from wiretally.storage.store import Snapshot, Store, Table, Transaction
from wiretally.streaming.sink import Trigger, start_updates

# Most contacts are distinct, so a task's aggregation state is about as large as its input.
_CONTACTS_PER_TASK = 250_000


def _upsert_fanout_alerts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.join(new, ["period_start", "src"], "left_anti").unionByName(new)


NEW_FLOW_ALERTS = Table(
    "new_flow_alerts",
    f"{FLOW_KEY_SCHEMA}, src_hostname string, dst_hostname string, seen_token string",
    bucket_by=FLOW_KEY,
)

# One row per source, endpoint and 15-minute `slot`, deduplicated only within each batch.
CONTACTS = Table(
    "contacts",
    "flow_day date, slot bigint, src string, dst string, dport int",
    partition_by="flow_day",
)

FANOUT_ALERTS = Table(
    "fanout_alerts",
    "period_start timestamp_ntz, src string, endpoints bigint, destinations bigint",
    partition_by="to_date(period_start)",
)


def start_new_flow_alerts(
    records: DataFrame, store: Store, trigger: Trigger = None
) -> StreamingQuery:
    """Append one row to `NEW_FLOW_ALERTS` for each flow key missing from the store's totals."""

    def update(transaction: Transaction, batch: DataFrame) -> None:
        token = windows.window_to_token(F.min("window")).alias("seen_token")
        new_flows = filter_unknown_keys(
            transaction, valid_flows(batch).groupBy(*FLOW_KEY).agg(token)
        )
        alerts = read_host_index(transaction).name(
            new_flows, src_hostname="src", dst_hostname="dst"
        )
        transaction.append(NEW_FLOW_ALERTS, alerts)

    return start_updates(records, store, "new_flow_alerts", update, trigger)


def filter_unknown_keys(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Return the `rows` whose flow key is in neither `TOTALS` nor `NEW_FLOW_ALERTS`.

    Both tables are bucketed by flow key, so the anti joins do not shuffle them.
    """
    for table in (TOTALS, NEW_FLOW_ALERTS):
        rows = rows.join(snapshot.read_by_key(table), FLOW_KEY, "left_anti")
    return rows


def start_fanout_alerts(
    records: DataFrame, store: Store, min_endpoints: int = 20, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain `FANOUT_ALERTS`: sources that contact at least `min_endpoints` endpoints in an hour.

    Counts are exact, over one-hour periods that slide every 15 minutes. Each batch recounts only
    the periods it affects, and only for sources with at least `min_endpoints / 4` contacts in one
    of the period's slots. Contacts are repartitioned before aggregation, and the number of
    partitions scales with the number of contacts.
    """

    def update(transaction: Transaction, batch: DataFrame) -> None:
        slot = clock.floor_to(col("minute"), clock.MINUTES_PER_QUARTER_HOUR).alias(
            "slot"
        )
        flows = valid_flows(batch).select(slot, "src", "dst", "dport")
        staged = ScratchTable(flows, size=count("*"), slots=collect_set("slot"))
        if not (slots := staged.metrics["slots"]):
            return
        max_contacts = (
            staged.metrics["size"]
            + _scan_contacts_for_slots(transaction, slots).count()
        )
        num_partitions = _num_partitions_for_contacts(
            store.spark, staged.metrics["size"]
        )
        # Range partitioning by time clusters each day's rows, so each task writes only a few files.
        contacts = staged.rows.repartitionByRange(
            num_partitions, *flows.columns
        ).distinct()
        contacts_with_day = contacts.withColumn(
            "flow_day", clock.minute_to_date(col("slot"))
        )
        transaction.append(CONTACTS, contacts_with_day, shuffle=False)
        new_slots = store.spark.createDataFrame(pa.table({"slot": slots})).coalesce(1)
        alerts = (
            _select_recount_candidates(
                _scan_contacts_for_slots(transaction, slots),
                new_slots,
                min_endpoints,
                max_contacts,
            )
            .groupBy("period", "src", "dst")
            .agg(count_distinct("dport").alias("ports"))
            .groupBy(
                clock.minute_to_timestamp(col("period")).alias("period_start"), "src"
            )
            .agg(F.sum("ports").alias("endpoints"), count("*").alias("destinations"))
            .filter(col("endpoints") >= min_endpoints)
        )
        transaction.upsert(FANOUT_ALERTS, alerts, _upsert_fanout_alerts)

    return start_updates(records, store, "fanout_alerts", update, trigger)


def _num_partitions_for_contacts(spark: SparkSession, num_contacts: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, -(-num_contacts // _CONTACTS_PER_TASK)
    )


def _scan_contacts_for_slots(snapshot: Snapshot, slots: list[int]) -> DataFrame:
    """Return a scan covering all contacts that share a one-hour period with any of `slots`."""
    margin = clock.MINUTES_PER_HOUR - clock.MINUTES_PER_QUARTER_HOUR
    epoch = date(1970, 1, 1)
    bounds = [slot + offset for slot in slots for offset in (-margin, margin)]
    days = {epoch + timedelta(days=bound // clock.MINUTES_PER_DAY) for bound in bounds}
    return snapshot.read(CONTACTS, days).filter(
        col("slot").between(min(bounds), max(bounds))
    )


def _select_recount_candidates(
    contacts: DataFrame, new: DataFrame, min_endpoints: int, size: int | None = None
) -> DataFrame:
    """Return the `contacts` of each `period` and source for which `new` slots may trigger an alert.

    The result is partitioned by period, source and destination, so that a network scan from one
    source is spread across all tasks. `size` is an upper bound on the number of `contacts`; if it
    is omitted, they are counted first.
    """
    offsets = range(0, clock.MINUTES_PER_HOUR, clock.MINUTES_PER_QUARTER_HOUR)
    periods_of_slot = explode(array(*(col("slot") - offset for offset in offsets)))
    slots_of_period = explode(array(*(col("period") + offset for offset in offsets)))
    periods = new.select(periods_of_slot.alias("period")).distinct()
    period_slots = materialize(periods.withColumn("slot", slots_of_period))
    affected = contacts.join(period_slots, "slot", "left_semi")
    num_partitions = _num_partitions_for_contacts(
        contacts.sparkSession, size or affected.count()
    )
    join_key = ["src", "slot"]
    # The count and the join reuse one scan and shuffle only if they use the same columns and
    # partitioning. Spark plans a join with at least the session's number of shuffle partitions.
    join_partitions = max(num_partitions, shuffle_partitions(contacts.sparkSession))
    affected = affected.repartition(join_partitions, *join_key)
    candidates = (
        affected.groupBy(join_key)
        .agg(expr("count(dst, dport)").alias("count"))
        .filter(col("count") * len(offsets) >= min_endpoints)
        .join(period_slots, "slot")
        .select("period", "src")
        .distinct()
    )
    # Use a shuffle hash join built on the candidates; a sort-merge join would sort all contacts.
    candidate_slots = (
        candidates.withColumn("slot", slots_of_period)
        .repartition(join_partitions, *join_key)
        .hint("shuffle_hash")
    )
    return affected.join(candidate_slots, join_key).repartition(
        num_partitions, "period", "src", "dst"
    )
