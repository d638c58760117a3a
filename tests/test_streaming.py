"""Test streaming jobs with late data, restarts and replayed batches. All failures are simulated."""

import os
import re
import time
from collections import Counter
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    INVALID_RECORDS,
    MONDAY,
    make_arrow_table,
    collect_multiset,
    capture_name,
    make_flows_df,
    make_df,
    collect_dict,
    record,
    rows_read,
    settings,
    write_lines,
)
from wiretally import read_report, read_totals
from wiretally.jobs.imports import DELIVERIES
from wiretally.jobs.tables import LEDGER, TOTALS, restore
from wiretally.operators.flows import aggregate_flow_totals
from wiretally.schemas import RECORDS_SCHEMA, SERVICES_SCHEMA
from wiretally.sources.streams import stream_records
from wiretally.streaming import activity, alerts, imports

MINUTES_PER_DAY = 24 * 60
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def to_datetime(minute):
    return MONDAY + timedelta(minutes=minute)


def make_token(minute=0, length=15):
    return capture_name(minute, length)[4:-4]


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a helper that writes one input batch, restarts the job and waits for it to finish."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batch(start_job, rows):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows + INVALID_RECORDS, RECORDS_SCHEMA),
            landing_dir / file_name,
        )
        start_job(
            stream_records(spark, str(landing_dir)),
            store,
            trigger=AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    return run_batch


@pytest.fixture
def lookups(spark, store):
    host_rows = [("10.0.0.0/24", "lan"), ("10.0.0.1", "desk"), ("10.0.0.1", "desk")]
    restore(
        store,
        host_entries=make_df(spark, host_rows, "address string, hostname string"),
        services=make_df(spark, [("10.0.0.2", 443, "shop")], SERVICES_SCHEMA),
    )


def test_totals_include_late_rows_and_break_ties_across_batches(store, feed):
    feed(imports.start_flow_totals, [record(minute=15), record(minute=15)])
    feed(
        imports.start_flow_totals,
        [record(length=30), record(minute=-400 * MINUTES_PER_DAY)],
    )
    assert collect_multiset(read_totals(store), "total_volume", "last_seen") == {
        (8, make_token(0, 30)): 1
    }


def test_batch_replay_after_crash_is_idempotent(store, feed, monkeypatch):
    original_publish = store.files.publish_text

    def publish_and_crash(path, text):
        original_publish(path, text)
        raise OSError("lost power")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(store.files, "publish_text", publish_and_crash)
        feed(imports.start_flow_totals, [record(sent=1, received=0)])
    feed(imports.start_flow_totals, [record(sent=10, received=0)])
    assert collect_multiset(read_totals(store), "total_volume") == {(11,): 1}


def test_batch_is_retried_after_write_conflict(spark, store, feed, monkeypatch):
    original_begin = store.begin

    def begin_with_concurrent_write():
        monkeypatch.undo()
        transaction = original_begin()
        restore(
            store, services=make_df(spark, [("10.0.0.2", 443, "shop")], SERVICES_SCHEMA)
        )
        return transaction

    monkeypatch.setattr(store, "begin", begin_with_concurrent_write)
    feed(imports.start_flow_totals, [record()])
    assert collect_multiset(read_report(store), "app_name", "total_volume") == {
        ("shop", 2): 1
    }


def test_imports_only_first_valid_delivery_per_window(store, tmp_path, caplog):
    def write_delivery(mtime, file_name, header, volume):
        line = f"10.0.0.1,10.0.0.2,WEB,443,{volume},0,0"
        os.utime(
            write_lines(tmp_path / "in" / str(mtime) / file_name, header, line),
            (mtime, mtime),
        )

    def run_import():
        imports.start_folder_import(
            store, f"{tmp_path}/in/*", trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    write_lines(tmp_path / "in" / "stray.txt", "not in any delivery")
    write_delivery(10**9 + 1, capture_name(15), "broken", 100)
    write_delivery(10**9 + 2, capture_name(15).lower(), HEADER, 1)
    write_delivery(10**9 + 3, capture_name(15), HEADER, 100)
    write_delivery(10**9 + 4, capture_name(0, 30), HEADER, 2)
    write_delivery(10**9 + 5, f"day=1/{capture_name(90)}", HEADER, 100)
    run_import()
    write_delivery(10**9 + 6, capture_name(15), HEADER, 100)
    write_delivery(1, capture_name(-MINUTES_PER_DAY), HEADER, 4)
    run_import()
    write_lines(tmp_path / "in" / "last" / capture_name(45))
    run_import()

    assert collect_multiset(read_totals(store), "total_volume", "last_seen") == {
        (7, make_token(15)): 1
    }
    assert store.read(LEDGER).count() == 3
    failed_df = store.read(DELIVERIES).filter("outcome = 'missing_columns'")
    assert collect_multiset(failed_df, "file_token") == {
        (make_token(15),): 1,
        (make_token(45),): 1,
    }
    assert f"{capture_name(45)}: missing_columns" in caplog.text


def test_folder_sync_imports_file_repaired_in_place(store, tmp_path):
    input_dir = tmp_path / "in [1]"
    line = "10.0.0.1,10.0.0.2,WEB,443,1,0,0"
    write_lines(input_dir / capture_name(0), "broken")
    imports.start_folder_sync(
        store, str(input_dir), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    write_lines(input_dir / capture_name(0), HEADER, line)
    imports.start_folder_sync(
        store, str(input_dir), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert collect_multiset(read_totals(store), "total_volume") == {(1,): 1}


def test_running_sync_imports_repaired_file_without_new_files(store, tmp_path):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)

    write_lines(tmp_path / "in" / capture_name(0), "broken")
    query = imports.start_folder_sync(
        store, str(tmp_path / "in"), {"processingTime": "1 second"}
    )
    try:
        wait_for(lambda: query.lastProgress)
        write_lines(
            tmp_path / "in" / capture_name(0), HEADER, "10.0.0.1,10.0.0.2,WEB,443,1,0,0"
        )
        wait_for(lambda: store.snapshot().version)
    finally:
        query.stop()
    assert collect_multiset(read_totals(store), "total_volume") == {(1,): 1}


def test_late_row_updates_its_event_time_hour(store, lookups, feed):
    feed(
        activity.start_service_hourly,
        [record(), record(minute=MINUTES_PER_DAY), record(port=1)],
    )
    feed(activity.start_service_hourly, [record(minute=59), record("8.8.8.8")])
    assert collect_multiset(store.read(activity.SERVICE_HOURLY)) == Counter(
        [
            (to_datetime(0), "shop", "desk", 2, 4),
            (to_datetime(0), "shop", "8.8.8.8", 1, 2),
            (to_datetime(MINUTES_PER_DAY), "shop", "desk", 1, 2),
        ]
    )


def test_late_row_merges_two_sessions(store, feed):
    feed(activity.start_sessions, [record(), record(minute=120), record(minute=181)])
    assert store.read(activity.SESSIONS).count() == 3
    feed(activity.start_sessions, [record(minute=60)])
    assert collect_multiset(store.read(activity.SESSIONS)) == Counter(
        [
            ("10.0.0.1", to_datetime(0), to_datetime(120), 3, 6),
            ("10.0.0.1", to_datetime(181), to_datetime(181), 1, 2),
        ]
    )


def test_session_spans_midnight_without_rewriting_older_partitions(store, feed):
    initial_rows = [
        record(minute=-3 * MINUTES_PER_DAY),
        record(minute=-30),
        record("10.0.0.9", minute=-30),
    ]
    feed(activity.start_sessions, initial_rows)
    oldest_part = store.snapshot().parts["sessions"][0]
    feed(activity.start_sessions, [record(minute=30)])
    assert oldest_part in store.snapshot().parts["sessions"]
    assert sorted(
        collect_multiset(
            store.read(activity.SESSIONS), "src", "session_start", "last_ts"
        )
    ) == [
        (
            "10.0.0.1",
            to_datetime(-3 * MINUTES_PER_DAY),
            to_datetime(-3 * MINUTES_PER_DAY),
        ),
        ("10.0.0.1", to_datetime(-30), to_datetime(30)),
        ("10.0.0.9", to_datetime(-30), to_datetime(-30)),
    ]


@pytest.mark.parametrize(("size", "scans_of_batch"), [(4000, 2), (10, 3)])
def test_batch_scans_stored_sessions_once(spark, store, feed, size, scans_of_batch):
    source_ips = [f"10.1.{n // 250}.{n % 250}" for n in range(5000)]
    feed(activity.start_sessions, [record(src) for src in source_ips])
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), rows_read(spark) as row_counts:
        feed(
            activity.start_sessions,
            [record(src, minute=60) for src in source_ips[:size]],
        )
    assert collect_multiset(store.read(activity.SESSIONS), "flows") == {
        (2,): size,
        (1,): 5000 - size,
    }
    assert sum(row_counts) <= 5000 + scans_of_batch * size + len(INVALID_RECORDS)


@pytest.mark.parametrize("bystanders", [1, 5000])
def test_duplicates_nulls_and_empty_batches_preserve_unrelated_sessions(
    store, feed, bystanders
):
    source_ips = [f"10.1.{n // 250}.{n % 250}" for n in range(bystanders)]
    unrelated_rows = [
        record(src, minute=minute) for src in source_ips for minute in (0, 60, 121)
    ]
    feed(activity.start_sessions, [*unrelated_rows, record(), record()])
    feed(activity.start_sessions, [])
    feed(
        activity.start_sessions,
        [record(), record(minute=60), record(None, minute=90)] * 2,
    )
    unchanged_sessions = [
        (to_datetime(0), to_datetime(60), 2, 4),
        (to_datetime(121), to_datetime(121), 1, 2),
    ]
    assert collect_multiset(store.read(activity.SESSIONS)) == Counter(
        [
            ("10.0.0.1", to_datetime(0), to_datetime(60), 6, 12),
            *((src, *session) for src in source_ips for session in unchanged_sessions),
        ]
    )


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (imports.start_flow_totals, TOTALS),
        (activity.start_service_hourly, activity.SERVICE_HOURLY),
        (activity.start_sessions, activity.SESSIONS),
    ],
)
def test_read_after_small_batch_needs_no_shuffle_or_aggregation(
    store, lookups, feed, capsys, start, table
):
    feed(
        start, [record(f"10.1.{n // 250}.{n % 250}") for n in range(5000)] + [record()]
    )
    feed(start, [record()])
    store.read(table).explain()
    assert not re.search("Exchange|Sort|Aggregate|Window|Join", capsys.readouterr().out)
    assert collect_multiset(store.read(table), "total_volume") == {(2,): 5000, (4,): 1}


def test_two_way_pairs_match_across_restarts_and_count_each_flow_once(store, feed):
    forward = partial(record, "10.0.0.9", "10.0.0.10")
    reverse = partial(record, "10.0.0.10", "10.0.0.9")
    feed(
        activity.start_two_way_pairs,
        [forward(), forward(), reverse(minute=15), record(dst="10.0.0.1")],
    )
    assert store.read(activity.TWO_WAY_PAIRS).isEmpty()
    feed(activity.start_two_way_pairs, [reverse(port=1), reverse(port=2)])
    feed(activity.start_two_way_pairs, [reverse(sent=-5)])
    assert collect_multiset(store.read(activity.TWO_WAY_PAIRS).drop("flow_day")) == {
        (make_token(), "10.0.0.9", "10.0.0.10", 4, 0): 1
    }


def test_new_flow_raises_one_alert_in_its_first_batch(spark, store, lookups, feed):
    restore(store, totals=aggregate_flow_totals(make_flows_df(spark, [record(port=1)])))
    feed(alerts.start_new_flow_alerts, [record(port=1), record(port=2, minute=30)] * 2)
    feed(
        alerts.start_new_flow_alerts,
        [record(port=2), record(port=3, minute=-MINUTES_PER_DAY)],
    )
    alerts_df = store.read(alerts.NEW_FLOW_ALERTS)
    assert collect_dict(alerts_df, "dport", "seen_token") == {
        2: make_token(30),
        3: make_token(-MINUTES_PER_DAY),
    }
    assert collect_multiset(alerts_df, "src_hostname", "dst_hostname") == {
        ("desk", "lan"): 2
    }


def test_fanout_accumulates_across_batches_and_midnight(store, feed):
    start_job = partial(alerts.start_fanout_alerts, min_endpoints=3)
    feed(
        start_job,
        [
            record(port=1, minute=-30),
            record(port=2, minute=-16),
            record(port=2, minute=-15),
        ],
    )
    assert store.read(alerts.FANOUT_ALERTS).isEmpty()
    feed(start_job, [record(dst="10.0.0.3", port=1, minute=14)])
    feed(start_job, [record(port=3, minute=-45)])
    assert collect_multiset(store.read(alerts.FANOUT_ALERTS).drop("src")) == Counter(
        [
            (to_datetime(-75), 3, 1),
            (to_datetime(-60), 3, 1),
            (to_datetime(-45), 4, 2),
            (to_datetime(-30), 3, 2),
        ]
    )


def test_fanout_bounds_rows_per_task_for_skewed_source(spark, store, feed, monkeypatch):
    monkeypatch.setattr(alerts, "_CONTACTS_PER_TASK", 20, raising=False)
    port_scan_rows = [record(dst=f"10.0.1.{n // 2}", port=n % 2) for n in range(500)]
    feed(alerts.start_fanout_alerts, port_scan_rows + port_scan_rows[:10])
    assert collect_multiset(
        store.read(alerts.FANOUT_ALERTS), "endpoints", "destinations"
    ) == {(500, 250): 4}

    contacts_df = store.read(alerts.CONTACTS)
    rows_per_file = collect_multiset(contacts_df.selectExpr("input_file_name()"))
    assert rows_per_file.total() == 500 and max(rows_per_file.values()) <= 2 * 20
    candidates_df = alerts._select_recount_candidates(contacts_df, contacts_df, 20)
    rows_per_partition = collect_multiset(
        candidates_df.selectExpr("spark_partition_id()")
    )
    assert (
        rows_per_partition.total() == 4 * 500
        and max(rows_per_partition.values()) <= 2 * 4 * 20
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_fanout_recount_scans_nearby_contacts_once(spark, store, feed, broadcast_bytes):
    def count_scans(minute):
        with rows_read(spark) as row_counts:
            feed(
                alerts.start_fanout_alerts,
                [record(port=n, minute=minute) for n in range(2000)],
            )
        return sum(row_counts) // 2000

    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 1,
    }
    # Storing a batch takes three scans and the recount takes one. Earlier contacts in range
    # add two more: one to count them and one for the recount.
    with settings(spark, cluster_conf):
        assert [count_scans(0), count_scans(60), count_scans(105)] == [4, 4, 6]
    assert collect_multiset(store.read(alerts.FANOUT_ALERTS), "endpoints") == {
        (2000,): 11
    }


def test_fanout_handles_window_boundaries_and_ignores_duplicates_and_nulls(store, feed):
    start_job = partial(alerts.start_fanout_alerts, min_endpoints=2)
    feed(start_job, [])
    feed(
        start_job, [record(port=1, minute=minute) for minute in (-60, -45, 45, 60)] * 2
    )
    feed(
        start_job,
        [record(port=1, minute=45), record(None, port=2), record(dst=None, port=3)],
    )
    assert store.read(alerts.FANOUT_ALERTS).isEmpty()
    feed(start_job, [record(port=2)] * 2)
    feed(start_job, [])
    assert collect_multiset(store.read(alerts.FANOUT_ALERTS).drop("src")) == Counter(
        [(to_datetime(-45), 2, 1), (to_datetime(0), 2, 1)]
    )
