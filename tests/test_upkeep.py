from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    INVALID_RECORDS,
    MONDAY,
    collect_multiset,
    capture_name,
    make_flows_df,
    make_df,
    collect_dict,
    record,
    make_records_df,
)
from wiretally import Store, import_records, read_totals
from wiretally.jobs import history, maintenance
from wiretally.jobs.landing import write_clean_flows
from wiretally.jobs.tables import LEDGER

MINUTES_PER_DAY = 24 * 60


def make_listing_df(spark, rows, arrived_at=MONDAY):
    listing_rows = {(row[0], arrived_at) for row in rows}
    return make_df(spark, listing_rows, "file_name string, arrived_at timestamp_ntz")


def import_rows(store, rows):
    import_records(
        store, make_listing_df(store.spark, rows), make_records_df(store.spark, rows)
    )
    return store


def test_retract_matches_store_built_without_the_capture(spark, store, tmp_path):
    retained_rows = [record(port=1), record(port=2, sent=0, received=0)]
    retracted_rows = [record(port=2, minute=30), record(port=3, minute=30)]
    flows_df = make_flows_df(spark, retained_rows + retracted_rows)
    predicate = col("basename") == capture_name(30)

    changes_df = maintenance.retract(
        import_rows(store, retained_rows + retracted_rows), flows_df, predicate
    )
    expected_store = import_rows(
        Store(spark, str(tmp_path / "pristine")), retained_rows
    )
    assert collect_dict(changes_df, "dport", "action") == {2: "corrected", 3: "deleted"}
    assert collect_multiset(read_totals(store)) == collect_multiset(
        read_totals(expected_store)
    )
    assert collect_multiset(store.read(LEDGER), "file_token") == collect_multiset(
        expected_store.read(LEDGER), "file_token"
    )

    version = store.snapshot().version
    assert maintenance.retract(store, flows_df, predicate).isEmpty()
    assert store.snapshot().version == version


def test_retract_rejects_incomplete_flow_history(spark, store):
    import_rows(store, [record(), record(minute=30)])
    recent_flows_df = make_flows_df(spark, [record(minute=30)])
    with pytest.raises(ValueError, match="lack traffic"):
        maintenance.retract(store, recent_flows_df, col("basename") == capture_name(30))
    assert store.snapshot().version == 1


def test_retract_rejects_file_that_was_never_imported(spark, store):
    file_name, *fields = record(minute=30)
    rows = [record(), (file_name, *fields), (file_name.lower(), *fields)]
    import_rows(store, rows)
    with pytest.raises(ValueError, match="hold more"):
        maintenance.retract(
            store, make_flows_df(spark, rows), col("basename") == file_name
        )
    assert store.snapshot().version == 1


def test_archives_only_flows_idle_beyond_limit(spark, store):
    import_rows(
        store,
        [
            record(port=1, minute=-1),
            record(port=2),
            record(port=3, minute=-9 * MINUTES_PER_DAY),
        ],
    )
    pending_flows_df = make_flows_df(
        spark, [record(port=3, minute=21 * MINUTES_PER_DAY)]
    )

    maintenance.archive_stale_totals(store, pending_flows_df)
    assert collect_dict(store.read(maintenance.ARCHIVE), "dport", "idle_days") == {
        1: 21
    }
    assert collect_multiset(read_totals(store), "dport") == {(2,): 1, (3,): 1}

    version = store.snapshot().version
    assert maintenance.archive_stale_totals(store, pending_flows_df).isEmpty()
    assert store.snapshot().version == version


def test_late_file_updates_only_its_day_partition(spark, store):
    on_time_rows = [record(), record(minute=MINUTES_PER_DAY)]
    late_rows = [record(minute=15)]
    records_df = make_records_df(spark, on_time_rows + late_rows)
    monday = date(2026, 3, 23)
    tuesday = date(2026, 3, 24)
    assert history.update_daily_totals(
        store, make_listing_df(spark, on_time_rows), records_df
    ) == [monday, tuesday]

    late_listing_df = make_listing_df(spark, late_rows, MONDAY + timedelta(days=9))
    assert history.update_daily_totals(store, late_listing_df, records_df) == [monday]
    assert history.update_daily_totals(store, late_listing_df, records_df) == []
    assert collect_multiset(
        store.read(history.DAILY_TOTALS), "flow_day", "flows", "updated_week"
    ) == {
        (monday, 2, date(2026, 3, 30)): 1,
        (tuesday, 1, monday): 1,
    }


def test_write_clean_flows_reports_counts_when_all_rows_are_invalid(spark, tmp_path):
    report = write_clean_flows(make_records_df(spark, []), str(tmp_path / "flows"))
    assert (report.rows_read, report.rows_kept) == (5, 0)


def test_write_clean_flows_reports_counts_and_partitions_by_day(spark, tmp_path):
    records_df = make_records_df(
        spark, [record(), record(), record(minute=MINUTES_PER_DAY)]
    )
    report = write_clean_flows(records_df, str(tmp_path / "flows"))
    assert (report.rows_read, report.rows_kept, report.rows_dropped) == (
        3 + len(INVALID_RECORDS),
        3,
        len(INVALID_RECORDS),
    )
    assert sorted(
        folder.name for folder in (tmp_path / "flows").glob("flow_day=*")
    ) == [
        "flow_day=2026-03-23",
        "flow_day=2026-03-24",
    ]
