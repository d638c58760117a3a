"""Tests for importing capture folders. The malformed files are synthetic."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from unittest.mock import create_autospec

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import explode, lit, sequence

from tests.support import (
    HEADER,
    MONDAY,
    collect_multiset,
    capture_name,
    make_flows_df,
    make_df,
    collect_dict,
    record,
    write_lines,
)
from wiretally import Store, import_flows, import_records, read_totals
from wiretally.jobs import imports
from wiretally.jobs.landing import land_captures
from wiretally.jobs.recovery import run_crash_recovery_test
from wiretally.jobs.sensors import reconstruct_delivered_flows
from wiretally.jobs.tables import LEDGER, restore
from wiretally.operators.flows import aggregate_flow_totals
from wiretally.sources.dataset import SCHEMAS
from wiretally.sources.listing import list_folder
from wiretally.storage.filesystem import FileSystem
from wiretally.streaming.imports import start_folder_import


def make_csv_line(volume, port=443, application="WEB"):
    return f"10.0.0.1,10.0.0.2,{application},{port},{volume},0,0"


def make_token(minute=0, length=15):
    return capture_name(minute, length)[4:-4]


def get_single_total(store):
    (row,) = read_totals(store).collect()
    return row.total_volume, row.last_seen


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def mixed_inbox(inbox):
    """Create an inbox of valid, invalid and ignored files. Only volumes 1, 1 and 2 are ingested."""
    files = {
        capture_name(0): [
            HEADER,
            make_csv_line(1),
            make_csv_line(1),
            make_csv_line(2, "0443"),
            make_csv_line("1.5"),
            make_csv_line(""),
        ],
        capture_name(0).lower(): [HEADER, make_csv_line(100)],
        capture_name(15): [HEADER.replace("Application,", ""), make_csv_line(100)],
        capture_name(30): [HEADER, make_csv_line(100), make_csv_line(100) + ","],
        capture_name(45): [HEADER, make_csv_line(100), make_csv_line(100, port=2**31)],
        capture_name(60): [HEADER],
        capture_name(75): [],
        "TAP_notes.csv": [HEADER, make_csv_line(100)],
        f"old/{capture_name(90)}": [HEADER, make_csv_line(100)],
        "_notes": ["hello"],
    }
    for name, lines in files.items():
        write_lines(inbox / name, *lines)
    return str(inbox)


def test_import_reports_every_file_and_ingests_only_valid_files(
    store, mixed_inbox, caplog
):
    report = import_flows(store, mixed_inbox)

    assert collect_dict(report.outcomes, "file_path", "outcome") == {
        capture_name(0): "ingested",
        capture_name(0).lower(): "duplicate_window",
        capture_name(15): "missing_columns",
        capture_name(30): "overlong_line",
        capture_name(45): "wide_port",
        capture_name(60): "ingested",
        capture_name(75): "missing_columns",
        "TAP_notes.csv": "bad_name",
        f"old/{capture_name(90)}": "ignored",
        "_notes": "ignored",
    }
    counts = (
        report.new_files,
        report.ingested_files,
        report.failed_files,
        report.merged_rows,
    )
    assert counts == (7, 2, 4, 1)
    assert report.dropped_rows == 2
    assert get_single_total(store) == (4, make_token(0))
    assert collect_dict(store.read(LEDGER), "file_token", "merged_rows") == {
        make_token(0): 1,
        make_token(60): 0,
    }
    assert f"{capture_name(15)}: missing_columns Application" in caplog.text


def test_ledger_records_file_name_window_and_utc_timestamp(store, inbox):
    name = capture_name(1425).lower()
    write_lines(inbox / name, HEADER, make_csv_line(5))
    import_flows(
        store,
        str(inbox),
        now=datetime(2026, 4, 1, 2, tzinfo=timezone(timedelta(hours=2))),
    )
    window = MONDAY + timedelta(minutes=1425), MONDAY + timedelta(days=1)
    assert collect_multiset(store.read(LEDGER)) == {
        (make_token(1425), name, *window, datetime(2026, 4, 1), 1, 5): 1
    }


def test_rerun_retries_failed_files_and_skips_ingested_files(store, inbox):
    write_lines(inbox / capture_name(0), HEADER, make_csv_line(1))
    write_lines(inbox / capture_name(15), "broken")
    import_flows(store, str(inbox))
    write_lines(inbox / capture_name(0), HEADER, make_csv_line(100))
    write_lines(inbox / capture_name(15), HEADER, make_csv_line(2))

    assert import_flows(store, str(inbox)).new_files == 1
    assert get_single_total(store) == (3, make_token(15))
    assert collect_multiset(import_flows(store, str(inbox)).outcomes, "outcome") == {
        ("already_ingested",): 2
    }
    assert store.snapshot().version == 2


def test_unreadable_files_are_skipped(spark, store, tmp_path):
    inbox = tmp_path / "in box [1]"
    corrupt_file, deleted_file, valid_file = (
        capture_name(minute) for minute in (0, 15, 30)
    )
    # Hadoop writes a checksum sidecar file, so overwriting the data causes a checksum error.
    store.files.publish_text(
        str(inbox / corrupt_file), f"{HEADER}\n{make_csv_line(100)}\n"
    )
    write_lines(inbox / corrupt_file, HEADER, make_csv_line(200))
    write_lines(inbox / deleted_file, HEADER, make_csv_line(100))
    write_lines(inbox / valid_file, HEADER, make_csv_line(1))
    listing = list_folder(spark, str(inbox))
    (inbox / deleted_file).unlink()

    outcomes = collect_dict(
        imports.import_deliveries(store, listing, ["path"]).outcomes,
        "file_path",
        "outcome",
    )
    assert outcomes == {
        corrupt_file: "unreadable",
        deleted_file: "unreadable",
        valid_file: "ingested",
    }
    assert get_single_total(store) == (1, make_token(30))


def test_invalid_files_in_multiline_batch_are_skipped(store, inbox):
    names = [capture_name(15 * i) for i in range(10)]
    corrupt_file, latin1_file, headerless_file, single_line_file = names[1:9:2]
    store.files.publish_text(
        str(inbox / corrupt_file), f"{HEADER}\n{make_csv_line(100)}\n"
    )
    for name in names:
        write_lines(inbox / name, f"{HEADER},Remark", f'{make_csv_line(1)},"a\nb"')
    (inbox / latin1_file).write_text(
        f"{HEADER},Remark\n{make_csv_line(100)},caf\xe9\n", encoding="latin-1"
    )
    write_lines(inbox / headerless_file, make_csv_line(100), HEADER, make_csv_line(100))
    write_lines(
        inbox / single_line_file,
        HEADER,
        make_csv_line(10),
        make_csv_line(10),
        make_csv_line(""),
    )

    outcomes = collect_dict(
        import_flows(store, str(inbox)).outcomes, "file_path", "outcome"
    )
    failures = {
        corrupt_file: "unreadable",
        latin1_file: "not_utf8",
        headerless_file: "missing_columns",
    }
    assert outcomes == dict.fromkeys(names, "ingested") | failures
    assert get_single_total(store) == (26, make_token(135))


def test_file_modified_during_read_is_deferred_to_next_run(store, inbox, monkeypatch):
    write_lines(inbox / capture_name(0), HEADER, make_csv_line(1))
    write_lines(inbox / capture_name(15), HEADER, make_csv_line(2))
    original_read = imports.read_listed_files

    def read_with_concurrent_write(*args):
        files = original_read(*args)
        write_lines(
            inbox / capture_name(15), HEADER, make_csv_line(2), make_csv_line(4)
        )
        monkeypatch.undo()
        return files

    monkeypatch.setattr(imports, "read_listed_files", read_with_concurrent_write)
    outcomes = collect_dict(
        import_flows(store, str(inbox)).outcomes, "file_token", "outcome"
    )
    assert outcomes == {make_token(0): "ingested", make_token(15): "changed_while_read"}
    import_flows(store, str(inbox))
    assert get_single_total(store) == (7, make_token(15))


def test_empty_folder_or_empty_files_commit_nothing(store, inbox):
    assert import_flows(store, str(inbox)).outcomes.isEmpty()
    write_lines(inbox / capture_name(0))
    assert import_flows(store, str(inbox)).failed_files == 1
    assert store.snapshot().version == 0


def test_last_seen_breaks_window_end_ties_by_earliest_start_within_run(store, inbox):
    write_lines(inbox / capture_name(15), HEADER, make_csv_line(1))
    write_lines(inbox / capture_name(0, 30), HEADER, make_csv_line(2))
    import_flows(store, str(inbox))
    assert get_single_total(store) == (3, make_token(0, 30))


def test_late_arriving_windows_update_totals_but_not_last_seen(store, inbox):
    write_lines(inbox / capture_name(15), HEADER, make_csv_line(1))
    import_flows(store, str(inbox))
    write_lines(inbox / capture_name(0, 30), HEADER, make_csv_line(2))
    write_lines(inbox / capture_name(-500_000), HEADER, make_csv_line(4))
    import_flows(store, str(inbox))
    assert get_single_total(store) == (7, make_token(15))


def test_total_overflow_fails_without_committing(store, inbox):
    write_lines(inbox / capture_name(0), HEADER, make_csv_line(2**62))
    write_lines(inbox / capture_name(15), HEADER, make_csv_line(2**62))
    with pytest.raises(ArithmeticException, match="OVERFLOW"):
        import_flows(store, str(inbox))
    assert store.snapshot().version == 0


@pytest.mark.parametrize("stored_keys", [1, 50_000])
def test_upsert_overflow_fails_regardless_of_store_size(
    spark, store, inbox, stored_keys
):
    single_total_df = aggregate_flow_totals(
        make_flows_df(spark, [record(sent=2**62, received=0)])
    )
    ports = explode(sequence(lit(443), lit(442 + stored_keys)))
    restore(store, totals=single_total_df.withColumn("dport", ports))
    write_lines(inbox / capture_name(15), HEADER, make_csv_line(2**62))
    with pytest.raises(ArithmeticException, match="OVERFLOW"):
        import_flows(store, str(inbox))
    assert store.snapshot().version == 1
    assert collect_multiset(read_totals(store), "total_volume") == {
        (2**62,): stored_keys
    }


@pytest.mark.parametrize("way", ["folder", "stream", "archive"])
def test_overflow_outside_flow_totals_does_not_fail_import(spark, store, inbox, way):
    files = {
        capture_name(0): [
            make_csv_line(2**62),
            make_csv_line(2**62),
            make_csv_line(1) + ",",
        ],
        capture_name(15): [make_csv_line(2**63 - 1), make_csv_line(1, port=80)],
        capture_name(15).lower(): [make_csv_line(2**62), make_csv_line(2**62)],
    }
    for name, lines in files.items():
        write_lines(inbox / name, HEADER, *lines)
    if way == "archive":
        deliveries = [(i, name, HEADER, MONDAY) for i, name in enumerate(files)]
        lines = [
            (0, i, line)
            for i, file_lines in enumerate(files.values())
            for line in file_lines
        ]
        tables = (deliveries, SCHEMAS["inbox_files"]), (lines, SCHEMAS["inbox_lines"])
        totals = reconstruct_delivered_flows(
            *(make_df(spark, *table) for table in tables)
        )
    elif way == "stream":
        start_folder_import(
            store, str(inbox), trigger={"availableNow": True}
        ).awaitTermination()
        totals = read_totals(store)
    else:
        assert import_flows(store, str(inbox)).failed_files == 1
        assert collect_multiset(store.read(LEDGER), "merged_rows", "total_volume") == {
            (2, None): 1
        }
        totals = read_totals(store)
    assert collect_dict(totals, "dport", "total_volume") == {443: 2**63 - 1, 80: 1}


def test_quoted_newline_does_not_start_new_record(store, inbox):
    rows = make_csv_line(
        1, application='"SSH\ntunnel"'
    ) + f',"see\n{make_csv_line(500)}\n"', make_csv_line(2)
    write_lines(inbox / capture_name(0), f"{HEADER},Remark", *rows)
    write_lines(
        inbox / capture_name(15),
        f"{HEADER},Remark",
        make_csv_line(100) + ',"cut off',
        make_csv_line(100),
    )
    outcomes = collect_dict(
        import_flows(store, str(inbox)).outcomes, "file_token", "outcome"
    )
    assert outcomes == {make_token(0): "ingested", make_token(15): "unclosed_quote"}
    totals = collect_dict(read_totals(store), "application", "total_volume")
    assert totals == {"SSH\ntunnel": 1, "WEB": 2}


def test_non_utf8_file_is_ingested_only_after_reencoding(store, inbox):
    file = inbox / capture_name(0)
    content = f"{HEADER}\n{make_csv_line(1)}\n{make_csv_line(2, application='é')}\n"
    file.write_text(content, encoding="latin-1")
    assert collect_multiset(import_flows(store, str(inbox)).outcomes, "outcome") == {
        ("not_utf8",): 1
    }
    assert store.snapshot().version == 0
    file.write_text(content, encoding="utf-8")
    import_flows(store, str(inbox))
    assert collect_dict(read_totals(store), "application", "total_volume") == {
        "WEB": 1,
        "é": 2,
    }


def test_import_does_not_stat_ingested_files_or_list_subfolders(
    store, inbox, monkeypatch
):
    write_lines(inbox / capture_name(0), HEADER, make_csv_line(1))
    write_lines(inbox / "old" / "2025" / capture_name(15), HEADER, make_csv_line(100))
    write_lines(inbox / capture_name(30) / "inner", HEADER, make_csv_line(100))
    import_flows(store, str(inbox))
    with monkeypatch.context() as patch:
        spies = []
        for name in ("names", "stamp"):
            method = getattr(FileSystem, name)
            spies.append(create_autospec(method, side_effect=method))
            patch.setattr(FileSystem, name, spies[-1])
        report = import_flows(store, str(inbox))
    paths = [
        call.args[1].rpartition("/")[2] for spy in spies for call in spy.call_args_list
    ]
    assert paths == ["inbox", capture_name(30)]
    assert collect_dict(report.outcomes, "file_path", "outcome") == {
        capture_name(0): "already_ingested",
        f"old/2025/{capture_name(15)}": "ignored",
        f"{capture_name(30)}/inner": "ignored",
    }


def test_replaying_landed_records_matches_direct_import(
    spark, store, mixed_inbox, tmp_path
):
    import_flows(store, mixed_inbox)
    landed = land_captures(spark, mixed_inbox, str(tmp_path / "records"))
    replay_store = Store(spark, str(tmp_path / "replayed"))
    import_records(replay_store, landed.listing, landed.records)

    assert Counter(collect_dict(landed.files, "file_name", "outcome").values()) == {
        "landed": 4,
        "missing_columns": 2,
        "overlong_line": 1,
    }
    assert collect_multiset(read_totals(replay_store)) == collect_multiset(
        read_totals(store)
    )
    assert collect_multiset(replay_store.read(LEDGER), "basename") == collect_multiset(
        store.read(LEDGER), "basename"
    )


def test_crash_between_totals_and_ledger_writes_does_not_double_count(
    spark, store, inbox, tmp_path
):
    write_lines(inbox / capture_name(0), HEADER, make_csv_line(5))
    landed = land_captures(spark, str(inbox), str(tmp_path / "records"))
    stages = run_crash_recovery_test(store, landed.listing, landed.records)

    assert collect_multiset(stages, "stage", "ledger_files", "total_volume") == Counter(
        [("stopped", 0, 0), ("restarted", 1, 5), ("repeated", 1, 5)]
    )
    (orphaned_folder,) = store.obsolete_folders()
    assert collect_multiset(spark.read.parquet(orphaned_folder), "total_volume") == {
        (5,): 1
    }
