"""Tests for restoring a store from an exported report. The malformed reports are synthetic."""

import pytest

from tests.support import (
    HEADER,
    collect_multiset,
    capture_name,
    collect_dict,
    write_lines,
)
from wiretally import (
    RestoreRefusedError,
    Store,
    export,
    import_flows,
    read_totals,
    restore_from_report,
)
from wiretally.jobs.tables import LEDGER
from wiretally.schemas import REPORT_TITLES

REPORT_HEADER = ",".join(REPORT_TITLES.values())


def make_report_line(
    src="10.0.0.1", application="WEB", port="443", last_seen="2026-03-23_00-00_00-15"
):
    return f"{src},10.0.0.2,{application},{port},3,2,1,,,,{last_seen},"


def test_restored_store_matches_source_and_resumes_imports(spark, store, tmp_path):
    inbox = tmp_path / "in"
    export_path = str(tmp_path / "out")
    applications = ["WEB", "NULL", " é\\ ", '"a,""b""\nc"']
    lines = [
        f"10.0.0.1,10.0.0.2,{application},443,3,2,1" for application in applications
    ]
    write_lines(inbox / capture_name(1425), HEADER, *lines)
    import_flows(store, str(inbox))
    export(store, export_path)

    restored_store = Store(spark, str(tmp_path / "heir"))
    assert (
        restore_from_report(
            restored_store, export_path, store.read(LEDGER)
        ).restored_rows
        == 4
    )
    assert collect_multiset(read_totals(restored_store)) == collect_multiset(
        read_totals(store)
    )
    with pytest.raises(RestoreRefusedError, match="store_in_use"):
        restore_from_report(restored_store, export_path, store.read(LEDGER))
    write_lines(inbox / capture_name(0), HEADER, *lines)
    assert import_flows(restored_store, str(inbox)).new_files == 1
    assert collect_multiset(read_totals(restored_store), "total_volume") == {(6,): 4}


def test_restore_rejects_invalid_rows(store, tmp_path):
    rows = [
        make_report_line(),
        make_report_line("::1", port=1),
        make_report_line(application='""', port=2),
        make_report_line(port=3, last_seen="x"),
    ]
    report_path = write_lines(tmp_path / "report.csv", REPORT_HEADER, *rows)
    result = restore_from_report(store, report_path, store.read(LEDGER))
    reasons = {"1": "bad_address", "2": "missing_text", "3": "bad_last_seen"}
    assert collect_dict(result.set_aside, "dport", "reason") == reasons
    assert collect_multiset(read_totals(store), "dport") == {(443,): 1}


@pytest.mark.parametrize(
    ("lines", "outcome"),
    [
        ([HEADER], "missing_columns"),
        (
            [REPORT_HEADER, make_report_line(), make_report_line(port="0443")],
            "repeated_key",
        ),
    ],
)
def test_rejected_report_leaves_store_unchanged(store, tmp_path, lines, outcome):
    with pytest.raises(RestoreRefusedError) as exc_info:
        restore_from_report(
            store, write_lines(tmp_path / "r.csv", *lines), store.read(LEDGER)
        )
    assert (exc_info.value.outcome, store.snapshot().version) == (outcome, 0)
