"""Test each report's tie-breaking and thresholds on small inputs against hand-computed results.

By default, a flow goes from A to B on port 443 in the first 15 minutes of Monday and carries one
unit of traffic in each direction. All data errors are synthetic.
"""

import hashlib
from collections import Counter
from datetime import timedelta

import pytest

from tests import awkward_network
from tests.support import HEADER, MONDAY, collect_multiset, capture_name, record
from wiretally.plans import captures, naming, security, topology, usage

A = "10.0.0.1"
B = "10.0.0.2"
C = "10.0.0.3"
NINE = "10.0.0.9"
TEN = "10.0.0.10"
EXTERNAL_IP = "8.8.8.8"
DAY, WEEK = 1440, 7 * 1440
HOSTS_HEADER = "Address,Hostname"
SERVICES_HEADER = "Destination Address,Destination Port,AppName"


def to_datetime(minute):
    return MONDAY + timedelta(minutes=minute)


def date_of_day(day_offset=0):
    return to_datetime(day_offset * DAY).date()


def make_token(minute=0, length=15):
    return capture_name(minute, length)[4:-4]


def make_service_rows(*addresses, port=443):
    return [(address, port, f"on {address}") for address in addresses]


def editions(*files):
    """Build the lookup tables from one (kind, arrival minute, header, *lines) tuple per file."""
    return {
        "lookup_files": [
            (i, kind, header, to_datetime(minute))
            for i, (kind, minute, header, *_) in enumerate(files)
        ],
        "lookup_lines": [
            (0, i, line) for i, file in enumerate(files) for line in file[3:]
        ],
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, flow_records=(), **tables):
        awkward_network.write(tmp_path, {"flow_records": flow_records, **tables})
        return plan(spark, str(tmp_path))

    return run_plan


def assert_rows(df, *expected_rows):
    assert collect_multiset(df) == Counter(expected_rows)


def test_window_end_rolls_over_to_next_day_when_not_after_start(run):
    names = [
        "tap_2026-03-23_00-00_00-00.CSV",
        "TAP_2026-03-23_23-45_24-00.csv",
        " TAP_.csv",
    ]
    assert_rows(
        run(
            captures.capture_discovery, capture_files=[(name, MONDAY) for name in names]
        ),
        (
            names[0],
            "capture",
            "2026-03-23_00-00_00-00",
            to_datetime(0),
            to_datetime(DAY),
            1440,
        ),
        (names[1], "bad_name", None, None, None, None),
        (names[2], "ignored", None, None, None, None),
    )


def test_pending_captures_match_ledger_by_token_only(run):
    early, imported, late = (capture_name(minute) for minute in (0, 15, 30))
    files = [(name, MONDAY) for name in (late, early.lower(), early, imported.lower())]
    ledger = [(make_token(15), imported, MONDAY)]
    rows = [record(), record(src=None)]
    assert_rows(
        run(captures.pending_captures, rows, capture_files=files, stored_ledger=ledger),
        (early, make_token(), to_datetime(0), to_datetime(15), 1, 2, True),
        (early.lower(), make_token(), to_datetime(0), to_datetime(15), 2, 0, True),
        (late, make_token(30), to_datetime(30), to_datetime(45), 3, 0, False),
    )


def test_rejected_record_reports_first_validation_error(run):
    rows_by_reason = {
        "bad_file_name": ("notes.csv", *record(src=None)[1:]),
        "missing_text": record(app="", port="x"),
        "bad_number": record(src="::1", port=2**63),
        "bad_address": record(dst="10.0.0.02", port=2**31),
        "wide_port": record(port=2**31),
    }
    valid_row = record(app=" ", port=2**31 - 1, sent=-5)
    result = run(captures.rejected_flow_records, [*rows_by_reason.values(), valid_row])
    assert_rows(result, *((*row, reason) for reason, row in rows_by_reason.items()))


def test_rollup_normalizes_ports_but_not_application_names(run):
    assert_rows(
        run(
            captures.per_file_rollup,
            [record(), record(port="+0443"), record(app="web")],
        ),
        (capture_name(), A, B, "WEB", 443, make_token(), to_datetime(15), 2, 4, 2, 2),
        (capture_name(), A, B, "web", 443, make_token(), to_datetime(15), 1, 2, 1, 1),
    )


def test_row_can_count_toward_multiple_quality_metrics(run):
    unbalanced_row = (*record(port=65536, sent=-1)[:5], "7", "1", "-1")
    rows = [
        record(port=65535),
        record(port=65535),
        unbalanced_row,
        record(app=""),
        record(app=None),
    ]
    assert_rows(
        run(captures.capture_quality_stats, rows, capture_files=[("empty", MONDAY)]),
        (capture_name(), 5, 1, 3, 2, 1, 1, 1),
        ("empty", 0, 0, 0, 0, 0, 0, 0),
    )


def test_deliveries_are_grouped_by_exact_header(run):
    renamed_header = HEADER.replace("Application", "App")
    line = ",".join(record()[1:])
    files = [
        (i, capture_name(), header, to_datetime(i))
        for i, header in enumerate([HEADER, renamed_header, HEADER])
    ]
    lines = [(0, 0, line), (1, 0, line + ","), (2, 1, line), (3, 2, "")]
    assert_rows(
        run(captures.capture_header_variants, inbox_files=files, inbox_lines=lines),
        (HEADER, None, 2, to_datetime(0), to_datetime(2), 2, 1, 1),
        (renamed_header, "Application", 1, to_datetime(1), to_datetime(1), 1, 0, 0),
    )


def test_adjacent_and_nested_windows_leave_no_coverage_gap(run):
    windows = [(0, 60), (15, 15), (60, 15), (90, 15), (106, 15)]
    rows = [record(minute=minute, length=length) for minute, length in windows]
    files = [(capture_name(75), MONDAY), (capture_name(90), MONDAY)]
    rows.append(record(app="", minute=75))
    assert_rows(
        run(captures.capture_coverage_gaps, rows, capture_files=files),
        (to_datetime(75), to_datetime(90), 15, 1),
        (to_datetime(105), to_datetime(106), 1, 0),
    )


def test_overlapping_captures_exclude_adjacent_windows(run):
    rows = [
        record(),
        record(),
        record(port=1),
        record(minute=14, sent=9),
        record(minute=29),
    ]
    result = run(captures.overlapping_captures, rows)
    assert_rows(result, (capture_name(), capture_name(14), 1, 1, 4, 10))


def test_file_is_late_only_when_delay_exceeds_one_hour(run):
    files = [
        (capture_name(0), to_datetime(75)),
        (capture_name(15), to_datetime(90.01)),
        (capture_name(DAY), to_datetime(DAY)),
    ]
    rows = [record(), record(minute=15, sent=4), record(minute=30)]
    assert_rows(
        run(captures.late_traffic_by_day, rows, capture_files=files),
        (date_of_day(), 2, 1, 3600, 7, 5),
        (date_of_day(1), 1, 0, -900, 0, 0),
    )


def test_lookup_file_gets_first_matching_outcome(run):
    tables = editions(
        ("hosts", 0, " hostname,ADDRESS", f"a,{A}", "", "b,::1"),
        ("hosts", 0, "Address", "a,b"),
        ("services", 0, SERVICES_HEADER, f"x,{2**31},a", "x,1,a,"),
        ("services", 0, SERVICES_HEADER, f"x,{2**31},a", "x,1,a", "x,1,a"),
        ("services", 0, SERVICES_HEADER, f"x,{2**31},", "x,1,a", "x,01,a"),
        ("Hosts", 0, HOSTS_HEADER),
    )
    assert_rows(
        run(naming.lookup_file_outcomes, **tables),
        (0, "hosts", "loadable", 2, 1, 1),
        (1, "hosts", "missing_columns", 1, None, None),
        (2, "services", "overlong_line", 2, None, None),
        (3, "services", "wide_port", 3, None, None),
        (4, "services", "repeated_key", 3, None, None),
    )


def test_service_key_conflicts_use_numeric_port_within_each_file(run):
    lines = "x,443,b", "x,0443,B", "x,443,b", "x ,443,c", "x,443,z,overlong"
    tables = editions(
        *(
            ("services", 0, SERVICES_HEADER, *file_lines)
            for file_lines in (lines, lines[:1])
        )
    )
    assert_rows(
        run(naming.service_key_conflicts, **tables), (0, "x", 443, 3, 2, "B", "b")
    )


def test_rejected_host_entry_reports_first_validation_error(run):
    entries_by_reason = {
        "no_address": ("\u3000", None),
        "no_hostname": ("::1", "\t"),
        "bad_address": ("10.0.0.0 /33", "a"),
        "bad_suffix": ("10.0.0.0/255.0.255.0", "a"),
    }
    valid_entry = (" 10.0.0.77/0.0.0.255 ", "a")
    result = run(
        naming.rejected_host_entries,
        host_entries=[*entries_by_reason.values(), valid_entry],
    )
    assert_rows(
        result, *((*entry, reason) for reason, entry in entries_by_reason.items())
    )


NESTED_RANGES = [
    ("10.0.0.0/8", "all"),
    ("10.0.0.0/31", "b"),
    (f"{A}/255.255.255.254", "B"),
    (A, "desk"),
]


def test_range_matches_rank_by_longest_prefix_with_inclusive_bounds(run):
    assert_rows(
        run(
            naming.host_range_matches,
            [record(), record(EXTERNAL_IP)],
            host_entries=NESTED_RANGES,
        ),
        (A, f"{A}/32", 32, "desk", 1),
        (A, "10.0.0.0/31", 31, "B", 2),
        (A, "10.0.0.0/8", 8, "all", 3),
        (B, "10.0.0.0/8", 8, "all", 1),
    )


def test_range_tree_deduplicates_equivalent_notations(run):
    assert_rows(
        run(naming.host_range_tree, host_entries=NESTED_RANGES),
        ("10.0.0.0/8", "all", 1, 1, None, 0),
        ("10.0.0.0/31", "B", 2, 2, "10.0.0.0/8", 1),
        (f"{A}/32", "desk", 1, 1, "10.0.0.0/31", 2),
    )


def test_range_is_unused_if_unmatched_or_always_shadowed(run):
    assert_rows(
        run(
            naming.unused_host_ranges,
            [record()],
            host_entries=[*NESTED_RANGES, (C, "idle")],
        ),
        ("10.0.0.0/31", "B", 1, "shadowed"),
        (f"{C}/32", "idle", 0, "silent"),
    )


def test_flatten_splits_on_hostname_change_and_merges_adjacent_ranges(run):
    entries = [
        ("0.0.0.0/29", "a"),
        ("0.0.0.2", "b"),
        ("0.0.0.4", "a"),
        ("0.0.0.8", "a"),
    ]
    entries += [("0.0.0.10", "a"), ("255.255.255.255", "z")]
    assert_rows(
        run(naming.flatten_host_ranges, host_entries=entries),
        *[
            (0, 1, "a"),
            (2, 2, "b"),
            (3, 8, "a"),
            (10, 10, "a"),
            (2**32 - 1, 2**32 - 1, "z"),
        ],
    )


HOST_RENAME_VERSIONS = editions(
    ("hosts", 15, HOSTS_HEADER, f"{A},old"),
    ("hosts", 30, HOSTS_HEADER, f"{A},refused,"),
    ("hosts", 45, HOSTS_HEADER, f"{A},old", f"{A},other"),
    ("hosts", 60.5, HOSTS_HEADER),
    ("hosts", 90, HOSTS_HEADER, f"{A},old"),
    ("hosts", 90, HOSTS_HEADER, f"{A},new"),
)


def test_reinstated_hostname_starts_new_validity_period(run):
    assert_rows(
        run(naming.host_name_history, **HOST_RENAME_VERSIONS),
        (f"{A}/32", 0, "old", to_datetime(15), to_datetime(60.5)),
        (f"{A}/32", 4, "old", to_datetime(90), to_datetime(90)),
        (f"{A}/32", 5, "new", to_datetime(90), None),
    )


def test_hostname_uses_lookup_version_as_of_flow_start(run):
    rows = [record(minute=minute) for minute in (14, 15, 30, 60, 61, 90)]
    assert_rows(
        run(naming.point_in_time_hostnames, rows, **HOST_RENAME_VERSIONS),
        (A, None, 2, 4, to_datetime(14), to_datetime(61)),
        (A, "old", 3, 6, to_datetime(15), to_datetime(60)),
        (A, "new", 1, 2, to_datetime(90), to_datetime(90)),
    )


def test_flow_counts_once_per_unnamed_subnet(run):
    rows = [record(), record(dst=EXTERNAL_IP), record(C, C), record(C, A)]
    assert_rows(
        run(naming.unnamed_subnets, rows, host_entries=[(C, "named")]),
        ("10.0.0.0/24", 2, 3, 6),
        ("8.8.8.0/24", 1, 1, 2),
    )


def test_unmapped_service_requires_two_distinct_clients(run):
    rows = [
        record(src, dst, app)
        for src, app in ((A, "b"), (C, "B"))
        for dst in (B, TEN, EXTERNAL_IP)
    ]
    rows += [record(port=1)] * 2
    result = run(
        naming.unmapped_services, rows, service_map=make_service_rows(f"{B} ", TEN)
    )
    assert_rows(result, (B, 443, None, 2, 2, 4, "B"))


def test_fully_named_flow_requires_source_destination_and_service_names(run):
    rows = [
        record(),
        record(port=1),
        record(EXTERNAL_IP),
        record(EXTERNAL_IP, EXTERNAL_IP, minute=DAY),
    ]
    assert_rows(
        run(
            naming.naming_coverage_daily,
            rows,
            host_entries=NESTED_RANGES,
            service_map=make_service_rows(B),
        ),
        (date_of_day(), 3, 6, 2, 3, 2, 1, 2),
        (date_of_day(1), 1, 2, 0, 0, 0, 0, 0),
    )


def test_unique_key_ignores_application_and_last_seen_ties_use_earlier_start(run):
    rows = [record(minute=15), record(app="a", length=30)]
    (row,) = run(usage.totals_by_unique_key, rows).collect()
    expected_key = hashlib.md5(f"{A}|{B}|443".encode()).hexdigest()
    assert tuple(row) == (
        A,
        B,
        443,
        expected_key,
        ["WEB", "a"],
        4,
        2,
        2,
        make_token(0, 30),
    )


def test_self_flow_counts_as_source_and_destination_but_not_as_peer(run):
    rows = [record(sent=5), record(B, A, minute=15), record(A, A, sent=10, minute=30)]
    assert_rows(
        run(usage.address_inventory, rows, host_entries=[(A, "desk")]),
        (A, "desk", 2, 2, 17, 13, 1, to_datetime(0), to_datetime(30)),
        (B, None, 1, 1, 2, 6, 1, to_datetime(0), to_datetime(15)),
    )


def test_conversation_addresses_are_ordered_numerically(run):
    rows = [
        record(TEN, NINE, sent=5),
        record(NINE, TEN, received=20),
        record(A, A, sent=3),
    ]
    result = run(usage.conversation_totals, rows)
    assert_rows(result, (NINE, TEN, 1, 1, 2, 25, 27), (A, A, 1, 0, 3, 1, 4))


def test_traffic_matrix_groups_addresses_by_hostname(run):
    rows = [record(), record(), record(B, A), record(dst=C)]
    entries = [(A, "lan"), (B, "lan")]
    assert_rows(
        run(usage.host_traffic_matrix, rows, host_entries=entries),
        ("lan", "lan", 2, 3, 6, 3, 3),
        ("lan", C, 1, 1, 2, 1, 1),
    )


def test_top_talkers_break_ties_lexicographically_and_keep_top_ten(run):
    rows = [record(f"10.0.0.{host}") for host in range(1, 12)] + [
        record(sent=-1, minute=DAY)
    ]
    expected_ranks = enumerate([1, 10, 11, 2, 3, 4, 5, 6, 7, 8], start=1)
    assert_rows(
        run(usage.top_talkers_daily, rows),
        *(
            (date_of_day(), rank, f"10.0.0.{host}", None, 2, 2 / 22)
            for rank, host in expected_ranks
        ),
        (date_of_day(1), 1, A, None, 0, None),
    )


def test_unused_service_is_reported_with_zero_counts(run):
    rows = [record(), record(C, app="x"), record(minute=2 * DAY)]
    assert_rows(
        run(usage.service_usage, rows, service_map=make_service_rows(B, C)),
        (B, 443, f"on {B}", 3, 2, 2, 6, make_token(2 * DAY)),
        (C, 443, f"on {C}", 0, 0, 0, 0, None),
    )


def test_weekly_change_requires_data_for_previous_week(run):
    rows = [record(minute=-1), record(C, minute=-WEEK), record(), record(TEN, sent=6)]
    rows += [record(port=1, minute=WEEK), record(minute=3 * WEEK)]
    assert_rows(
        run(usage.weekly_service_change, rows, service_map=make_service_rows(B)),
        (date_of_day(), f"on {B}", 9, 4, 1, 1, 1),
        (date_of_day(7), f"on {B}", 0, 9, 0, 2, 0),
    )


def test_cube_counts_distinct_sources_per_subtotal(run):
    rows = [
        record(dst="172.31.255.255", app="NULL"),
        record(dst="172.32.0.0", app="NULL"),
    ]
    metrics = {"internal": (1, 1, 2), "outbound": (1, 1, 2), None: (2, 1, 4)}
    cells = [
        (day, direction, app)
        for day in (date_of_day(), None)
        for direction in metrics
        for app in ("NULL", None)
    ]
    result = run(usage.direction_application_cube, rows)
    assert_rows(result, *((*cell, *metrics[cell[1]]) for cell in cells))


def test_moving_average_spans_24_hours_and_skips_unobserved_hours(run):
    rows = [
        record(sent=11, minute=59),
        record(app="x", minute=23 * 60),
        record(minute=DAY),
    ]
    assert_rows(
        run(usage.application_hourly_trend, rows).filter("application = 'WEB'"),
        ("WEB", to_datetime(0), 12, 12.0, 12),
        ("WEB", to_datetime(23 * 60), 0, 6.0, 12),
        ("WEB", to_datetime(DAY), 2, 1.0, 14),
    )


def test_port_profile_breaks_ties_by_lowest_port_and_application_name(run):
    rows = [record(app="b", port=9), record(app="b", port=10), record(app="a", port=9)]
    result = run(usage.application_port_profile, rows)
    assert_rows(result, ("a", 9, 1, 1, 0, 0, 0), ("b", 9, 2, 2, 1, 1, 1))


def test_activity_spans_merge_contiguous_windows_and_split_on_one_minute_gap(run):
    windows = [(0, 60), (15, 15), (15, 15), (60, 15), (76, 15)]
    assert_rows(
        run(
            usage.flow_activity_spans,
            [record(minute=minute, length=length) for minute, length in windows],
        ),
        (A, B, "WEB", 443, to_datetime(0), to_datetime(75), 3, 8),
        (A, B, "WEB", 443, to_datetime(76), to_datetime(91), 1, 2),
    )


def test_subnet_rollup_distinct_counts_are_not_additive(run):
    assert_rows(
        run(usage.subnet_traffic_rollup, [record(), record("10.0.1.0")]),
        *((f"10.0.{octet}.0/24", 24, 1, 1, 1, 2, 1, 1) for octet in (0, 1)),
        ("10.0.0.0/16", 16, 2, 2, 1, 4, 2, 2),
        ("10.0.0.0/8", 8, 2, 2, 1, 4, 2, 2),
        ("0.0.0.0/0", 0, 2, 2, 1, 4, 2, 2),
    )


def test_heavy_prefix_requires_at_least_one_percent_excluding_heavy_descendants(run):
    rows = [record(dst=A)] * 197 + [
        record(dst="10.0.0.0"),
        record(dst=C),
        record(dst=EXTERNAL_IP),
    ]
    result = run(usage.hierarchical_heavy_prefixes, rows)
    assert_rows(result, (f"{A}/32", 32, 197, 197), ("10.0.0.0/30", 30, 2, 199))


def test_scan_detection_requires_twenty_unanswered_probes_in_one_day(run):
    horizontal_scan = [
        record(dst=f"10.1.0.{n}", port="022", received=0, minute=n) for n in range(20)
    ]
    vertical_scan = [record(C, port=n, received=0) for n in range(20)]
    answered_scan = [record(NINE, port=n, received=int(n == 0)) for n in range(20)] * 2
    overnight_scan = [record(TEN, port=n, received=0, minute=n - 1) for n in range(20)]
    assert_rows(
        run(
            security.scan_detection,
            horizontal_scan + vertical_scan + answered_scan + overnight_scan,
        ),
        (A, date_of_day(), "horizontal", "22", 20, to_datetime(0), to_datetime(19)),
        (C, date_of_day(), "vertical", B, 20, to_datetime(0), to_datetime(0)),
    )


def test_beacon_requires_twelve_observations_one_hour_period_and_80_percent_regularity(
    run,
):
    gaps_by_port = {
        1: [60] * 11,
        2: [60] * 10,
        3: [59] * 11,
        4: [75] * 6 + [60] * 6 + [76] * 3,
        5: [60] * 11 + [76] * 4,
    }
    rows = [
        record(port=port, minute=sum(gaps[:n]))
        for port, gaps in gaps_by_port.items()
        for n in range(16)
    ]
    assert_rows(
        run(security.beacon_detection, rows),
        (A, B, 1, 12, 60, 11, to_datetime(0), to_datetime(660)),
        (A, B, 4, 16, 60, 12, to_datetime(0), to_datetime(1038)),
    )


def test_upload_spike_requires_ten_times_median_and_three_of_seven_baseline_days(run):
    daily_sent = {A: {0: 1, 1: 2, 2: 3, 3: 9}, B: {0: 1, 1: 2, 2: 3, 7: 19}}
    daily_sent[C] = {-1: 1, 0: 1, 1: 1, 7: 99}
    rows = [
        record(src, EXTERNAL_IP, sent=n, minute=day * DAY)
        for src in daily_sent
        for day, n in daily_sent[src].items()
    ]
    uploads = ("9.9.9.9", 10), ("11.1.1.1", 10), (EXTERNAL_IP, 5), (B, 500)
    rows += [record(A, dst, sent=n, minute=7 * DAY) for dst, n in uploads]
    assert_rows(
        run(security.outbound_upload_spikes, rows),
        (A, date_of_day(7), None, 25, 2.5, "11.1.1.1"),
    )


def test_unanswered_port_splits_allowed_port_range(run):
    rows = [record(port=0), record(C, port=1, minute=15), record(port=2, received=0)]
    rows += [record(port=port) for port in (-1, 3, 65536)]
    assert_rows(
        run(security.firewall_rule_candidates, rows),
        ("10.0.0.0/24", B, 0, 1, 2, 2, to_datetime(15)),
        ("10.0.0.0/24", B, 3, 3, 1, 1, to_datetime(0)),
    )


def test_firewall_dry_run_allows_only_subnets_with_answered_history(run):
    history = [
        (C, B, "x", port, 1, received, 1, make_token(), to_datetime(15))
        for port, received in ((1, 1), (443, 0))
    ]
    rows = [
        record(port=1),
        record("10.0.1.1", port=1),
        record(),
        record(port=2, received=0),
    ]
    assert_rows(
        run(
            security.firewall_dry_run,
            rows,
            stored_totals=history,
            service_map=make_service_rows(B),
        ),
        ("10.0.1.0/24", B, 1, None, 1, 1, 2, to_datetime(0), to_datetime(0)),
        ("10.0.0.0/24", B, 443, f"on {B}", 1, 1, 2, to_datetime(0), to_datetime(0)),
    )


def test_lateral_movement_follows_non_decreasing_timestamps(run):
    logins = [
        (EXTERNAL_IP, TEN, 30),
        (TEN, NINE, 30),
        (TEN, A, 29),
        (TEN, B, 45),
        (NINE, B, 45),
    ]
    assert_rows(
        run(
            security.time_ordered_spread,
            [record(src, dst, port=22, minute=minute) for src, dst, minute in logins],
        ),
        *[
            (TEN, to_datetime(30), EXTERNAL_IP),
            (NINE, to_datetime(30), TEN),
            (B, to_datetime(45), NINE),
        ],
    )


def test_dependencies_count_flow_once_per_source_service_excluding_self_calls(run):
    services = [
        (A, 1, "web"),
        (A, 2, "web"),
        (A, 3, "db"),
        (A, 4, "Web"),
        (B, 443, "db"),
    ]
    assert_rows(
        run(
            topology.service_dependencies,
            [record(), record(minute=15)],
            service_map=services,
        ),
        *((caller, "db", 1, 2, 4, to_datetime(15)) for caller in ("web", "Web")),
    )


def test_application_groups_exclude_clients_and_shared_infrastructure(run):
    rows = [record(TEN, NINE), record(TEN, A, port=53), record(B, NINE), record(C, C)]
    services = make_service_rows(NINE, TEN, C) + make_service_rows(A, port=53)
    result = run(topology.application_groups, rows, service_map=services)
    assert_rows(result, (NINE, NINE, 2), (TEN, NINE, 2))


def test_dependency_cycle_requires_service_calls_in_both_directions(run):
    rows = [
        record(TEN, NINE),
        record(NINE, TEN),
        record(TEN, A),
        record(A, TEN, port=1),
    ]
    result = run(
        topology.dependency_cycles, rows, service_map=make_service_rows(NINE, TEN, A)
    )
    assert_rows(result, (NINE, NINE, 2), (TEN, NINE, 2))


def test_exposure_hops_use_shortest_path_and_break_ties_by_lowest_entry_address(run):
    edges = [
        (EXTERNAL_IP, TEN),
        (EXTERNAL_IP, NINE),
        (TEN, A),
        (NINE, A),
        (A, B),
        (TEN, B),
        (C, A),
    ]
    services = make_service_rows(A, B, C, NINE, TEN)
    assert_rows(
        run(
            topology.exposure_hops,
            [record(*edge) for edge in edges],
            service_map=services,
        ),
        *[
            (TEN, None, 1, TEN),
            (NINE, None, 1, NINE),
            (A, None, 2, NINE),
            (B, None, 2, TEN),
        ],
    )
