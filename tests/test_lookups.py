"""Tests for loading lookup tables and enriching flows. The malformed files are synthetic."""

import random
from collections import Counter
from ipaddress import IPv4Address, IPv4Network

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    HEADER,
    collect_multiset,
    make_flows_df,
    make_df,
    collect_dict,
    record,
    settings,
    write_lines,
)
from wiretally import (
    LookupRefusedError,
    create_report_view,
    import_flows,
    load_hosts,
    load_services,
)
from wiretally.jobs.tables import HOSTS, SERVICES, restore
from wiretally.operators.flows import aggregate_flow_totals
from wiretally.operators.hosts import HostIndex, host_ranges

SERVICE_HEADER = "Destination Address,Destination Port,AppName"


def test_load_hosts_reports_invalid_rows_and_loads_valid_rows(store, tmp_path):
    lines = [
        " HOSTNAME ,address",
        " lan , 10.0.0.77/24",
        "lan,10.0.0.77/24",
        "v6,::1",
        " ,10.0.0.1",
    ]
    report = load_hosts(store, write_lines(tmp_path / "hosts.csv", *lines))

    assert (report.loaded_rows, report.dropped_rows) == (2, 2)
    assert collect_dict(report.rejects, "address", "reason") == {
        "::1": "bad_address",
        "10.0.0.1": "no_hostname",
    }
    assert collect_multiset(store.read(HOSTS)) == {
        ("10.0.0.77/24", "lan", 167772160, 167772415, 24): 2
    }


def test_load_services_preserves_raw_text_and_prefers_correctly_spelled_port_header(
    store, tmp_path
):
    lines = [
        f"{SERVICE_HEADER},Destintation Port",
        "10.0.0.1 ,0443, Web,1",
        "x,-1,y,2",
        "x,http,y,3",
    ]
    report = load_services(store, write_lines(tmp_path / "services.csv", *lines))

    assert collect_multiset(store.read(SERVICES)) == Counter(
        [("10.0.0.1 ", 443, " Web"), ("x", -1, "y")]
    )
    assert collect_multiset(report.rejects) == {("x", "http", "y", "bad_port"): 1}


@pytest.mark.parametrize(
    ("load", "lines", "outcome"),
    [
        (load_hosts, ["IP,Hostname", "10.0.0.1,a"], "missing_columns"),
        (load_hosts, [], "missing_columns"),
        (load_hosts, ["Address,Hostname", "10.0.0.1,a,b"], "overlong_line"),
        (
            load_hosts,
            ["Address,Hostname", '10.0.0.1,"a', "10.0.0.2,b"],
            "unclosed_quote",
        ),
        (
            load_services,
            [SERVICE_HEADER, "10.0.0.1,443,a,", "x,1,a", "x,1,a"],
            "overlong_line",
        ),
        (load_services, [SERVICE_HEADER, f"10.0.0.1,{2**31},a"], "wide_port"),
        (
            load_services,
            [SERVICE_HEADER, "10.0.0.1,443,a", "10.0.0.1,0443,a"],
            "repeated_key",
        ),
    ],
)
def test_rejected_file_leaves_store_unchanged(store, tmp_path, load, lines, outcome):
    with pytest.raises(LookupRefusedError) as exc_info:
        load(store, write_lines(tmp_path / "lookup.csv", *lines))
    assert exc_info.value.outcome == outcome
    assert store.snapshot().version == 0


@pytest.mark.parametrize("name", ["desk", "front\r\ndesk"])
def test_multi_split_read_skips_only_first_header_row(spark, store, tmp_path, name):
    lines = ["Address,Hostname", f'10.0.0.1,"{name}"'] * 100
    path = write_lines(tmp_path / "hosts.csv", *lines, end="\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        report = load_hosts(store, path)
    assert report.dropped_rows == 99
    assert collect_multiset(store.read(HOSTS), "hostname") == {(name,): 100}


def test_non_utf8_file_is_rejected(store, tmp_path):
    (tmp_path / "hosts.csv").write_bytes(b"Address,Hostname\r\n10.0.0.1,caf\xe9\r\n")
    with pytest.raises(LookupRefusedError, match="not_utf8"):
        load_hosts(store, str(tmp_path / "hosts.csv"))


@pytest.mark.parametrize("load", [load_hosts, load_services])
def test_missing_file_raises(store, tmp_path, load):
    with pytest.raises(FileNotFoundError):
        load(store, str(tmp_path / "nowhere.csv"))


def test_underscore_prefixed_file_raises_instead_of_reading_as_empty(store, tmp_path):
    with pytest.raises(OSError, match="underscore"):
        load_hosts(store, write_lines(tmp_path / "_names.csv", "Address,Hostname"))


def test_reloading_hosts_updates_view_without_rewriting_totals(spark, store, tmp_path):
    entries = make_df(spark, [("10.0.0.1", "old")], "address string, hostname string")
    restore(
        store,
        totals=aggregate_flow_totals(make_flows_df(spark, [record()])),
        host_entries=entries,
    )
    totals_parts = store.snapshot().parts["totals"]
    create_report_view(store, "report")
    query = "SELECT src_hostname, dst_hostname FROM report"
    assert collect_multiset(spark.sql(query)) == {("old", None): 1}

    load_hosts(
        store, write_lines(tmp_path / "hosts.csv", "Address,Hostname", "10.0.0.2,new")
    )
    assert collect_multiset(spark.sql(query)) == {(None, "new"): 1}
    assert store.snapshot().parts["totals"] == totals_parts


def test_view_reflects_subsequent_import(spark, store, tmp_path):
    load_hosts(
        store, write_lines(tmp_path / "hosts.csv", "Address,Hostname", "10.0.0.0/8,lan")
    )
    create_report_view(store, "report")
    assert spark.table("report").isEmpty()

    name, *fields = record()
    write_lines(tmp_path / "inbox" / name, HEADER, ",".join(fields))
    import_flows(store, str(tmp_path / "inbox"))
    assert collect_multiset(spark.table("report"), "src_hostname", "total_volume") == {
        ("lan", 2): 1
    }


def test_host_index_matches_brute_force_longest_prefix_match(spark):
    rng = random.Random(1)
    base_addresses = [0, 2**32 - 1, 0x0A00FFFF, 0xC0A80180]
    networks = [
        IPv4Network((rng.choice(base_addresses), rng.randrange(2, 33)), False)
        for _ in range(80)
    ]
    entries = [
        (network, f"name{rng.randrange(99)}") for network in networks + networks[:20]
    ]
    boundary_values = {
        int(boundary) + offset
        for network in networks
        for boundary in (network[0], network[-1])
        for offset in (-1, 0, 1)
    }
    addresses = [IPv4Address(value) for value in boundary_values if 0 <= value < 2**32]

    def find_longest_prefix_match(address):
        matches = [
            (-network.prefixlen, name)
            for network, name in entries
            if address in network
        ]
        return min(matches, default=(0, None))[1]

    expected = {
        str(address): find_longest_prefix_match(address) for address in addresses
    } | {"::1": None, None: None}
    entries_df = make_df(
        spark,
        [(str(network), name) for network, name in entries],
        "address string, hostname string",
    )
    addresses_df = make_df(
        spark, [(address,) for address in expected], "address string"
    )
    enriched_df = HostIndex.of(host_ranges(entries_df)).name(
        addresses_df, hostname="address"
    )
    assert collect_dict(enriched_df, "address", "hostname") == expected


def test_host_index_deduplicates_wide_ranges_before_splitting(spark):
    entries_df = spark.range(200_000).select(
        lit("0.0.0.0/0").alias("address"), col("id").cast("string").alias("hostname")
    )
    addresses_df = make_df(spark, [("8.8.8.8",)], "address string")
    enriched_df = HostIndex.of(host_ranges(entries_df)).name(
        addresses_df, hostname="address"
    )
    assert collect_multiset(enriched_df) == {("8.8.8.8", "0"): 1}
