import csv

import pyarrow.parquet as pq
import pytest

from tests.awkward_network import NAMES
from tests.support import (
    HEADER,
    MONDAY,
    collect_multiset,
    make_df,
    settings,
    write_lines,
)
from wiretally import export, read_export, read_report
from wiretally.cli import main
from wiretally.jobs.tables import restore
from wiretally.schemas import REPORT_TITLES, TOTALS_SCHEMA

# Byte-exact expected output for the six flows in the end-to-end CLI test.
EXPECTED_REPORT = """\
Source Address,Destination Address,Application,Destination Port,Total Volume,Dest to Src Volume,Src to Dest Volume,MatchedSourceHostname,MatchedDestHostname,DestinationAppNameFromAddressandPort,LastSeen,uniquekey
10.2.2.2,8.8.8.8,DNS,53,200,100,100,SERVER2,,,2025-09-25_00-00_00-15,624fae549546bec95f0a197ad0690d52
192.168.1.16,10.1.1.1,HTTPS,443,2000,1500,500,Site1-LAN,SERVER1,HostedWeb1,2025-09-25_00-00_00-15,4509ee655867044975de04378bc46649
192.168.1.15,10.1.1.1,HTTPS,443,17000,16000,1000,Site1-LAN,SERVER1,HostedWeb1,2025-09-26_14-30_14-45,5066598f453b4bced27b5e53423a5726
10.1.1.1,10.2.2.2,TCP_OTHER,10022,16000,15000,1000,SERVER1,SERVER2,HostedDB1,2025-09-26_14-30_14-45,940c2ef0c64e9173147c4706fab5af82
"""


def parts(folder):
    return sorted(folder.glob("part-*"))


def populate_store(store, keys):
    rows = [(*key, 1, 2, 3, "2026-03-23_00-00_00-15", MONDAY) for key in keys]
    return restore(store, totals=make_df(store.spark, rows, TOTALS_SCHEMA))


def test_cli_end_to_end_produces_expected_report(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "TAP_2025-09-25_00-00_00-15.csv",
        HEADER,
        "10.1.1.1,10.2.2.2,TCP_OTHER,10022,1000,500,500",
        "10.2.2.2,8.8.8.8,DNS,53,200,100,100",
        "192.168.1.15,10.1.1.1,HTTPS,443,2000,1500,500",
        "192.168.1.16,10.1.1.1,HTTPS,443,2000,1500,500",
    )
    write_lines(
        tmp_path / "in" / "TAP_2025-09-26_14-30_14-45.csv",
        HEADER,
        "10.1.1.1,10.2.2.2,TCP_OTHER,10022,15000,14500,500",
        "192.168.1.15,10.1.1.1,HTTPS,443,15000,14500,500",
    )
    hosts_path = write_lines(
        tmp_path / "names.csv",
        "Address,Hostname",
        "10.1.1.1,SERVER1",
        "10.2.2.2,SERVER2",
        "192.168.1.0/24,Site1-LAN",
    )
    services_path = write_lines(
        tmp_path / "services.csv",
        "Destination Address,Destintation Port,AppName",
        "10.1.1.1,443,HostedWeb1",
        "10.2.2.2,10022,HostedDB1",
        "10.2.2.2,10023,HostedDB2",
    )
    for command in (
        ["load-hosts", "--file", hosts_path],
        ["import-flows", "--folder", str(tmp_path / "in")],
        ["load-services", "--file", services_path],
        ["export", "--out", str(tmp_path / "report.parquet"), "--single-file"],
    ):
        assert main([*command, "--store", str(tmp_path / "store")]) == 0

    (part_file,) = parts(tmp_path / "report.parquet")
    assert part_file.read_bytes().decode() == EXPECTED_REPORT


@pytest.mark.parametrize("command", ["import-flows", "watch"])
def test_command_fails_on_missing_input(spark, tmp_path, command):
    assert (
        main([command, "--store", str(tmp_path), "--folder", str(tmp_path / "no")]) == 1
    )


@pytest.mark.parametrize("format", ["csv", "Parquet"])
def test_export_round_trips_special_characters(spark, store, tmp_path, format):
    texts = [*NAMES, "", "a\nb", "a\r\nb\r", '\\"', "\t"]
    populate_store(store, [(text, "10.0.0.1", text, 1) for text in texts])
    export(store, str(tmp_path / "out"), format)
    assert collect_multiset(
        read_export(spark, str(tmp_path / "out")).drop("row_no")
    ) == collect_multiset(read_report(store))


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_export_is_globally_sorted_across_part_files(spark, store, tmp_path, format):
    expected = sorted(
        (port, f"10.0.0.{host}") for port in (9, 10, 443) for host in range(100)
    )
    populate_store(
        store, [(src, "10.0.0.1", "WEB", port) for port, src in reversed(expected)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export(store, str(tmp_path / "out"), format)
    part_files = parts(tmp_path / "out")

    def read_part_file(file):
        if format == "csv":
            return csv.DictReader(file.read_text().splitlines())
        return pq.read_table(file).to_pylist()

    rows = [row for file in part_files for row in read_part_file(file)]
    assert len(part_files) > 1
    assert list(rows[0]) == list(REPORT_TITLES.values())
    assert [
        (int(row["Destination Port"]), row["Source Address"]) for row in rows
    ] == expected
    numbered_rows = collect_multiset(
        read_export(spark, str(tmp_path / "out")), "row_no", "dport", "src"
    )
    assert sorted(numbered_rows) == [
        (row_no, *row) for row_no, row in enumerate(expected, start=1)
    ]


def test_export_replaces_previous_output_only_on_success(spark, store, tmp_path):
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    export(store, str(output_dir))
    previous_parts = parts(output_dir)
    populate_store(store, [("10.0.0.1", "10.0.0.2", "WEB", 1)])
    missing_codec_conf = {"spark.sql.parquet.compression.codec": "brotli"}
    with settings(spark, missing_codec_conf), pytest.raises(Exception, match="Brotli"):
        export(store, str(output_dir), "parquet")
    assert parts(output_dir) == previous_parts
    assert read_export(spark, str(output_dir)).isEmpty()

    export(store, str(output_dir), "parquet")
    assert {part.suffix for part in parts(output_dir)} == {".parquet"}
    assert read_export(spark, str(output_dir)).count() == 1
    assert len(list(tmp_path.glob("out.history/*-replaced/part-*.csv"))) == len(
        previous_parts
    )


def test_export_does_not_overwrite_unrelated_folder(store, tmp_path):
    write_lines(tmp_path / "out" / "notes.txt", "keep me")
    with pytest.raises(FileExistsError):
        export(store, str(tmp_path / "out"))
    assert [file.name for file in (tmp_path / "out").iterdir()] == ["notes.txt"]


def test_export_rejects_unknown_format_before_writing(store, tmp_path):
    with pytest.raises(ValueError, match="json"):
        export(store, str(tmp_path / "out"), "json")
    assert not (tmp_path / "out").exists()
