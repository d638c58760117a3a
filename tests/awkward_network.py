"""Small synthetic dataset of edge cases: ties, boundary values and malformed text."""

import csv
import io
import random
from datetime import datetime, timedelta
from ipaddress import IPv4Address, IPv4Network

import pyarrow.parquet as pq

from tests.support import MONDAY, make_arrow_table, capture_name, record
from wiretally.schemas import CAPTURE_TITLES
from wiretally.sources.dataset import SCHEMAS

# Consecutive addresses across a /16 boundary, and both sides of each private range boundary.
CONSECUTIVE_ADDRESSES = [
    str(IPv4Address("10.0.255.245") + offset) for offset in range(24)
]
BOUNDARY_ADDRESSES = (
    "0.0.0.0 0.0.0.1 9.255.255.255 10.0.0.0 10.0.0.2 10.0.0.10 11.0.0.0 172.15.255.255 172.16.0.0 "
    "172.31.255.255 172.32.0.0 192.168.0.63 192.168.0.64 192.169.0.0 100.0.0.1 255.255.255.254 "
    "255.255.255.255"
).split()
ADDRESSES = CONSECUTIVE_ADDRESSES + BOUNDARY_ADDRESSES
BAD_ADDRESSES = [
    None,
    "",
    " ",
    "10.0.0.2 ",
    "10.0.0.02",
    "10.0.0.256",
    "10.0.0",
    "::1",
    "\u0967.1.1.1",
]
NAMES = [
    "a",
    "A",
    "a ",
    " ",
    "b",
    "NULL",
    'x,"y"',
    "\\",
    '"',
    "#",
    "\u00e9",
    "e\u0301",
    "\uff33",
    "\U0001f600",
]
PORTS = [
    "22",
    "3389",
    "022",
    "+22",
    "53",
    "443",
    "444",
    "445",
    "0",
    "-1",
    "65535",
    "65536",
]
VOLUMES = [
    "0",
    "0",
    "1",
    "1",
    "2",
    "-1",
    "-0",
    "+3",
    "40",
    "0000000000000000000007",
    str(2**40),
]
BAD_NUMBERS = [None, "", " 1", "1 ", "1.0", "1e3", "+", "\u0663", str(2**63), "0x1"]
INVALID_FILE_NAMES = [
    "TAP_2026-02-29_00-00_00-15.csv",
    "TAP_0000-01-01_00-00_00-15.csv",
    "TAP_2026-03-23_23-45_24-00.csv",
    "TAP_2026-03-23_00:00_00:15.csv",
    "TAP_2026-03-23_00-00_00-15.csv ",
    "TAP_2026-03-23_00-00_00-15.c\u017fv",
    "tap_.csv",
    "TAP_[a]{b}*%20'\u00e9.csv",
    "_SUCCESS",
    ".hidden.csv",
    "old/TAP_2026-03-23_00-00_00-15.csv",
    "TAP_day=1/TAP_x.csv",
]
MINUTES_PER_DAY = 24 * 60


def generate_tables(seed):
    rng = random.Random(seed)
    file_names = _random_file_names(rng)
    records = [
        (rng.choice(file_names), *_random_flow_fields(rng)) for _ in range(2500)
    ] + _generate_threat_records(rng)
    records += rng.sample(records, 100)
    records += [
        record(app="two\nlines\r\n", src="10.0.0.2\n"),
        record(app="two\nlines\r\n"),
    ]
    for name in rng.sample(file_names, 3):
        records.append((name, *record(port=2**31)[1:]))
    for copy_name, original_name in zip(
        ["copy.csv", file_names[0].swapcase(), capture_name(7, 9)], file_names
    ):
        records += [(copy_name, *row[1:]) for row in records if row[0] == original_name]
    capture_names = sorted(
        {row[0] for row in records}
        | {capture_name(minute) for minute in range(0, 9000, 700)}
    )
    inbox_files, inbox_lines = _generate_inbox(rng, file_names)
    lookup_files, lookup_lines = _generate_lookups(rng)
    return {
        "flow_records": records,
        "capture_files": [
            (name, _random_timestamp(rng, 18))
            for name in capture_names
            if rng.random() < 0.9
        ],
        "inbox_files": inbox_files,
        "inbox_lines": _add_line_ids([*inbox_lines, (999, "of,no,file")]),
        "host_entries": [_random_host_entry(rng) for _ in range(45)]
        + [(CONSECUTIVE_ADDRESSES[3], "two\nlines")],
        "service_map": [
            (*key, rng.choice([*NAMES, ""])) for key in _random_service_keys(rng)
        ],
        "lookup_files": lookup_files,
        "lookup_lines": _add_line_ids(lookup_lines),
        "stored_totals": _generate_stored_totals(rng, records),
        "stored_ledger": [
            (token, "old.csv", MONDAY) for token in [file_names[5][4:26], "2026-03-29?"]
        ],
    }


def write(folder, rows_by_table):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )


def _random_file_names(rng):
    """Generate file names for nested and same-end windows near midnight, DST and the Unix epoch."""
    window_ends = [
        MINUTES_PER_DAY,
        MINUTES_PER_DAY + 15,
        6 * MINUTES_PER_DAY + 150,
        7 * MINUTES_PER_DAY,
        7 * MINUTES_PER_DAY + 60,
        7 * MINUTES_PER_DAY + 61,
    ]
    window_ends += [15 * rng.randrange(16 * 96) for _ in range(12)]
    file_names = [
        capture_name(end - duration, duration)
        for end in window_ends
        for duration in (15, rng.choice([1, 30, 60, 75, MINUTES_PER_DAY]))
    ]
    file_names.append(capture_name(-10, origin=datetime(1970, 1, 1)))
    return file_names + [name.lower() for name in file_names[:6]] + INVALID_FILE_NAMES


def _random_flow_fields(rng):
    def sample_value(valid, invalid):
        return rng.choice(
            invalid if rng.random() < 0.02 else valid[: rng.choice([2, 99])]
        )

    return [
        sample_value(ADDRESSES, BAD_ADDRESSES),
        sample_value(ADDRESSES, BAD_ADDRESSES),
        sample_value(NAMES, [None, ""]),
        sample_value(PORTS, BAD_NUMBERS),
        *(sample_value(VOLUMES, BAD_NUMBERS) for _ in range(3)),
    ]


def _generate_threat_records(rng):
    """Generate scans, beacons, uploads and lateral movement near their detection thresholds."""
    rows = []
    for scan_size, src in zip((19, 20, 21), CONSECUTIVE_ADDRESSES):
        rows += [
            record(src, dst, port=7, received=0, minute=MINUTES_PER_DAY - 15)
            for dst in CONSECUTIVE_ADDRESSES[:scan_size]
        ]
        rows += [
            record(src, CONSECUTIVE_ADDRESSES[9], port=port, received=0, minute=port)
            for port in range(scan_size)
        ]
    for port in range(9000, 9008):
        minute = 0
        for _ in range(rng.choice([11, 12, 16])):
            minute += rng.choice([60, 60, 60, 75, 75, 45, 76])
            rows.append(
                record(CONSECUTIVE_ADDRESSES[0], "11.0.0.0", port=port, minute=minute)
            )
    for host in range(6):
        for day in rng.sample(range(14), 10):
            sent = rng.choice([0, 1, 2, 3, 15, 20, 25])
            rows.append(
                record(
                    f"10.9.0.{host}",
                    "11.0.0.0",
                    sent=sent,
                    minute=day * MINUTES_PER_DAY,
                )
            )
    rows += [record(src, "10.8.0.0", port=22) for src in CONSECUTIVE_ADDRESSES]
    rows.append(record("11.0.0.0", "10.8.0.1", port=22))
    for hop in range(1, 8):
        src, dst, minute = (
            f"10.8.0.{hop}",
            f"10.8.0.{hop + 1}",
            60 * hop + rng.choice([0, 0, 1]),
        )
        rows.append(record(src, dst, port=22, minute=minute))
        if hop % 3:
            rows.append(record(dst, src, port=22, minute=minute))
    return rows + [
        record("10.7.0.1", sent=-5),
        record("10.7.1.1", sent=-1, minute=MINUTES_PER_DAY),
    ]


def _random_timestamp(rng, days):
    offset = timedelta(days=rng.randrange(days), minutes=rng.choice([0, 60, 75, 150]))
    return MONDAY + offset + timedelta(microseconds=rng.choice([0, 0, 1]))


def _random_host_entry(rng):
    address = rng.choice(ADDRESSES)
    network = IPv4Network(
        (address, rng.choice([3, 8, 15, 16, 17, 24, 25, 29, 30, 31, 32])), False
    )
    suffix = rng.choice(
        [network.prefixlen, f"00{network.prefixlen}", network.netmask, network.hostmask]
    )
    invalid_cidrs = [
        f"{address}/{bad_suffix}"
        for bad_suffix in ("", "33", "+8", "8/8", " 8", "255.0.255.0")
    ]
    variants = [address, f"\u00a0{address}\t", *[f"{address}/{suffix}"] * 4]
    raw_address = rng.choice([*variants, rng.choice(invalid_cidrs + BAD_ADDRESSES)])
    return raw_address, rng.choice([*NAMES, "a", "a", "\u3000a", None])


def _random_service_keys(rng):
    keys = {(rng.choice(ADDRESSES), int(rng.choice(PORTS))) for _ in range(40)}
    return sorted(
        keys
        | {(f"10.8.0.{host}", 22) for host in range(9)}
        | {(f"{CONSECUTIVE_ADDRESSES[0]} ", 22)}
    )


def _to_csv_line(rng, fields):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _add_line_ids(lines):
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_inbox(rng, file_names):
    files, lines = [], []
    paths = INVALID_FILE_NAMES + rng.choices(
        file_names[:8] + [name.lower() for name in file_names[:4]], k=24
    )
    for file_id, path in enumerate(paths):
        column_names = [*CAPTURE_TITLES.values(), "Remark", "Application"]
        column_order = (
            rng.sample(range(9), 9)
            if rng.random() < 0.5
            else range(rng.choice([7, 7, 7, 5]))
        )
        header = rng.choice(["", "\ufeff"]) + _to_csv_line(
            rng, [column_names[i] for i in column_order]
        )
        rows = [
            [*_random_flow_fields(rng), 'see, "Application"', "other"]
            for _ in range(rng.choice([0, 40]))
        ]
        rows += [[*record(port=-(2**31) - 1)[1:], "", "a"]] * (rng.random() < 0.1)
        body = [_to_csv_line(rng, [row[i] for i in column_order]) for row in rows]
        body += rng.sample(["", " ", ",", '""', header, header, "10.0.0.1,10.0.0.2"], 3)
        body += ["," * len(column_order)] * (rng.random() < 0.1)
        lines += [(file_id, line) for line in rng.sample(body, len(body))]
        files.append(
            (
                file_id,
                path,
                rng.choice([header] * 12 + [None, ""]),
                _random_timestamp(rng, 3),
            )
        )
    return files, lines


def _generate_lookups(rng):
    versions = [
        ("other", "Address,Hostname", [["10.0.0.2", "x"]]),
        ("hosts", None, [["a", "b"]]),
    ]
    entries = [_random_host_entry(rng) for _ in range(30)] + [("0.0.0.0/0", "world")]
    for header in (
        "Address,Hostname",
        '\ufeff"ADDRESS\t", hostname',
        "Address,Hostname",
        "IP,Name",
    ):
        versions.append(
            (
                "hosts",
                header,
                [*rng.sample(entries, 22), _random_host_entry(rng), [], ["x"]],
            )
        )
    versions.append(
        ("hosts", "hostname,address,Hostname", [("x", *entry) for entry in entries])
    )
    versions.append(("hosts", "Address,Hostname", [*entries, ("10.0.0.2", "x", "")]))
    for port_column, bad_rows in (
        ("Destination Port", []),
        (
            " destintation port",
            [["x", "1.0", "a"], ["x", "1.0", "a"], ["x", "1"], ["x", 2**31, ""]],
        ),
        (
            "Destination Port",
            [["x", "1", "a"], ["x", "01", "a"], ["x", "+1", "B"], ["x ", "1", "a"]],
        ),
        ("Destination Port", [["x", 2**31, "a"], ["x", 2**31, "b"]]),
        ("Destination Port", [["x", "1", "a"], ["x", "1", "a", ""]]),
        ("Port", []),
    ):
        rows = [
            (*key, rng.choice(NAMES)) for key in _random_service_keys(rng)
        ] + bad_rows
        versions.append(
            ("services", f"Destination Address,{port_column},AppName", rows)
        )
    files = [
        (file_id, kind, header, _random_timestamp(rng, 9))
        for file_id, (kind, header, _) in enumerate(versions)
    ]
    return files, [
        (file_id, _to_csv_line(rng, row))
        for file_id, version in enumerate(versions)
        for row in version[2]
    ]


def _generate_stored_totals(rng, records):
    keys = {
        (*row[1:4], int(row[4]))
        for row in records[:900]
        if all(row) and row[4] in PORTS
    }
    window_ends = [MONDAY + timedelta(days=day) for day in (1, 7, -5, -6, -30)]
    keys |= {(address, "::1", "", 1) for address in ADDRESSES}
    return [
        (
            *key,
            5,
            -2,
            0,
            rng.choice(["stored", ""]),
            rng.choice([*window_ends, _random_timestamp(rng, 9)]),
        )
        for key in sorted(keys)
    ]
