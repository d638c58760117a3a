"""Tests for header-based CSV parsing. The malformed files are synthetic."""

import csv
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_multiset,
    collect_dict,
    rows_read,
    settings,
    write_lines,
)
from wiretally.sources.csv_files import CsvLayout, read_file, read_listed_files
from wiretally.sources.listing import list_folder
from wiretally.storage import scratch

STRICT_LAYOUT = CsvLayout({"a": ["Alpha"], "b": ["Beta"]})
LENIENT_LAYOUT = CsvLayout(
    {"a": ["Alpha"], "b": ["Beta", "B\u00eata"]}, hand_typed=True
)


def read(spark, folder, layout=STRICT_LAYOUT):
    return read_listed_files(list_folder(spark, str(folder)), layout)


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    write_lines(tmp_path / "plain", "Alpha,Beta", "1,2")
    write_lines(
        tmp_path / "reordered", "Note,Beta,Alpha,Alpha", '"x,""y""",4,3,ignored'
    )
    write_lines(tmp_path / "windows", '\ufeff"Alpha",Beta', "5,6", end="\r\n")
    (tmp_path / "unterminated").write_text("Alpha,Beta\n7,8")
    assert collect_multiset(read(spark, tmp_path).rows, "a", "b") == Counter(
        zip("1357", "2468")
    )


def test_preserves_raw_values_and_malformed_rows(spark, tmp_path):
    write_lines(
        tmp_path / "f",
        "Alpha,Beta",
        "",
        " x ,a\\",
        "short",
        '"",',
        "1,2,",
        "Alpha,Beta",
    )
    assert collect_multiset(
        read(spark, tmp_path).rows, "a", "b", "overlong"
    ) == Counter(
        [
            (" x ", "a\\", False),
            ("short", None, False),
            (None, None, False),
            ("1", "2", True),
            ("Alpha", "Beta", False),
        ]
    )


def test_invalid_utf8_file_is_flagged_and_yields_no_rows(spark, tmp_path):
    (tmp_path / "header").write_text(
        "Alpha,Beta,R\xe9sum\xe9\n1,2\n", encoding="latin-1"
    )
    (tmp_path / "body").write_text('Alpha\n"1\n"\ncaf\xe9\n', encoding="latin-1")
    write_lines(tmp_path / "fine", "Alpha,Beta", "caf\ufffd,2")
    result = read(spark, tmp_path)
    defects = collect_dict(result.headers, "file_name", "defect")
    assert defects == {"header": "not_utf8", "body": "not_utf8", "fine": None}
    assert collect_multiset(result.rows, "a") == {("caf\ufffd",): 1}


@pytest.mark.parametrize("split_bytes", ["97", "1m"])
def test_quoted_newlines_are_preserved_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    tokens = ["\n", "\n", "\r\n", ",", '"', "x", "Alpha,Beta"]
    fields = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(400)]
    rows = [*zip(fields[::2], fields[1::2]), ("\n" * 300, "y" * 300)]
    for name, line_ending in (("unix", "\n"), ("windows", "\r\n")):
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            writer = csv.writer(file, lineterminator=line_ending)
            writer.writerows(
                [("my\nnote", "Alpha", "Beta"), *(("", *row) for row in rows)]
            )
            file.write(',5" disk,"a\nb"')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = collect_multiset(
            read(spark, tmp_path).rows.filter("not overlong"), "a", "b"
        )
    assert actual == Counter([*rows, ('5" disk', "a\nb")] * 2)


def test_multi_line_records_are_written_once_across_batch_boundaries(
    spark, tmp_path, monkeypatch
):
    rows = [(str(i), "a\nb\nc") for i in range(1000)] + [("long", "\n" * 250)]
    write_lines(tmp_path / "in" / "f", "Alpha,Beta", *(f'{a},"{b}"' for a, b in rows))
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert collect_multiset(read(spark, tmp_path / "in").rows, "a", "b") == Counter(
            rows
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written < 1.1 * len(rows)


@pytest.mark.parametrize(("split_bytes", "scans_of_large"), [("1m", 2), ("8k", 3)])
def test_only_multi_split_files_need_an_extra_quote_scan(
    spark, tmp_path, split_bytes, scans_of_large
):
    row_counts = {"small": 500, "large": 2000}
    for name, row_count in row_counts.items():
        write_lines(tmp_path / name, "Alpha,Beta", *['1,"a\nb"'] * row_count)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        with rows_read(spark) as input_counts:
            result = read(spark, tmp_path)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_bytes
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert collect_multiset(result.rows, "a", "b") == {
        ("1", "a\nb"): sum(row_counts.values())
    }
    expected_lines = 2 * (
        2 * row_counts["small"] + scans_of_large * row_counts["large"]
    )
    assert expected_lines <= sum(input_counts) < expected_lines + 100


@pytest.mark.parametrize("split_bytes", ["97", "1m"])
def test_unclosed_quote_drops_only_rows_of_the_affected_file(
    spark, tmp_path, split_bytes
):
    body = ['1,"a\nb"', "", ",", '"",', '1,"a\nb"']
    for name, repeats in (("small", 1), ("large", 30)):
        write_lines(tmp_path / name, "Alpha,Beta", *body * repeats)
        write_lines(
            tmp_path / f"{name} cut", "Alpha,Beta", *body * repeats, '2,"c', "3,4"
        )
    write_lines(tmp_path / "header cut", 'Alpha,Beta,"Note', "1,2")
    write_lines(tmp_path / "empty")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result = read(spark, tmp_path)
    assert collect_dict(result.headers, "file_name", "defect") == {
        **dict.fromkeys(["small", "large"]),
        **dict.fromkeys(["small cut", "large cut", "header cut"], "unclosed_quote"),
        "empty": "missing_columns",
    }
    assert collect_multiset(result.rows, "a", "b") == {
        ("1", "a\nb"): 62,
        (None, None): 62,
    }


@pytest.mark.parametrize(("field", "scans"), [("a\nb", 1.25), ("ab", 1.01)])
def test_reading_many_files_rescans_only_a_few(spark, tmp_path, field, scans):
    for i in range(40):
        write_lines(tmp_path / str(i), "Alpha,Beta", *[f'1,"{field}"'] * 200)
    with rows_read(spark) as input_counts:
        result = read(spark, tmp_path)
    assert collect_multiset(result.rows, "a", "b") == {("1", field): 40 * 200}
    assert sum(input_counts) < scans * 40 * 200 * len(field.splitlines())


def test_single_multi_line_file_is_inspected_once(spark, tmp_path):
    path = write_lines(tmp_path / "f", "Alpha,Beta", *['1,"a\nb"'] * 500)
    with rows_read(spark) as input_counts:
        result = read_file(spark, path, STRICT_LAYOUT)
    assert collect_multiset(result.rows, "a", "b") == {("1", "a\nb"): 500}
    assert sum(input_counts) < 2.1 * 1000


@pytest.mark.parametrize("split_bytes", ["97", "1m"])
def test_edge_case_files_parse_identically_in_default_and_multi_line_modes(
    spark, tmp_path, split_bytes
):
    contents = {
        "plain": b"Alpha,Beta\n" + b'1,2\n1,2\n\n,\nAlpha,Beta\n1,2,3\n5" disk\n' * 20,
        "windows \xe9": b'\xef\xbb\xbf"Beta",Alpha\r\n"a\r\nb",1\r\n7,8',
        "header only": b"Alpha,Beta",
        "narrow": b"Alpha\n1\n",
        "empty": b"",
        "cut": b"Alpha,Beta\n" + b"1,2\n" * 50 + b'1,"a\n',
        "latin-1 header": b"Alpha,R\xe9sum\xe9\r\n1,2\r\n",
        "latin-1 body": b"Alpha,Beta\n" + b'1,"a\nb"\n' * 50 + b"caf\xe9,2\n1,2\n",
        "latin-1 and cut": b'Beta,"my\nnote",Alpha\n1,"caf\xe9\n',
    }
    folder = tmp_path / "day=1 [a]{b}*+%20#?"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        default_result = read(spark, folder)
        multi_line_result = read_listed_files(
            list_folder(spark, str(folder)), STRICT_LAYOUT, multi_line=True
        )
    expected_defects = {
        (None,): 3,
        ("missing_columns",): 2,
        ("unclosed_quote",): 1,
        ("not_utf8",): 3,
    }
    assert collect_multiset(multi_line_result.headers, "defect") == expected_defects
    columns = ["file_name", "header_text", "defect", "missing_titles"]
    assert collect_multiset(multi_line_result.headers, *columns) == collect_multiset(
        default_result.headers, *columns
    )
    assert collect_multiset(multi_line_result.rows) == collect_multiset(
        default_result.rows
    )


def test_header_must_be_the_first_line(spark, tmp_path):
    write_lines(tmp_path / "late", "comment", "Alpha,Beta", "1,2")
    write_lines(tmp_path / "padded", "Alpha, Beta")
    write_lines(tmp_path / "fine", "Alpha,Beta")
    write_lines(tmp_path / "empty")
    assert collect_dict(
        read(spark, tmp_path).headers, "file_name", "missing_titles"
    ) == {
        "late": "Alpha,Beta",
        "padded": "Beta",
        "fine": None,
        "empty": "Alpha,Beta",
    }


def test_lenient_layout_normalizes_headers_and_uses_last_match_of_preferred_alias(
    spark, tmp_path
):
    write_lines(tmp_path / "f", "alpha,\u3000ALPHA ,beta,B\u00eata", "no,1,2,no")
    write_lines(tmp_path / "g", "B\u00eata,Alpha", "4,3")
    assert collect_multiset(
        read(spark, tmp_path, LENIENT_LAYOUT).rows, "a", "b"
    ) == Counter(zip("13", "24"))


def test_file_split_across_partitions_has_one_header(spark, tmp_path):
    body = ["Alpha,Beta", "Beta,Alpha", "2,1"] * 300
    write_lines(tmp_path / "f", "Beta,Alpha", *body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows_df = read(spark, tmp_path).rows
        assert collect_multiset(rows_df, "b", "a") == Counter(
            tuple(line.split(",")) for line in body
        )


def test_special_characters_in_folder_names_are_treated_literally(spark, tmp_path):
    folder = tmp_path / "day=1 [a]{b}*+%20"
    write_lines(folder / "f", "Alpha,Beta", "1,2")
    assert collect_multiset(read(spark, folder).rows, "a", "b") == Counter([("1", "2")])


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "nowhere")
