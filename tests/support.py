"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile

import duckdb
import pyarrow as pa
import pytest

from wiretally.operators.flows import valid_flows
from wiretally.schemas import CAPTURE_TITLES, RECORDS_SCHEMA
from wiretally.sources.dataset import SCHEMAS

HEADER = ",".join(CAPTURE_TITLES.values())
MONDAY = datetime(2026, 3, 23)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[type_name])
            for (name, type_name), values in zip(fields, columns)
        }
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def capture_name(minute=0, length=15, origin=MONDAY):
    """Return the file name of the capture that starts `minute` minutes after `origin`."""
    start = origin + timedelta(minutes=minute)
    return f"TAP_{start:%Y-%m-%d_%H-%M}_{start + timedelta(minutes=length):%H-%M}.csv"


def record(
    src="10.0.0.1",
    dst="10.0.0.2",
    app="WEB",
    port=443,
    sent=1,
    received=1,
    minute=0,
    length=15,
):
    """Build a single raw flow record."""
    numeric_fields = map(str, (port, sent + received, received, sent))
    return (capture_name(minute, length), src, dst, app, *numeric_fields)


# Synthetic invalid records that every job must skip.
INVALID_RECORDS = [
    record(src=None),
    record(dst="::1"),
    record(app=""),
    record(port=" 443"),
    ("notes.csv", *record()[1:]),
]


def make_records_df(spark, rows):
    return make_df(spark, [*rows, *INVALID_RECORDS], RECORDS_SCHEMA)


def make_flows_df(spark, rows):
    return valid_flows(make_records_df(spark, rows))


def write_lines(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def collect_multiset(df, *columns):
    """Collect a DataFrame, or only the given columns, as a multiset of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_dict(df, key, value):
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def check_all_datasets(datasets, check):
    """Run `check(folder)` on the realistic, edge-case and empty datasets, in parallel for speed."""
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(check, [datasets[name] for name in ("sf0.01", "awkward", "empty")])
        )


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, folder, sql):
    """Assert that the schema and rows match the SQL result, ignoring row order and float error."""
    actual = result_df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    (actual_exact, actual_floats), (expected_exact, expected_floats) = _split(
        actual
    ), _split(expected)
    extra = actual_exact - expected_exact
    missing = expected_exact - actual_exact
    assert (
        not extra + missing
    ), f"{folder}: extra {list(extra)[:3]}, missing {list(missing)[:3]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9), folder


def _split(table):
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    rows = [
        ([row.pop(name) for name in float_columns], repr(row))
        for row in table.to_pylist()
    ]
    rows.sort(key=lambda row: row[1])
    return Counter(exact for _, exact in rows), [
        value for values, _ in rows for value in values
    ]


@contextmanager
def rows_read(spark):
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    input_counts = []

    def get_stages():
        context.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, quantiles, None
        )
        return (stages_newest_first.apply(i) for i in range(stages_newest_first.size()))

    last_stage_id = next((stage.stageId() for stage in get_stages()), -1)
    yield input_counts
    input_counts += [
        stage.inputRecords()
        for stage in takewhile(lambda s: s.stageId() > last_stage_id, get_stages())
    ]
