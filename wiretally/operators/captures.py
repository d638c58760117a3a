"""File-level operators that identify capture files, find new ones and select those to ingest.

A file is *valid* if it is UTF-8 CSV with all seven column headers, no overlong line and no port
that overflows 32 bits. Exactly one valid file is ingested per window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    row_number,
    when,
    zeroifnull,
)

from wiretally.functions import windows
from wiretally.functions.columns import alias_columns, sum_if, sum_columns
from wiretally.operators.flows import field_error, typed_numbers
from wiretally.schemas import CAPTURE_TITLES, FLOW_FIELDS, FLOW_KEY, VOLUMES
from wiretally.sources.csv_files import CsvLayout

CAPTURE_LAYOUT = CsvLayout(
    {column: [header] for column, header in CAPTURE_TITLES.items()}
)

# Files with these outcomes are retried by a later run.
FAILURE_OUTCOMES = (
    "unreadable",
    "changed_while_read",
    "not_utf8",
    "unclosed_quote",
    "missing_columns",
    "overlong_line",
    "wide_port",
)


def classify_files(listing: DataFrame) -> DataFrame:
    """Add a `status` based on the file name and, for captures, `file_token` and `window`."""
    file_name = col("file_name")
    is_capture = col("status") == "capture"
    return listing.withColumn(
        "status", windows.classify_file_name(file_name)
    ).withColumns(
        {
            "file_token": when(is_capture, windows.extract_token(file_name)),
            "window": when(is_capture, windows.parse_window(file_name)),
        }
    )


def filter_captures(listing: DataFrame) -> DataFrame:
    """Keep the files with a valid capture name, and add `file_token` and `window`."""
    file_name = col("file_name")
    return listing.filter(windows.is_capture_name(file_name)).withColumns(
        {
            "file_token": windows.extract_token(file_name),
            "window": windows.parse_window(file_name),
        }
    )


def pending_captures(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return captures whose token is not in the ledger, regardless of exact name or content."""
    return filter_captures(listing).join(
        ledger.select("file_token"), "file_token", "left_anti"
    )


def deduplicate_by_token(captures: DataFrame) -> DataFrame:
    """Keep one capture per window, choosing the file name that sorts first."""
    return captures.groupBy("file_token", "window").agg(
        F.min("file_name").alias("file_name")
    )


def with_window_bounds(captures: DataFrame) -> DataFrame:
    """Add the window's `start_ts` and `end_ts`."""
    window = col("window")
    return captures.withColumns(
        {"start_ts": windows.start_ts(window), "end_ts": windows.end_ts(window)}
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each `file_path`, i.e. the folder's final contents."""
    newest_first = Window.partitionBy("file_path").orderBy(
        desc("arrived_at"), desc("file_id")
    )
    ranked = deliveries.withColumn("age", row_number().over(newest_first))
    return ranked.filter("age = 1").drop("age")


def roll_up_rows(csv_rows: DataFrame) -> DataFrame:
    """Aggregate the CSV rows of capture files by file and flow key, in a single pass.

    Invalid rows collapse to one row per file and `fault`, so the result serves both file
    validation and traffic totals. Sums use high-precision decimals so that only a total that is
    actually stored can overflow, never that of a rejected file.
    """
    error = when(col("overlong"), "overlong_line").otherwise(field_error())
    fields = {name: col(name) for name in FLOW_FIELDS} | typed_numbers()
    fields |= {name: fields[name].cast("decimal(22, 0)") for name in VOLUMES}
    return (
        csv_rows.withColumn("fault", error)
        .withColumns(
            {name: when(isnull("fault"), field) for name, field in fields.items()}
        )
        .groupBy("file_id", "fault", *FLOW_KEY)
        .agg(count("*").alias("rows"), *sum_columns(*VOLUMES))
    )


def check_files(
    captures: DataFrame, rollup: DataFrame, order_by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Add an `outcome` to every capture, plus row counts and volume for the ingested ones.

    `captures` must have `file_id`, `file_token` and `defect`. Among valid files with the same
    token, the first by `order_by` is ingested. A file's volume is null if it overflows 64 bits.
    """
    is_valid = isnull("fault")
    metrics = {
        "valid_rows": sum_if(is_valid, "rows"),
        "merged_rows": count_if(is_valid),
        "dropped_rows": sum_if(~is_valid, "rows"),
        "total_volume": sum_if(is_valid, "total_volume"),
    }
    file_stats = rollup.groupBy("file_id").agg(
        bool_or(col("fault") == "overlong_line").alias("overlong"),
        bool_or(col("fault") == "wide_port").alias("wide"),
        *alias_columns(metrics),
    )
    failure = (
        when(isnotnull("defect"), col("defect"))
        .when(col("overlong"), "overlong_line")
        .when(col("wide"), "wide_port")
    )
    is_first = (
        row_number().over(Window.partitionBy("file_token", failure).orderBy(*order_by))
        == 1
    )
    outcome = coalesce(
        failure, when(is_first, "ingested").otherwise("duplicate_window")
    )
    is_ingested = col("outcome") == "ingested"
    return (
        captures.join(file_stats, "file_id", "left")
        .withColumn("outcome", outcome)
        .withColumns({name: when(is_ingested, zeroifnull(name)) for name in metrics})
        .withColumn("total_volume", col("total_volume").try_cast("bigint"))
        .drop("overlong", "wide")
    )


def ingested_flows(
    outcomes: DataFrame, rollup: DataFrame, *file_columns: str
) -> DataFrame:
    """Return the valid rollup rows of files that `check_files` accepted, with their `window`."""
    ingested_files = outcomes.filter(col("outcome") == "ingested")
    valid_rows = rollup.filter(isnull("fault"))
    return valid_rows.join(
        ingested_files.select("file_id", "window", *file_columns), "file_id"
    )
