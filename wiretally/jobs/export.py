"""Read a store's enriched report, or export it as sorted CSV or Parquet."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from wiretally.jobs.tables import SERVICES, TOTALS, read_host_index
from wiretally.operators.report import format_report, enrich_totals
from wiretally.schemas import REPORT_TITLES, VOLUMES
from wiretally.sources.listing import materialize_listing
from wiretally.storage.filesystem import FileSystem, escape_glob
from wiretally.storage.scratch import materialize, scratch_scope
from wiretally.storage.store import Store

_OPTIONS = {
    # Spark's defaults would trim values and escape quotes with a backslash.
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {},
}

# Marks a folder as a complete export. The file contains the format name.
_MARKER_FILE = "_EXPORT"


def read_report(store: Store) -> DataFrame:
    """Return the enriched flow report, built from the store's current totals and lookups."""
    snapshot = store.snapshot()
    return enrich_totals(
        snapshot.read(TOTALS), read_host_index(snapshot), snapshot.read(SERVICES)
    )


def export(
    store: Store, output_path: str, format: str = "csv", *, single_file: bool = False
) -> None:
    """Write the report to the folder `output_path`, globally sorted in part file name order.

    An existing export is replaced only once the new one is complete, and is archived under
    `<output_path>.history`. Raises `FileExistsError` if the path holds files that are not an
    export. Use `single_file` only for small reports.
    """
    format = format.lower()
    if format not in _OPTIONS:
        raise ValueError(f"Unknown export format {format!r}: use csv or parquet.")
    fs = FileSystem(store.spark, output_path)
    output_path = fs.absolute(output_path)
    output_exists = fs.exists(output_path)
    if fs.is_file(output_path) or (
        fs.names(output_path) and not fs.exists(f"{output_path}/{_MARKER_FILE}")
    ):
        raise FileExistsError(f"{output_path} exists and is not an export.")

    run_prefix = f"{output_path}.history/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    staging_path = f"{run_prefix}-draft"
    with scratch_scope(store.spark):
        # Materialize first: a sort samples its input, which would run the lookup joins twice.
        report = format_report(materialize(read_report(store).drop("unique_key")))
        report = report.coalesce(1) if single_file else report
        report.write.format(format).options(**_OPTIONS[format]).save(staging_path)
    fs.publish_text(f"{staging_path}/{_MARKER_FILE}", format)
    if output_exists:
        fs.move(output_path, f"{run_prefix}-replaced")
    fs.move(staging_path, output_path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export at `path` using the report's column names, adding a global `row_no`."""
    format = FileSystem(spark, path).read_text(f"{path}/{_MARKER_FILE}")
    rows = _read_rows_with_positions(spark, path, format)
    part_stats = rows.groupBy("part").agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("part")) - col("last")
    part_offsets = materialize_listing(part_stats.select("part", offset.alias("shift")))
    row_no = (col("place") + col("shift")).alias("row_no")
    return rows.join(part_offsets, "part").select(row_no, *REPORT_TITLES)


def _read_rows_with_positions(spark: SparkSession, path: str, format: str) -> DataFrame:
    """Read exported rows with their file name (`part`) and a sequential index in it (`place`)."""
    types = {"dport": "int"} | dict.fromkeys(VOLUMES, "bigint")
    schema = ", ".join(
        f"`{header}` {types.get(c, 'string')}" for c, header in REPORT_TITLES.items()
    )
    reader = spark.read.format(format).schema(schema).options(**_OPTIONS[format])
    columns = [col(header).alias(column) for column, header in REPORT_TITLES.items()]
    columns.append(col("_metadata.file_name").alias("part"))
    if format == "parquet":
        row_index = col("_metadata.row_index").alias("place")
        return reader.load(escape_glob(path)).select(*columns, row_index)
    # Multi-line files are not split, so IDs are consecutive within each file. Spark distinguishes
    # a quoted empty string from null only if `nullValue` is a sentinel that never occurs.
    rows = reader.load(escape_glob(path), multiLine=True, nullValue=uuid.uuid4().hex)
    return materialize(
        rows.select(*columns, monotonically_increasing_id().alias("place"))
    )
