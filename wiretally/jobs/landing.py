"""Write row-level raw, typed and quarantine tables. These jobs never overwrite existing output."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, to_date, when

from wiretally.operators import captures, flows
from wiretally.schemas import FLOW_FIELDS
from wiretally.sources.csv_files import read_listed_files
from wiretally.sources.listing import list_folder, materialize_listing
from wiretally.storage.parquet import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Result of `land_captures`."""

    # The raw table: `file_name` and the seven flow fields as strings.
    records: DataFrame
    # One row per capture: `file_name`, `outcome` and `missing_titles`.
    files: DataFrame

    @property
    def listing(self) -> DataFrame:
        """The successfully landed files, as input for `import_records`."""
        return self.files.filter(col("outcome") == "landed").select("file_name")


@dataclass(frozen=True)
class CleaningReport:
    """Result of `write_clean_flows`."""

    flows: DataFrame = field(repr=False)
    rows_read: int
    rows_kept: int
    rows_dropped: int


def land_captures(spark: SparkSession, folder: str, output_path: str) -> LandingReport:
    """Copy the rows of a folder's captures into one raw table, regardless of column order.

    Fields are not validated or cast. Files that are corrupt, lack a required column or contain an
    overlong line are skipped, since their fields can't be parsed reliably.
    """
    listing = captures.filter_captures(list_folder(spark, folder)).select(
        "file_name", "path"
    )
    csv_files = read_listed_files(listing, captures.CAPTURE_LAYOUT)
    outcome = (
        when(isnotnull("defect"), col("defect"))
        .when(col("overlong"), "overlong_line")
        .otherwise("landed")
    )
    checked_files = materialize_listing(
        csv_files.headers.join(
            csv_files.overlong_files().withColumn("overlong", lit(True)),
            "file_id",
            "left",
        ).select("file_id", "file_name", outcome.alias("outcome"), "missing_titles")
    )
    for file in checked_files.filter(col("outcome") != "landed").collect():
        log.warning(
            "%s: %s %s", file.file_name, file.outcome, file.missing_titles or ""
        )
    rows = csv_files.rows.join(
        checked_files.filter(col("outcome") == "landed"), "file_id"
    )
    records = write_table(rows.select("file_name", *FLOW_FIELDS), output_path)
    return LandingReport(records, checked_files.drop("file_id"))


def write_clean_flows(records: DataFrame, output_path: str) -> CleaningReport:
    """Write the valid flows in `records` as a typed table partitioned by `flow_day`."""
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = count("*").alias("rows")
    typed_flows = flows.typed_flow_table(
        flows.valid_flows(records.observe(input_metrics, row_count))
    )
    partitioned_flows = typed_flows.withColumn("flow_day", to_date("start_ts")).hint(
        "rebalance", "flow_day"
    )
    table = write_table(
        partitioned_flows.observe(output_metrics, row_count),
        output_path,
        partition_by="flow_day",
    )
    rows_kept = output_metrics.get["rows"]
    # Adaptive query execution prunes empty stages from the plan, along with their observed metrics.
    rows_read = input_metrics.get["rows"] if rows_kept else records.count()
    report = CleaningReport(table, rows_read, rows_kept, rows_read - rows_kept)
    log.info("%s", report)
    return report


def quarantine(records: DataFrame, output_path: str) -> DataFrame:
    """Write the invalid records, each with its rejection reason."""
    return write_table(flows.rejected_records(records), output_path)
