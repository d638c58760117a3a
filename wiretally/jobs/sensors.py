"""Combine the traffic from two sensors into a single table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from wiretally.functions import windows
from wiretally.functions.columns import sum_columns
from wiretally.operators import captures
from wiretally.schemas import FLOW_KEY
from wiretally.sources.csv_files import CsvFiles
from wiretally.storage.parquet import write_table
from wiretally.storage.scratch import materialize


def reconstruct_delivered_flows(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconstruct the flows a folder import would ingest, using its archived deliveries."""
    latest_files = captures.latest_deliveries(deliveries).withColumnRenamed(
        "file_path", "file_name"
    )
    csv_files = CsvFiles(
        captures.CAPTURE_LAYOUT,
        materialize(captures.filter_captures(latest_files)),
        lines,
    )
    rollup = materialize(captures.roll_up_rows(csv_files.rows))
    outcomes = materialize(captures.check_files(csv_files.headers, rollup))
    return captures.ingested_flows(outcomes, rollup)


def combine_sensors(output_path: str, **flows_by_sensor: DataFrame) -> DataFrame:
    """Write one row per flow key seen by either of two sensors.

    Each row has a `<sensor>_volume` per sensor (null if that sensor did not see the key), `seen_by`
    (a sensor name or `both`) and `last_seen`. A window captured by both sensors counts for both.
    """
    (left_sensor, left_flows), (right_sensor, right_flows) = flows_by_sensor.items()
    volume_columns = f"{left_sensor}_volume", f"{right_sensor}_volume"
    left_volumes, right_volumes = (
        flows.select(*FLOW_KEY, "window", col("total_volume").alias(column))
        for flows, column in zip((left_flows, right_flows), volume_columns)
    )
    seen_by = (
        when(isnull(volume_columns[1]), left_sensor)
        .when(isnull(volume_columns[0]), right_sensor)
        .otherwise("both")
    )
    combined = (
        left_volumes.unionByName(right_volumes, allowMissingColumns=True)
        .groupBy(*FLOW_KEY)
        .agg(*sum_columns(*volume_columns), F.max("window").alias("window"))
        .withColumns(
            {"seen_by": seen_by, "last_seen": windows.window_to_token(col("window"))}
        )
        .withColumns({column: col(column).cast("bigint") for column in volume_columns})
        .drop("window")
    )
    return write_table(combined, output_path)
