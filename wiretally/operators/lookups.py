"""Host and service lookup files, and the validation a file version must pass to be loaded."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wiretally.functions.columns import sum_if
from wiretally.operators import hosts, services
from wiretally.sources.csv_files import CsvFiles, CsvLayout


class Lookup(ABC):
    """Base class for lookup file types. Each file is a full version that replaces the last."""

    kind: str
    layout: CsvLayout

    def editions(self, files: DataFrame, lines: DataFrame) -> CsvFiles:
        """Select this lookup's versions from the archived lookup `files` and their `lines`."""
        return CsvFiles(self.layout, files.filter(col("kind") == self.kind), lines)

    def outcomes(self, versions: CsvFiles) -> DataFrame:
        """Return each file's validation `outcome` and its raw, loadable and dropped row counts."""
        outcome = coalesce("defect", "fault", lit("loadable"))
        return (
            versions.headers.join(self._profile(versions.rows), "file_id", "left")
            .withColumns(
                {
                    "outcome": outcome,
                    "raw_rows": zeroifnull("raw_rows"),
                    "loaded_rows": when(
                        outcome == "loadable", zeroifnull("loaded_rows")
                    ),
                }
            )
            .withColumn("dropped_rows", col("raw_rows") - col("loaded_rows"))
            .drop("fault", "width", "positions")
        )

    def fault_in(self, entries: DataFrame) -> str | None:
        """Return the validation error that prevents loading one file's `entries`, or None."""
        return None

    @abstractmethod
    def entries(self, rows: DataFrame) -> DataFrame:
        """Parse CSV `rows` into entries for the store's lookup table, keeping `file_id`."""

    @abstractmethod
    def rejects(self, rows: DataFrame) -> DataFrame:
        """Return the rejected CSV `rows` with their raw values and a rejection `reason`."""

    @abstractmethod
    def _profile(self, rows: DataFrame) -> DataFrame:
        """Compute `raw_rows`, `loaded_rows` and any validation error (`fault`) per `file_id`."""


class HostLookup(Lookup):
    """Maps addresses and CIDR blocks to hostnames. Entries may repeat, nest and conflict."""

    kind = "hosts"
    layout = CsvLayout(
        {"address": ["Address"], "hostname": ["Hostname"]}, hand_typed=True
    )

    def entries(self, rows: DataFrame) -> DataFrame:
        return hosts.host_ranges(rows, keep=["file_id"])

    def rejects(self, rows: DataFrame) -> DataFrame:
        return hosts.rejected_entries(rows)

    def _profile(self, rows: DataFrame) -> DataFrame:
        return (
            hosts.validate_entries(rows)
            .groupBy("file_id")
            .agg(
                count("*").alias("raw_rows"),
                count_if(isnull("reason")).alias("loaded_rows"),
                when(bool_or("overlong"), "overlong_line").alias("fault"),
            )
        )


class ServiceLookup(Lookup):
    """Maps endpoints to service names. A duplicate key or 32-bit port overflow rejects the file."""

    kind = "services"
    # Existing service files misspell the port header, so accept that spelling too.
    layout = CsvLayout(
        {
            "dest_address": ["Destination Address"],
            "dest_port": ["Destination Port", "Destintation Port"],
            "app_name": ["AppName"],
        },
        hand_typed=True,
    )

    def entries(self, rows: DataFrame) -> DataFrame:
        valid_df = services.with_port_number(rows).filter(services.is_complete())
        return valid_df.withColumn("dest_port", col("dest_port").try_cast("int")).drop(
            "overlong"
        )

    def fault_in(self, entries: DataFrame) -> str | None:
        has_port_overflow = bool_or(isnull("dest_port"))
        has_duplicate_key = F.max("count") > 1
        error = when(has_port_overflow, "wide_port").when(
            has_duplicate_key, "repeated_key"
        )
        return entries.groupBy(services.SERVICE_KEY).count().agg(error).first()[0]

    def rejects(self, rows: DataFrame) -> DataFrame:
        reason = (
            when(isnull("dest_address"), "no_address")
            .when(isnull("app_name"), "no_name")
            .otherwise("bad_port")
        )
        return (
            services.with_port_number(rows.withColumn("port_text", col("dest_port")))
            .filter(~services.is_complete())
            .select("dest_address", "port_text", "app_name", reason.alias("reason"))
        )

    def _profile(self, rows: DataFrame) -> DataFrame:
        key_cols = [
            when(services.is_complete(), col(c)).alias(c) for c in services.SERVICE_KEY
        ]
        is_complete = isnotnull("dest_port")
        error = (
            when(bool_or("overlong"), "overlong_line")
            .when(bool_or(~col("dest_port").between(-(2**31), 2**31 - 1)), "wide_port")
            .when(bool_or(is_complete & (col("rows") > 1)), "repeated_key")
        )
        return (
            services.with_port_number(rows)
            .groupBy("file_id", *key_cols)
            .agg(count("*").alias("rows"), bool_or("overlong").alias("overlong"))
            .groupBy("file_id")
            .agg(
                F.sum("rows").alias("raw_rows"),
                sum_if(is_complete, "rows").alias("loaded_rows"),
                error.alias("fault"),
            )
        )


HOST_LOOKUP = HostLookup()
SERVICE_LOOKUP = ServiceLookup()
