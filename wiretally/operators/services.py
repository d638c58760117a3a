"""Operators for the service lookup, which maps a destination address and port to a name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from wiretally.functions import text

SERVICE_KEY = ["dest_address", "dest_port"]


def with_service(df: DataFrame, services: DataFrame, how: str = "left") -> DataFrame:
    """Add `app_name` by joining to `services` on `dst` (exact string match) and `dport`."""
    endpoints = services.select(
        col("dest_address").alias("dst"), col("dest_port").alias("dport"), "app_name"
    )
    return df.join(endpoints, ["dst", "dport"], how)


def with_port_number(df: DataFrame) -> DataFrame:
    """Parse `dest_port` as a 64-bit integer, or null if invalid. Other columns are unchanged."""
    return df.withColumn("dest_port", text.parse_integer(col("dest_port")))


def is_complete() -> Column:
    """Check that a row from `with_port_number` has a non-null address, port and name."""
    return isnotnull("dest_address") & isnotnull("dest_port") & isnotnull("app_name")


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the (address, port) keys that occur more than once within a CSV file."""
    return (
        with_port_number(df)
        .filter(is_complete() & ~col("overlong"))
        .groupBy("file_id", *SERVICE_KEY, "app_name")
        .count()
        .groupBy("file_id", *SERVICE_KEY)
        .agg(
            F.sum("count").alias("entries"),
            count("*").alias("distinct_names"),
            F.min("app_name").alias("first_name"),
            F.max("app_name").alias("last_name"),
        )
        .filter(col("entries") > 1)
    )
