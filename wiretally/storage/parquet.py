"""Write standalone Parquet tables outside a store."""

from pyspark.sql import DataFrame

from wiretally.storage.filesystem import escape_glob


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` to a path that must not exist yet, and return a scan of the new table."""
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
