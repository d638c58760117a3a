"""Read and write bucketed Parquet folders, so that joins on the bucket key avoid a shuffle.

Spark tracks bucketing only in its catalog. Each folder is registered as an external table just long
enough to write it or plan its scan; dropping the table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wiretally.functions.text import to_sql_literal
from wiretally.session import shuffle_partitions


def default_buckets(spark: SparkSession) -> int:
    """Return the default bucket count: one per shuffle partition, capped at Spark's limit."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(shuffle_partitions(spark), max_buckets)


def write_bucketed(
    df: DataFrame, path: str, bucket_cols: Sequence[str], num_buckets: int
) -> None:
    """Write `df` to a new folder. Partition it by `bucket_cols` first to limit the file count."""
    with _temporary_table(df.sparkSession) as table_name:
        # Disable globbing, or Spark treats the path as a pattern when resolving the written table.
        writer = df.write.format("parquet").options(path=path, __globPaths__=False)
        writer.bucketBy(num_buckets, *bucket_cols).saveAsTable(table_name)


def scan_bucketed(
    spark: SparkSession,
    pattern: str,
    schema: str,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the folders that match `pattern` as one table. All must use the given bucket spec."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(bucket_cols)}) INTO {num_buckets} BUCKETS LOCATION {to_sql_literal(pattern)}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wiretally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
