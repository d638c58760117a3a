"""Helpers for joining results computed on narrow tables back to their wide source rows."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretally.storage.scratch import ScratchTable, materialize

# Maximum number of numeric values to broadcast: tens of megabytes as a hash table.
BROADCAST_VALUES = 4_000_000
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, not at garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def side_table(rows: DataFrame, values_per_row: Column | int) -> DataFrame:
    """Materialize `rows` for a join, adding a broadcast hint if the table is small enough.

    Broadcasting avoids shuffling the texts on the other side of the join. Larger tables fall back
    to a shuffle join, where adaptive query execution can split skewed keys; the result is the same.
    """
    table = ScratchTable(rows, values=F.sum(lit(values_per_row)))
    is_small = (table.metrics["values"] or 0) <= BROADCAST_VALUES
    return broadcast(table.rows) if is_small else table.rows


def with_lookup_value(
    rows: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add or replace column `name` with the `value` for `key` in `lookup_df`, or null if unmatched.

    Other columns are preserved, even if their names collide with those of the lookup table.
    """
    rows = rows.drop(name)
    joined_df = rows.join(lookup_df, key == lookup_df["key"], "left")
    return joined_df.select(rows["*"], lookup_df["value"].alias(name))


def deduplicate_by_id(
    rows: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    """Keep one row per id, with the greatest `content_column`. Rows with a null id are all kept."""
    ids_df = rows.select(col(id_column).alias("key")).dropna()
    duplicate_ids = ScratchTable(
        ids_df.groupBy("key").count().where("count > 1"), ids=count("*")
    )
    if not duplicate_ids.metrics["ids"]:
        duplicate_ids.drop()
        return rows
    is_duplicate = col(id_column) == duplicate_ids.rows["key"]
    deduplicated_df = (
        rows.join(duplicate_ids.rows, is_duplicate, "left_semi")
        .groupBy(id_column)
        .agg(max_by(struct("*"), struct(content_column)).alias("row"))
    )
    return rows.join(duplicate_ids.rows, is_duplicate, "left_anti").union(
        deduplicated_df.select("row.*")
    )


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a zero-based global row number, `position`, sorted by `order`, which must have no ties.

    Range partitioning balances the rows regardless of their distribution. Rows are numbered within
    each partition, and only the partition sizes are collected to the driver.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index_columns = {
        "range": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(index_columns))
    partition_stats = (
        indexed_df.groupBy("range").agg(F.min("position"), count("*")).collect()
    )
    offsets, preceding_rows = [], 0
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, preceding_rows - min_position))
        preceding_rows += row_count
    joined_df = indexed_df.join(
        create_small_table(rows.sparkSession, offsets, "range int, shift long"), "range"
    )
    return joined_df.select(
        *rows.columns, (col("position") + col("shift")).alias("position")
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a broadcast DataFrame from local `rows`. The caller must bound their size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return broadcast(spark.createDataFrame(table))
