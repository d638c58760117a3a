"""Folder listings as DataFrames with one row per entry: `file_name` and `path`."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from wiretally.storage.filesystem import FileSystem

# Maximum number of file names to push down to a scan as an IN filter.
_MAX_PUSHDOWN_NAMES = 10_000


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level entries of `folder`, including subfolders, in a single call.

    Spark's built-in file sources skip empty files and names that start with a dot or an underscore,
    but an import has to account for those too.
    """
    fs = FileSystem(spark, folder)
    if not fs.is_folder(folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    path = concat(lit(f"{fs.absolute(folder).rstrip('/')}/"), "file_name")
    return create_string_table(spark, file_name=fs.names(folder)).withColumn(
        "path", path
    )


def list_file(spark: SparkSession, path: str) -> DataFrame:
    """Return a single-row listing for the file at `path`."""
    fs = FileSystem(spark, path)
    if not fs.is_file(path):
        raise FileNotFoundError(f"No such file: {path}")
    path = fs.absolute(path)
    name = path.rpartition("/")[2]
    if name.startswith((".", "_")):
        raise OSError(
            f"Spark skips files whose names begin with a dot or an underscore: {path}"
        )
    return create_string_table(spark, file_name=[name], path=[path])


def create_string_table(
    spark: SparkSession, **columns: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame of string columns from local iterables, such as file names or paths."""
    arrays = {
        name: pa.array(list(values), pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def materialize_listing(listing_df: DataFrame) -> DataFrame:
    """Collect a DataFrame with one row per listed file and return it as a local relation.

    It has no more rows than the path list the driver already holds to plan a scan of those files.
    """
    return listing_df.sparkSession.createDataFrame(listing_df.toArrow())


def filter_records_by_captures(
    captures_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Filter landed records to the listed captures, whose names must not need SQL escaping.

    Unlike a join, an IN filter is pushed down to the Parquet scan, which then skips the row groups
    of all other files. Large backfills fall back to a semi join.
    """
    rows = captures_df.select("file_name").take(_MAX_PUSHDOWN_NAMES + 1)
    if not 0 < len(rows) <= _MAX_PUSHDOWN_NAMES:
        return records_df.join(captures_df, "file_name", "left_semi")
    quoted_names = ", ".join(f"'{row.file_name}'" for row in rows)
    return records_df.filter(f"file_name IN ({quoted_names})")
