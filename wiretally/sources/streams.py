"""Streaming sources for incoming files and landed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, timestamp_millis
from pyspark.sql.streaming import DataStreamReader

from wiretally.functions import windows
from wiretally.schemas import RECORDS_SCHEMA
from wiretally.sources.listing import create_string_table
from wiretally.storage.filesystem import FileSystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_folder(
    spark: SparkSession, pattern: str, max_files: int | None = None
) -> DataFrame:
    """Return a streaming listing of the folders that match `pattern`, oldest file first.

    File contents are not read. `arrived_at` is the modification time.
    """
    pattern = FileSystem(spark, pattern).absolute(pattern)
    files_df = (
        _stream_reader(spark, _BINARY_FILE_SCHEMA, max_files)
        .format("binaryFile")
        .load(pattern)
    )
    return files_df.select(
        _relative_path(pattern), "path", col("modificationTime").alias("arrived_at")
    )


def list_empty_captures(pattern: str, known: DataFrame) -> DataFrame:
    """List zero-byte captures, which `watch_folder` skips, excluding paths already in `known`."""
    spark = known.sparkSession
    fs = FileSystem(spark, pattern)
    pattern = fs.absolute(pattern)
    listing_df = create_string_table(spark, path=fs.paths_in(pattern))
    captures_df = listing_df.filter(windows.is_capture_name(_relative_path(pattern)))
    new_df = captures_df.join(known, "path", "left_anti")
    stats = {row.path: fs.stamp(row.path) for row in new_df.collect()}
    empty_mtimes = {
        path: stat.modified_ms
        for path, stat in stats.items()
        if stat and not stat.length
    }
    arrived_at = timestamp_millis(col("modified").cast("bigint")).alias("arrived_at")
    empty_files_df = create_string_table(
        spark, path=empty_mtimes, modified=map(str, empty_mtimes.values())
    )
    return empty_files_df.select(_relative_path(pattern), "path", arrived_at)


def tick_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that produces a micro-batch on every trigger."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def stream_records(
    spark: SparkSession, pattern: str, max_files: int | None = None
) -> DataFrame:
    """Stream raw records from Parquet files that arrive under `pattern`, including subfolders."""
    return _stream_reader(spark, RECORDS_SCHEMA, max_files).parquet(pattern)


def _relative_path(pattern: str) -> Column:
    """Return `path` relative to the folder that matches `pattern`."""
    depth = pattern.count("/") + 1
    return get(split("path", "/", depth + 1), depth).alias("file_name")


def _stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader with effectively no file age limit.

    By default, Spark silently skips files more than a week older than the newest one.
    """
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
