"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage and survives the loss of any executor. Spark also knows its size, so
it broadcasts the table only while it is small, and otherwise shuffles it afresh, which lets
adaptive execution split the hot keys of the other side.
"""

import atexit
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from contextvars import Context, ContextVar, copy_context
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wiretally.storage.filesystem import FileSystem, OwnFolder, escape_glob
from wiretally.storage.parquet import write_table

_current_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a new folder that is deleted when the enclosing `scratch_scope` or application ends."""
    parent = (
        _current_scope.get() or _get_application_folder(spark, _shared_folder(spark))
    ).path
    return FileSystem(spark, parent).new_folder(parent, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Context]:
    """Delete the scratch tables created inside the block on exit.

    To keep a result after the block exits, materialize it in the yielded context:
    `outer_context.run(materialize, result)`.
    """
    folder = scratch_folder(spark, "job")
    outer_context = copy_context()
    token = _current_scope.set(folder)
    try:
        yield outer_context
    finally:
        _current_scope.reset(token)
        folder.remove()


class ScratchTable:
    """A DataFrame materialized to scratch storage, with metrics observed during the write."""

    def __init__(self, df: DataFrame, **metrics: Column):
        self._folder = scratch_folder(df.sparkSession, "table")
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(value.alias(name) for name, value in metrics.items())
            )
        self.rows = write_table(df, self._folder.path)
        self.metrics: dict[str, Any] = observation.get if metrics else {}

    def drop(self) -> None:
        """Delete the table early to free space. `rows` can't be read afterwards."""
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return a scan of the result."""
    return ScratchTable(df).rows


def materialize_by(
    df: DataFrame, column: str, values: Iterable[int]
) -> dict[int, DataFrame]:
    """Write `df` partitioned by `column` and return a DataFrame for each of the `values` present."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "tables").path
    df.write.partitionBy(column).parquet(folder)
    partition_names = FileSystem(spark, folder).names(folder)
    schema = df.drop(column).schema
    return {
        value: spark.read.schema(schema).parquet(
            escape_glob(f"{folder}/{column}={value}")
        )
        for value in values
        if f"{column}={value}" in partition_names
    }


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wiretally-"))
    return sc.getCheckpointDir()


_application_folders: dict[str, OwnFolder] = {}


def _get_application_folder(spark: SparkSession, shared_folder: str) -> OwnFolder:
    if shared_folder not in _application_folders:
        folder = FileSystem(spark, shared_folder).new_folder(shared_folder, "wiretally")
        _application_folders[shared_folder] = folder
        atexit.register(_try_remove_folder, folder)
    return _application_folders[shared_folder]


def _try_remove_folder(folder: OwnFolder) -> None:
    with suppress(Py4JError, OSError):
        folder.remove()
