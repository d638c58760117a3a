"""Helpers for running NumPy and Arrow code on batches of bounded size."""

import gc
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchFunction = Callable[[pa.Array], pa.Array]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit.

    Splitting texts into words uses about 20 times their size in memory outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_MAX_BATCH_BYTES))


def apply_batch_udf(
    spark: SparkSession,
    values: Column,
    result_type: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> Column:
    """Apply an Arrow UDF to `values`, using a function that `make_batch_fn` creates per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_batch_fn(), batches)
        # Python workers are reused, so release this task's memory before the next task runs.
        gc.collect()
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(spark)
    # The result is deterministic, but Catalyst would otherwise re-evaluate the UDF per reference.
    return arrow_udf(process_batches, result_type).asNondeterministic()(values)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, keeping one or two batches in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_bytes += sum(map(sys.getsizeof, result.values()))
            if buffer_bytes > _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `lengths`."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, values)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of `lists.flatten()`."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
