"""Assemble multi-line CSV records, whose quoted fields contain newlines.

Whether a newline ends a record depends on all preceding quotes, which is why Spark's multi-line
reader processes each file in a single task. This module assembles records within each input split
and shuffles only those that cross a batch boundary.

A file that fits in one split starts outside a quoted field and is read once. Each split of a larger
file is first evaluated for both possible start states: outside and inside a quoted field. The
per-split summaries are then combined to resolve each split's actual start state.
"""

import sys
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    is_valid_utf8,
    lag,
    last,
    lit,
    make_valid_utf8,
    raise_error,
    sort_array,
    struct,
    when,
)

from wiretally.functions import text
from wiretally.sources.listing import materialize_listing
from wiretally.storage.parquet import write_table
from wiretally.storage.scratch import materialize, scratch_folder

# Pickle this module by value so the package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Whether a text segment ends inside a quoted field, given that it starts outside or inside one.
_QUOTE_TRANSITIONS = ("if_outside", "if_inside")
_SPLIT_KEY = ["file_id", "split"]
# A fragment is the part of a record in one batch; `begins` and `ends` mark the record's boundaries.
# `is_damaged` is set on a batch's first fragment if any line in the batch is invalid UTF-8.
_FRAGMENTS_SCHEMA = (
    "file_id long, split long, batch long, is_first boolean, begins boolean, ends boolean, "
    "is_damaged boolean, value string"
)
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
# Session config is shared across threads, so only one at a time may override and restore it.
_settings_lock = threading.Lock()

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class AssembledRecords:
    """The result of `assemble_records`."""

    # `file_id` and `value` of each file's first record, and the file's `defect`: `not_utf8`,
    # `unclosed_quote` or null. If the file has a defect, `value` may be truncated.
    first: DataFrame
    # `file_id` and `value` of the remaining records, for files without a defect.
    others: DataFrame


def assemble_records(lines_df: DataFrame) -> AssembledRecords:
    """Assemble records from lines with `file_id`, `file_size`, `split` (byte offset) and `value`.

    `lines_df` must come directly from a file scan, with its order and partitioning intact.
    """
    with _settings_lock:
        fragments_df = _materialize_fragments(lines_df, _split_size(lines_df))
    boundary_df = fragments_df.filter("not is_plain")
    has_unclosed_quote = count_if("begins") > count_if("ends")
    defect = when(bool_or("is_damaged"), "not_utf8").when(
        has_unclosed_quote, "unclosed_quote"
    )
    defects_df = materialize_listing(
        boundary_df.groupBy("file_id").agg(defect.alias("defect")).dropna()
    )
    flagged_df = fragments_df.join(broadcast(defects_df), "file_id", "left")

    sort_keys = ["split", "batch", "begins"]
    record_number = count_if("begins").over(
        _cumulative_window(Window.partitionBy("file_id").orderBy(sort_keys))
    )
    sorted_values = sort_array(collect_list(struct(*sort_keys, "value")))["value"]
    merged_df = materialize(
        flagged_df.filter("not is_plain and (defect is null or is_first)")
        .withColumn("number", record_number)
        .groupBy("file_id", "number", "defect")
        .agg(array_join(sorted_values, "\n").alias("value"))
    )
    complete_df = flagged_df.filter("is_plain and defect is null").select(
        "file_id", "value"
    )
    return AssembledRecords(
        first=merged_df.filter("number = 1").drop("number"),
        others=complete_df.union(
            merged_df.filter("number > 1").select("file_id", "value")
        ),
    )


def _materialize_fragments(lines_df: DataFrame, split_size: int) -> DataFrame:
    """Materialize record fragments, partitioned by `is_plain` (complete, valid data records)."""
    spark = lines_df.sparkSession
    value = col("value")
    transition_cols = dict(
        zip(
            _QUOTE_TRANSITIONS,
            (text.opens_multiline_field(value), text.continues_multiline_field(value)),
        )
    )
    utf8_cols = {"is_utf8": is_valid_utf8(value), "value": make_valid_utf8(value)}
    lines_df = lines_df.withColumns(transition_cols | utf8_cols)
    # Spark applies the size filter during file listing, so smaller files aren't opened.
    split_states_df = _resolve_split_states(
        lines_df.filter(col("file_size") > split_size).select(
            *_SPLIT_KEY, *_QUOTE_TRANSITIONS
        )
    )
    resolved_state = coalesce(
        "begins_inside", raise_error("Files were split anew between scans")
    )
    begins_inside = (
        when(col("split") == 0, False).otherwise(resolved_state).alias("begins_inside")
    )
    # A broadcast join preserves line order. Spark already holds one entry per split to plan the scan.
    fragments_df = (
        lines_df.join(broadcast(split_states_df), _SPLIT_KEY, "left")
        .select(*_SPLIT_KEY, *_QUOTE_TRANSITIONS, *utf8_cols, begins_inside)
        .mapInArrow(_build_fragments, _FRAGMENTS_SCHEMA)
        .withColumn(
            "is_plain", expr("begins and ends and not is_first and not is_damaged")
        )
    )
    settings = {
        # Pin split boundaries across both scans, regardless of their file sets or executor count.
        "spark.sql.files.maxPartitionBytes": split_size,
        _SPLITS_SETTING: 1,
        # With fewer open writers than this, a task writes both partitions without sorting its rows.
        "spark.sql.maxConcurrentOutputFileWriters": 3,
    }
    with _override_settings(spark, settings):
        return write_table(
            fragments_df, scratch_folder(spark, "table").path, "is_plain", "zstd"
        )


def _split_size(lines_df: DataFrame) -> int:
    """Return the split size Spark would use: bytes per core, clamped to the configured limits."""
    spark = lines_df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    open_cost = sql_conf.filesOpenCostInBytes()
    min_partitions = int(
        spark.conf.get(_SPLITS_SETTING, None) or spark.sparkContext.defaultParallelism
    )
    file_index = (
        lines_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .location()
    )
    bytes_per_core = (
        file_index.sizeInBytes() + open_cost * len(file_index.inputFiles())
    ) // min_partitions
    return min(sql_conf.filesMaxPartitionBytes(), max(open_cost, bytes_per_core))


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _resolve_split_states(transitions_df: DataFrame) -> DataFrame:
    """Determine whether each split starts inside a quoted field (`begins_inside`)."""
    file_window = Window.partitionBy("file_id").orderBy("split")
    return (
        _compose_transitions(
            transitions_df.mapInArrow(
                _summarize_splits, transitions_df.schema.toNullable()
            ),
            _cumulative_window(file_window),
        )
        .withColumn("begins_inside", lag("if_outside", default=False).over(file_window))
        .drop(*_QUOTE_TRANSITIONS)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _compose_transitions(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each segment's `_QUOTE_TRANSITIONS` with those of all preceding segments.

    A segment preserves the quote state, flips it, or resets it to a fixed value. The result depends
    only on the last reset and the parity of the flips since then.
    """
    if_outside, if_inside = map(col, _QUOTE_TRANSITIONS)
    flipped = col("flipped")
    last_reset = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(window)
    start_states = zip(_QUOTE_TRANSITIONS, (False, True))
    return (
        segments_df.withColumn(
            "flipped", count_if(if_outside & ~if_inside).over(window) % 2 == 1
        )
        .withColumns(
            {
                name: coalesce(last_reset, lit(state)) != flipped
                for name, state in start_states
            }
        )
        .drop("flipped")
    )


def _summarize_splits(batches: _Batches) -> _Batches:
    """Reduce per-line `_QUOTE_TRANSITIONS` to one row per split."""
    for split_key, split_batches in _group_by_split(batches):
        states = [False, True]
        for batch in split_batches:
            states = [bool(_ends_inside_quotes(batch, state)[-1]) for state in states]
        yield pa.RecordBatch.from_pylist(
            [split_key | dict(zip(_QUOTE_TRANSITIONS, states))]
        )


def _build_fragments(batches: _Batches) -> _Batches:
    """Concatenate each record's lines into one fragment per batch."""
    for split_key, split_batches in _group_by_split(batches):
        ends_inside = None
        for batch_index, batch in enumerate(split_batches):
            begins_inside = (
                bool(ends_inside[-1])
                if batch_index
                else batch["begins_inside"][0].as_py()
            )
            ends_inside = _ends_inside_quotes(batch, begins_inside)
            values = batch["value"]
            offsets = np.flatnonzero(
                np.concatenate([[True], ~ends_inside[:-1], [True]])
            )
            fragments = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            is_first_in_batch, batch_key = offsets[:-1] == 0, split_key | {
                "batch": batch_index
            }
            yield pa.RecordBatch.from_pydict(
                {
                    **{
                        name: np.full(len(fragments), value, np.int64)
                        for name, value in batch_key.items()
                    },
                    "is_first": is_first_in_batch
                    & (split_key["split"] == batch_index == 0),
                    "begins": ~(is_first_in_batch & begins_inside),
                    "ends": ~ends_inside[offsets[1:] - 1],
                    "is_damaged": is_first_in_batch
                    & (not pc.all(batch["is_utf8"]).as_py()),
                    "value": pc.binary_join(fragments, pa.scalar("\n", values.type)),
                }
            )


def _group_by_split(batches: _Batches) -> Iterator[tuple[dict[str, int], _Batches]]:
    def slice_batches() -> _Batches:
        for batch in batches:
            split_keys = np.column_stack(
                [batch[name].to_numpy() for name in _SPLIT_KEY]
            )
            boundaries = (
                np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_batches(),
        lambda batch: {name: batch[name][0].as_py() for name in _SPLIT_KEY},
    )


def _ends_inside_quotes(batch: pa.RecordBatch, begins_inside: bool) -> np.ndarray:
    """Return whether each consecutive line ends inside a quoted field; see `_compose_transitions`."""
    if_outside, if_inside = (
        batch[name].to_numpy(zero_copy_only=False) for name in _QUOTE_TRANSITIONS
    )
    flipped = np.logical_xor.accumulate(if_outside & ~if_inside)
    is_reset = if_outside == if_inside
    reset_states = np.append(begins_inside, (if_outside != flipped)[is_reset])
    return reset_states[np.cumsum(is_reset)] != flipped
