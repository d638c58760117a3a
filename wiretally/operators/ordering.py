"""Global window calculations that avoid shuffling the whole table into a single partition.

The caller provides a `bucket`: a coarse, non-null prefix of the sort order, such as the day of a
timestamp or the /16 block of an address. Rows are sorted within each bucket, and only one
aggregate row per bucket is sorted globally.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, when, zeroifnull

from wiretally.storage.scratch import materialize

Order = Sequence[Column | str]

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_position(
    rows: DataFrame, name: str, *, bucket: Column, order: Order
) -> DataFrame:
    """Add a global row number, starting at 1."""
    running_counts = _aggregate_preceding_rows(rows, F.sum, lit(1), bucket, order)
    return running_counts.select(*rows.columns, _preceding_total_plus_one().alias(name))


def with_rank(rows: DataFrame, name: str, score: Column) -> DataFrame:
    """Add a global rank, starting at 1, by ascending numeric `score`. Ties share a rank.

    Only the distinct scores are sorted, so this scales to any number of ties.
    """
    scored_df = materialize(rows.withColumn("_score", score))
    score_counts = scored_df.groupBy("_score").count()
    running_counts = _aggregate_preceding_rows(
        score_counts, F.sum, col("count"), floor("_score"), ["_score"]
    )
    ranks = materialize(
        running_counts.select("_score", _preceding_total_plus_one().alias(name))
    )
    return scored_df.join(ranks, "_score").drop("_score")


def with_preceding_max(
    rows: DataFrame, name: str, value: Column, *, bucket: Column, order: Order
) -> DataFrame:
    """Add the maximum `value` over all preceding rows, or null if there is none."""
    running_max = _aggregate_preceding_rows(rows, F.max, value, bucket, order)
    return running_max.select(
        *rows.columns, greatest("_before_bucket", "_within_bucket").alias(name)
    )


def with_island(
    intervals: DataFrame, keys: Order, start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add an `island` number per key, transitively grouping intervals at most `max_gap` apart.

    This is a gaps-and-islands window, so one task processes all intervals of a key. Reduce them
    first to distinct values of a bounded domain, such as ports or capture windows.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    is_within_gap = (
        start - F.max(end).over(window.rowsBetween(*_PRECEDING_ROWS)) <= max_gap
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = intervals.withColumn("island", when(is_within_gap, 0).otherwise(1))
    return flagged_df.withColumn("island", F.sum("island").over(running_window))


def _preceding_total_plus_one() -> Column:
    return zeroifnull("_before_bucket") + zeroifnull("_within_bucket") + 1


def _aggregate_preceding_rows(
    rows: DataFrame,
    agg_func: Callable[[str], Column],
    value: Column,
    bucket: Column,
    order: Order,
) -> DataFrame:
    rows = materialize(rows.withColumns({"_bucket": bucket, "_value": value}))
    global_window = Window.orderBy("_bucket").rowsBetween(*_PRECEDING_ROWS)
    bucket_window = (
        Window.partitionBy("_bucket").orderBy(*order).rowsBetween(*_PRECEDING_ROWS)
    )
    before_bucket_df = (
        rows.groupBy("_bucket")
        .agg(agg_func("_value").alias("_value"))
        .select(
            "_bucket", agg_func("_value").over(global_window).alias("_before_bucket")
        )
    )
    within_bucket_df = rows.withColumn(
        "_within_bucket", agg_func("_value").over(bucket_window)
    )
    return within_bucket_df.join(before_bucket_df, "_bucket")
