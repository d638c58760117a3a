"""Shared grouping keys and aggregate expressions for flow analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array

from wiretally.functions import clock


def flow_day() -> Column:
    """Return the UTC date on which a flow's window starts."""
    return clock.minute_to_date(col("minute")).alias("flow_day")


def flow_count() -> Column:
    return count("*").alias("flows")


def time_span(first_col: str = "minute", last_col: str = "minute") -> list[Column]:
    """Return aggregates for a group's earliest `first_col` and latest `last_col` minute.

    Use `with_span_times` to convert the results to timestamps.
    """
    return [
        F.min(first_col).alias("first_minute"),
        F.max(last_col).alias("last_minute"),
    ]


def merge_time_spans() -> list[Column]:
    """Return aggregates that merge previously computed `time_span` columns."""
    return time_span("first_minute", "last_minute")


def with_span_times(rows: DataFrame) -> DataFrame:
    """Replace `time_span` minutes with `first_ts` and `last_ts`, preserving column order."""
    renames = {"first_minute": "first_ts", "last_minute": "last_ts"}
    timestamps = {
        name: clock.minute_to_timestamp(col(name))
        for name in renames
        if name in rows.columns
    }
    return rows.withColumns(timestamps).withColumnsRenamed(renames)


def collect_periods(rows: DataFrame, period_col: str) -> Column:
    """Collect the sorted distinct values of a calendar column, such as the hours with traffic.

    The array size depends on the time range covered, not on the traffic volume.
    """
    return (
        rows.select(period_col)
        .distinct()
        .agg(sort_array(collect_set(period_col)))
        .scalar()
    )
