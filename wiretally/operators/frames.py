"""Generic DataFrame helpers shared by several jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For a plain scan it is the file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def group_by_each(df: DataFrame, keys: Sequence[str], *columns: str) -> GroupedData:
    """Group by `keys` plus each of `columns` in turn, in one scan; the other columns are null.

    Counting the resulting rows per key gives several exact distinct counts. It also limits skew,
    because a hot key is distributed across its distinct values in the shuffle.
    """
    return df.groupingSets([[*keys, column] for column in columns], *keys, *columns)
