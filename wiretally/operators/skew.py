"""A salted join for keys that are skewed on either or both sides.

Adaptive query execution (AQE) splits partitions by input size, which suffices when the join key is
unique on one side. In a many-to-many join, a small input partition can produce most of the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wiretally.session import shuffle_partitions
from wiretally.storage.scratch import ScratchTable

_JOIN_SIDES = ["_left", "_right"]


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Perform an inner equi-join, salting hot keys to spread them over many tasks.

    On each side, a hot key's rows are hashed into salt buckets of about `tile_rows` rows. Each pair
    of a left and a right bucket (a tile) gets its own join key. Other keys are not replicated. Both
    inputs are read twice.
    """
    on, is_left = list(on), col("_is_left")
    join_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    salt_count_cols = [ceil(count_if(side) / tile_rows) for side in (is_left, ~is_left)]
    salt_counts = join_keys.groupBy(on).agg(*salt_count_cols).toDF(*on, *_JOIN_SIDES)
    hot_keys = ScratchTable(salt_counts.filter("_left * _right > 1"), keys=count("*"))
    if not hot_keys.metrics["keys"]:
        return left.join(right, on)
    left = _salt_and_replicate(left, hot_keys.rows, on, *_JOIN_SIDES)
    right = _salt_and_replicate(right, hot_keys.rows, on, *_JOIN_SIDES[::-1])
    return left.join(right, on + _JOIN_SIDES).drop(*_JOIN_SIDES)


def _salt_and_replicate(
    df: DataFrame,
    hot_keys: DataFrame,
    on: list[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row a salt in `salt_col` and replicate it for every salt of the other side."""
    num_salts, num_other_salts = (
        coalesce(side, lit(1)) for side in (salt_col, other_salt_col)
    )
    return (
        df.join(hot_keys, on, "left")
        .withColumn(salt_col, pmod(xxhash64(*df.columns), num_salts))
        .withColumn(other_salt_col, explode(sequence(lit(0), num_other_salts - 1)))
        # An explicit partition count prevents AQE from coalescing the salted partitions.
        .repartition(shuffle_partitions(df.sparkSession), *on, *_JOIN_SIDES)
    )
