"""Column helpers for projections and aggregations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    greatest,
    inline,
    lit,
    log1p,
    shiftright,
    struct,
    when,
    zeroifnull,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_columns_or_zero(*columns: str) -> list[Column]:
    """Like `sum_columns`, but return 0 instead of null when there are no values to sum."""
    return [zeroifnull(F.sum(column)).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def max_by_with_tiebreak(value: str, weight: str) -> Column:
    """Return the `value` of the row with the highest `weight`, breaking ties by smallest value.

    Rows with a null `value` are ignored.
    """
    sort_key = struct(bitwise_not(weight), col(value))
    return F.min(when(col(value).isNotNull(), sort_key))[value]


def named_struct(**fields: Column | str) -> Column:
    """Build a struct from columns or column names, using the keywords as field names."""
    columns = {name: col(f) if isinstance(f, str) else f for name, f in fields.items()}
    return struct(*alias_columns(columns))


def explode_structs(*structs: Column) -> Column:
    """Generate one row per struct, for results that would otherwise need two scans."""
    return inline(array(*structs))


def pushdown_barrier(**columns: Column) -> Column:
    """Project expensive `columns` so that downstream filters reuse the computed values.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference, which would parse a line dozens of times. A generator blocks this predicate pushdown.
    """
    return explode_structs(named_struct(**columns))


def log_scale(value: Column | str) -> Column:
    """Return ln(1 + value), clamping negative values to 0, to compress long-tailed volumes."""
    return log1p(greatest(value, lit(0)))


def bitmap_agg(bit_position: Column, num_words: int) -> list[Column]:
    """Aggregate zero-based `bit_position` values into a bitmap of `num_words` 64-bit words."""
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position % 64)
    word_index = shiftright(bit_position, 6)
    return [
        bit_or(when(word_index == i, bit_mask).otherwise(0)) for i in range(num_words)
    ]
