"""Per-row column expressions for arrays and strings, all subquadratic in the input length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    sequence,
    shiftright,
    size,
    substring,
    transform,
    when,
)

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to `limit`, always including 1."""
    return transform(
        index_range(F.length(F.bin(limit))),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of non-negative `numbers`, where `combine` is sum or max.

    The stride doubles at each step. Appending to an accumulator would copy it for each element.
    """

    def scan_step(values: Column, stride: Column) -> Column:
        return transform(
            values,
            lambda value, i: combine(value, coalesce(get(values, i - stride), lit(0))),
        )

    return let(
        numbers,
        lambda values: aggregate(powers_of_two(size(values)), values, scan_step),
    )


def to_code_points(text: Column) -> Column:
    """Encode `text` as fixed-width UTF-32 so that slicing doesn't have to scan from the start."""
    return encode(text, "UTF-32")


def count_code_points(code_points: Column) -> Column:
    return shiftright(F.length(code_points), 2)


def slice_code_points(code_points: Column, start: Column, length: Column) -> Column:
    """Return `length` code points from offset `start`, which must be non-negative."""
    return substring(
        code_points, start * _BYTES_PER_CODE_POINT + 1, length * _BYTES_PER_CODE_POINT
    )


def code_points_to_text(code_points: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(_BYTE_ORDER_MARK), code_points), "UTF-32")
