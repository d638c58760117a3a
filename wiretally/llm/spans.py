"""Finding and replacing spans of a text with built-in expressions.

Offsets count code points from 0, and a span excludes its end.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from wiretally.functions.columns import named_struct
from wiretally.llm.arrays import (
    to_code_points,
    count_code_points,
    let,
    code_points_to_text,
    prefix_scan,
    slice_code_points,
)


def find_all(text: Column, pattern: str) -> Column:
    """`start`, `end` and `value` of the leftmost, non-overlapping, non-empty matches."""

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(
            values,
            prefix_scan(steps, add),
            lambda value, end: named_struct(
                start=end - length(value), end=end, value=value
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """`text` with `replacement(span, length)` in place of each of the `spans`.

    Where spans overlap, the one that starts first, or else the longer, takes the common part.
    `length` is what remains for a span, and one of which nothing remains is skipped.
    """

    def rewritten(points: Column, ordered: Column, reached: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = coalesce(get(reached, i - 1), lit(0))
            start = greatest(span["start"], done)
            before = code_points_to_text(slice_code_points(points, done, start - done))
            replaced = concat(before, replacement(span, span["end"] - start))
            return when(span["end"] > done, replaced)

        last = element_at(reached, -1)
        rest = code_points_to_text(
            slice_code_points(points, last, count_code_points(points) - last)
        )
        return concat(array_join(transform(ordered, piece), ""), rest)

    def in_order(ordered: Column) -> Column:
        known = named_struct(
            points=to_code_points(text), reached=prefix_scan(ordered["end"], greatest)
        )
        return let(
            known, lambda each: rewritten(each["points"], ordered, each["reached"])
        )

    keyed = transform(
        spans, lambda span: named_struct(at=span["start"], to=-span["end"], span=span)
    )
    return when(size(spans) > 0, let(sort_array(keyed)["span"], in_order)).otherwise(
        text
    )
