"""Format conversations with any chat template and locate each turn in the output.

A template is an opaque function from turns to text. It is called on successively longer prefixes
of a conversation, and the text each call appends is the latest turn. If a call changes earlier
output, the template rewrites history, for example by dropping the reasoning from past answers. This
is flagged because the model would be trained on a context that it never sees at inference time.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit

from wiretally.llm.batches import map_rows, text_or_empty

# A (role, text) pair.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_SAMPLE_SCHEMA = """conv_id long, part long, sequel long, formatted string,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,
    loss_spans array<struct<start: int, end: int>>, rewrites_history boolean"""

_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>\n"


def escape(text: str) -> str:
    """Insert an extra backslash between `<` and `|` so that `text` can't contain a control token."""
    return re.sub(r"<(\\*+\|)", r"<\\\1", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*+\|)", r"<\1", text)


def chatml(turns: Sequence[Turn]) -> str:
    """Render `turns` as ChatML, escaping texts and percent-encoding roles."""
    return "".join(
        f"{_TURN_START}{quote(role)}\n{escape(text)}{_TURN_END}" for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of `chatml` back into turns."""
    bodies = (
        segment.removeprefix(_TURN_START) for segment in formatted.split(_TURN_END)[:-1]
    )
    parts = (body.partition("\n") for body in bodies)
    return [(unquote(role), unescape(text)) for role, _, text in parts]


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int | None = 128,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training samples.

    Returns `conv_id`, `part`, `sequel`, the `formatted` text, `turns` (the span of each turn and
    of its text), `loss_spans` (the text spans for `loss_roles`) and `rewrites_history`.
    Spans are measured in code points and are end-exclusive.

    An unsplit conversation is one sample with `part` and `sequel` 0. All its prefixes are compared,
    which runs in a single task and takes time quadratic in the number of turns.

    Only `chatml` is split, since it is known to render each turn independently, which testing can't
    prove for an arbitrary template. A new `part` starts every `turns_per_part` turn numbers, and
    `sequel` increments when duplicate turn numbers give a part more rows than that. Concatenating
    the chunks in order reproduces the full sample. Pass `turns_per_part=None` to disable splitting.

    Rows are sorted by turn, role and text; duplicate rows count as separate turns. A null role or
    text is treated as empty. Rows with a null turn number sort last, in a null part when splitting,
    and rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    should_split = template is chatml and turns_per_part is not None

    def get_chunk_index(indexed_row: tuple[int, dict]) -> int:
        return indexed_row[0] // turns_per_part if should_split else 0

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, part), part_rows in groupby(rows, itemgetter("conv_id", "part")):
            for chunk_index, chunk_rows in groupby(
                enumerate(part_rows), get_chunk_index
            ):
                chunk_turns = [(row["role"], row["text"]) for _, row in chunk_rows]
                sample = render_conversation(chunk_turns, template, loss_roles)
                yield {
                    "conv_id": conv_id,
                    "part": part,
                    "sequel": chunk_index,
                    **sample,
                }

    normalized_df = turns.select(
        col("conv_id").cast("long"),
        (floor(col("turn") / turns_per_part) if should_split else lit(0)).alias("part"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = "conv_id", "part", asc_nulls_last("turn"), "role", "text"
    sorted_df = normalized_df.repartition("conv_id", "part").sortWithinPartitions(
        *sort_cols
    )
    return map_rows(sorted_df, render_partition, _SAMPLE_SCHEMA)


def render_conversation(
    turns: Sequence[Turn], template: Template, loss_roles: Collection[str]
) -> dict:
    """Format one conversation and locate its turns; see `format_conversations`."""
    formatted, rewrites_history, spans = "", False, []
    for num_turns in range(1, len(turns) + 1):
        previous, formatted = formatted, template(turns[:num_turns])
        rewrites_history = rewrites_history or not formatted.startswith(previous)
        text_span = _find_text_span(
            turns[:num_turns], num_turns - 1, template, formatted
        )
        spans.append((len(previous), len(formatted), *text_span))
    if rewrites_history:
        # Offsets from earlier outputs are stale; only text spans can be located in the final one.
        text_spans = (
            _find_text_span(turns, i, template, formatted) for i in range(len(turns))
        )
        spans = [(*span, *span) for span in text_spans]
    turn_spans = [(role, *span) for (role, _), span in zip(turns, spans)]
    return {
        "formatted": formatted,
        "turns": turn_spans,
        "loss_spans": [
            (start, end) for role, _, _, start, end in turn_spans if role in loss_roles
        ],
        "rewrites_history": rewrites_history,
    }


def _find_text_span(
    turns: Sequence[Turn], index: int, template: Template, formatted: str
) -> tuple[int, int]:
    """Locate a turn's text by substituting two different placeholders and diffing the outputs.

    A substring search would be unreliable for escaped texts and texts that resemble turn markers.
    A text that the template omits gets an empty span.
    """
    role, _ = turns[index]
    probe_a, probe_b = (
        template([*turns[:index], (role, text), *turns[index + 1 :]]) for text in "ab"
    )
    start = min(_common_prefix_length(probe_a, probe_b), len(formatted))
    suffix_length = _common_prefix_length(probe_a[start:][::-1], probe_b[start:][::-1])
    return start, max(start, len(formatted) - suffix_length)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search so that comparisons run in C."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
