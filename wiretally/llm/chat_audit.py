"""Round-trip audit of formatted conversations for lost, injected or incorrectly masked text."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, starmap
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from wiretally.llm.batches import map_rows
from wiretally.llm.chat import parse_chatml, unescape

_SUMMARY_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean"""


def summarize_chatml_samples(samples: DataFrame) -> DataFrame:
    """Summarize the ChatML output of `format_conversations`, one row per conversation.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a newline.
    `loss_sha256` and `loss_chars` cover the unescaped text under the loss mask. Hashing is
    order-dependent, so the parts of a conversation are streamed sequentially through one task.
    """
    sorted_df = (
        samples.select(
            "conv_id", "part", "sequel", "formatted", "loss_spans", "rewrites_history"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"), "sequel")
    )
    return map_rows(sorted_df, _summarize_conversations, _SUMMARY_SCHEMA)


def _summarize_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    return starmap(_summarize_conversation, groupby(parts, itemgetter("conv_id")))


def _summarize_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    summary = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        formatted = part["formatted"]
        summary["formatted_chars"] += len(formatted)
        summary["rewrites_history"] |= part["rewrites_history"]
        for role, text in parse_chatml(formatted):
            summary["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            summary["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **summary, **digests}
