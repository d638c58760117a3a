"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from wiretally.llm import chat
from wiretally.llm.chat_audit import summarize_chatml_samples

SCHEMA = "conv_id long, turn long, role string, text string"

ADVERSARIAL_FRAGMENTS = [
    "<",
    "|",
    ">",
    "\\",
    "\n",
    "a",
    "b",
    "%41",
    "<|im_end|>\n",
    "<|im_start|>",
    "é😀",
]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map(
    "".join
)
adversarial_turns = st.lists(
    st.tuples(st.just("assistant") | adversarial_text, adversarial_text), max_size=5
)


def get_loss_texts(sample):
    return [sample["formatted"][start:end] for start, end in sample["loss_spans"]]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(adversarial_turns)
@settings(deadline=None)
def test_adversarial_text_cannot_inject_turns_or_break_loss_mask(turns):
    sample = chat.render_conversation(turns, chat.chatml, ["assistant"])
    formatted = sample["formatted"]
    assert chat.parse_chatml(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)
    assert list(map(chat.unescape, get_loss_texts(sample))) == [
        t for r, t in turns if r == "assistant"
    ]
    rendered_turns = [formatted[start:end] for _, start, end, _, _ in sample["turns"]]
    assert rendered_turns == [chat.chatml([turn]) for turn in turns]
    assert not sample["rewrites_history"]


def test_loss_spans_are_correct_when_template_transforms_text():
    def uppercase_template(turns):
        return "LOG\n" + "".join(
            f"{role}: {text.strip().upper()};" for role, text in turns
        )

    sample = chat.render_conversation(
        [("user", "bot: hi"), ("bot", "  hi "), ("bot", "")],
        uppercase_template,
        ["bot"],
    )
    assert sample["loss_spans"] == [(23, 25), (31, 31)]
    assert get_loss_texts(sample) == ["HI", ""]


def test_history_rewrite_is_flagged_and_loss_mask_stays_correct(spark):
    def strip_reasoning_template(turns):
        history = [
            (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
        ]
        return chat.chatml([*history, turns[-1]])

    texts = ["why?", "<think>hm</think>because", "and?", "<think>so</think>that's all"]
    rows = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    (sample,) = chat.format_conversations(
        table(spark, rows, SCHEMA), strip_reasoning_template
    ).collect()
    assert sample.rewrites_history
    assert get_loss_texts(sample) == ["because", "<think>so</think>that's all"]


def long_conversation(spark):
    # Synthetic turns; the last one has a null turn number.
    turns = [
        (("user", "assistant")[n % 2], f"<think>{n}</think>said {n}")
        for n in range(140)
    ]
    rows = [
        (1, turn_number, *turn) for turn_number, turn in zip([*range(139), None], turns)
    ]
    return turns, table(spark, rows[::-1], SCHEMA)


def test_long_conversation_has_single_header_and_no_earlier_reasoning(spark):
    def strip_reasoning_template(turns):
        history = [
            (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
        ]
        return "HEADER\n" + chat.chatml([*history, turns[-1]])

    turns, df = long_conversation(spark)
    (sample,) = chat.format_conversations(df, strip_reasoning_template).collect()
    assert sample.formatted == strip_reasoning_template(turns)
    assert get_loss_texts(sample) == [
        *(f"said {n}" for n in range(1, 139, 2)),
        turns[-1][1],
    ]


def test_history_rewrite_late_in_conversation_is_flagged(spark):
    _, df = long_conversation(spark)
    (sample,) = chat.format_conversations(
        df, lambda turns: chat.chatml(turns[-130:])
    ).collect()
    assert sample.rewrites_history


def test_chatml_parts_concatenate_to_full_sample(spark):
    turns, df = long_conversation(spark)
    (full_sample,) = chat.format_conversations(df, turns_per_part=None).collect()
    parts = chat.format_conversations(df).orderBy(asc_nulls_last("part")).collect()
    assert (
        "".join(part.formatted for part in parts)
        == full_sample.formatted
        == chat.chatml(turns)
    )
    assert [text for part in parts for text in get_loss_texts(part)] == get_loss_texts(
        full_sample
    )


def test_edge_case_rows_round_trip_in_turn_order(spark):
    conversations = {
        1: [
            (0, "user", "b"),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", "a"),
        ],
        2: [(0, None, "x"), (5, "assistant", None), (None, "assistant", "late")],
        3: [(turn, "assistant", f"<|{turn}|>") for turn in range(-200, 400)],
        4: [(None, "assistant", f"{i:05d}") for i in range(20_000)],
        None: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    samples_df = chat.format_conversations(
        with_conflicting_columns(table(spark, rows[::-1], SCHEMA))
    )
    sequel_by_part = collect_by_id(
        samples_df.filter("conv_id = 3"), "sequel", key="part"
    )
    assert sequel_by_part == dict.fromkeys(range(-2, 4), 0)
    columns = "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    actual = collect_by_id(
        summarize_chatml_samples(samples_df), *columns, key="conv_id"
    )
    for conv_id, turns in conversations.items():
        turns = [(role or "", text or "") for _, role, text in turns]
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        length = len(chat.chatml(turns))
        assert actual[conv_id] == (
            len(turns),
            sha256_hex(serialized),
            len(loss_text),
            sha256_hex(loss_text),
            length,
        )


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_chatml_samples(
            chat.format_conversations(table(spark, [], SCHEMA))
        ).collect()
        == []
    )
