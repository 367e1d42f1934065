"""Tests for chat formatting. All conversation data is synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedpulse.llm import jobs
from feedpulse.llm.chat_format import (
    Template,
    chat_digests,
    format_chats,
    round_trip_digests,
    unescape,
)
from feedpulse.llm.tables import SCHEMAS
from tests.llm.support import collect_by_id, get_executed_plan, with_conflicting_columns
from tests.support import create_df

FRAGMENTS = [*"<|>\\\né😀a", "<|", "|>", "</s>", "<s>", "[INST]", "[/INST]"]
special_token_text = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def turns(spark, rows):
    return create_df(spark, rows, SCHEMAS["conversations"])


def test_formats_conversation_with_markers_escaping_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é </s>"), (1, 0, "user", "[INST] 😀")]
    (chat,) = format_chats(turns(spark, rows)).collect()
    assert chat.text == "<|user|>\n[\\INST] 😀</s>\n<|assistant|>\né <\\/s></s>\n"
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["é <\\/s>"]


@given(special_token_text, special_token_text)
def test_escaping_covers_all_control_tokens_and_round_trips(role, text):
    template = Template()
    escaped = template.escape(pa.array([role, text])).to_pylist()
    assert not any(control in part for control in template.controls for part in escaped)
    assert [unescape(part) for part in escaped] == [role, text]
    assert (
        list(template.parse("<|{}|>\n{}</s>\n".format(*escaped) * 2))
        == [(role, text)] * 2
    )


@pytest.mark.parametrize("cutting", [{}, {"block_turns": 7, "piece_bytes": 60}])
def test_edge_case_turns_round_trip_regardless_of_chunking(spark, cutting):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2, 3]),
            rng.choice([None, -1, *range(30)]),
            rng.choice(["user", "assistant", "assistant", None, "to|>\nol"]),
            rng.choice([None, "", "".join(rng.choices(FRAGMENTS, k=8))]),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        (4, 0, "assistant", "long \\ é</s>" * 100_000),
        (5, 0, "user", "alone"),
    ]
    turns_df = with_conflicting_columns(
        turns(spark, rows), "block", "piece", "said", "loss_spans"
    )
    formatted_df = format_chats(turns_df, **cutting)
    digests = collect_by_id(chat_digests(formatted_df), "conv_id")

    conflicting_df = turns_df.withColumn("cut_id", turns_df["conv_id"])
    assert (
        collect_by_id(round_trip_digests(conflicting_df, **cutting), "conv_id")
        == digests
    )
    assert set(digests) == {None, 1, 2, 3, 4, 5}
    assert (formatted_df.count() > 50) == bool(cutting)
    for conv_id, digest in digests.items():
        conv_turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        assert digest["n_turns"] == len(conv_turns) and digest["loss_chars"] == len(
            loss_text
        )
        assert digest["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
        assert digest["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()


def test_conversations_round_trip_above_and_below_chunk_size(spark):
    rows = [
        (size, turn, "assistant", "x" * size) for size in range(40) for turn in range(3)
    ]
    expected = collect_by_id(chat_digests(format_chats(turns(spark, rows))), "conv_id")
    assert (
        collect_by_id(round_trip_digests(turns(spark, rows), piece_bytes=60), "conv_id")
        == expected
    )


def test_supports_custom_template_and_trained_roles(spark):
    template = Template("<start>", "<say>", "<end>", reserved=())
    rows = [(1, 0, "tool", "a<end>"), (1, 1, "assistant", "b")]
    (chat,) = format_chats(
        turns(spark, rows), template, trained_roles=("tool",)
    ).collect()
    assert chat.text == "<start>tool<say>a<\\end><end><start>assistant<say>b<end>"
    assert [tuple(span) for span in chat.loss_spans] == [(16, 23)]


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="overlaps itself"):
        Template(turn_end="###")


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(format_chats(turns(spark, []))).collect() == []
    assert round_trip_digests(turns(spark, [])).collect() == []


def test_formatting_uses_single_shuffle(spark, tiny_dir):
    assert (
        get_executed_plan(jobs.formatted_chats(spark, tiny_dir)).count("Exchange") == 1
    )
