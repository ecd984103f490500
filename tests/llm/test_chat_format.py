"""Tests for chat formatting. The chat turns are synthetic."""

import random

import pytest

from edulake.llm.chat_format import ChatTemplate, format_chats
from edulake.llm.queries import formatted_chats
from tests.llm.support import has_python_operator
from tests.support import rows

MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";")


def _make_turns_df(spark, data):
    return spark.createDataFrame(
        data, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize("turns_per_part", [4096, 3])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(3)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = {
        conv_id: rng.choices(messages, k=rng.randint(1, 6)) for conv_id in range(300)
    }
    data = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in zip(sorted(rng.sample(range(-6, 12), len(chat))), chat)
    ]
    expected = {
        conv_id: "".join(f"<{role}>{text};" for role, text in chat)
        for conv_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat and (other != chat or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }
    actual = {}
    rendered = format_chats(
        _make_turns_df(spark, data + data[:200]),
        MINIMAL_TEMPLATE,
        turns_per_part=turns_per_part,
    )
    for conv_id, _, text in rows(rendered, "conv_id", "part", "text"):
        actual[conv_id] = actual.get(conv_id, "") + text
    assert actual == expected


def test_renders_nulls_ties_and_long_texts_with_trained_spans(spark):
    long_text = "é😀" * 300_000
    data = [
        (1, 0, None, "hi"),
        (1, 1, "assistant", long_text),
        (1, None, "assistant", None),
        (2, 5, "user", "x"),
        (2, 5, "user", "y"),
        (3, 0, "use", "rx"),
        (None, 0, "user", "lost"),
    ]
    chats = format_chats(
        _make_turns_df(spark, data).selectExpr("*", "1 AS part"), MINIMAL_TEMPLATE
    )
    first, tied, third = chats.sort("conv_id").collect()
    assert (first.n_turns, first.text) == (
        3,
        f"<unknown>hi;<assistant>{long_text};<assistant>;",
    )
    assert [first.text[span.start : span.end] for span in first.trained_spans] == [
        f"{long_text};",
        ";",
    ]
    assert (
        tied.text in ("<user>x;<user>y;", "<user>y;<user>x;")
        and tied.trained_spans == []
    )
    assert (third.part, third.text) == (0, "<use>rx;")
    assert rows(format_chats(_make_turns_df(spark, [])), "text") == []


def test_query_renders_every_turn_without_python_operators(spark, data_dir):
    chats = formatted_chats(spark, str(data_dir / "sf0.01"))
    assert not has_python_operator(chats)
    num_turns = spark.read.parquet(
        str(data_dir / "sf0.01" / "conversations.parquet")
    ).count()
    assert (
        sum(text.count("<|im_start|>") for (text,) in rows(chats, "text")) == num_turns
    )
