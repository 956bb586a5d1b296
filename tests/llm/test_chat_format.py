"""Tests for chat formatting and digests. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from fulfil.llm.chat_digests import conversation_digests
from fulfil.llm.chat_format import format_conversations, loss_texts, parse_turns
from tests.comparison import get_query_plan
from tests.llm.corpus import collect_by_id

SCHEMA = (
    "conv_id long, turn long, role string, text string, segment string, messages string"
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], SCHEMA
    ).coalesce(2)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "</turn>"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", "a<b"),
    ]
    formatted = format_conversations(make_turns_df(spark, rows))
    (row,) = formatted.collect()
    assert row.formatted == (
        "<turn>user<text>😀</turn>\n<turn>assistant<text>a<b<text><\\/turn></turn>\n"
    )
    assert row.n_messages == 2
    assert [row.formatted[start : start + size] for start, size in row.loss_spans] == [
        "a<b",
        "<\\/turn>",
    ]
    assert "Arrow" not in get_query_plan(
        formatted
    ) and "EvalPython" not in get_query_plan(formatted)


def test_random_control_strings_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "/turn>",
        "text>",
        "\n",
        "$1",
        "é",
        "𐀀",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turn():
        return rng.choice(["user", "assistant", generate_text()]), generate_text()

    chats = [[generate_turn() for _ in range(6)] for _ in range(300)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(chats)
        for n, turn in enumerate(turns)
    ]
    text = F.col("formatted")
    spans = F.col("loss_spans")
    formatted = format_conversations(make_turns_df(spark, rng.sample(rows, len(rows))))
    actual = collect_by_id(
        formatted.select("conv_id", parse_turns(text), loss_texts(text, spans))
    )
    for conv_id, turns in enumerate(chats):
        assert actual[conv_id][1:] == (
            turns,
            [text for role, text in turns if role == "assistant"],
        )


def test_long_conversation_is_split_into_segments_with_a_single_digest(spark):
    turns = [
        ("assistant" if n % 3 else "user", f"turn {n} " * (n % 7)) for n in range(2500)
    ]
    turns[7] = ("assistant", "very long " * 50_000)
    segments = format_conversations(
        make_turns_df(spark, [(5, n, *turn) for n, turn in enumerate(turns)])
    )
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert segments.count() == 3
    (digest,) = conversation_digests(segments).collect()
    assert digest[:5] == (
        5,
        2500,
        sha256(full_text),
        len(assistant_text),
        sha256(assistant_text),
    )


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, -4, None, None)]
    (digest,) = conversation_digests(
        format_conversations(make_turns_df(spark, rows))
    ).collect()
    expected_text = "\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    assert digest[:5] == (None, 5, sha256(expected_text), 0, sha256(""))
    assert (
        conversation_digests(format_conversations(make_turns_df(spark, []))).count()
        == 0
    )
