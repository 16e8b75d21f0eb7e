"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col
from sensorloom.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    parse_conversations,
)

TURNS = "conv_id bigint, turn bigint, role string, text string"
PARTS = [
    *CONTROL_STRINGS,
    *"<[\\|>$\né🙂",
    "<|next|>",
    "<|end|>",
    "<|role|>",
    "/s>",
    "INST]",
    "ok",
]


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "", None, "<|text|>"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-1, 8)]),
            rng.choice(roles),
            rng.choice([None, *["".join(rng.choices(PARTS, k=rng.randrange(8)))] * 9]),
        )
        for _ in range(400)
    ]
    long_conversation = [
        (77, n, roles[n % 3], "word " * (100_000 if n == 1 else 3)) for n in range(900)
    ]
    return rows + rows[:20] + long_conversation


def test_merges_consecutive_turns_with_same_role_into_one_block(spark):
    rows = [(1, 2, "assistant", "é"), (1, 0, "user", "a</s>")]
    rows += [(1, 3, "assistant", ""), (1, 1, "user", "b")]
    row = format_conversations(spark.createDataFrame(rows, TURNS)).first()
    assert row.formatted == (
        "<s><|role|>user<|text|>a<\\/s><|next|>b<|end|>"
        "<|role|>assistant<|text|>é<|next|><|end|></s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "é",
        "",
    ]


def test_escaped_text_contains_no_control_strings(spark):
    escaped = (
        spark.createDataFrame(make_adversarial_turns(), TURNS)
        .select(escape(col("text")))
        .dropna()
    )
    assert not any(
        control in text for (text,) in escaped.collect() for control in CONTROL_STRINGS
    )


def test_splits_long_conversation_without_data_loss(spark):
    turns = spark.createDataFrame(
        [(1, n, "assistant", f"{n} ") for n in range(25)], TURNS
    )
    formatted = format_conversations(turns, turns_per_part=10)
    parts = parse_conversations(formatted).orderBy("part").collect()
    assert [len(part.turns) for part in parts] == [10, 10, 5]
    assert "".join(part.loss_text for part in parts) == "".join(
        f"{n} " for n in range(25)
    )
