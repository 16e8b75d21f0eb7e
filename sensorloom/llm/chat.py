"""Format chat turns as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role form a block. The chat template is (without the line breaks)::

    <s><|role|>user<|text|>Hello<|next|>Anyone there?<|end|>
    <|role|>assistant<|text|>Yes.<|end|></s>

Control strings in a role or text are escaped with a backslash after the first character, as in
``<\\/s>``, even if backslashes are already present there. Unescaped markers can therefore only come
from the template, and removing one backslash restores the original text.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from sensorloom.llm.frames import sanitize_text, with_struct_fields

_BEGIN, _FINISH = "<s>", "</s>"
_ROLE = "<|role|>"
_TEXT = "<|text|>"
_NEXT = "<|next|>"
_END = "<|end|>"

# Strings that tokenizers may interpret as special tokens: the prefix of the markers above, the
# BOS/EOS tokens, and the instruction delimiters of other common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

# Appending to an array copies it, and taking a substring scans from the start of the string.
# Processing turns in batches limits both costs for very long conversations.
_BATCH_SIZE = 256


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans`` for each conversation. Each span
    is the zero-based code point range ``[start, end)`` of the text of a ``loss_role`` turn.

    Rows are ordered by turn (nulls last), then by role and text. Duplicates are kept. A null role
    or text is treated as empty, and rows with a null id form one conversation. Empty input produces
    an empty result.

    By default, each conversation is a single row with ``part`` 0. If one may be too large for a
    row, set ``turns_per_part`` to split conversations at multiples of that turn number. The parts
    are formatted by separate tasks, and no turns are dropped.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("bigint")
    )
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    keyed_turns = turns.select("conv_id", part.alias("part"), turn.alias("turn"))
    sorted_turns = keyed_turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    escaped_df = sorted_turns.select(
        "conv_id",
        "part",
        transform("turns.role", escape).alias("roles"),
        transform("turns.text", escape).alias("texts"),
    )
    layout_df = escaped_df.withColumn(
        "layout", _compute_layout(col("roles"), col("texts"), loss_role)
    )
    return layout_df.select(
        "conv_id",
        "part",
        _render(col("roles"), col("texts"), col("layout.firsts")).alias("formatted"),
        col("layout.spans").alias("loss_spans"),
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations using only their text and loss spans.

    Adds ``turns``, the original structs of ``role`` and ``text``, and ``loss_text``, the unescaped
    text of all loss spans concatenated without a separator.
    """
    text = col("formatted")

    def parse_block(block: Column) -> Column:
        role = unescape(substring_index(block, _TEXT, 1))
        body = substring_index(substring_index(block, _END, 1), _TEXT, -1)
        return transform(
            split(body, re.escape(_NEXT)),
            lambda turn_text: struct(
                role.alias("role"), unescape(turn_text).alias("text")
            ),
        )

    def extract_span_texts(spans: Column) -> Column:
        batch_start = element_at(spans, 1)["start"]
        batch_end = element_at(spans, -1)["end"]

        def slice_segment(segment: Column) -> Column:
            return transform(
                spans,
                lambda s: unescape(
                    segment.substr(s["start"] - batch_start + 1, s["end"] - s["start"])
                ),
            )

        return flatten(
            transform(
                F.array(text.substr(batch_start + 1, batch_end - batch_start)),
                slice_segment,
            )
        )

    blocks = F.filter(split(text, re.escape(_ROLE)), lambda _, index: index > 0)
    loss_texts = flatten(transform(_chunk_array(col("loss_spans")), extract_span_texts))
    return with_struct_fields(
        formatted_df,
        struct(
            flatten(transform(blocks, parse_block)).alias("turns"),
            array_join(loss_texts, "").alias("loss_text"),
        ),
    )


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return regexp_replace(text, _control_prefix_pattern(r""), r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    first_chars = re.escape("".join(control[0] for control in CONTROL_STRINGS))
    return regexp_replace(
        text, rf"(?=([{first_chars}]))(?:{_control_prefix_pattern(r'\\')})", "$1"
    )


def _control_prefix_pattern(suffix_pattern: str) -> str:
    """Build a regex for the first character of an escaped or unescaped control string.

    The match also consumes ``suffix_pattern`` directly after that character.
    """
    return "|".join(
        rf"{re.escape(control[0])}{suffix_pattern}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def _compute_layout(roles: Column, texts: Column, loss_role: str) -> Column:
    """Compute the first turn index of each block (``firsts``) and the loss ``spans``."""

    def add_turn(layout: Column, index: Column) -> Column:
        role = get(roles, index)
        is_same_role = role.eqNullSafe(get(roles, index - 1))
        prefix_length = (
            length(role) + len(_ROLE + _TEXT) + when(index > 0, len(_END)).otherwise(0)
        )
        start = layout["end"] + when(is_same_role, len(_NEXT)).otherwise(prefix_length)
        end = start + length(get(texts, index))
        span = struct(start.alias("start"), end.alias("end"))
        return struct(
            _append_if(layout["firsts"], index, ~is_same_role).alias("firsts"),
            _append_if(layout["spans"], span, role == escape(lit(loss_role))).alias(
                "spans"
            ),
            end.alias("end"),
        )

    def init_layout(end: Column) -> Column:
        return struct(
            F.array().cast("array<int>").alias("firsts"),
            F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
            end.alias("end"),
        )

    def add_batch(layout: Column, indices: Column) -> Column:
        def merge_layout(batch_layout: Column) -> Column:
            merged_arrays = (
                concat(layout[key], batch_layout[key]).alias(key)
                for key in ("firsts", "spans")
            )
            return struct(*merged_arrays, batch_layout["end"].alias("end"))

        return aggregate(indices, init_layout(layout["end"]), add_turn, merge_layout)

    batches = _chunk_array(sequence(lit(0), size(roles) - 1))
    return aggregate(batches, init_layout(lit(len(_BEGIN))), add_batch)


def _chunk_array(array: Column) -> Column:
    starts = sequence(lit(1), size(array), lit(_BATCH_SIZE))
    batches = transform(starts, lambda start: F.slice(array, start, _BATCH_SIZE))
    return when(size(array) > 0, batches).otherwise(F.array())


def _append_if(array: Column, element: Column, condition: Column) -> Column:
    return when(condition, concat(array, F.array(element))).otherwise(array)


def _render(roles: Column, texts: Column, block_starts: Column) -> Column:
    def render_block(start: Column, block_index: Column) -> Column:
        num_turns = coalesce(get(block_starts, block_index + 1), size(texts)) - start
        body = array_join(F.slice(texts, start + 1, num_turns), _NEXT)
        return concat(lit(_ROLE), get(roles, start), lit(_TEXT), body, lit(_END))

    return concat(
        lit(_BEGIN), array_join(transform(block_starts, render_block), ""), lit(_FINISH)
    )
