"""Test the batch helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from sensorloom.llm import arrays, frames
from sensorloom.llm.texts import WHITESPACE, Words, to_code_points, hash_strings
from tests.llm.corpus import lower_words

TEXTS = st.lists(st.text("aAb\x00é漢 \n\t", max_size=40), max_size=8)
KEYS = st.lists(st.integers(0, 2**64 - 1), unique=True, max_size=60)


@given(TEXTS)
@settings(deadline=None)
def test_extracts_words_and_code_points_from_sliced_batch(texts):
    column = pa.array(["left out", *texts], pa.string())[1:]
    words = Words.of(column, WHITESPACE, lower_case=True)
    expected = list(map(lower_words, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == [
        word.decode() for text in expected for word in text
    ]
    assert words.hashes().tolist() == hash_strings(words.strings()).tolist()
    assert len(set(words.hashes())) == len(words.strings().unique())
    assert to_code_points(column)[0].tolist() == list(map(ord, "".join(texts)))


def test_hashes_do_not_collide_for_swapped_or_padded_chunks():
    a, b = "a" * 8, "b" * 8
    words = [a + b, b + a, a + a + b, a + b + a, a, a + "\0", "a", "a\0", "\0", ""]
    assert len(set(hash_strings(pa.array(words)))) == len(words)


@given(KEYS, KEYS)
@settings(deadline=None)
def test_key_table_at_capacity_behaves_like_dict(stored_keys, lookup_keys):
    table = arrays.KeyTable(len(stored_keys))
    table.add(np.array(stored_keys, np.uint64), np.arange(len(stored_keys)))
    expected = [
        stored_keys.index(key) if key in stored_keys else -1
        for key in stored_keys + lookup_keys
    ]
    assert (
        table.get(np.array(stored_keys + lookup_keys, np.uint64)).tolist() == expected
    )


@given(KEYS)
@settings(deadline=None)
def test_pack_unpack_round_trip(values):
    assert (
        arrays.unpack(arrays.pack(np.array(values, np.uint64)), np.uint64).tolist()
        == values
    )


def test_chunk_by_size_covers_input_and_isolates_oversized_items():
    chunks = list(arrays.chunk_by_size(np.array([2, 2, 9, 1, 3, 1]), 4))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert df.select(frames.sanitize_text()).first()[0] == "a�b"
