import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sensorloom.llm.byte_bpe import ByteBpe
from sensorloom.llm.frames import resolve_tokenizer_path
from sensorloom.llm.huffman import BLOCK_SYMBOLS, CanonicalCode, compute_code_lengths

PARTS = [*"aZs1.'<|é漢 \n\t\r\x1c\x85\xa0 　", "  ", "'re", "<|endoftext|>"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
@settings(deadline=None)
def test_length_limited_prefix_code_is_optimal(counts, max_length):
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    prefix_codes = (
        candidate for candidate in candidates if sum(0.5**n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array([0, *counts]), max_length)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_length
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert np.dot(lengths[1:], counts) == min(
        np.dot(code, counts) for code in prefix_codes
    )


def test_canonical_codes_are_ordered_by_length_then_symbol():
    code = CanonicalCode(np.array([3, 1, 0, 3, 2]))
    encoded = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert encoded.to_pylist() == [
        {"bits": bytes([0b0_10_110_11, 0b1_0000000]), "checkpoints": [0]}
    ]


def test_block_decodes_from_checkpoint_when_earlier_bytes_are_corrupt():
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), 24))
    symbols = np.random.default_rng(0).integers(0, 40, 3 * BLOCK_SYMBOLS + 1)
    (encoded,) = code.encode(symbols, np.array([0, len(symbols)])).to_pylist()
    byte_offset = encoded["checkpoints"][2] // 8
    bits = [bytes(byte_offset) + encoded["bits"][byte_offset:]]
    checkpoints = [encoded["checkpoints"][2:]]
    decoded = code.decode(
        pa.array(bits), pa.array(checkpoints), np.array([BLOCK_SYMBOLS + 1])
    )
    assert decoded.tolist() == symbols[2 * BLOCK_SYMBOLS :].tolist()
