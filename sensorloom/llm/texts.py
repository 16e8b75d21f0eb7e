"""Vectorized extraction of words, shingles and code points from a batch of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binaries,
    mix64,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
)

# Two sets of word separators: ASCII whitespace, or every ASCII character except letters and
# digits.
WHITESPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Python processes each batch in chunks of this size to bound memory usage.
CHUNK_BYTES = 2**20

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def chunk_by_bytes(
    column: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a string or binary column into chunks of about ``target_bytes``, or one larger value."""
    return chunk_by_size(pc.binary_length(column).to_numpy() + 1, target_bytes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range that depends only on the bytes in that range."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(windows[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip"))
    hashes += sizes.view(np.uint64) * GOLDEN_GAMMA

    long_spans = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    span_ids = np.repeat(long_spans, n_tail_blocks)
    remaining = sizes[span_ids] - block_offsets
    tail_blocks = windows[starts[span_ids] + block_offsets] & _BYTE_PREFIX_MASKS.take(
        remaining, mode="clip"
    )
    block_hashes = mix64(
        tail_blocks ^ mix64(block_offsets.view(np.uint64) * GOLDEN_GAMMA)
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, sizes_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string as a single word, consistent with ``Words.hashes``."""
    data, offsets = from_binaries(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. ``offsets`` groups them by text."""

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes, lower_case: bool = False
    ) -> "Words":
        """Split texts into maximal runs of non-separator bytes. Lowercasing affects only A to Z."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data, text_offsets = from_binaries(padded)
        content = data.tobytes().lower() if lower_case else data.tobytes()
        in_word = content.translate(
            bytes(code not in separators for code in range(256))
        )
        edges = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
        offsets = np.searchsorted(edges, text_offsets) // 2
        return cls(np.frombuffer(content, np.uint8), edges, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.edges[0::2], self.edges[1::2])

    def strings(self) -> pa.StringArray:
        if not len(self.edges):
            return pa.array([], pa.string())
        buffers = [
            None,
            pa.py_buffer(self.edges.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        with_separators = pa.Array.from_buffers(
            pa.string(), len(self.edges) - 1, buffers
        )
        return with_separators.take(np.arange(0, len(self.edges), 2))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and their per-text offsets.

        A shorter text produces one shingle of all its words, and a text with no words produces none.
        """
        counts = self.counts
        padded_offsets = sizes_to_offsets(counts + width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift + len(window_hashes)]
        sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return mix64(
            window_hashes[concat_ranges(padded_offsets[:-1], sizes)]
        ), sizes_to_offsets(sizes)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their per-text offsets."""
    data, _ = from_binaries(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return code_points.astype(np.int64), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to every character, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct.tolist()]
    return lookup.take(code_points)
