"""Length-limited canonical Huffman coding, vectorized over a batch of sequences.

Each sequence is encoded most significant bit first and zero-padded to a byte boundary. Its
*checkpoints* are the bit offsets of every ``BLOCK_SYMBOLS``-th code, so each block of that many
symbols can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from sensorloom.llm import arrays

BLOCK_SYMBOLS = 256

# Decoding requires a lookup table with 2**bits entries.
MAX_CODE_BITS = 24

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. Unused symbols get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 2**max_bits:
        raise ValueError(f"cannot code {len(used_symbols)} symbols in {max_bits} bits")
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_symbols], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_symbols))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from code lengths. Codes are assigned by length, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.int64)
        self._bits = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        # Each code fills all lookup table entries whose index has that code as a prefix.
        spans = 1 << (self._bits - self._lengths[symbols])
        table_offsets = arrays.sizes_to_offsets(spans)
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[symbols] = table_offsets[:-1].view(np.uint64) << (64 - self._bits)
        self._table = np.zeros(2**self._bits, np.uint32)
        entries = symbols << _LENGTH_BITS | self._lengths[symbols]
        self._table[: table_offsets[-1]] = np.repeat(entries, spans)

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        """Encode each sequence as ``bits`` and ``checkpoints``. Sequences must be non-empty."""
        symbols = symbols.astype(np.int64)
        bit_lengths = self._lengths.take(symbols)
        if not bit_lengths.all():
            raise ValueError("a symbol has no code")
        bit_lengths[offsets[1:] - 1] += -arrays.sum_by_group(bit_lengths, offsets) % 8
        bit_offsets = arrays.sizes_to_offsets(bit_lengths)

        # Each 64-bit window covers two 32-bit output words, since a code may cross a word boundary.
        windows = np.zeros(bit_offsets[-1] // 32 + 2, np.uint64)
        shifted = self._codes.take(symbols) >> (bit_offsets[:-1] & 31).view(np.uint64)
        # NumPy's fast path needs both arrays to share a dtype object, which unpickled arrays do not.
        np.add.at(windows, bit_offsets[:-1] >> 5, shifted.view(windows.dtype))
        words = (windows >> 32).astype(">u4")
        words[1:] |= windows[:-1].astype(np.uint32)

        n_blocks = _block_counts(np.diff(offsets))
        starts = np.repeat(offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[starts + BLOCK_SYMBOLS * arrays.concat_ranges(0, n_blocks)]
            - bit_offsets[starts]
        )
        return arrays.to_structs(
            bits=arrays.to_binaries(words.view(np.uint8), bit_offsets[offsets] // 8),
            checkpoints=arrays.to_lists(checkpoints, arrays.sizes_to_offsets(n_blocks)),
        )

    def decode(
        self, bits: pa.Array, checkpoints: pa.ListArray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode ``sizes`` symbols per sequence, starting at its checkpoints, into one flat array.

        All blocks are decoded in lockstep, with one table lookup per symbol.
        """
        data, byte_offsets = arrays.from_binaries(bits)
        padded = np.concatenate([data, np.zeros(8 - len(data) % 4, np.uint8)])
        words = padded.view(">u4").astype(np.uint64)
        windows = words[:-1] << 32 | words[1:]

        n_blocks = _block_counts(sizes)
        if (checkpoints.value_lengths().to_numpy() != n_blocks).any():
            raise ValueError("the checkpoints do not match the number of symbols")
        bit_offsets = checkpoints.flatten().to_numpy() + np.repeat(
            8 * byte_offsets[:-1], n_blocks
        )
        entries = np.empty((BLOCK_SYMBOLS, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            step_entries[:] = self._table.take(
                (lookahead >> (64 - self._bits)).view(np.int64)
            )
            bit_offsets += step_entries & (2**_LENGTH_BITS - 1)
        n_remaining = np.repeat(sizes, n_blocks) - BLOCK_SYMBOLS * arrays.concat_ranges(
            0, n_blocks
        )
        return (
            entries.T[np.arange(BLOCK_SYMBOLS) < n_remaining[:, None]] >> _LENGTH_BITS
        )


def _block_counts(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // BLOCK_SYMBOLS)
