"""NumPy building blocks for working on all rows of a batch at once, inside a task.

Groups of varying size are held flat. Group ``i`` runs from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, as the last step of SplitMix64 does."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each group starts, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """The group of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive numbers from ``starts[i]`` on, for one ``i`` after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_by_group(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each group; zero for an empty one."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return totals


def bincount_by_group(bins: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """How often each number below ``width`` occurs in each group, as one row per group."""
    cells = offsets_to_group_ids(offsets) * width + bins
    return np.bincount(cells, minlength=(len(offsets) - 1) * width).reshape(-1, width)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that are equal in all columns."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to at most ``limit``, or of one element."""
    offsets, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
            first + 1,
        )
        yield slice(first, last)
        first = last


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches until they have ``size`` bytes."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= size:
            batch, held = pa.concat_batches(held), []
            yield batch
    if held:
        yield pa.concat_batches(held)


def pack(values: np.ndarray) -> bytes:
    """Compress integers. Their bytes are grouped by significance, so small ones take few bits."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.copy(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """The integers of the given type that ``pack`` compressed."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).view(dtype).ravel()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One Arrow list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of each group as one Arrow value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binaries(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The content of Arrow strings or binaries without nulls, as flat values and offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class KeyTable:
    """A hash table from unsigned 64-bit keys to numbers from 0 to 2**31 - 1, used in bulk."""

    def __init__(self, capacity: int):
        self._bits = (2 * capacity + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._values = np.full(2**self._bits, -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "KeyTable":
        """A table of distinct keys, sparse enough that most searches end at their first slot."""
        table = cls(4 * len(keys))
        table.add(keys, values)
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys. The caller keeps within the capacity."""
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            won = is_free & (self._keys[slots] == keys)
            self._values[slots[won]] = values[won]
            keys = keys[~won]
            values = values[~won]
            slots = self._next(slots[~won])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slots = self._home(keys)
        found = self._values.take(slots)
        searching = np.flatnonzero((self._keys.take(slots) != keys) & (found >= 0))
        slots = slots[searching]
        while len(searching):
            slots = self._next(slots)
            found[searching] = values = self._values.take(slots)
            goes_on = (self._keys.take(slots) != keys.take(searching)) & (values >= 0)
            searching = searching[goes_on]
            slots = slots[goes_on]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> (64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
