"""SentencePiece BPE with seeded merge dropout (Provilkov, Emelianenko and Voita, 2020).

Encoding starts from single characters. A priority queue holds every adjacent pair that forms a
piece, and the highest-scoring pair is merged next, leftmost first on ties. With dropout, a
candidate is skipped if a hash of the seed, document, position and piece falls below the dropout
rate. Segmentation therefore varies with the seed but is deterministic across task retries.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from sensorloom.llm import arrays, frames
from sensorloom.llm.texts import CHUNK_BYTES, to_code_points, map_characters

# The character that SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

_ENCODED_SCHEMA = "piece_ids array<int>, n_pieces bigint, lossless boolean"

# A queue entry packs a piece's rank above this many low bits for its position in the word.
_POSITION_BITS = 6
_NO_ENTRY = 2**30
_DELETED = -1


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize the full ``text``, adding ``piece_ids``, ``n_pieces`` and ``lossless`` columns.

    ``lossless`` is true if decoding the ids reproduces the text. The result depends only on the
    text, ``doc_id`` and seed: duplicate rows get the same pieces, and all null ids are treated as
    the same id. Null or empty texts have no pieces, and empty input gives empty output. Without
    dropout the ids match SentencePiece's, except that U+2581 uses byte fallback so that it is not
    decoded as a space. Does not trigger a shuffle.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model_bc = frames.BroadcastObject(docs.sparkSession, PieceModel(model_file))

    def encode(texts: pa.Array, doc_seeds: pa.Array) -> pa.StructArray:
        ids, offsets = model_bc.value.encode(
            texts, doc_seeds.to_numpy().view(np.uint64), dropout
        )
        return arrays.to_structs(
            piece_ids=arrays.to_lists(ids, offsets),
            n_pieces=np.diff(offsets),
            lossless=pc.equal(
                model_bc.value.decode(ids, offsets), texts.cast(pa.binary())
            ),
        )

    encode_udf = frames.make_chunked_udf(
        docs.sparkSession, encode, _ENCODED_SCHEMA, CHUNK_BYTES // 4
    )
    doc_seed = xxhash64(lit(seed).cast("bigint"), "doc_id")
    return frames.with_struct_fields(docs, encode_udf(frames.sanitize_text(), doc_seed))


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, which is null where the array is null.

    Control ids and null elements are ignored. An out-of-range id fails the job.
    """
    model_bc = frames.BroadcastObject(df.sparkSession, PieceModel(model_file))

    @arrow_udf("binary")
    def decode(piece_ids: pa.Array) -> pa.Array:
        offsets = arrays.sizes_to_offsets(
            piece_ids.value_lengths().fill_null(0).to_numpy()
        )
        return model_bc.value.decode(piece_ids.flatten().to_numpy(), offsets)

    text = make_valid_utf8(decode(array_compact("piece_ids")).cast("string"))
    return df.withColumn("text", when(col("piece_ids").isNotNull(), text))


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no input normalization.

    A *symbol* is a piece id if it is below ``size``, and otherwise represents an out-of-vocabulary
    (OOV) character.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self._byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
            for id_ in range(self.size)
            if not any(is_special(id_) for is_special in special_checks)
        }
        if not all(model.is_byte(self._byte_ids.tolist())):
            raise ValueError(f"{model_file} has no byte fallback")
        if model.normalize("ﬁ  A\n").replace(_SPACE_MARK, " ") != " ﬁ  A\n":
            raise ValueError(
                f"{model_file} must add a leading space and change nothing else"
            )
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(f"{model_file} has pieces that span words")

        oov_chars = sorted(set("".join(pieces)) - pieces.keys())
        symbols = pieces | {
            character: self.size + 1 + n for n, character in enumerate(oov_chars)
        }
        self._characters = {
            text: symbol for text, symbol in symbols.items() if len(text) == 1
        }
        self.merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: id_
            for piece, id_ in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self.merge_table = arrays.KeyTable.of(
            np.fromiter(self.merges, np.uint64),
            np.fromiter(self.merges.values(), np.int32),
        )
        scores = np.array(model.get_score(list(range(self.size))))
        ranks = np.unique(-scores, return_inverse=True)[1]
        # The last entry is a sentinel for index -1 (no merge candidate).
        self.priorities = np.append(ranks << _POSITION_BITS, _NO_ENTRY + 1).astype(
            np.int32
        )
        self.multipliers = (
            arrays.mix64(np.arange(1, self.size + 2, dtype=np.uint64)) | 1
        )

        id_to_bytes = {id_: piece.encode() for piece, id_ in pieces.items()}
        id_to_bytes |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self.size)]
        )

    def encode(
        self, texts: pa.Array, doc_seeds: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat piece ids and per-text offsets. ``doc_seeds`` seed each text's dropout."""
        # Add a leading space to each text and pad both ends with a sentinel that never merges.
        padded = pc.binary_join_element_wise(
            _SPACE_MARK + " ", texts.cast(pa.string()), _SPACE_MARK, ""
        )
        code_points, offsets = to_code_points(padded)
        symbols = map_characters(
            code_points, lambda c: self._characters.get(c, self.size), np.int32
        )
        sizes = np.diff(offsets)
        hashes = arrays.mix64(
            arrays.concat_ranges(doc_seeds.view(np.int64), sizes).view(np.uint64)
        )

        is_space = code_points == ord(" ")
        is_unknown = symbols == self.size
        is_boundary = is_space[1:] & ~is_space[:-1] | is_unknown[1:] | is_unknown[:-1]
        _BpeMerger(self, symbols, hashes, dropout).run(np.flatnonzero(is_boundary) + 1)

        symbols[offsets[:-1]] = symbols[offsets[1:] - 1] = _DELETED
        symbols[offsets[:-1][sizes == 3] + 1] = _DELETED
        remaining_idx = np.flatnonzero(symbols != _DELETED)
        return self._spell_out(
            symbols[remaining_idx],
            code_points[remaining_idx],
            np.searchsorted(remaining_idx, offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each group of ids to bytes and strip the leading space."""
        data, piece_offsets = arrays.from_binaries(self._spellings.take(ids))
        decoded = arrays.to_binaries(data, piece_offsets[offsets])
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)

    def _spell_out(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace each OOV character with the piece ids of its UTF-8 bytes."""
        oov_idx = np.flatnonzero(symbols >= self.size)
        extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_idx], "right"
        )
        insert_idx = np.repeat(oov_idx, extra_bytes)
        ids = np.insert(symbols, insert_idx, self.size)
        utf8_bytes = (
            code_points[oov_idx].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, offsets + np.searchsorted(insert_idx, offsets)


class _BpeMerger:
    """Merges ``symbols`` in place, storing each piece at the position of its first character."""

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, hashes: np.ndarray, dropout: float
    ):
        self._model = model
        self._symbols = symbols
        self._draws = hashes
        self._skip_below = min(int(dropout * 2**64), 2**64 - 1)
        self._before = np.arange(-1, len(symbols) - 1)
        self._after = np.arange(1, len(symbols) + 1)
        self._candidates = np.append(
            self._propose(symbols[:-1], symbols[1:], hashes[:-1]), -1
        )

    def run(self, word_offsets: np.ndarray) -> None:
        """Merge words in vectorized batches bucketed by length; use a heap for very long words."""
        starts = word_offsets[:-1]
        sizes = np.diff(word_offsets)
        for width in (2**bits for bits in range(1, _POSITION_BITS + 1)):
            bucket = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            self._merge_in_step(starts[bucket], sizes[bucket], width)
        for word in np.flatnonzero(sizes > 2**_POSITION_BITS):
            self._merge_by_heap(int(starts[word]), int(word_offsets[word + 1]))

    def _propose(
        self, left: np.ndarray, right: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return each pair's merged piece id, or -1 if it has no merge or dropout skips it."""
        pair_keys = (left.astype(np.int64) << 32 | right).view(np.uint64)
        pieces = self._model.merge_table.get(pair_keys).astype(np.int64)
        pieces[hashes * self._model.multipliers.take(pieces) < self._skip_below] = -1
        return pieces

    def _merge_in_step(self, starts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Apply merges to a batch of words, one merge per word per iteration.

        Each word's priority queue is a matrix column with one row per position. No pair starts in
        the last row.
        """
        symbols = self._symbols
        candidates = self._candidates
        priorities = self._model.priorities
        positions = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            priorities.take(candidates.take(starts + np.minimum(positions, sizes - 1)))
            + positions
        )
        flat_queues = queues.reshape(-1)
        while len(
            active_words := np.flatnonzero((best := queues.min(axis=0)) < _NO_ENTRY)
        ):
            word_starts = starts.take(active_words)
            left = word_starts + (best.take(active_words) & (2**_POSITION_BITS - 1))
            right = self._after.take(left)
            prev_pos = self._before.take(left)
            next_pos = self._after.take(right)
            piece = candidates.take(left)
            symbols[left], symbols[right] = piece, _DELETED
            self._after[left], self._before[next_pos] = next_pos, left
            flat_queues[(right - word_starts) * len(starts) + active_words] = _NO_ENTRY
            pairs = (prev_pos, symbols.take(prev_pos), piece), (
                left,
                piece,
                symbols.take(next_pos),
            )
            for start, left_symbols, right_symbols in pairs:
                candidates[start] = new_candidates = self._propose(
                    left_symbols, right_symbols, self._draws.take(start)
                )
                pos = np.maximum(start - word_starts, -1)
                flat_queues[pos * len(starts) + active_words] = (
                    priorities.take(new_candidates) + pos
                )

    def _merge_by_heap(self, start: int, end: int) -> None:
        model, size = self._model, end - start
        symbols = self._symbols[start:end].tolist()
        hashes = self._draws[start:end].tolist()
        candidates = self._candidates[start:end].tolist()
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        get_priority = model.priorities.item
        heap = [
            (get_priority(piece), pos, piece)
            for pos, piece in enumerate(candidates)
            if piece >= 0
        ]
        heapq.heapify(heap)

        def update_candidate(left: int) -> None:
            candidates[left] = -1
            if next_pos[left] == size:
                return
            piece = model.merges.get(symbols[left] << 32 | symbols[next_pos[left]], -1)
            dropout_hash = hashes[left] * model.multipliers.item(piece) % 2**64
            if piece >= 0 and dropout_hash >= self._skip_below:
                candidates[left] = piece
                heapq.heappush(heap, (get_priority(piece), left, piece))

        while heap:
            _, left, piece = heapq.heappop(heap)
            if candidates[left] != piece:
                continue
            right = next_pos[left]
            symbols[left], symbols[right], candidates[right] = piece, _DELETED, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_candidate(left)
            if left:
                update_candidate(prev_pos[left])
        self._symbols[start:end] = symbols
