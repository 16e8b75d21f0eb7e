"""Cached byte-level BPE encoding that calls the ``tokenizers`` library once per distinct word.

The library pre-tokenizes text into words with a fixed regex and encodes each word independently.
Text can therefore be split at any guaranteed pre-tokenizer boundary, and the token ids cached per
fragment. This produces the same ids as the library, several times faster.
"""

import codecs
import json
import string
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sensorloom.llm import arrays
from sensorloom.llm.texts import hash_spans

# Byte class flags. _SOLID marks bytes that cannot start any Unicode whitespace character.
_BREAK, _SOLID, _LETTER, _PUNCTUATION = 1, 2, 4, 8
_WHITESPACE_LEAD_BYTES = {
    chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()
}
_BYTE_CLASS_FLAGS = bytes(
    _BREAK * (chr(code) in " \n")
    + _SOLID * (code not in _WHITESPACE_LEAD_BYTES)
    + _LETTER * (chr(code) in string.ascii_letters)
    + _PUNCTUATION * (chr(code) in string.punctuation)
    for code in range(256)
)

# A fragment that is a single Latin, Greek or Cyrillic word needs no further pre-tokenization.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"


def _build_byte_alphabet() -> str:
    """Build the byte-to-Unicode map: visible Latin-1 is unchanged, other bytes start at U+0100."""
    substitutes = map(chr, count(256))
    latin1_chars = bytes(range(256)).decode("latin-1")
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )


class ByteBpe:
    """An encoder that caches up to ``capacity`` fragments by 64-bit hash, resetting when full."""

    def __init__(self, tokenizer_path: str, capacity: int = 2**21 - 1):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        unsupported_options = [
            config[name] for name in ("normalizer", "truncation", "padding")
        ]
        unsupported_options += [
            pre_tokenizer.get("add_prefix_space"),
            config["model"].get("dropout"),
        ]
        for token in config["added_tokens"]:
            unsupported_options += [
                token["lstrip"],
                token["rstrip"],
                token["single_word"],
            ]
        if not uses_byte_level_regex or any(unsupported_options):
            raise ValueError(f"{tokenizer_path} is no plain byte-level tokenizer")
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self.vocabulary_size = Tokenizer.from_str(self._definition).get_vocab_size()
        self.id_type = np.min_scalar_type(self.vocabulary_size)
        self._capacity = capacity
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, without adding special tokens."""
        data, text_offsets = arrays.from_binaries(texts)
        boundaries = self._cuts(data.tobytes(), text_offsets)
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._forget(len(boundaries))
        elif (
            len(self._offsets) + len(boundaries) > self._room
            or len(self._ids) > 8 * self._room
        ):
            self._forget(len(boundaries))

        keys = hash_spans(data, boundaries[:-1], boundaries[1:])
        entries = self._entries.get(keys).astype(np.int64)
        misses = np.flatnonzero(entries < 0)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        entries[misses] = len(self._offsets) - 1 + inverse
        self._learn(
            new_keys, arrays.to_binaries(data, boundaries).take(misses[first_indices])
        )

        starts = self._offsets.take(entries)
        sizes = self._offsets.take(entries + 1) - starts
        offsets = arrays.sizes_to_offsets(sizes)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return self._ids.take(arrays.concat_ranges(starts, sizes)), offsets

    def _cuts(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of fragment boundaries.

        Split before the space or newline that ends a whitespace run, after such a newline, and
        between a letter and punctuation. Added tokens are never split.
        """
        byte_classes = np.frombuffer(content.translate(_BYTE_CLASS_FLAGS), np.uint8)
        before = byte_classes[:-1]
        after = byte_classes[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        is_last_whitespace = (
            (before & _BREAK > 0) & (after & _SOLID > 0) & ~is_boundary[1:-1]
        )
        is_boundary[:-2] |= is_last_whitespace
        is_boundary[1:-1] |= is_last_whitespace & (
            np.frombuffer(content, np.uint8)[:-1] == ord("\n")
        )
        is_boundary[1:-1] |= (before & _LETTER > 0) & (after & _PUNCTUATION > 0)
        for token in self._added:
            start = content.find(token)
            while start >= 0:
                is_boundary[max(start - 1, 0) : start + len(token)] = False
                start = content.find(token, start + 1)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self, min_capacity: int) -> None:
        self._room = max(self._capacity, min_capacity)
        self._entries = arrays.KeyTable(self._room)
        self._offsets, self._ids = np.zeros(1, np.int64), np.zeros(0, self.id_type)

    def _learn(self, keys: np.ndarray, fragments: pa.Array) -> None:
        """Encode and cache fragments. Single words go directly to the BPE model (3x faster)."""
        is_word = pc.match_substring_regex(
            fragments.cast(pa.string()), _SINGLE_WORD_PATTERN
        )
        for token in self._added:
            is_word = pc.and_not(is_word, pc.match_substring(fragments, token))
        data, offsets = arrays.from_binaries(fragments)
        byte_chars, _ = codecs.charmap_decode(data, "strict", _build_byte_alphabet())
        tokenize_word = self._tokenizer.model.tokenize
        ids = []
        ends = []
        for (start, end), is_single_word in zip(
            pairwise(offsets.tolist()), np.asarray(is_word)
        ):
            if is_single_word:
                ids += [token.id for token in tokenize_word(byte_chars[start:end])]
            else:
                text = data[start:end].tobytes().decode()
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            ends.append(len(ids))
        self._entries.add(keys, len(self._offsets) - 1 + np.arange(len(keys)))
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.array(ends, np.int64)]
        )
        self._ids = np.concatenate([self._ids, np.array(ids, self.id_type)])
